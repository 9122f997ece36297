"""Tests for storage of output tables and intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from panelworks.storage import folders
from panelworks.storage.lake import MAX_PATCHES, Lake, TableSpec
from panelworks.storage.scratch import materialize, create_scratch_folder, scratch_scope
from tests.support import assert_same_rows

SCHEMA = "key string, value int"


@pytest.fixture(params=[(), ("key",)], ids=["flat", "partitioned"])
def table(lake, request):
    return lake.table(
        TableSpec("numbers", SCHEMA, key=("key",), partition_by=request.param)
    )


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA).coalesce(1)


def test_lake_requires_output_location(spark):
    with pytest.raises(ValueError, match="output location"):
        Lake(spark, "")


def test_replace_does_not_affect_existing_readers(table, rows):
    assert table.read().collect() == []
    previous_df = table.replace(rows(("01", 1)))
    table.replace(previous_df.withColumn("value", F.col("value") + 1))
    assert_same_rows(table.read(), [("01", 2)])
    assert_same_rows(previous_df, [("01", 1)])
    assert table.replace(rows()).collect() == []


def test_failed_write_leaves_table_unchanged(table, rows):
    table.replace(rows(("a", 1)))
    failing_df = rows(("a", 2)).withColumn(
        "value", F.raise_error(F.lit("stopped")).cast("int")
    )
    for write in (table.replace, table.upsert):
        with pytest.raises(PySparkException):
            write(failing_df)
        assert_same_rows(table.read(), [("a", 1)])
    table.upsert(rows(("b", 3)))
    assert_same_rows(table.read(), [("a", 1), ("b", 3)])


def test_patches_update_delete_and_insert_by_key(table, rows):
    table.upsert(rows(("a", 1), ("a", 2), ("b", 3), ("c", 4), ("d", 5)))
    table.upsert(rows(("a", 6), ("a", 6)))
    table.patch(remove=rows(("b", 0), ("c", 0)), add=rows(("c", 7), ("d", 8)))
    assert_same_rows(table.read(), [("a", 6), ("a", 6), ("c", 7), ("d", 5), ("d", 8)])


def test_exceeding_max_patches_triggers_compaction(lake, rows):
    table = lake.table(TableSpec("numbers", SCHEMA, key=("key",)))
    for step in range(MAX_PATCHES + 1):
        table.patch(
            remove=rows(("a", 0)),
            add=rows(("a", step), ("b", step)),
            label=f"step{step}",
        )
    assert [(version.kind, version.label) for version in table.live_versions()] == [
        ("full", f"step{MAX_PATCHES}")
    ]
    assert len(table.superseded_folders()) == MAX_PATCHES + 1
    assert all(Path(folder).is_dir() for folder in table.superseded_folders())
    assert_same_rows(
        table.read(),
        [("a", MAX_PATCHES), *(("b", step) for step in range(MAX_PATCHES + 1))],
    )


def test_published_table_is_plain_parquet_after_successful_and_failed_writes(
    spark, lake, rows
):
    table = lake.table(TableSpec("numbers", SCHEMA, key=("key",), published=True))
    table.replace(rows(("a", 1)))
    table.replace(rows(("a", 2), ("b", 3)))
    table.upsert(rows(("b", 4), ("c", 5)))
    with pytest.raises(PySparkException):
        table.replace(
            rows(("a", 6)).withColumn(
                "value", F.raise_error(F.lit("stopped")).cast("int")
            )
        )
    assert_same_rows(
        spark.read.parquet(lake.path("numbers")), [("a", 2), ("b", 4), ("c", 5)]
    )
    assert sorted(pq.read_table(lake.path("numbers"))["value"].to_pylist()) == [2, 4, 5]
    assert len(table.superseded_folders()) == 2


@pytest.mark.parametrize("write", ["replace", "upsert"])
def test_next_write_completes_interrupted_publish(lake, rows, monkeypatch, write):
    table = lake.table(TableSpec("numbers", SCHEMA, key=("key",), published=True))
    original_move = folders.move
    table.replace(rows(("a", 1)))

    def interrupt_move_into_table(spark, source, target):
        if target.startswith(table.location):
            raise KeyboardInterrupt
        original_move(spark, source, target)

    with monkeypatch.context() as patcher, pytest.raises(KeyboardInterrupt):
        patcher.setattr(folders, "move", interrupt_move_into_table)
        getattr(table, write)(rows(("a", 2)))
    table.upsert(rows(("b", 3)))
    assert_same_rows(table.read(), [("a", 2), ("b", 3)])


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_deletes_only_its_own_folders(spark):
    def create_folder():
        return Path(create_scratch_folder(spark).removeprefix("file:"))

    outer_dir = create_folder()
    with scratch_scope():
        scoped_dir = create_folder()
        assert scoped_dir.is_dir()
    assert (outer_dir.is_dir(), scoped_dir.is_dir(), create_folder().is_dir()) == (
        True,
        False,
        True,
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))
