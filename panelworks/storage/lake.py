"""Parquet output tables that stay intact when a write fails.

An in-place overwrite deletes the old rows before the new ones exist, and cannot read the data it
replaces, so every write goes to a new version folder first. Published tables, read by users and downstream
jobs, are then moved to a fixed path. Internal state tables stay in their version folders.
This module never deletes data. Each table supports one writer at a time.
"""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelworks.operators.pruning import prefilter_by_values
from panelworks.operators.skew import lookup_join
from panelworks.storage import folders
from panelworks.storage.scratch import materialize, create_scratch_folder

# Compact into a new full version once there are this many patches, to keep reads cheap.
MAX_PATCHES = 8

_VERSION_FOLDER_PATTERN = re.compile(r"(\d{8})-(full|patch)(?:-(.+))?")


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and location in the lake. Patches match rows on `key`, which must not be null.

    A `published` table is plain Parquet at that location, and files written by a patch are sorted by `sort_by`.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    published: bool = False
    sort_by: tuple[str, ...] = ()


class Version(NamedTuple):
    number: int
    kind: str
    label: str | None
    path: str


class Table:
    """A table stored as numbered version folders, each committed by its `_SUCCESS` marker.

    A `full` version holds the whole table, and a `patch` version holds changes to some keys. The table is
    empty until the first write.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec
        self._columns = StructType.fromDDL(spec.schema).names

    def read(self) -> DataFrame:
        """Read the table as of the last committed write. Later writes do not affect the returned DataFrame."""
        versions = self.live_versions()
        if not versions:
            return self.no_rows()
        base, *patches = versions
        if not patches:
            return self._scan(base).select(*self._columns)
        changes = reduce(DataFrame.unionByName, map(self._scan, patches))
        tombstones = (
            changes.filter("_retires")
            .groupBy(*self.spec.key)
            .agg(F.max("_version").alias("_retired_by"))
        )
        df = self._scan(base).unionByName(changes.filter("_is_row"))
        df = lookup_join(df, tombstones, self.spec.key, "left")
        return df.filter(
            F.col("_version") >= F.coalesce("_retired_by", F.lit(0))
        ).select(*self._columns)

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema, which Spark knows is empty without running a job."""
        return self.spark.createDataFrame([], self.spec.schema).limit(0)

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with `df`, preserving row order, and return the stored rows."""
        self._write(df.select(*self._columns), "full", label)
        return self.read()

    def upsert(self, df: DataFrame) -> None:
        """Insert the rows of `df`, replacing all stored rows with a matching key."""
        self._patch(df, self._mark(df, is_row=True, retires=True), None)

    def patch(
        self, remove: DataFrame, add: DataFrame, label: str | None = None
    ) -> None:
        """Delete the stored rows whose keys are in `remove` and insert the rows of `add`, in one commit."""
        deletes = self._mark(remove.select(*self.spec.key), is_row=False, retires=True)
        inserts = self._mark(add, is_row=True, retires=False)
        self._patch(add, inserts.unionByName(deletes, allowMissingColumns=True), label)

    def last_version(self) -> Version | None:
        """Return the last committed version, if any. Its label lets a retried job detect completed work."""
        return next(reversed(self.live_versions()), None)

    def live_versions(self) -> list[Version]:
        """Return the last committed full version and the committed patches after it."""
        live = []
        for version in reversed(self._versions()):
            if self._is_finished(version):
                live.insert(0, version)
                if version.kind == "full":
                    break
        return live

    def superseded_folders(self) -> list[str]:
        """List the folders that new readers no longer need, for cleanup by the storage retention policy."""
        live = self.live_versions()
        return [
            version.path
            for version in self._versions()
            if live and version.number < live[0].number
        ]

    def _is_finished(self, version: Version) -> bool:
        return folders.exists(self.spark, f"{version.path}/_SUCCESS")

    def _versions(self) -> list[Version]:
        matches = filter(
            None,
            map(
                _VERSION_FOLDER_PATTERN.fullmatch,
                folders.list_child_names(self.spark, self.path),
            ),
        )
        return [
            Version(int(match[1]), match[2], match[3], f"{self.path}/{match[0]}")
            for match in matches
        ]

    def _scan(self, version: Version) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.spec.schema}, _is_row boolean, _retires boolean"
        )
        return reader.parquet(version.path).withColumn(
            "_version", F.lit(version.number)
        )

    @staticmethod
    def _mark(df: DataFrame, is_row: bool, retires: bool) -> DataFrame:
        return df.withColumns({"_is_row": F.lit(is_row), "_retires": F.lit(retires)})

    def _patch(self, df: DataFrame, changes: DataFrame, label: str | None) -> None:
        previous_versions = self.live_versions()
        if not previous_versions:
            self._write(df.select(*self._columns), "full", label)
            return
        self._write(
            changes.select(*self._columns, "_is_row", "_retires"), "patch", label
        )
        if len(previous_versions) >= MAX_PATCHES:
            self._write(self.read(), "full", label)

    def _write(self, df: DataFrame, kind: str, label: str | None) -> None:
        self._store(df, self._next_version(kind, label).path)

    def _next_version(self, kind: str, label: str | None) -> Version:
        number = max((version.number for version in self._versions()), default=0) + 1
        name = "-".join(filter(None, (f"{number:08d}", kind, label)))
        return Version(number, kind, label, f"{self.path}/{name}")

    def _store(self, df: DataFrame, path: str) -> None:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*self.spec.partition_by).parquet(path)


class PublishedTable(Table):
    """A table that exposes exactly its current rows as plain Parquet at `location`.

    New files are staged in a version folder under `path`, then swapped with the files they replace.
    A patch rewrites only the files that contain its keys. If a writer is interrupted during the swap,
    the next writer completes it from the `_MOVING` manifest.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec, location: str):
        super().__init__(spark, path, spec)
        self.location = location

    def read(self) -> DataFrame:
        """Read the current rows. The DataFrame is valid until the next write."""
        if not folders.exists(self.spark, self.location):
            return self.no_rows()
        return self._files(self.location).select(*self._columns)

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Return rows matching the distinct, materialized `keys`, with their `_file`. Most other files are skipped."""
        df = self._files(self.location).withColumn(
            "_file", F.col("_metadata.file_name")
        )
        return lookup_join(
            prefilter_by_values(df, keys, self.spec.key[0]),
            keys,
            self.spec.key,
            "left_semi",
        )

    def upsert(self, df: DataFrame) -> None:
        self.patch(remove=df, add=df)

    def patch(
        self, remove: DataFrame, add: DataFrame, label: str | None = None
    ) -> None:
        df, replaced_files, is_new = (
            add.select(*self._columns),
            [],
            self.last_version() is None,
        )
        if not is_new:
            keys = materialize(remove.select(*self.spec.key).distinct())
            replaced_files = [
                name
                for (name,) in self.rows_of(keys).select("_file").distinct().collect()
            ]
            if replaced_files:
                existing_rows = self._files(
                    *(f"{self.location}/{name}" for name in replaced_files)
                )
                df = df.unionByName(
                    lookup_join(existing_rows, keys, self.spec.key, "left_anti")
                )
        ordered = df.orderBy(*self.spec.sort_by) if self.spec.sort_by else df
        self._write(ordered, "full" if is_new else "patch", label, replaced_files)

    def last_version(self) -> Version | None:
        self._finish_stopped_write()
        return next(filter(self._is_finished, reversed(self._versions())), None)

    def superseded_folders(self) -> list[str]:
        last = self.last_version()
        return [
            version.path
            for version in self._versions()
            if last and version.number < last.number
        ]

    def _files(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(self.spec.schema).parquet(*paths)

    def _write(
        self,
        df: DataFrame,
        kind: str,
        label: str | None,
        replaced_files: Sequence[str] = (),
    ) -> None:
        self._finish_stopped_write()
        version = self._next_version(kind, label)
        self._store(df, f"{version.path}/new")
        folders.write_text_atomic(
            self.spark, f"{version.path}/_MOVING", json.dumps(replaced_files)
        )
        self._swap(version)

    def _finish_stopped_write(self) -> None:
        for version in self._versions()[-1:]:
            if folders.exists(self.spark, f"{version.path}/_MOVING"):
                self._swap(version)

    def _swap(self, version: Version) -> None:
        new_dir, old_dir, manifest_path = (
            f"{version.path}/{name}" for name in ("new", "old", "_MOVING")
        )
        if version.kind == "full":
            moves = (
                [(self.location, old_dir), (new_dir, self.location)]
                if folders.exists(self.spark, new_dir)
                else []
            )
        else:
            replaced_files = json.loads(folders.read_text(self.spark, manifest_path))
            added_files = (
                name
                for name in folders.list_child_names(self.spark, new_dir)
                if name.endswith(".parquet")
            )
            moves = [
                (f"{self.location}/{name}", f"{old_dir}/{name}")
                for name in replaced_files
            ]
            moves += [
                (f"{new_dir}/{name}", f"{self.location}/{name}") for name in added_files
            ]
        for source, target in [*moves, (manifest_path, f"{version.path}/_SUCCESS")]:
            if folders.exists(self.spark, source):
                folders.move(self.spark, source, target)


class Lake:
    """The root folder for job outputs."""

    def __init__(self, spark: SparkSession, root: str):
        if not root:
            raise ValueError("An output location is required")
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Lake":
        """Open the lake at `root`. If None, create a temporary lake for trial runs that lasts until application exit."""
        return cls(spark, create_scratch_folder(spark) if root is None else root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, spec: TableSpec) -> Table:
        if spec.published:
            return PublishedTable(
                self.spark,
                self.path(f"versions/{spec.name}"),
                spec,
                self.path(spec.name),
            )
        return Table(self.spark, self.path(spec.name), spec)
