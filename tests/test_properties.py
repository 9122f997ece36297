"""Tests for properties that must hold for any input. The malformed cells and lines are synthetic."""

import csv
import io
import random
import re

from pyspark.sql import functions as F

from panelworks.functions.delimited import split_quoted_fields, unquote
from panelworks.history.vintages import gold_vintages
from panelworks.operators.cleaning import with_typed_columns
from panelworks.operators.features import build_panel_features
from panelworks.sources.tables import Inputs
from tests.support import assert_same_rows, run_stamp


def random_string(rng: random.Random, tokens, max_tokens: int) -> str:
    return "".join(rng.choices(tokens, k=rng.randint(0, max_tokens)))


def test_numeric_parsing_matches_python_float(spark):
    rng = random.Random(1)
    cells = sorted(
        {
            random_string(rng, [*"0019..eE+- \t\n\0fdx", "inf", "inity"], 5)
            for _ in range(20_000)
        }
    )

    def expected_row(cell):
        try:
            number = float(cell)
        except ValueError:
            return cell, None, None
        return (
            cell,
            int(number) if number.is_integer() and -(2**63) <= number < 2**63 else None,
            number,
        )

    records_df = spark.createDataFrame(
        [("", cell, cell) for cell in cells], ["entity", "raw_year", "raw_value"]
    )
    assert_same_rows(
        with_typed_columns(records_df).select("raw_value", "year", "value"),
        map(expected_row, cells),
    )


def test_quoted_field_parsing_round_trips_csv_writer_output(spark):
    rng = random.Random(2)
    rows = [
        [random_string(rng, 'a,"\\ é', 4) for _ in range(rng.randint(1, 4))]
        for _ in range(2000)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    lines_df = spark.createDataFrame(
        [(line,) for line in buffer.getvalue().splitlines()], "line string"
    )
    assert_same_rows(
        lines_df.select(F.transform(split_quoted_fields(F.col("line")), unquote)),
        [(row,) for row in rows],
    )


def test_features_do_not_depend_on_row_order_or_partitions(
    spark, awkward_dir, configure
):
    series_df = Inputs(spark, awkward_dir).series()
    expected = build_panel_features(series_df).collect()
    configure({"spark.sql.shuffle.partitions": 13, "spark.sql.adaptive.enabled": False})
    assert_same_rows(
        build_panel_features(
            series_df.repartition(5).sortWithinPartitions(F.hash("value"))
        ),
        expected,
    )


def test_reading_one_vintage_uses_partition_pruning(spark, awkward_dir, capsys):
    gold_vintages(spark, awkward_dir).filter(F.col("as_of") == run_stamp(2)).explain(
        "formatted"
    )
    assert re.search(
        rf"PartitionFilters: .*as_of#\d+ = {run_stamp(2)}", capsys.readouterr().out
    )
