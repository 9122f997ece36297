"""Tests for column expressions against hand-computed results. The malformed values are synthetic."""

import sys

from pyspark.sql import functions as F

from panelworks.functions.delimited import (
    column_position,
    plain_fields,
    split_quoted_fields,
    unquote,
    unquoted_field_count,
)
from panelworks.functions.numbers import (
    count_below,
    finite_mean,
    parse_number,
    parse_whole_number,
    percent_change,
)
from panelworks.functions.snapshots import parse_snapshot_name
from panelworks.functions.text import WHITE_SPACE, normalize_name, strip
from tests.support import INF, NAN


def assert_maps(spark, function, cases: dict, data_type="string"):
    """Assert that `function` maps each key of `cases` (one argument or a tuple of arguments) to its value."""
    arguments = [key if isinstance(key, tuple) else (key,) for key in cases]
    df = spark.createDataFrame(
        arguments, ", ".join(f"c{idx} {data_type}" for idx in range(len(arguments[0])))
    )
    results = df.select(function(*map(F.col, df.columns))).collect()
    assert dict(zip(cases, (row[0] for row in results), strict=True)) == cases


def test_whitespace_matches_python_isspace():
    assert set(WHITE_SPACE) == {
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if chr(code_point).isspace()
    }


def test_strip_preserves_inner_whitespace_and_zero_width_space(spark):
    zero_width = "\N{ZERO WIDTH SPACE}a"
    assert_maps(
        spark,
        strip,
        {
            f"{WHITE_SPACE}a \tb{WHITE_SPACE}": "a \tb",
            zero_width: zero_width,
            None: None,
        },
    )


def test_normalize_name_preserves_punctuation_and_repeated_separators(spark):
    assert_maps(
        spark,
        normalize_name,
        {" Source  Note (Text)\r": "source__note_(text)", "ÉTÉ": "été"},
    )


def test_parse_number(spark):
    valid_cases = {
        "1": 1.0,
        "\t-1.5 ": -1.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1E3": 1000.0,
        "-INF": -INF,
        "+Infinity": INF,
    }
    invalid_inputs = [
        "",
        ".",
        "NaN",
        "12f",
        "1d",
        "0x2p4",
        "2_500",
        "1,204",
        "<5",
        "1e",
        "1 2",
        "--1",
        "１２",
        "infinit",
        None,
    ]
    assert_maps(
        spark,
        parse_number,
        {**valid_cases, "1e999": INF, **dict.fromkeys(invalid_inputs)},
    )


def test_parse_whole_number(spark):
    valid_cases = {
        "2001": 2001,
        "2001.0": 2001,
        "2.001e3": 2001,
        "-0": 0,
        "-9223372036854775808": -(2**63),
    }
    invalid_inputs = [
        "2001.5",
        "2001-Q4",
        "inf",
        "-inf",
        "9223372036854775808",
        "-1e19",
    ]
    assert_maps(
        spark, parse_whole_number, {**valid_cases, **dict.fromkeys(invalid_inputs)}
    )


def test_percent_change(spark):
    defined = {
        (75.0, 100.0): -25.0,
        (5.0, 0.0): INF,
        (6.0, -0.0): INF,
        (-5.0, 0.0): -INF,
        (1.0, INF): -100.0,
    }
    undefined = [(0.0, 0.0), (INF, INF), (None, 1.0), (1.0, None)]
    assert_maps(
        spark, percent_change, {**defined, **dict.fromkeys(undefined)}, "double"
    )


def test_count_below(spark):
    def count_below_in_prefix(size, value):
        return count_below(F.slice(F.lit([1, 2, 2, 4, 5, 6, 7, 8, 9]), 1, size), value)

    cases = {
        (0, 5): 0,
        (1, 1): 0,
        (1, 2): 1,
        (9, 2): 1,
        (9, 3): 3,
        (7, 99): 7,
        (8, 99): 8,
        (9, 9): 8,
        (9, None): 0,
    }
    assert_maps(spark, count_below_in_prefix, cases, "int")


def test_finite_mean(spark):
    assert_maps(
        spark,
        finite_mean,
        {(1.0, INF, 3.0): 2.0, (None, 4.0, None): 4.0, (NAN, -INF, None): None},
        "double",
    )


def test_plain_fields_strips_whitespace_then_quotes(spark):
    cases = {
        '" a ", ""b"" ,\r': [" a ", "b", ""],
        '"Korea, South",1': ["Korea", "South", "1"],
        "": [""],
    }
    assert_maps(spark, plain_fields, cases)


def test_quoted_fields(spark):
    long_line = ",".join(['"a""b"'] * 20_000)
    cases = {'"a, ""b""",,"", c': ['a, "b"', "", "", " c"], long_line: ['a"b'] * 20_000}
    malformed_lines = ['"open,1', 'in"side,1', '"a" ,1', '"a"b",1']
    assert_maps(
        spark,
        lambda line: F.transform(split_quoted_fields(line), unquote),
        {**cases, **dict.fromkeys(malformed_lines)},
    )


def test_field_count_ignores_commas_inside_quotes(spark):
    assert_maps(
        spark, unquoted_field_count, {'"a,b",c': 2, 'a,"b,c,d': 2, '"a"",b",c,': 3}
    )


def test_column_position_returns_last_match(spark):
    cases = {"Year,v, YEAR": 3, "years": None}
    assert_maps(
        spark, lambda line: column_position(F.split(line, ","), F.lit("year")), cases
    )


def test_parse_snapshot_name(spark):
    cases = {
        "a_20240101_060000_20250301_060000.json": [
            "a_20240101_060000",
            "20250301_060000",
        ]
    }
    invalid_names = [
        "_20250301_060000.json",
        "a_20250301_060000.json.tmp",
        "a_20250301_060000xjson",
        "a_2025031_060000.json",
    ]
    expected = {**cases, **dict.fromkeys(invalid_names, [None, None])}
    assert_maps(
        spark, lambda name: F.array(*parse_snapshot_name(name).values()), expected
    )
