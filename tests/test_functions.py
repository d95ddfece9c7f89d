import math
from bisect import bisect_left
from datetime import datetime

import pytest
from pyspark.sql.functions import col, transform

from cohort_audit.frames import with_count_below
from cohort_audit.functions.ages import age_bucket
from cohort_audit.functions.arrays import array_literal
from cohort_audit.functions.csv_text import csv_fields, csv_lines, unquoted
from cohort_audit.functions.parsing import parse_int, parse_timestamp
from cohort_audit.functions.rates import binarize_score
from cohort_audit.functions.statistics import two_sided_p_value
from cohort_audit.runtime import create_literal_df
from tests.support import assert_rows_equal, session_settings


def assert_expression_results(spark, value_type, expression, cases):
    input_df = create_literal_df(
        spark, [(value,) for value in cases], f"value {value_type}"
    )
    assert_rows_equal(
        input_df.select("value", expression.alias("result")), list(cases.items())
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_int(spark, ansi):
    valid = {
        "7": 7,
        "65.7": 65,
        "-1.9": -1,
        " \t42\r\n": 42,
        "+0000000000042": 42,
        "-2147483648": -(2**31),
    }
    # Synthetic invalid inputs.
    invalid = [
        None,
        "",
        " ",
        ".",
        "+",
        "Y",
        ">89",
        "1e2",
        "4 2",
        "1.2.3",
        "2147483648",
        "٤٢",
        "42\u00a0",
        "42\u2028",
    ]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_expression_results(
            spark, "string", parse_int("value"), valid | dict.fromkeys(invalid)
        )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_parse_timestamp_uses_utc_regardless_of_session_time_zone(spark, zone):
    valid = {
        "2150-03-14": datetime(2150, 3, 14),
        "2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30),
        "2150-03-14T10:00:00Z": datetime(2150, 3, 14, 10),
        " 2150-03-14 10:00:00.1234569\n": datetime(2150, 3, 14, 10, 0, 0, 123456),
        "2150-03-14 10:00:00+02:00": datetime(2150, 3, 14, 8),
        "2152-02-29T23:00:00.5-05:30": datetime(2152, 3, 1, 4, 30, 0, 500000),
    }
    # Synthetic malformed inputs. Spark's built-in cast would accept several of these.
    malformed = [
        None,
        "",
        "pending",
        "2150",
        "2150-3-4",
        "10:00:00",
        "2150-03-14 10:00",
        "2150-03-14 10:00:00 CET",
    ]
    out_of_range = [
        "2150-02-30",
        "0000-01-01",
        "2150-03-14 24:00:00",
        "2150-03-14 23:59:60",
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_expression_results(
            spark,
            "string",
            parse_timestamp("value"),
            valid | dict.fromkeys(malformed + out_of_range),
        )


def test_parsers_handle_non_string_columns(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        typed_df = spark.sql(
            "SELECT TIMESTAMP'2150-01-01 00:00:00Z' a, TIMESTAMP_NTZ'2150-01-01' b, DATE'2150-01-01' c, 65.7D d"
        )
        parsed_df = typed_df.select(
            *(parse_timestamp(name).alias(name) for name in "abc"), parse_int("d")
        )
        assert_rows_equal(parsed_df, [(*[datetime(2150, 1, 1)] * 3, 65)])


def test_age_buckets_include_lower_bound(spark):
    expected_buckets = {
        18: 0,
        29: 0,
        30: 1,
        44: 1,
        45: 2,
        59: 2,
        60: 3,
        74: 3,
        75: 4,
        95: 4,
    }
    assert_expression_results(
        spark,
        "int",
        age_bucket("value"),
        expected_buckets | dict.fromkeys([17, 96, None]),
    )


def test_positive_prediction_requires_score_strictly_above_threshold(spark):
    assert_expression_results(
        spark,
        "double",
        binarize_score(score="value"),
        {0.5: 0.0, 0.5000001: 1.0, math.nan: None, None: None},
    )


def test_csv_lines_and_fields(spark):
    line_cases = {
        None: [],
        "\ufeffa\r\n\n  \nb\n": ["a", "b"],
        "a\n\t\n\ufeffb": ["a", "\t", "\ufeffb"],
    }
    assert_expression_results(spark, "string", csv_lines(col("value")), line_cases)
    field_cases = {
        "a, b,": ["a", " b", ""],
        '"a,b","",c': ["a,b", "", "c"],
        '"say ""x"", y",z': ['say "x", y', "z"],
    }
    assert_expression_results(
        spark, "string", transform(csv_fields(col("value")), unquoted), field_cases
    )


@pytest.mark.parametrize("length", [0, 1, 2, 7, 8, 9, 100])
def test_binary_search(spark, length):
    sorted_values = [2 * (index // 2) for index in range(length)]
    input_df = spark.range(-1, length + 2)
    actual = with_count_below(
        input_df, "below", array_literal(sorted_values, "int"), col("id"), length
    )
    assert_rows_equal(
        actual,
        [(value, bisect_left(sorted_values, value)) for value in range(-1, length + 2)],
    )


def test_p_values_are_accurate_for_extreme_z_scores(spark):
    input_df = create_literal_df(
        spark, [(z,) for z in (0.0, -1.959964, 5.0, 30.0)], "z double"
    )
    for z, p_value in input_df.select("z", two_sided_p_value("z")).collect():
        assert p_value == pytest.approx(
            math.erfc(abs(z) / math.sqrt(2)), rel=1e-11, abs=0
        )
