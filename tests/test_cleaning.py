"""Tests for type coercion and unit conversion. Malformed values are synthetic."""

import math
import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from tests.support import assert_same_rows, at
from tripflow.functions.coercion import (
    finite_number,
    parse_integer,
    parse_timestamp,
)
from tripflow.functions.periods import minutes_between, parse_month_from_file_name
from tripflow.functions.units import cents, mebibytes, sum_money


def assert_maps(spark, column_func, cases, sql_type="string"):
    """Assert that a column function maps each key in ``cases`` to its expected value."""
    input_df = spark.createDataFrame([(value,) for value in cases], f"value {sql_type}")
    assert_same_rows(input_df.select("value", column_func("value")), cases.items())


def test_iso_timestamps_preserve_wall_clock_time(spark):
    timestamp = at("2024-01-02 03:04:05")
    cases = {
        "2024-01-02 03:04:05": timestamp,
        "  2024-01-02T03:04:05 ": timestamp,
        "2024-01-02T03:04:05Z": timestamp,
        "2024-01-02 03:04:05+02:00": timestamp,
        "2024-01-02T03:04:05.25-11:30": at("2024-01-02 03:04:05.250"),
        "2024-01-02": at("2024-01-02"),
        "2024-03-10 02:30:00": at("2024-03-10 02:30"),
        "1582-10-10": at("1582-10-10"),
        "9999-12-31 23:59:59.999999": at("9999-12-31 23:59:59.999999"),
    }
    assert_maps(spark, parse_timestamp, cases)


def test_unsupported_and_invalid_timestamps_become_null(spark):
    texts = [
        *("2023-02-29", "2024-01-02 24:00:00", "2024-01-02 03:04:60", "0000-01-01"),
        *(
            "2024",
            "2024-1-2",
            "2024-01-02 03:04",
            "2024-01-02Z",
            "2024-01-02 03:04:05.1234567",
        ),
        *("2024-01-02\n", "\t2024-01-02", "01/02/2024 03:04", "now", "epoch", "", None),
    ]
    assert_maps(spark, parse_timestamp, dict.fromkeys(texts))


def test_extra_formats_are_strict_and_ignore_daylight_saving(spark):
    cases = {
        " 03/10/2024 02:30 ": at("2024-03-10 02:30"),
        "11/03/2024 01:30": at("2024-11-03 01:30"),
        "02.01.2024": at("2024-01-02"),
        "2024-01-02": at("2024-01-02"),
        "02/30/2024 10:00": None,
        "1/2/2024 3:04": None,
        "01/02/2024 24:00": None,
        "01/02/0000 10:00": None,
        "01/02/+12345 10:00": None,
    }
    formats = ["MM/dd/yyyy HH:mm", "dd.MM.yyyy"]
    assert_maps(spark, lambda column: parse_timestamp(column, formats), cases)


def test_integer_parsing_preserves_precision(spark):
    variants_of_seven = [
        "7",
        " 7 ",
        "+7",
        "007",
        "7.",
        "7.0",
        "0.7e1",
        "700E-2",
        ".7e+1",
        "7." + "0" * 60,
    ]
    cases = dict.fromkeys(variants_of_seven, 7) | {
        "9007199254740993": 9007199254740993,
        "9007199254740993.0": 9007199254740993,
        "-9.223372036854775808e18": -(2**63),
        "0e99999999999999999999": 0,
        "-0.0": 0,
    }
    assert_maps(spark, parse_integer, cases)


def test_non_integer_and_out_of_range_values_become_null(spark):
    texts = [
        *(
            "7.5",
            "7." + "0" * 60 + "1",
            "9223372036854775808",
            "1e19",
            "1e" + "9" * 400,
            "1e-999",
        ),
        *("0." + "9" * 40, "1e-999999999", "1e999999999"),
        *(
            "inf",
            "NaN",
            "7d",
            "0x7",
            "1_000",
            "٧",
            "7\n",
            "\t7",
            "e2",
            ".",
            "+",
            "",
            None,
        ),
    ]
    assert_maps(spark, parse_integer, dict.fromkeys(texts))


def test_integer_parsing_matches_exact_arithmetic(spark):
    def reference_parse_integer(text):
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text):
            return None
        value = Fraction(Decimal(text))
        return (
            int(value) if value.denominator == 1 and -(2**63) <= value < 2**63 else None
        )

    rng = random.Random(7)
    texts = {
        "".join(rng.choices("000159.e+- ", k=rng.randint(1, 6))) for _ in range(5000)
    }
    assert_maps(
        spark, parse_integer, {text: reference_parse_integer(text) for text in texts}
    )


def test_finite_numbers_from_text_and_doubles(spark):
    assert_maps(
        spark,
        finite_number,
        {" 1.5": 1.5, "1e2": 100.0, "1d": None, "inf": None, "1e999": None},
    )
    assert_maps(
        spark, finite_number, {2.0: 2.0, math.inf: None, math.nan: None}, "double"
    )


def test_cents_rounds_half_away_from_zero(spark):
    rng = random.Random(3)
    amounts = [0.125, -0.125, 1.005, -2.675, 0.1 + 0.2, 1e15]
    amounts += [rng.randint(-(10**9), 10**9) / 1000 for _ in range(2000)]
    expected = {
        a: float((Decimal(repr(a)) * 100).quantize(1, ROUND_HALF_UP)) for a in amounts
    }
    assert_maps(
        spark,
        cents,
        expected | dict.fromkeys([math.nan, math.inf, -math.inf, None]),
        "double",
    )


def test_sum_money_is_exact_regardless_of_partitioning(spark):
    for num_partitions in (1, 7):
        amounts = spark.range(100_000, numPartitions=num_partitions).select(
            (F.col("id") / 100).alias("a")
        )
        assert amounts.agg(sum_money("a")).first()[0] == 49_999_500.0


def test_mebibytes_rounds_half_up(spark):
    assert_maps(
        spark, mebibytes, {0: 0.0, 131_072: 0.13, 134_500_000: 128.27}, "bigint"
    )


def test_durations_are_wall_clock_minutes(spark):
    rows = [(at("2024-03-10 01:50"), at("2024-03-10 03:10:30"))]
    df = spark.createDataFrame(rows, "start timestamp_ntz, end timestamp_ntz")
    assert df.select(minutes_between("start", "end")).first()[0] == 80.5


def test_month_parsing_requires_exact_file_name_match(spark):
    cases = {
        "yellow_tripdata_2024-03.parquet": date(2024, 3, 1),
        "yellow_tripdata_2024-13.parquet": None,
        "yellow_tripdata_2024-03.parquet\n": None,
        "green_tripdata_2024-03.parquet": None,
    }
    assert_maps(
        spark,
        lambda column: parse_month_from_file_name(column, "yellow", ".parquet"),
        cases,
    )
