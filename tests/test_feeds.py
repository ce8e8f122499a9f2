from datetime import date

import pytest

from tripflow.feeds import (
    PARQUET_SUFFIX,
    FeedMonth,
    declared_type,
    months_between,
    to_period,
)


@pytest.mark.parametrize(
    "month", ["202103", "2021-03", "2021-03-17", date(2021, 3, 31)]
)
def test_to_period_accepts_multiple_formats(month):
    assert to_period(month) == "202103"


@pytest.mark.parametrize("text", ["2021-13", "2021-3", "March", ""])
def test_to_period_rejects_invalid_months(text):
    with pytest.raises(ValueError, match="Not a month"):
        to_period(text)


def test_file_and_table_names_derive_from_feed_and_period():
    month = FeedMonth("green", "202004")
    assert month.file_name() == "green_tripdata_2020-04.csv.gz"
    assert month.table_name == "green_tripdata_202004"
    assert FeedMonth.from_file_name(month.file_name()) == month
    assert (
        FeedMonth.from_file_name(month.file_name(PARQUET_SUFFIX), PARQUET_SUFFIX)
        == month
    )


@pytest.mark.parametrize(
    "name",
    [
        "green_tripdata_2020-04.csv.gz.tmp",
        "green_tripdata_2020-04.csv.gz\n",
        "Green_tripdata_2020-04.csv.gz",
        "green_tripdata_2020-13.csv.gz",
        "green_tripdata_2020-04.csvXgz",
        "blue_tripdata_2020-04.csv.gz",
    ],
)
def test_from_file_name_requires_exact_match(name):
    assert FeedMonth.from_file_name(name) is None


def test_months_between_is_inclusive_across_years():
    months = months_between(["yellow"], "2020-11", "2021-02")
    assert [month.period for month in months] == [
        "202011",
        "202012",
        "202101",
        "202102",
    ]
    deduplicated = months_between(["green", "green"], "2021-03", "2021-03")
    assert deduplicated == [FeedMonth("green", "202103")]


def test_months_between_rejects_reversed_range_and_unknown_feeds():
    with pytest.raises(ValueError, match="lies after"):
        months_between(["green"], "2021-03", "2021-02")
    with pytest.raises(ValueError, match="Unknown feeds"):
        months_between(["blue"], "2021-03", "2021-03")


def test_declared_type_ignores_case_and_defaults_to_string():
    names = ["PULocationID", "Airport_fee", "request_DateTime", "remarks"]
    assert list(map(declared_type, names)) == [
        "bigint",
        "double",
        "timestamp_ntz",
        "string",
    ]
