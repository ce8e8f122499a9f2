"""Tests for billing, completeness and zone lookup audits. Malformed values are synthetic."""

import math
from datetime import date

from tests.support import assert_same_rows, at
from tripflow.feeds import YELLOW
from tripflow.operators.billing import match_reversals, find_unbalanced_totals
from tripflow.operators.quality import vendor_gaps
from tripflow.operators.zones import ZoneLookup, diff_zone_lookups
from tripflow.session import create_local_df


def test_each_reversal_cancels_at_most_one_charge_from_same_trip(spark):
    schema = (
        "vendorid bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,"
        " pulocationid bigint, dolocationid bigint, total_amount double"
    )
    pickup_time = at("2024-03-31 23:50")
    totals_by_trip = {
        (1, pickup_time, at("2024-04-01"), 1, 2): [
            10.1,
            10.1,
            10.1,
            -10.1,
            -10.1,
            -7.0,
        ],
        (1, pickup_time, at("2024-04-01"), 1, 3): [
            7.0,
            0.0,
            -0.0,
            math.nan,
            -math.inf,
            None,
        ],
        (None,) * 5: [0.2, -0.2, -0.2],
        (2, pickup_time, None, 1, 2): [-5.0],
        (3, pickup_time, None, 1, 2): [5.0],
    }
    rows = [
        (*trip_key, total)
        for trip_key, totals in totals_by_trip.items()
        for total in totals
    ]
    march = date(2024, 3, 1)
    expected = [(march, 1, 3, 2, 20.2), (None, None, 2, 1, 0.2), (march, 2, 1, 0, 0.0)]
    assert_same_rows(
        match_reversals(create_local_df(spark, rows, schema), YELLOW), expected
    )


def test_totals_are_reconciled_with_charges_in_cents(spark):
    rows = [
        (1, 0.1, 0.2, 0.3),
        (1, 5.0, None, 5.0),
        (1, 5.0, math.nan, 7.5),
        (1, 5.0, 1.0, 5.99),
        (None, 5.0, 1.0, math.nan),
    ]
    schema = (
        "vendorid bigint, fare_amount double, Airport_fee double, total_amount double"
    )
    report = find_unbalanced_totals(create_local_df(spark, rows, schema), "vendorid")
    assert_same_rows(report, [(1, 4, 1, 1, 2.49), (None, 0, 0, 0, None)])


def test_finds_gaps_between_active_days_per_vendor(spark):
    times_by_vendor = {
        1: ["2024-02-26", "2024-02-27", "2024-02-27 23:59:59", "2024-03-02"],
        2: ["2024-02-29"],
        None: ["2024-01-01", "2024-01-03"],
    }
    rows = [
        (vendor, at(time))
        for vendor, times in times_by_vendor.items()
        for time in times
    ]
    schema = "vendorid bigint, tpep_pickup_datetime timestamp_ntz"
    expected = [
        (1, date(2024, 2, 28), date(2024, 3, 1), 3, 2),
        (None, date(2024, 1, 2), date(2024, 1, 2), 1, 1),
    ]
    assert_same_rows(
        vendor_gaps(create_local_df(spark, [*rows, (2, None)], schema), YELLOW),
        expected,
    )


def test_lookup_diff_reports_reassigned_dropped_and_duplicated_trips(spark):
    def make_lookup(*entries):
        return ZoneLookup(
            create_local_df(spark, entries, "locationid bigint, zone_name string")
        )

    current = make_lookup(
        (1, "Harbor"), (2, "Hill"), (3, "Mill"), (4, None), (None, "Nowhere")
    )
    proposed = make_lookup(
        (1, "Harbor"), (2, "hill"), (3, "Mill"), (3, "Mill"), (5, "New")
    )
    pickups = [(location_id,) for location_id in (1, 2, 2, 3, 4, None)]
    changes = diff_zone_lookups(
        create_local_df(spark, pickups, "pulocationid bigint"), current, proposed
    )
    expected = [
        (2, "Hill", 1, 0, -2),
        (2, "hill", 0, 1, 2),
        (3, "Mill", 1, 2, 1),
        (4, None, 1, 0, -1),
        (5, "New", 0, 1, 0),
        (None, "Nowhere", 1, 0, 0),
    ]
    assert_same_rows(changes, expected)
