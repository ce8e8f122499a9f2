"""Tests for sketches, rankings and models against exact reference results or held-out trips."""

import bisect
import math
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, data_dir, duck
from tripflow.feeds import YELLOW
from tripflow.operators import sketches
from tripflow.operators.fares import estimate_zero_fare_revenue, fit_tariff
from tripflow.operators.flows import rank_locations
from tripflow.operators.tips import predict_later_tips
from tripflow.queries import models, profiles
from tripflow.queries.inputs import read_table
from tripflow.session import create_local_df

ROUTE_SCHEMA = "pulocationid bigint, dolocationid bigint"
FARE_SCHEMA = (
    "source_file string, trip_distance double, tpep_pickup_datetime timestamp_ntz,"
    " tpep_dropoff_datetime timestamp_ntz, fare_amount double"
)
CARD_TRIPS_SQL = """
    FROM yellow_trips
    WHERE payment_type = 1 AND fare_amount > 0 AND fare_amount < 500
      AND tip_amount BETWEEN 0 AND fare_amount
"""


def test_distinct_estimates_are_within_five_percent(spark):
    folder = data_dir("sf0.1")
    exact_counts = duck(folder).sql(
        """SELECT source_file, count(*), count(DISTINCT pulocationid),
                  count(DISTINCT pulocationid || '>' || dolocationid),
                  count(DISTINCT tpep_dropoff_datetime)
           FROM yellow_trips GROUP BY ROLLUP (source_file)"""
    )
    expected = {name: counts for name, *counts in exact_counts.fetchall()}
    actual = {
        name: counts
        for name, *counts in profiles.approx_distinct_counts(spark, folder).collect()
    }
    assert actual.keys() == expected.keys()
    for name, (row_count, *estimates) in actual.items():
        assert row_count == expected[name][0]
        assert estimates == pytest.approx(expected[name][1:], rel=0.05, abs=2)


def test_merged_sketches_deduplicate_values_and_ignore_nulls(spark):
    rows = [("a", 1, 2), ("a", 2, 1), ("b", 1, 2), ("b", 1, None), ("c", None, None)]
    df = create_local_df(spark, rows, f"file string, {ROUTE_SCHEMA}")

    def estimate_routes(trips):
        sketches_df = sketches.build_distinct_sketches(
            trips, "file", {"routes": ["pulocationid", "dolocationid"]}
        )
        return sketches.estimate_distinct_counts(sketches_df, "file")

    assert_same_rows(
        estimate_routes(df), [("a", 2, 2), ("b", 2, 1), ("c", 1, 0), (None, 5, 2)]
    )
    assert_same_rows(estimate_routes(df.limit(0)), [(None, 0, 0)])


def test_quantiles_are_observed_values_within_rank_tolerance(spark):
    folder = data_dir("sf0.1")
    groups = duck(folder).sql(
        """SELECT pulocationid, measure, list(amount ORDER BY amount)
           FROM yellow_trips
           UNPIVOT (amount FOR measure IN (trip_distance, fare_amount, tip_amount))
           WHERE isfinite(amount) GROUP BY ALL"""
    )
    values = {
        (location, measure): sorted_values
        for location, measure, sorted_values in groups.fetchall()
    }
    estimates = profiles.approx_trip_quantiles(spark, folder).collect()
    assert len(estimates) == len(values)
    for row in estimates:
        sorted_values = values[row.pulocationid, row.measure]
        assert row.value_count == len(sorted_values)
        assert row.p50 <= row.p90 <= row.p99
        for name, quantile in sketches.QUANTILES.items():
            min_rank = bisect.bisect_left(sorted_values, row[name]) + 1
            max_rank = bisect.bisect_right(sorted_values, row[name])
            tolerance = 0.002 * len(sorted_values) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= quantile * len(sorted_values)
                <= max_rank + tolerance
            )


def test_quantiles_ignore_non_finite_values(spark):
    rows = [(None, -1.0), (None, math.inf), (None, math.nan), (1, None), (1, -math.inf)]
    estimates = sketches.compute_quantiles(
        create_local_df(spark, rows, "id bigint, fare double"), "id", ["fare"]
    )
    assert_same_rows(estimates, [(None, "fare", 1, -1.0, -1.0, -1.0)])


def reference_pagerank(routes):
    ids = sorted({location for route in routes for location in route})
    adjacency = np.zeros((len(ids), len(ids)))
    for origin, destination in routes:
        adjacency[ids.index(destination), ids.index(origin)] += 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    system = np.eye(len(ids)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            ids,
            np.linalg.solve(system, np.full(len(ids), 0.15 / len(ids))),
            strict=True,
        )
    )


def test_pagerank_matches_exact_solution(spark):
    routes = [
        (1, 1),
        (1, 2),
        (1, 2),
        (1, 2**62),
        (2, 1),
        (2, 2),
        (2, 2**62),
        (-5, 1),
        (-5, 2),
    ]
    trips = create_local_df(spark, [*routes, (None, 7), (8, None)], ROUTE_SCHEMA)
    ranked_df = rank_locations(trips)
    assert_same_rows(
        ranked_df.drop("score"), [(1, 4, 3), (2, 3, 4), (2**62, 0, 2), (-5, 2, 0)]
    )
    scores = dict(ranked_df.select("locationid", "score").collect())
    assert scores == pytest.approx(reference_pagerank(routes), abs=1e-12)


def test_pagerank_matches_exact_solution_on_sample_trips(spark):
    folder = data_dir("sf0.001")
    routes_sql = "SELECT COLUMNS('locationid') FROM yellow_trips WHERE COLUMNS('locationid') NOT NULL"
    scores = dict(
        models.zone_flow_rank(spark, folder).select("locationid", "score").collect()
    )
    assert scores == pytest.approx(
        reference_pagerank(duck(folder).sql(routes_sql).fetchall()), abs=1e-12
    )


def test_pagerank_is_uniform_with_zero_damping(spark):
    ranked_df = rank_locations(
        create_local_df(spark, [(1, 2), (1, 2), (3, 4)], ROUTE_SCHEMA), damping=0
    )
    assert [row.score for row in ranked_df.collect()] == pytest.approx([0.25] * 4)


def test_pagerank_is_empty_without_valid_routes(spark):
    assert rank_locations(create_local_df(spark, [(1, None)], ROUTE_SCHEMA)).isEmpty()


def make_fare_trips(spark, trips):
    """Build a DataFrame from (file, miles, minutes, fare) tuples, with pickups just before a DST gap."""
    start = at("2024-03-10 01:55")
    rows = [
        (file, miles, start, start + timedelta(minutes=m), fare)
        for file, miles, m, fare in trips
    ]
    return create_local_df(spark, rows, FARE_SCHEMA)


def test_tariff_matches_least_squares_fit_of_valid_paid_trips(spark):
    rng = random.Random(11)
    paid = [
        (rng.uniform(1, 20), rng.randint(4, 720) / 4, rng.uniform(3, 90))
        for _ in range(300)
    ]
    invalid = [
        (100.0, 5, 9.0),
        (0.0, 5, 9.0),
        (math.nan, 5, 9.0),
        (1.0, 0, 9.0),
        (1.0, 180.01, 9.0),
    ]
    invalid += [(1.0, 5, fare) for fare in (math.nan, math.inf, -9.0, None)] + [
        (100.0, 5, 0.0)
    ]
    zero_fare = [("a", 2.0, 10, 0.0), ("a", 3.0, 180, -0.0)]
    trips = make_fare_trips(
        spark, [("b", *trip) for trip in paid + invalid] + zero_fare
    )
    design_matrix = [(1, miles, minutes) for miles, minutes, _ in paid]
    expected = np.linalg.lstsq(design_matrix, [fare for *_, fare in paid])[0]
    tariff = fit_tariff(trips, YELLOW)
    assert tariff == pytest.approx(expected, rel=1e-9)
    row_a, row_b = (
        estimate_zero_fare_revenue(trips, YELLOW, tariff)
        .orderBy("source_file")
        .collect()
    )
    assert tuple(row_a) == ("a", 2, pytest.approx(expected @ [2, 5, 190]), *tariff)
    assert tuple(row_b) == ("b", 0, 0.0, *tariff)


@pytest.mark.parametrize(
    "measures",
    [
        [],
        [(1.0, 5), (2.0, 7)],
        [(0.1, n) for n in range(1, 30)],
        [(0.1 * n, 3 * n + 1) for n in range(1, 30)],
    ],
    ids=["no trips", "two trips", "one distance", "proportional"],
)
def test_rank_deficient_fit_returns_nulls(spark, measures):
    trips = make_fare_trips(
        spark, [("a", 1.0, 5, 0.0), *(("a", *measure, 9.0) for measure in measures)]
    )
    estimate = estimate_zero_fare_revenue(trips, YELLOW, fit_tariff(trips, YELLOW))
    assert_same_rows(estimate, [("a", 1, None, None, None, None)])


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_tip_model_beats_mean_baseline_on_holdout_month(spark, size):
    folder = data_dir(size)
    [(mean_tip, holdout_count)] = (
        duck(folder)
        .sql(
            f"""SELECT avg(tip_amount) FILTER (tpep_pickup_datetime < '2024-06-01'),
                   count(*) FILTER (tpep_pickup_datetime >= '2024-06-01') {CARD_TRIPS_SQL}"""
        )
        .fetchall()
    )
    predictions_df = models.tip_model(spark, folder).select(
        "tip_amount", "predicted_tip"
    )
    actual, predicted = np.array(predictions_df.collect()).T
    assert len(actual) == holdout_count
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    assert np.abs(predicted - actual).mean() < 0.7 * np.abs(mean_tip - actual).mean()


def test_tip_model_has_no_target_leakage(spark):
    yellow = read_table(spark, data_dir("sf0.001"), "yellow_trips")
    trips = yellow.filter("tip_amount BETWEEN 0 AND fare_amount")
    is_holdout = F.col(YELLOW.pickup_time) >= "2024-06-01"
    masked_df = trips.withColumn(
        "tip_amount", F.when(is_holdout, 0.0).otherwise(F.col("tip_amount"))
    )

    def predict(df):
        predictions_df = predict_later_tips(
            df.drop("total_amount"), YELLOW, "2024-06-01"
        )
        return predictions_df.drop("tip_amount")

    assert_same_rows(predict(masked_df), predict(trips))
    assert predict(trips.filter(is_holdout)).isEmpty()
