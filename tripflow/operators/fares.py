"""Fit a linear tariff to paid trips and use it to estimate the revenue of zero-fare trips."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.feeds import Feed
from tripflow.functions.periods import minutes_between
from tripflow.functions.predicates import is_finite, is_zero
from tripflow.operators.trips import IMPLAUSIBLE_MILES

MAX_MINUTES = 180
# At or below this threshold, distance and duration are collinear to within rounding error.
_MIN_INDEPENDENCE = 1e-12


class Tariff(NamedTuple):
    """Linear fare model: ``fare = intercept + per_mile * miles + per_minute * minutes``."""

    intercept: float
    per_mile: float
    per_minute: float


def fit_tariff(trips: DataFrame, feed: Feed) -> Tariff | None:
    """Fit a tariff to plausible paid trips by least squares. Return None if no unique fit exists.

    Means and covariances are computed in one pass, and the coefficients are solved in closed form.
    """
    metrics_df = _with_trip_metrics(trips, feed)
    paid_trips = metrics_df.filter(
        F.col("usable") & is_finite("fare") & (F.col("fare") > 0)
    )
    moments = paid_trips.selectExpr(
        "min(miles) < max(miles) AND min(minutes) < max(minutes) AS both_vary",
        "avg(miles) AS miles",
        "avg(minutes) AS minutes",
        "avg(fare) AS fare",
        "var_pop(miles) AS miles_miles",
        "var_pop(minutes) AS minutes_minutes",
        "covar_pop(miles, minutes) AS miles_minutes",
        "covar_pop(miles, fare) AS miles_fare",
        "covar_pop(minutes, fare) AS minutes_fare",
    ).first()
    if not moments.both_vary:
        return None
    cross_cov = moments.miles_minutes
    cov_matrix = np.array(
        [[moments.miles_miles, cross_cov], [cross_cov, moments.minutes_minutes]]
    )
    if np.linalg.det(cov_matrix) <= _MIN_INDEPENDENCE * cov_matrix.diagonal().prod():
        return None
    fare_cov = [moments.miles_fare, moments.minutes_fare]
    per_mile, per_minute = np.linalg.solve(cov_matrix, fare_cov).tolist()
    intercept = moments.fare - per_mile * moments.miles - per_minute * moments.minutes
    return Tariff(intercept, per_mile, per_minute)


def estimate_zero_fare_revenue(
    trips: DataFrame, feed: Feed, tariff: Tariff | None
) -> DataFrame:
    """Return plausible ``zero_fare_trips``, ``estimated_fares`` and the tariff per ``source_file``.

    If ``tariff`` is None, the estimate and the coefficients are null.
    """
    values = tariff or (None,) * len(Tariff._fields)
    coefficients = Tariff(*(F.lit(value).cast("double") for value in values))
    is_zero_fare = F.col("usable") & is_zero("fare")

    def sum_zero_fare_metric(metric: str) -> Column:
        return F.sum(F.when(is_zero_fare, F.col(metric)).otherwise(0))

    estimate = (
        coefficients.intercept * F.count_if(is_zero_fare)
        + coefficients.per_mile * sum_zero_fare_metric("miles")
        + coefficients.per_minute * sum_zero_fare_metric("minutes")
    )
    return (
        _with_trip_metrics(trips, feed)
        .groupBy("source_file")
        .agg(
            F.count_if(is_zero_fare).alias("zero_fare_trips"),
            estimate.alias("estimated_fares"),
        )
        .withColumns(coefficients._asdict())
    )


def _with_trip_metrics(trips: DataFrame, feed: Feed) -> DataFrame:
    miles = F.col("trip_distance")
    minutes = minutes_between(feed.pickup_time, feed.dropoff_time)
    df = trips.withColumns(
        {"miles": miles, "minutes": minutes, "fare": F.col("fare_amount")}
    )
    plausible_distance = F.expr(f"miles > 0 AND miles < {IMPLAUSIBLE_MILES}")
    plausible_duration = F.expr(f"minutes > 0 AND minutes <= {MAX_MINUTES}")
    return df.withColumn("usable", plausible_distance & plausible_duration)
