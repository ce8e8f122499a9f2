"""Card tip prediction. Cash tips are not recorded, so training and testing use only card trips.

Riders tip a percentage of the metered amount, usually one suggested by the payment terminal. The
model learns the median tip rate for each hour of the day. The median minimises absolute error
and is robust to outliers such as zero or very large tips.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.feeds import CHARGE_COLUMNS, Feed
from tripflow.functions.predicates import TimestampLike, timestamp_ntz_literal

CARD_PAYMENT = 1
MAX_FARE = 500
# Charges added to the fare before the rider chooses a tip.
SURCHARGES = set(CHARGE_COLUMNS) - {"fare_amount", "tip_amount"}
# Hours with fewer trips fall back to the overall median tip rate.
MIN_TRIPS_PER_HOUR = 100
_TIP_RATE_BINS = 1000


@dataclass(frozen=True)
class TipModel:
    """Expected tip as a fraction of the pre-tip amount, for each hour of the day."""

    hourly_shares: tuple[float, ...]

    def predict(self, trips: DataFrame, feed: Feed) -> DataFrame:
        """Add ``predicted_tip`` to card trips, using only features known before the rider tips."""
        tip_rate = F.get(F.lit(list(self.hourly_shares)), F.hour(feed.pickup_time))
        return trips.withColumn(
            "predicted_tip", F.least(tip_rate * _pre_tip_amount(trips), "fare_amount")
        )


def filter_card_trips(trips: DataFrame, feed: Feed) -> DataFrame:
    """Keep card trips with a pickup time, a plausible fare and a tip between zero and the fare."""
    fare = F.col("fare_amount")
    return trips.filter(
        (F.col("payment_type") == CARD_PAYMENT)
        & F.col(feed.pickup_time).isNotNull()
        & (fare > 0)
        & (fare < MAX_FARE)
        & F.col("tip_amount").between(-0.0, fare)
    )


def fit_tip_model(training_trips: DataFrame, feed: Feed) -> TipModel | None:
    """Fit on card trips in one pass using a tip rate histogram; return None for empty input."""
    tip_rate = (
        F.rint(F.col("tip_amount") / _pre_tip_amount(training_trips) * _TIP_RATE_BINS)
        / _TIP_RATE_BINS
    )
    medians = (
        training_trips.groupBy(
            F.hour(feed.pickup_time).alias("hour"), tip_rate.alias("share")
        )
        .agg(F.count("*").alias("trips"))
        .rollup("hour")
        .agg(
            F.expr("percentile(share, 0.5, trips) AS share"),
            F.sum("trips").alias("trips"),
        )
        .filter(F.col("hour").isNull() | (F.col("trips") >= MIN_TRIPS_PER_HOUR))
    )
    rates_by_hour = dict(medians.select("hour", "share").collect())
    if rates_by_hour.get(None) is None:
        return None
    return TipModel(
        tuple(rates_by_hour.get(hour, rates_by_hour[None]) for hour in range(24))
    )


def predict_later_tips(
    trips: DataFrame, feed: Feed, cutoff: TimestampLike
) -> DataFrame:
    """Train on card trips picked up before ``cutoff`` and predict tips for the remaining ones.

    Returns an empty DataFrame if there is no training data.
    """
    card_trips = filter_card_trips(trips, feed)
    is_before_cutoff = F.col(feed.pickup_time) < timestamp_ntz_literal(cutoff)
    model = fit_tip_model(card_trips.filter(is_before_cutoff), feed)
    if model is None:
        return card_trips.filter(F.lit(False)).withColumn(
            "predicted_tip", F.lit(None).cast("double")
        )
    return model.predict(card_trips.filter(~is_before_cutoff), feed)


def _pre_tip_amount(trips: DataFrame) -> Column:
    """Sum the fare and surcharges, treating missing or out-of-range surcharges as zero."""
    subtotal = F.col("fare_amount")
    for name in trips.columns:
        if name.lower() in SURCHARGES:
            subtotal += F.when(F.col(name).between(0, MAX_FARE), F.col(name)).otherwise(
                0
            )
    return subtotal
