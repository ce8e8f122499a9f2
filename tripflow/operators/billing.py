"""Billing reconciliation: match reversals to charges and check totals against their components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.feeds import CHARGE_COLUMNS, Feed
from tripflow.functions.periods import truncate_to_month
from tripflow.functions.units import cents
from tripflow.operators.joins import MAX_BROADCAST_BYTES
from tripflow.scratch import saved
from tripflow.sizing import estimated_bytes


def match_reversals(trips: DataFrame, feed: Feed) -> DataFrame:
    """Count ``reversals``, and those that match a charge, per ``pickup_month`` and ``vendorid``.

    A vendor reverses a charge by resending the trip with a negative total, so a trip with no net
    revenue is counted twice. A reversal is ``matched`` to one charge with the same amount, vendor,
    times and locations, in any file; ``refunded_amount`` sums those charges. Charges and reversals
    are counted in a single aggregation, so heavily duplicated trips do not cause skew. If the
    reversal hashes are small enough to broadcast, other trips are filtered out before the shuffle.
    """
    total = F.col("total_cents")
    trip_keys = (
        "vendorid",
        feed.pickup_time,
        feed.dropoff_time,
        "pulocationid",
        "dolocationid",
    )
    bills = trips.withColumn("total_cents", cents("total_amount"))
    bills = bills.withColumn("bill_hash", F.xxhash64(*trip_keys, F.abs(total)))
    reversal_hashes = saved(bills.filter(total < 0).select("bill_hash").distinct())
    if estimated_bytes(reversal_hashes) <= MAX_BROADCAST_BYTES:
        bills = bills.join(F.broadcast(reversal_hashes), "bill_hash", "left_semi")
    counts = (
        bills.groupBy(*trip_keys, F.abs(total).alias("bill"))
        .agg(
            F.count_if(total > 0).alias("charged"),
            F.count_if(total < 0).alias("reversed"),
        )
        .filter(F.col("reversed") > 0)
    )
    matched_count = F.least("charged", "reversed")
    return counts.groupBy(
        truncate_to_month(feed.pickup_time).alias("pickup_month"), "vendorid"
    ).agg(
        F.sum("reversed").alias("reversals"),
        F.sum(matched_count).alias("matched"),
        (F.sum(matched_count * F.col("bill")) / 100).alias("refunded_amount"),
    )


def find_unbalanced_totals(trips: DataFrame, *keys: str) -> DataFrame:
    """Count trips per key whose ``total_amount`` differs from their summed charges, to the cent.

    Revenue reports sum the totals, so ``unexplained_amount`` is their discrepancy from the sum of
    fares, tips and surcharges. ``checked_trips`` includes only trips with a finite total. Missing
    or non-finite charges are treated as zero.
    """
    charge_cols = [name for name in trips.columns if name.lower() in CHARGE_COLUMNS]
    cents_df = trips.withColumns(
        {name: cents(name) for name in (*charge_cols, "total_amount")}
    )
    discrepancy = F.col("total_amount") - sum(map(F.zeroifnull, charge_cols))
    return (
        cents_df.withColumn("gap", discrepancy)
        .groupBy(*keys)
        .agg(
            F.count("gap").alias("checked_trips"),
            F.count_if(F.col("gap") > 0).alias("total_too_high"),
            F.count_if(F.col("gap") < 0).alias("total_too_low"),
            (F.sum("gap") / 100).alias("unexplained_amount"),
        )
    )
