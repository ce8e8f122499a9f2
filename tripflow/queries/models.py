"""Models fitted on the yellow trips: fare estimation, tip prediction and location ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.feeds import YELLOW
from tripflow.operators.fares import estimate_zero_fare_revenue, fit_tariff
from tripflow.operators.flows import rank_locations
from tripflow.operators.tips import predict_later_tips
from tripflow.queries.inputs import read_table

LATEST_MONTH = "2024-06-01"


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score locations by where a random walk over the observed trips tends to end up."""
    return rank_locations(read_table(spark, data_dir, "yellow_trips"))


def zero_fare_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate zero-fare trip revenue per monthly file, using a tariff fitted on paid trips."""
    yellow_df = read_table(spark, data_dir, "yellow_trips")
    return estimate_zero_fare_revenue(yellow_df, YELLOW, fit_tariff(yellow_df, YELLOW))


def tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict tips for card-paid trips from June onward with a model trained on earlier months."""
    yellow_df = read_table(spark, data_dir, "yellow_trips")
    predictions_df = predict_later_tips(yellow_df, YELLOW, LATEST_MONTH)
    trip_columns = (
        YELLOW.pickup_time,
        "pulocationid",
        "dolocationid",
        "fare_amount",
        "tip_amount",
    )
    return predictions_df.select(*trip_columns, "predicted_tip")
