"""Rank locations by running PageRank on the graph of trip routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.scratch import CheckpointFn, saved, scratch_tables
from tripflow.session import persisted, setting, create_local_df
from tripflow.sizing import estimated_bytes, task_count

DAMPING = 0.85
TOLERANCE = 1e-12
ITERATIONS_PER_CHECKPOINT = 8


def rank_locations(
    trips: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute ``trips_out``, ``trips_in`` and the PageRank ``score`` per ``locationid``.

    Scores sum to 1 and are the stationary distribution of a random walk. With probability
    ``damping``, a cab follows a random observed trip from its current location. Otherwise, or if
    the location has no pickups, it teleports to a random location. Iteration stops when the scores
    change by less than ``tolerance``.

    Trips are read once and aggregated to one row per route. Routes stay partitioned by origin, so
    each iteration shuffles only the scores, which are checkpointed and tested for convergence
    every few iterations.
    """
    if not (0 <= damping < 1 and tolerance >= 1e-14):
        raise ValueError(
            "damping must be below 1, and tolerance within the reach of doubles"
        )
    spark = trips.sparkSession
    with scratch_tables(spark) as checkpoint:
        routes = checkpoint(
            trips.dropna(subset=["pulocationid", "dolocationid"])
            .groupBy(F.col("pulocationid").alias("locationid"), "dolocationid")
            .agg(F.count("*").alias("trips"))
        )
        locations = checkpoint(
            routes.selectExpr(
                "stack(2, locationid, trips, 0L, dolocationid, 0L, trips)"
            )
            .toDF("locationid", "leaving", "arriving")
            .groupBy("locationid")
            .agg(
                F.sum("leaving").alias("trips_out"), F.sum("arriving").alias("trips_in")
            )
        )
        num_partitions = task_count(spark, estimated_bytes(routes))
        # Adaptive execution would replan every iteration only to keep the same partitioning.
        with (
            setting(spark, "spark.sql.adaptive.enabled", False),
            setting(spark, "spark.sql.shuffle.partitions", num_partitions),
            # Without the id, all iterations generate identical code, which is compiled only once.
            setting(spark, "spark.sql.codegen.useIdInClassName", False),
            persisted(
                _build_transitions(routes, locations, damping).repartition("place")
            ) as edges,
        ):
            scores = _iterate_until_converged(edges, tolerance, checkpoint)
        return saved(locations.join(scores, "locationid"))


def _iterate_until_converged(
    edges: DataFrame, tolerance: float, checkpoint: CheckpointFn
) -> DataFrame:
    # All rank starts at the teleport node; these are the ranks and deltas after one iteration.
    ranks = edges.filter("place.id IS NULL").selectExpr(
        "next AS place", "chance AS share", "chance - int(next.id IS NULL) AS change"
    )
    while True:
        for _ in range(ITERATIONS_PER_CHECKPOINT):
            ranks = _power_iteration_step(ranks, edges)
        ranks = checkpoint(ranks)
        l1_delta, total_location_rank = ranks.selectExpr(
            "sum(abs(change))", "sum(share) FILTER (WHERE place.id IS NOT NULL)"
        ).first()
        if l1_delta < tolerance or total_location_rank is None:
            score = F.col("share") / F.lit(total_location_rank)
            return ranks.select(
                F.col("place.id").alias("locationid"), score.alias("score")
            )


def _build_transitions(
    routes: DataFrame, locations: DataFrame, damping: float
) -> DataFrame:
    """Build the edges from ``place`` to ``next`` with their transition probability, ``chance``.

    Teleports pass through a virtual node with a null id, so no iteration needs a global sum over
    all locations. Its exit probability follows the damping factor, so its rank converges
    immediately instead of oscillating. Neither choice affects the locations' relative ranks.
    """
    # Apply a lower bound: with zero damping, no rank would ever leave the teleport node.
    exit_prob = max(damping, 0.5)

    def to_edges(df: DataFrame, src: str, dst: str, probability: str) -> DataFrame:
        endpoints = (f"struct(bigint({node}) AS id)" for node in (src, dst))
        return df.selectExpr(*endpoints, probability).toDF("place", "next", "chance")

    route_stats = routes.join(locations, "locationid")
    teleport_node = create_local_df(routes.sparkSession, [(None,)], "id bigint")
    return (
        to_edges(
            route_stats, "locationid", "dolocationid", f"{damping}D * trips / trips_out"
        )
        .union(
            to_edges(
                locations, "locationid", "NULL", f"1 - {damping}D * int(trips_out > 0)"
            )
        )
        .union(
            to_edges(
                locations,
                "NULL",
                "locationid",
                f"{exit_prob}D / {locations.count() or 1}",
            )
        )
        .union(to_edges(teleport_node, "id", "id", f"1 - {exit_prob}D"))
    )


def _power_iteration_step(ranks: DataFrame, edges: DataFrame) -> DataFrame:
    """Run one iteration. The update is linear, so deltas propagate the same way as ranks."""
    aggs = (
        F.sum(F.col(name) * F.col("chance")).alias(name) for name in ("share", "change")
    )
    joined = edges.join(ranks.hint("shuffle_hash"), "place")
    return joined.groupBy(F.col("next").alias("place")).agg(*aggs)
