"""Join a large fact table to a lookup table that is usually, but not always, small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.sizing import estimated_bytes

MAX_BROADCAST_BYTES = 16 * 1024 * 1024
SALT_BUCKETS = 32


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    key: str | list[str],
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join ``facts`` to ``lookup`` on their common ``key``, as an inner or a left join.

    A lookup within ``max_broadcast_bytes`` is broadcast to avoid shuffling the facts. A larger
    one is joined on a salted key to spread skewed keys across tasks. The salt comes from the fact
    row's input partition id, so unlike a random salt it is stable across task retries.
    """
    if estimated_bytes(lookup) <= max_broadcast_bytes:
        return facts.join(F.broadcast(lookup), key, how)
    salted = facts.withColumn("_salt", F.spark_partition_id() % SALT_BUCKETS)
    exploded = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
    )
    join_keys = [key] if isinstance(key, str) else key
    return salted.join(exploded, [*join_keys, "_salt"], how).drop("_salt")
