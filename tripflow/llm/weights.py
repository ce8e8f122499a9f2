"""Per-source target weights used for mixing and packing."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def source_key() -> Column:
    """Return ``source`` as a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source"))


def get_source_weight(source: Column, weights: Mapping[str | None, float]) -> Column:
    """Look up a source's weight, defaulting to 0. A null source uses the ``None`` key."""
    if not all(0 <= weight < math.inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise ValueError("Weights must be finite, not negative and not all zero")
    by_name = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(by_name)).cast("array<string>"),
        F.lit(list(by_name.values())).cast("array<double>"),
    )
    source_weight = F.coalesce(F.try_element_at(weight_map, source), F.lit(0.0))
    return F.when(source.isNull(), float(weights.get(None, 0))).otherwise(source_weight)
