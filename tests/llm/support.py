"""Helpers for building small test corpora. All texts, names, addresses and numbers are synthetic."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.session import create_local_df

TEXT_SCHEMA = "doc_id bigint, text string"
TEXT_WITH_SOURCE_SCHEMA = f"{TEXT_SCHEMA}, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One  TWO",
    "École \xa0 naïve 🙂 \x1c",
    "a\r\nb\vc\fd",
]


def texts(
    spark: SparkSession, rows: Iterable[tuple], schema: str = TEXT_SCHEMA
) -> DataFrame:
    return create_local_df(spark, rows, schema)


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(_make_word(rng.randrange(vocabulary)) for _ in range(num_words))


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = _make_word(rng.randrange(10**6, 10**7))
    return " ".join(words)


def with_extra_columns(docs: DataFrame, column_names: str) -> DataFrame:
    """Add the space-separated columns, plus one whose name needs quoting, all set to ``"mine"``."""
    return docs.withColumns(
        {name: F.lit("mine") for name in [*column_names.split(), "a.b c"]}
    )


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def _make_word(number: int) -> str:
    return "".join(
        "ba ke li mo nu ra se ti vo zu".split()[int(digit)] for digit in str(number)
    )
