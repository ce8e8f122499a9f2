"""Word and n-gram hashing and UDF helpers for operators that score text on executors."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

# 2**64 divided by the golden ratio, the standard constant for multiplicative (Fibonacci) hashing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def map_texts(
    function: Callable[[bytes], object], text: Column | str, result_type: str
) -> Column:
    """Apply ``function`` to each text's UTF-8 bytes in an Arrow UDF, treating null as empty."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [function(content) for content in utf8_values(texts)], arrow_type
        )

    return F.arrow_udf(map_batch, result_type)(text)


def broadcast_function(spark: SparkSession, function: Callable) -> Callable:
    """Broadcast a method of a fixed-size model so that each worker loads it once for all tasks."""
    broadcast_var = spark.sparkContext.broadcast(_PickleByValue(function))
    return lambda argument: broadcast_var.value(argument)


@dataclass(frozen=True)
class _PickleByValue:
    """Force cloudpickle: broadcasts use plain pickle, which references classes workers may lack."""

    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def map_distinct(
    function: Callable[[pa.Array], pa.Array], values: pa.Array
) -> pa.Array:
    """Return ``function(values)``, evaluating each distinct value once. Values must be non-null."""
    encoded = values.dictionary_encode()
    return function(encoded.dictionary).take(encoded.indices)


def slice_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int = 256
) -> Iterator[pa.RecordBatch]:
    """Split batches into zero-copy slices to limit memory use when each text is copied often."""
    return (
        b.slice(start, max_rows)
        for b in batches
        for start in range(0, b.num_rows, max_rows)
    )


def utf8_values(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes. Note that ``split`` and ``lower`` on bytes are ASCII-only."""
    return (value.as_py() or b"" for value in texts.cast(pa.large_binary()))


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(items: np.ndarray, n: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of unsigned integers; high bits are the best mixed."""
    num_ngrams = max(len(items) - n + 1, 0)
    hashes = np.full(num_ngrams, n, np.uint64)
    for offset in range(n):
        hashes += items[offset : offset + num_ngrams]
        hashes *= _MULTIPLIER
    return hashes


def to_bucket_indices(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to one of ``2**bits`` buckets using its high bits."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)
