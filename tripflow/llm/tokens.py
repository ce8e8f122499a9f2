"""Encode text as token ids using a Hugging Face ``tokenizers`` vocabulary file."""

from __future__ import annotations

from bisect import bisect_left
from functools import cached_property
from itertools import accumulate, pairwise
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Encoding, Tokenizer

from tripflow.llm.text import map_distinct

CACHE_BYTES = 56 * 1024 * 1024
# Memory overhead of a dict entry and its key and value objects, excluding their contents.
ENTRY_BYTES = 130
UNITS_PER_CALL = 100

_PUNCTUATION = b".,;:!?#$%&*"
_NON_PUNCTUATION = bytes(byte for byte in range(256) if byte not in _PUNCTUATION)
# Probe text and the pre-tokens a tokenizer must split it into for per-unit caching to be safe.
_PROBE = "One  TWO,\nthree\ta. b; c: d! e? f# g$ h% i& j*"
_PROBE_UNITS = "one two , three a . b ; c : d ! e ? f # g $ h % i & j *".split()


class Encoder:
    """Encodes each text as packed token ids followed by ``end_id``.

    Many tokenizers normalise case and whitespace and never merge a word with trailing punctuation.
    For those, each such unit (pre-token) is tokenized once and cached, which is ten times as fast.

    The vocabulary is embedded in the encoder, so executors do not need access to the file. A
    worker that reuses the encoder across tasks also reuses its cache.
    """

    def __init__(self, tokenizer_file: str | PathLike, end_id: int) -> None:
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(self._definition).get_vocab().values())
        self.dtype = np.dtype("<u2" if max_id < 2**16 else "<u4")
        self._end = np.array([end_id], self.dtype).tobytes()
        self._known: dict[bytes, bytes] = {}
        self._room = CACHE_BYTES

    def encode(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string()).fill_null("")
        if self._keeps_units_apart:
            words = pc.ascii_split_whitespace(texts)
            ids_per_word = map_distinct(self._of_words, words.values)
            ids = pc.binary_join(
                pa.ListArray.from_arrays(words.offsets, ids_per_word), b""
            )
        else:
            ids = pa.array(
                map(self._packed, map(self._encoding, texts.to_pylist())), pa.binary()
            )
        # An idle worker would otherwise retain this batch's temporary buffers.
        pa.default_memory_pool().release_unused()
        return pc.binary_join_element_wise(ids, self._end, b"")

    def _of_words(self, words: pa.Array) -> pa.Array:
        stems, suffixes = pc.ascii_rtrim(words, _PUNCTUATION), pc.ascii_ltrim(
            words, _NON_PUNCTUATION
        )
        can_split = pc.and_(
            pc.equal(
                pc.add(*map(pc.binary_length, (stems, suffixes))),
                pc.binary_length(words),
            ),
            pc.ascii_is_alpha(
                pc.binary_slice(stems.view(pa.binary()), -1).view(pa.string())
            ),
        )
        stems, suffixes = pc.if_else(can_split, stems, words), pc.if_else(
            can_split, suffixes, ""
        )
        stems = pc.if_else(pc.ascii_is_alpha(stems), pc.ascii_lower(stems), stems)
        ids = (map_distinct(self._of_units, units) for units in (stems, suffixes))
        return pc.binary_join_element_wise(*ids, b"")

    def _of_units(self, distinct_units: pa.Array) -> pa.Array:
        units = distinct_units.view(pa.binary()).to_numpy(zero_copy_only=False)
        ids = np.fromiter(map(self._known.get, units), object, len(units))
        cache_misses = np.flatnonzero(np.equal(ids, None))
        for start in range(0, len(cache_misses), UNITS_PER_CALL):
            indices = cache_misses[start : start + UNITS_PER_CALL]
            ids[indices] = np.array(self._learn(units[indices].tolist()), object)
        return pa.array(ids, pa.binary())

    def _learn(self, units: list[bytes]) -> list[bytes]:
        """Tokenize uncached units in one call and cache the results if capacity allows.

        No eviction is needed, as frequent units appear long before the cache fills up.
        """
        unit_texts = [f" {unit.decode(errors='replace')}" for unit in units]
        encoding = self._encoding("".join(unit_texts))
        starts = [start for start, _ in encoding.offsets]
        unit_ends = accumulate(map(len, unit_texts))
        byte_offsets = [
            0,
            *(bisect_left(starts, end) * self.dtype.itemsize for end in unit_ends),
        ]
        packed = self._packed(encoding)
        ids = [packed[start:end] for start, end in pairwise(byte_offsets)]
        required_bytes = sum(map(len, units)) + len(packed) + ENTRY_BYTES * len(units)
        if required_bytes <= self._room:
            self._known.update(zip(units, ids, strict=True))
            self._room -= required_bytes
        return ids

    def _encoding(self, text: str) -> Encoding:
        return self._tokenizer.encode(text, add_special_tokens=False)

    def _packed(self, encoding: Encoding) -> bytes:
        return np.array(encoding.ids, self.dtype).tobytes()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _keeps_units_apart(self) -> bool:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is None or pre_tokenizer is None:
            return False
        pre_tokens = pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(_PROBE))
        return [unit for unit, _ in pre_tokens] == _PROBE_UNITS
