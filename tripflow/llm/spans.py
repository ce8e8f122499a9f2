"""Column expressions for finding and replacing text spans.

Offsets are zero-based code point indices, and end offsets are exclusive. Runtime is roughly linear
in the text length, regardless of the number of spans.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.llm.columns import let, prefix_scan

Slicer = Callable[[Column, Column], Column]


def matches(text: Column, pattern: str) -> Column:
    """Return the ``start``, ``end`` and ``value`` of the leftmost non-overlapping regex matches."""

    def build_spans(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = prefix_scan(
            F.zip_with(gaps, values, lambda gap, value: F.length(gap) + F.length(value))
        )
        return F.zip_with(
            values,
            ends,
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans)


def with_slicer(text: Column, body: Callable[[Slicer], Column]) -> Column:
    """Return ``body(slice_text)``, where ``slice_text(start, end)`` is a substring of ``text``.

    Slices fixed-width UTF-32 bytes, as ``substring`` rescans a string from the start on each call.
    """

    def apply_body(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            # The decoder strips one leading BOM, so prepend one to preserve any in the text.
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), byte_slice), "UTF-32")

        return body(slice_text)

    return let(F.encode(text, "UTF-32"), apply_body)


def outermost_spans(spans: Column) -> Column:
    """Return spans not contained in another, sorted by start; keep the first of any duplicates."""
    keyed_spans = F.transform(
        spans, lambda s, i: F.struct(s.start, -s.end, i, s.alias("span"))
    )

    def drop_nested(sorted_spans: Column) -> Column:
        max_ends = F.array_prepend(prefix_scan(sorted_spans["end"], F.greatest), 0)
        return let(
            max_ends,
            lambda ends: F.filter(sorted_spans, lambda span, i: span.end > ends[i]),
        )

    return let(F.sort_array(keyed_spans)["span"], drop_nested)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its ``replacement``. Expects the output of ``outermost_spans``."""

    def splice(slice_text: Slicer, sorted_spans: Column) -> Column:
        def get_span_end(i: Column) -> Column:
            return F.coalesce(F.get(sorted_spans, i).end, F.lit(0))

        segments = F.transform(
            sorted_spans,
            lambda span, i: F.concat(
                slice_text(get_span_end(i - 1), span.start), span.replacement
            ),
        )
        suffix = slice_text(get_span_end(F.size(sorted_spans) - 1), F.length(text))
        return F.concat(F.array_join(segments, ""), suffix)

    return let(
        spans,
        lambda sorted_spans: with_slicer(
            text, lambda slice_text: splice(slice_text, sorted_spans)
        ),
    )
