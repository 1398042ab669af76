"""Column expressions for arrays of spans: structs with a zero-based ``start`` and an exclusive ``end``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.operators.columns import bind_once

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""

    def merge_bounds(bounds: Column) -> Column:
        # With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
        starts, ends = bounds["starts"], bounds["ends"]
        new_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        new_ends = F.filter(
            ends, lambda end, i: (i == F.size(ends) - 1) | (F.get(starts, i + 1) > end)
        )
        return F.zip_with(
            new_starts,
            new_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    starts = F.sort_array(spans["start"])
    ends = F.sort_array(spans["end"])
    return bind_once(F.struct(starts.alias("starts"), ends.alias("ends")), merge_bounds)


def total_length(spans: Column) -> Column:
    """Return the sum of the span lengths, or 0 if ``spans`` is null."""
    zero = F.lit(0).cast("long")
    return F.coalesce(
        F.aggregate(
            spans, zero, lambda total, span: total + span["end"] - span["start"]
        ),
        zero,
    )


def splice(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace the sorted, disjoint code point ``spans`` in ``text``. Null or empty ``spans`` leave it unchanged."""

    def replace_spans(utf32: Column) -> Column:
        # A fixed-width encoding can be sliced without scanning from the start, so the cost stays linear on long texts.
        def slice_gap(prev_index: Column, end: Column) -> Column:
            start = F.coalesce(F.get(spans, prev_index)["end"], F.lit(0))
            segment = F.substring(
                utf32, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), segment), "UTF-32")

        segments = F.transform(
            spans,
            lambda span, i: F.concat(
                slice_gap(i - 1, span["start"]), replacement(span)
            ),
        )
        return F.concat(
            F.array_join(segments, ""),
            slice_gap(F.size(spans) - 1, F.length(utf32) / 4),
        )

    return F.when(
        F.size(spans) > 0, bind_once(F.encode(text, "UTF-32"), replace_spans)
    ).otherwise(text)
