"""Column expressions for spans: arrays of zero-based, half-open ``(start, end)`` intervals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.functions.binding import bind

SPANS_TYPE = "array<struct<start: int, end: int>>"


def span(start: Column, end: Column) -> Column:
    """Build a ``(start, end)`` span struct."""
    return F.struct(start.alias("start"), end.alias("end"))


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return F.array().cast(SPANS_TYPE)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans into sorted, disjoint spans."""

    def merge(boundaries: Column) -> Column:
        # With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
        starts = boundaries["start"]
        ends = boundaries["end"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    return bind(span(F.sort_array(spans["start"]), F.sort_array(spans["end"])), merge)


def covered_length(spans: Column) -> Column:
    """Return the total length of the spans, which must already be merged."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def concat_bytes(chunks: Column) -> Column:
    """Concatenate an array of binary values. Spark's casts between string and binary preserve the bytes."""
    return F.array_join(chunks.cast("array<string>"), "").cast("binary")


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove the bytes covered by the spans, which must already be merged."""

    def concat_gaps(raw_bytes: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(raw_bytes))
        return concat_bytes(
            F.zip_with(
                starts,
                ends,
                lambda start, end: F.substring(raw_bytes, start + 1, end - start),
            )
        )

    return bind(data.cast("binary"), concat_gaps)
