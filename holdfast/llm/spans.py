"""Column expressions for arrays of (``start``, ``end``) spans; starts are zero-based and ends are exclusive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.llm.corpus import bind_once

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def span(start: Column, end: Column) -> Column:
    return F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into sorted, disjoint spans. A null array yields an empty array.

    Starts and ends are sorted independently; there is a gap wherever an end precedes the next start.
    """

    def merge_boundaries(boundaries: Column) -> Column:
        starts = boundaries["starts"]
        ends = boundaries["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(F.get(ends, i - 1) < start, F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    boundaries = F.struct(
        F.sort_array(spans["start"]).alias("starts"),
        F.sort_array(spans["end"]).alias("ends"),
    )
    return F.coalesce(
        bind_once(boundaries, merge_boundaries), F.array().cast(SPANS_TYPE)
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of ``merged`` spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )


def replace_spans(data: Column, spans: Column, replacement: str = "") -> Column:
    """Replace each byte span in binary ``data`` with ``replacement``. The spans must already be ``merged``."""

    def extract_gaps(content: Column) -> Column:
        starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
        ends = F.array_append(spans["start"], F.length(content).cast("long"))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: content.substr(start + 1, end - start).cast("string"),
        )

    return F.array_join(bind_once(data, extract_gaps), replacement).cast("binary")
