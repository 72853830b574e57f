"""Column functions on arrays of half-open spans, which are structs with a ``start`` and an ``end``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatewright.functions.columns import evaluate_once


def span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def merged(spans: Column) -> Column:
    """Merge overlapping and adjacent spans, returning them in ascending order."""

    # With starts and ends sorted independently, a gap occurs wherever a start exceeds the previous end.
    def merge_endpoints(endpoints: Column) -> Column:
        starts = endpoints["starts"]
        ends = endpoints["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    endpoints = F.struct(
        F.sort_array(spans["start"]).alias("starts"),
        F.sort_array(spans["end"]).alias("ends"),
    )
    return evaluate_once(endpoints, merge_endpoints)


def total_length(spans: Column) -> Column:
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def mask_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace each span in ``text`` with ``marker``. Spans use code point offsets and must already be ``merged``."""

    # Index a character array: substring scans from the start of the text, which is quadratic for many spans.
    def join_gaps(characters: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            gap_characters = F.transform(
                F.sequence(start, end - 1), lambda i: characters[i]
            )
            return F.when(start < end, F.array_join(gap_characters, "")).otherwise("")

        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(text))
        return F.array_join(F.zip_with(starts, ends, extract_gap), marker)

    return evaluate_once(F.split(text, ""), join_gaps)
