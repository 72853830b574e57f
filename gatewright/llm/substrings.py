"""Cross-document substring deduplication using difference covers.

A difference cover is a set of residues modulo a period such that any two positions can be shifted
into the set by the same offset, smaller than the period. Short n-grams (anchors) are hashed only at
covered positions, yet two identical windows always share an anchor at the same offset.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewright.functions.columns import alias_columns
from gatewright.llm.arrays import sizes_to_offsets, build_struct_lists
from gatewright.llm.corpus import (
    DOCUMENT_KEY,
    join_findings,
    select_with_document_key,
    map_texts,
)
from gatewright.llm.spans import merged
from gatewright.llm.words import CASE_SENSITIVE, RollingHashes, Words
from gatewright.operators.joins import SparseLookup, lookup_join, salted_join
from gatewright.sources.scratch import materialize

# Perfect difference sets, keyed by period. These are the smallest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
    91: (0, 1, 3, 9, 27, 49, 56, 61, 77, 81),
}


def remove_repeated_passages(docs_df: DataFrame, *, window: int = 50) -> DataFrame:
    """Return each input row's key, ``n_words``, ``n_removed``, ``removed`` spans and ``kept`` text.

    Words are split on ASCII whitespace and compared verbatim. A word is removed if it falls within
    ``window`` consecutive words that also occur in the original text of a document with a smaller
    ``doc_id``. The remaining words are joined with single spaces.

    Each shared anchor is first extended to its context (``reach``), the union of all windows that
    contain it. A context that occurs in an earlier document is removed whole. Individual windows
    are compared only where contexts diverge. Each step finds the minimum ``doc_id`` per pair of
    64-bit hashes, so cost stays linear even if a passage occurs in a third of all documents.

    Null and empty texts have no words, and long texts are not truncated. Duplicates within a
    document, or across rows with the same ID, are retained. Rows with a null ID neither lose words
    nor cause removals elsewhere. Other columns are ignored, and empty input yields empty output.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    docs_df = select_with_document_key(docs_df)
    contexts_df = materialize(
        _classify_anchor_spans(_find_shared_anchors(docs_df, window)), "reaches"
    )
    unresolved_df = contexts_df.where(F.size("open") > 0).drop("copied")
    repeated_df = _find_repeated_windows(
        join_findings(docs_df, unresolved_df, "inner", copies="copies"), window
    )
    spans = merged(F.concat("copied", F.coalesce("repeated", F.array()))).alias(
        "removed"
    )
    removals_df = contexts_df.join(repeated_df, list(DOCUMENT_KEY), "left").select(
        *DOCUMENT_KEY, "copies", spans
    )
    annotated_df = join_findings(
        docs_df, removals_df.where(F.size("removed") > 0), "left", copies="copies"
    )
    removed = F.coalesce("removed", F.array())
    schema = "n_words BIGINT, n_removed BIGINT, kept BINARY"
    deduped_df = map_texts(
        annotated_df.withColumns({"removed": removed, "cuts": removed}),
        lambda: _remove_spans,
        schema,
        using=["cuts"],
    )
    return deduped_df.select(
        *DOCUMENT_KEY, "n_words", "n_removed", "removed", F.col("kept").cast("string")
    )


def _find_shared_anchors(docs_df: DataFrame, window: int) -> DataFrame:
    """Return all occurrences of anchors that appear in more than one document."""
    # Keep anchors at least a third of the window long to limit coincidental matches.
    period = max(
        period for period in DIFFERENCE_COVERS if 3 * (period - 1) <= 2 * window - 1
    )
    schema = (
        "anchors ARRAY<STRUCT<anchor: BIGINT, reach: BIGINT, start: INT, end: INT>>"
    )
    hashed_df = map_texts(
        docs_df, lambda: partial(_extract_anchors, window=window, period=period), schema
    )
    anchors_df = hashed_df.select(*DOCUMENT_KEY, F.inline("anchors"))
    shared_df = materialize(
        _find_cross_document_hashes(anchors_df, "anchor").drop("first_doc"),
        "shared-anchors",
    )
    return materialize(
        SparseLookup(shared_df.select("anchor"), ["anchor"], load=shared_df).join(
            anchors_df, "left_semi"
        ),
        "anchors",
    )


def _classify_anchor_spans(anchors_df: DataFrame) -> DataFrame:
    """Classify each document's spans as confirmed duplicates (``copied``) or needing window comparison (``open``).

    The first document with a given context represents all later ones. Its context is ``open`` if
    another document is the first to contain the same anchor in a different context.
    """
    join_keys = ["anchor", "reach"]
    first_docs_df = anchors_df.groupBy(*join_keys).agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("places")
    )
    first_docs_df = materialize(first_docs_df, "first-reaches")
    divergent_df = materialize(
        _find_cross_document_hashes(first_docs_df, "anchor").select(
            "anchor", F.col("places").alias("branches")
        ),
        "forks",
    )
    contexts_df = lookup_join(
        first_docs_df.select(*join_keys, F.col("doc_id").alias("first_doc")),
        divergent_df,
        ["anchor"],
        "left",
        load=divergent_df,
    )
    conditions = {
        "copied": "doc_id > first_doc",
        "open": "doc_id = first_doc AND branches IS NOT NULL",
    }
    spans = {
        name: F.collect_set(F.when(F.expr(condition), F.struct("start", "end")))
        for name, condition in conditions.items()
    }
    copies = F.ceil(F.count("*") / sum(map(F.size, spans.values())))
    return (
        salted_join(
            anchors_df, contexts_df, join_keys, load=first_docs_df.drop("doc_id")
        )
        .where(" OR ".join(conditions.values()))
        .groupBy(*DOCUMENT_KEY)
        .agg(*alias_columns(spans), copies.alias("copies"))
        .withColumns({name: merged(F.col(name)) for name in conditions})
    )


def _find_repeated_windows(docs_df: DataFrame, window: int) -> DataFrame:
    """Return the windows in each document's ``open`` spans that also occur in those of an earlier document."""
    schema = "windows ARRAY<STRUCT<head: BIGINT, tail: BIGINT, start: INT>>"
    hashed_df = map_texts(
        docs_df, lambda: partial(_hash_windows, window=window), schema, using=["open"]
    )
    windows_df = materialize(hashed_df, "windows").select(
        *DOCUMENT_KEY, F.inline("windows")
    )
    first_docs_df = materialize(
        _find_cross_document_hashes(windows_df, "head", "tail"), "first-windows"
    )
    matched_df = SparseLookup(
        first_docs_df.drop("places"),
        ["head", "tail"],
        load=first_docs_df.drop("first_doc"),
    ).join(windows_df)
    spans = F.expr(f"collect_set(struct(start, start + {window} AS end)) AS repeated")
    return matched_df.where("doc_id > first_doc").groupBy(*DOCUMENT_KEY).agg(spans)


def _find_cross_document_hashes(
    occurrences_df: DataFrame, *hash_columns: str
) -> DataFrame:
    aggregations = [
        F.min("doc_id").alias("first_doc"),
        F.max("doc_id").alias("last_doc"),
        F.count("*").alias("places"),
    ]
    return (
        occurrences_df.groupBy(*hash_columns)
        .agg(*aggregations)
        .where("first_doc < last_doc")
        .drop("last_doc")
    )


def _extract_anchors(texts: list[bytes], window: int, period: int) -> list[pa.Array]:
    words = Words(texts, CASE_SENSITIVE)
    anchor_length = window - period + 1
    in_cover = np.isin(np.arange(period), DIFFERENCE_COVERS[period])
    text_indices, positions = words.runs(anchor_length)
    is_anchor = (
        in_cover[(positions - words.bounds[text_indices]) % period]
        & (words.counts >= window)[text_indices]
    )
    text_indices = text_indices[is_anchor]
    positions = positions[is_anchor]
    text_starts = words.bounds[text_indices]
    hasher = RollingHashes(words)
    starts = np.maximum(positions - period + 1, text_starts)
    ends = np.minimum(positions + window, words.bounds[text_indices + 1])
    hashes = {
        "anchor": hasher(positions, positions + anchor_length),
        "reach": hasher(starts, ends),
    }
    return [
        build_struct_lists(
            text_indices,
            len(texts),
            **hashes,
            start=starts - text_starts,
            end=ends - text_starts,
        )
    ]


def _hash_windows(
    texts: list[bytes], spans: pa.ListArray, window: int
) -> list[pa.Array]:
    words = Words(texts, CASE_SENSITIVE)
    starts = np.flatnonzero(words.covered_by(spans, shortened_by=window - 1))
    text_indices = words.text_of(starts)
    hasher = RollingHashes(words)
    midpoints = starts + window // 2
    hashes = {
        "head": hasher(starts, midpoints),
        "tail": hasher(midpoints, starts + window),
    }
    return [
        build_struct_lists(
            text_indices,
            len(texts),
            **hashes,
            start=starts - words.bounds[text_indices],
        )
    ]


def _remove_spans(texts: list[bytes], spans: pa.ListArray) -> list:
    words = Words(texts, CASE_SENSITIVE)
    is_removed = words.covered_by(spans)
    sizes = np.diff(words.offsets)
    data = np.frombuffer(words.data, np.uint8)[np.repeat(~is_removed, sizes)].tobytes()
    text_offsets = sizes_to_offsets(sizes * ~is_removed)[words.bounds].tolist()
    deduped_texts = [
        data[start:end].removesuffix(b" ")
        for start, end in zip(text_offsets, text_offsets[1:])
    ]
    return [
        words.counts,
        np.diff(sizes_to_offsets(is_removed)[words.bounds]),
        deduped_texts,
    ]
