"""Detect benchmark contamination in training documents using winnowing.

The fingerprint of a word window is the minimum hash of its k-grams (Schleimer, Wilkerson and
Aiken, 2003). Adjacent windows usually share a fingerprint, so a text has few distinct ones.
Identical windows always have the same fingerprint, so there are no false negatives.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewright.llm.arrays import expand_ranges
from gatewright.llm.corpus import (
    DOCUMENT_KEY,
    select_with_document_key,
    map_texts,
    numbered,
)
from gatewright.llm.spans import merged, span, total_length
from gatewright.llm.words import LETTERS_AND_DIGITS, RollingHashes, Words
from gatewright.operators.joins import lookup_join
from gatewright.sources.scratch import materialize

# Size of the benchmark fingerprint bitmap in 64-bit words: 64 per fingerprint, capped at 64 MiB.
_WORDS_PER_FINGERPRINT = 64
MAX_BITMAP_WORDS = 2**23

_WINDOW_KEY = ["fingerprint", "phrase"]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10, gram: int = 5
) -> DataFrame:
    """Return each input row's document key and its overlap with ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters (case-insensitive), digits and non-ASCII characters. Every
    sequence of ``window`` words in an item is searched for; shorter items are matched whole. The
    result has ``n_words``, the word ``spans`` covered by matches, their total length ``n_hit``, and
    the sorted ``item_ids`` of the matched items.

    The corpus is scanned once and never shuffled. Its fingerprints are prefiltered against a
    size-capped broadcast bitmap; hits are expanded to their windows and verified by an exact join on
    fingerprint and phrase. A saturated bitmap affects performance but not correctness.

    Null and empty texts have no words in either input, and long texts are not truncated. Duplicate
    documents get identical results, and benchmark rows sharing an id form one item. Items with a
    null id are matched but not listed. Other columns are ignored, and either input may be empty.
    """
    if not 0 < gram <= window:
        raise ValueError("A k-gram has at least one word and fits into the window")
    extract_windows = partial(_extract_item_windows, window=window, gram=gram)
    schema_ddl = (
        "windows ARRAY<STRUCT<fingerprint: BIGINT, phrase: BINARY, length: INT>>"
    )
    benchmark_windows = materialize(
        map_texts(
            benchmark.select("item_id", "text"), lambda: extract_windows, schema_ddl
        )
        .select("item_id", F.inline("windows"))
        .groupBy(*_WINDOW_KEY, "length")
        .agg(F.collect_set("item_id").alias("item_ids")),
        "benchmark-windows",
    )
    counts_by_length = dict(benchmark_windows.groupBy("length").count().collect())
    bitmap = docs.sparkSession.sparkContext.broadcast(
        _build_bitmap(benchmark_windows, sum(counts_by_length.values()))
    )

    probe = partial(_candidates, lengths=sorted(counts_by_length), gram=gram)
    schema_ddl = "n_words BIGINT, candidates ARRAY<STRUCT<fingerprint: BIGINT, phrase: BINARY, starts: ARRAY<INT>>>"
    scanned = numbered(
        map_texts(
            select_with_document_key(docs),
            lambda: partial(probe, bitmap=bitmap.value),
            schema_ddl,
        ),
        "winnowed",
    )
    match_spans = F.transform(
        "starts", lambda start: span(start, start + F.col("length"))
    )
    matches = (
        lookup_join(
            scanned.select("row_id", F.inline("candidates")),
            benchmark_windows,
            _WINDOW_KEY,
        )
        .groupBy("row_id")
        .agg(
            F.flatten(F.collect_list(match_spans)).alias("spans"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
        .withColumn("spans", merged(F.col("spans")))
    )
    return (
        scanned.join(matches, "row_id", "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
        )
        .select(
            *DOCUMENT_KEY,
            "n_words",
            total_length(F.col("spans")).alias("n_hit"),
            "spans",
            "item_ids",
        )
    )


def _compute_fingerprints(
    words: Words, hashes: RollingHashes, length: int, gram: int
) -> np.ndarray:
    """Return the fingerprint of every sliding window of ``length`` words."""
    gram = min(gram, length)
    starts = np.arange(len(words) - gram + 1)
    min_hashes = hashes(starts, starts + gram)
    for _ in range(length - gram):
        min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
    return min_hashes


def _extract_item_windows(texts: list[bytes], window: int, gram: int) -> list[list]:
    words = Words(texts, LETTERS_AND_DIGITS)
    hashes = RollingHashes(words)
    window_lengths = np.minimum(words.counts, window)
    windows = [[] for _ in texts]
    for length in set(window_lengths.tolist()) - {0}:
        text_indices, starts = words.runs(length)
        text_indices, starts = (
            values[window_lengths[text_indices] == length]
            for values in (text_indices, starts)
        )
        fingerprints = _compute_fingerprints(words, hashes, length, gram)[
            starts
        ].tolist()
        for text_index, fingerprint, phrase in zip(
            text_indices, fingerprints, words.phrases(starts, starts + length)
        ):
            windows[text_index].append((fingerprint, phrase, length))
    return [windows]


def _build_bitmap(benchmark_windows: DataFrame, window_count: int) -> np.ndarray:
    size = min(
        MAX_BITMAP_WORDS, 1 << (window_count * _WORDS_PER_FINGERPRINT // 2).bit_length()
    )
    word_index = F.shiftright("fingerprint", 6).bitwiseAND(size - 1).alias("word")
    bitmasks = (
        benchmark_windows.groupBy(word_index)
        .agg(F.expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(size, np.int64)
    bitmap[bitmasks["word"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bitmap


def _candidates(
    texts: list[bytes], lengths: Sequence[int], gram: int, bitmap: np.ndarray
) -> list:
    """Return each text's word count and its distinct windows that pass the bitmap prefilter."""
    words = Words(texts, LETTERS_AND_DIGITS)
    hashes = RollingHashes(words)
    candidates_by_text = [defaultdict(list) for _ in texts]
    for length in lengths:
        fingerprints = _compute_fingerprints(words, hashes, length, gram)
        run_starts = np.flatnonzero(np.diff(fingerprints, prepend=~fingerprints[:1]))
        run_fingerprints = fingerprints[run_starts]
        is_hit = (
            bitmap[(run_fingerprints >> 6) & (len(bitmap) - 1)]
            >> (run_fingerprints & 63)
        ) & 1 == 1
        # Expand each hit to the run of consecutive windows that share its fingerprint.
        _, starts = expand_ranges(
            run_starts[is_hit], np.append(run_starts, len(fingerprints))[1:][is_hit]
        )
        starts = starts[starts + length <= words.bounds[words.text_of(starts) + 1]]
        text_indices = words.text_of(starts)
        window_keys = zip(
            fingerprints[starts].tolist(), words.phrases(starts, starts + length)
        )
        for text_index, key, start in zip(
            text_indices.tolist(),
            window_keys,
            (starts - words.bounds[text_indices]).tolist(),
        ):
            candidates_by_text[text_index][key].append(start)
    return [
        words.counts,
        [
            [(*key, starts) for key, starts in candidates.items()]
            for candidates in candidates_by_text
        ],
    ]
