"""An interpolated modified Kneser-Ney model (Chen and Goodman, 1998), stored as a distributed table.

Symbols are UTF-8 bytes, so the model needs no vocabulary and supports any script. Each n-gram is
encoded as a unique integer: a leading 1 followed by its bytes. An n-gram has at most 256 extensions
on either side, so no context or suffix becomes a hot key, regardless of its frequency in the text.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatewright.llm.arrays import sizes_to_offsets
from gatewright.llm.corpus import iter_text_chunks, encode_utf8
from gatewright.operators.frames import union_all
from gatewright.sources.scratch import materialize

MAX_ORDER = 7
EMPTY_GRAM = 1

# Start and end markers are bytes that never occur in UTF-8. Every byte except BEGIN can be predicted.
BEGIN, END = b"\xfe", b"\xff"
SYMBOL_COUNT = 255

# Discounts for counts of 1, 2 and 3+, used when there are too few rare n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_PENDING_GRAMS = 2**21


def extract_ngrams(texts: Sequence[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded n-grams and per-text offsets. Each text's first n-gram is all ``BEGIN``."""
    padded = b"".join(bytes(8 - order) + BEGIN * order + text + END for text in texts)
    sizes = np.array([len(text) + 2 for text in texts])
    byte_windows = np.ndarray(len(padded) - 7, ">i8", padded, strides=1)
    text_windows = [
        byte_windows[start : start + size]
        for start, size in zip(sizes_to_offsets(sizes + 7).tolist(), sizes.tolist())
    ]
    return ngram_suffixes(
        np.concatenate(text_windows, dtype=np.int64), order
    ), sizes_to_offsets(sizes)


def ngram_suffixes(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & (256**order - 1) | 256**order


def count_ngrams(chunks: Iterable[Sequence[bytes]], order: int) -> Iterator[pa.Table]:
    """Yield partial n-gram counts as bounded-size (``gram``, ``count``) tables that sum to the totals."""
    pending = []
    for texts in chunks:
        pending.append(
            pa.Table.from_struct_array(pc.value_counts(extract_ngrams(texts, order)[0]))
        )
        if sum(map(len, pending)) > _PENDING_GRAMS:
            pending = [_merge_counts(pending)]
            if len(pending[0]) > _PENDING_GRAMS // 2:
                yield pending.pop().rename_columns(["gram", "count"])
    if pending:
        yield _merge_counts(pending).rename_columns(["gram", "count"])


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    if min(n1, n2, n3, n4) == 0:
        return FALLBACK_DISCOUNTS
    base_discount = n1 / (n1 + 2 * n2)
    estimates = (
        1 - 2 * base_discount * n2 / n1,
        2 - 3 * base_discount * n3 / n2,
        3 - 4 * base_discount * n4 / n3,
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def train(trusted_docs: DataFrame, order: int) -> DataFrame:
    """Train on the ``text`` of ``trusted_docs`` and return a materialized (``gram``, ``weight``) table.

    With ``own`` as an n-gram's discounted probability and ``spare`` as its context's backoff weight,

        p(w | h) = own(h w) + spare(h) * p(w | shorter h)
                 = p(w | shorter h) * spare(h) * (1 + own(h w) / (spare(h) * p(w | shorter h))).

    An unseen context or n-gram has a factor of 1. An n-gram's weight is the sum of the log2 of its
    two factors: one as an event and one as the next symbol's context. A text's log probability is
    therefore a sum of weights over its n-grams of all orders that appear in the table. The weight of
    ``EMPTY_GRAM`` applies to every symbol, on top of a uniform distribution over ``SYMBOL_COUNT``.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order lies between 1 and {MAX_ORDER}")

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in count_ngrams(
            (chunk["text"].to_pylist() for chunk in iter_text_chunks(batches)), order
        ):
            yield from table.to_batches()

    partial_counts = trusted_docs.select(encode_utf8("text").alias("text")).mapInArrow(
        count_partition, "gram LONG, count LONG"
    )
    event_counts = partial_counts.where(F.col("gram").bitwiseAND(255) != BEGIN[0])
    levels = {
        order: materialize(
            event_counts.groupBy("gram").agg(F.sum("count").alias("count")), "n-grams"
        )
    }
    for length in range(order - 1, 0, -1):
        # Lower orders use continuation counts: the number of distinct symbols that precede the n-gram.
        levels[length] = (
            levels[length + 1].groupBy(_suffix(length).alias("gram")).count()
        )
    counts = materialize(
        union_all(level.withColumn("length", F.lit(n)) for n, level in levels.items()),
        "counts",
    )
    counts_of_counts = counts.groupBy("length").agg(
        *[F.count_if(F.col("count") == frequency) for frequency in range(1, 5)]
    )
    discounts_by_length = {
        length: discounts(*histogram)
        for length, *histogram in counts_of_counts.collect()
    }

    factors, lower_order_probs = [], None
    for length in range(1, order + 1):
        level = _apply_discounts(
            counts.where(F.col("length") == length),
            discounts_by_length.get(length, FALLBACK_DISCOUNTS),
        )
        if lower_order_probs is None:
            level = level.withColumn("lower", F.lit(1 / SYMBOL_COUNT))
        else:
            level = level.join(
                lower_order_probs, _suffix(length - 1) == F.col("suffix")
            )
        lower_order_probs = level.selectExpr(
            "gram AS suffix", "own + spare * lower AS lower"
        )
        event_expr = (
            "named_struct('gram', gram, 'weight', log2(1 + own / (spare * lower)))"
        )
        context_expr = "named_struct('gram', shiftright(gram, 8), 'weight', log2(spare) / siblings)"
        factors.append(level.selectExpr(f"inline(array({event_expr}, {context_expr}))"))
    return materialize(
        union_all(factors).groupBy("gram").agg(F.sum("weight").alias("weight")),
        "language-model",
    )


class Scorer:
    """Scores texts using the model ``rows`` for the n-grams that occur in them."""

    def __init__(self, rows: pa.Table, order: int):
        rows = rows.sort_by("gram")
        self._order = order
        # Append a sentinel larger than any n-gram, so binary search always returns a valid index.
        self._grams = np.append(rows["gram"].to_numpy(), 2 * 256**order)
        self._totals = np.append(rows["weight"].to_numpy(), 0.0)
        self._unseen_bits = (
            math.log2(SYMBOL_COUNT) - self._totals[self._grams == EMPTY_GRAM].sum()
        )
        # The model has every suffix of its n-grams. Accumulate their weights so scoring needs only the longest match.
        for length in range(2, order + 1):
            length_mask = self._grams >> (8 * length) == 1
            self._totals[length_mask] += self._totals[
                np.searchsorted(
                    self._grams, ngram_suffixes(self._grams[length_mask], length - 1)
                )
            ]

    def bits_per_symbol(self, texts: Sequence[bytes]) -> np.ndarray:
        ngrams, offsets = extract_ngrams(texts, self._order)
        encoded = pc.dictionary_encode(ngrams)
        distinct_ngrams = encoded.dictionary.to_numpy()
        weights = np.zeros(len(distinct_ngrams))
        unmatched = np.argsort(distinct_ngrams)
        for length in range(self._order, 0, -1):
            suffixes = ngram_suffixes(distinct_ngrams[unmatched], length)
            positions = np.searchsorted(self._grams, suffixes)
            is_match = self._grams[positions] == suffixes
            weights[unmatched[is_match]] = self._totals[positions[is_match]]
            unmatched = unmatched[~is_match]
        text_weights = np.add.reduceat(
            weights[encoded.indices.to_numpy()], offsets[:-1]
        )
        return self._unseen_bits - text_weights / (np.diff(offsets) - 1)


def _merge_counts(tables: Sequence[pa.Table]) -> pa.Table:
    summed = (
        pa.concat_tables(tables)
        .group_by("values", use_threads=False)
        .aggregate([("counts", "sum")])
    )
    return pa.table({"values": summed["values"], "counts": summed["counts_sum"]})


def _suffix(length: int) -> Column:
    return F.col("gram").bitwiseAND(256**length - 1).bitwiseOR(256**length)


def _apply_discounts(level: DataFrame, discount_values: Sequence[float]) -> DataFrame:
    context_window = Window.partitionBy(F.shiftright("gram", 8))
    discount = F.lit(list(discount_values))[F.least("count", F.lit(3)).cast("int") - 1]
    context_total = F.sum("count").over(context_window)
    return level.select(
        "gram",
        ((F.col("count") - discount) / context_total).alias("own"),
        (F.sum(discount).over(context_window) / context_total).alias("spare"),
        F.count("*").over(context_window).alias("siblings"),
    )
