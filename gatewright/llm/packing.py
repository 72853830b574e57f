"""Length-bucketed sequence batching, with bucket boundaries chosen to minimize padding."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewright.llm.arrays import sizes_to_offsets
from gatewright.llm.corpus import (
    DOCUMENT_KEY,
    select_with_document_key,
    map_texts,
    numbered,
)
from gatewright.llm.tokens import Tokenizer
from gatewright.operators.joins import salted_join
from gatewright.operators.ordered import with_running_sums


def compute_bucket_boundaries(
    histogram: Mapping[int, int], bucket_count: int
) -> list[int]:
    """Return up to ``bucket_count`` ascending bucket upper bounds that minimize total padding.

    Uses dynamic programming: ``cost[j]`` is the padded size of the ``j`` shortest lengths with the
    buckets used so far. The optimal start of the last bucket is non-decreasing in ``j``, so each
    layer is computed by divide and conquer.
    """
    lengths = sorted(histogram)
    if len(lengths) <= bucket_count:
        return lengths
    prefix_counts = sizes_to_offsets([histogram[length] for length in lengths])
    cost = prefix_counts * np.array([0, *lengths])
    layers = []
    for buckets_used in range(1, bucket_count):
        prev_cost, cost, splits = cost, cost.copy(), np.zeros_like(cost)
        stack = [(buckets_used + 1, len(lengths), buckets_used, len(lengths) - 1)]
        while stack:
            low, high, min_split, max_split = stack.pop()
            if low <= high:
                end = (low + high) // 2
                candidates = slice(min_split, min(max_split, end - 1) + 1)
                totals = prev_cost[candidates] + lengths[end - 1] * (
                    prefix_counts[end] - prefix_counts[candidates]
                )
                cost[end], splits[end] = totals.min(), min_split + totals.argmin()
                stack += [
                    (low, end - 1, min_split, splits[end]),
                    (end + 1, high, splits[end], max_split),
                ]
        layers.append(splits)
    ends = [len(lengths)]
    for splits in reversed(layers):
        ends.append(splits[ends[-1]])
    return [lengths[end - 1] for end in reversed(ends)]


def plan_batches(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    max_length: int = 4096,
    bucket_count: int = 16,
    token_budget: int = 65_536,
) -> DataFrame:
    """Assign every token of every document to a batch, returning one row per sequence.

    Each document, including its end-of-text token, is split into sequences of at most ``max_length``
    tokens. Sequence number ``piece`` covers ``n_tokens`` tokens starting at ``token_start``. It is
    padded to the ``padded_length`` of its ``bucket`` and assigned a ``slot`` in ``batch_id``. A batch
    holds as many padded sequences from one bucket as fit in ``token_budget``; only a bucket's last
    batch may be partial. Batches and slots are numbered consecutively from 0 and filled in hash order.

    A null or empty text yields only the end-of-text token. Duplicate rows and rows with a null id
    are packed normally. Ties between boundaries resolve to the lower one, other columns are ignored,
    and empty input produces empty output.
    """
    if not 0 < max_length <= token_budget or bucket_count < 1:
        raise ValueError(
            "There must be a bucket, and a batch must have room for the longest sequence"
        )

    def count_tokens(texts: list[bytes]) -> list[list[int]]:
        return [[len(tokenizer.encode(text)) for text in texts]]

    sequences = (
        numbered(
            map_texts(
                select_with_document_key(docs),
                lambda: count_tokens,
                "doc_tokens BIGINT",
            ),
            "token-counts",
        )
        .selectExpr(
            "*",
            f"posexplode(sequence(0L, doc_tokens - 1, {max_length})) AS (piece, token_start)",
        )
        .selectExpr(
            "*", f"int(least(doc_tokens - token_start, {max_length})) AS n_tokens"
        )
    )
    # Safe to collect: the histogram has at most max_length rows regardless of corpus size.
    histogram = dict(sequences.groupBy("n_tokens").count().collect()) or {max_length: 0}
    boundaries = np.array(compute_bucket_boundaries(histogram, bucket_count))
    bucket_sizes = np.zeros_like(boundaries)
    np.add.at(
        bucket_sizes,
        np.searchsorted(boundaries, list(histogram)),
        list(histogram.values()),
    )
    batch_offsets = sizes_to_offsets(-(-bucket_sizes // (token_budget // boundaries)))

    bucket = sum(
        (F.col("n_tokens") > boundary).cast("int") for boundary in boundaries.tolist()
    )
    bucketed = sequences.withColumns(
        {
            "bucket": bucket,
            "draw": F.xxhash64(*DOCUMENT_KEY, "piece"),
            "place": F.lit(1),
        }
    )
    ranked = with_running_sums(
        bucketed, ["bucket"], ["draw", "row_id", "piece"], ["place"]
    )
    batch_size = f"({token_budget} DIV padded_length)"
    batch_offset = F.array(
        *[F.lit(offset).cast("long") for offset in batch_offsets.tolist()]
    )[F.col("bucket")]
    return ranked.withColumn(
        "padded_length", F.lit(boundaries.tolist())[F.col("bucket")]
    ).select(
        *DOCUMENT_KEY,
        "piece",
        "token_start",
        "n_tokens",
        "bucket",
        "padded_length",
        (batch_offset + F.expr(f"place_before DIV {batch_size}")).alias("batch_id"),
        F.expr(f"int(place_before % {batch_size})").alias("slot"),
    )


def materialize_batches(
    docs: DataFrame, plan: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Tokenize ``docs`` into one row per ``plan`` batch, with padded ``input_ids`` and unpadded ``lengths`` by slot."""

    def encode(texts: list[bytes]) -> list[list[list[int]]]:
        return [[tokenizer.encode(text) for text in texts]]

    encoded = map_texts(
        select_with_document_key(docs).dropDuplicates(list(DOCUMENT_KEY)),
        lambda: encode,
        "tokens ARRAY<INT>",
    )
    padding = f"array_repeat({tokenizer.padding}, padded_length - n_tokens)"
    row = F.expr(
        f"struct(slot, n_tokens, concat(slice(tokens, int(token_start) + 1, n_tokens), {padding}) AS ids)"
    )
    return (
        salted_join(plan, encoded, DOCUMENT_KEY)
        .select("batch_id", "bucket", row.alias("row"))
        .groupBy("batch_id", "bucket")
        .agg(F.sort_array(F.collect_list("row")).alias("rows"))
        .selectExpr(
            "batch_id", "bucket", "rows.ids AS input_ids", "rows.n_tokens AS lengths"
        )
    )
