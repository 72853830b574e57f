"""Document quality scoring by perplexity under a language model trained on trusted text."""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewright.llm import kneser_ney
from gatewright.llm.corpus import (
    DOCUMENT_KEY,
    TextBatchFunction,
    chunk_slices,
    select_with_document_key,
    map_texts,
    drop_surplus_rows,
)
from gatewright.llm.kneser_ney import Scorer, count_ngrams, ngram_suffixes
from gatewright.operators.joins import lookup_join
from gatewright.sources.scratch import materialize

_BINS_PER_DOUBLING = 64


def score_by_perplexity(
    docs: DataFrame,
    trusted_docs: DataFrame,
    *,
    order: int = 5,
    keep_share: float = 0.9,
    block_bytes: int = 2**26,
) -> DataFrame:
    """Return one row per input row with its document key, ``lang``, ``perplexity``, ``threshold`` and ``keep``.

    Trains a byte-level n-gram model of the given ``order`` on all of ``trusted_docs``. The threshold
    is the exact ``keep_share`` quantile of the perplexities in the document's language. Documents at
    or below it are kept, including all ties. Perplexities are rounded to four decimal places.

    A null or empty text has null perplexity, is excluded from the quantiles and is not kept. Long
    texts are not truncated, and a null ``lang`` is treated as a separate language. Duplicate rows get
    the same result, and each counts toward the quantile. With no trusted text, all symbols are
    equally likely. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 <= keep_share <= 1:
        raise ValueError("The share to keep lies between 0 and 1")
    model = kneser_ney.train(trusted_docs.where(F.col("text") != ""), order)
    scored = perplexities(docs, model, order, block_bytes).withColumn(
        "perplexity", F.round("perplexity", 4)
    )
    scored = materialize(scored, "perplexities")
    with_thresholds = lookup_join(
        scored, compute_language_thresholds(scored, keep_share), ["lang"], "left"
    )
    return with_thresholds.withColumn(
        "keep", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False))
    )


def compute_language_thresholds(scored: DataFrame, keep_share: float) -> DataFrame:
    """Compute the ``threshold`` for each ``lang`` as the exact ``keep_share`` quantile of ``perplexity``.

    This is the lowest perplexity with at least ``keep_share`` of the rows at or below it. A log-scale
    histogram locates its bin, and the value counts within that bin give the exact value. No task
    collects more than these two lists per language.
    """
    ratio = Fraction(keep_share).limit_denominator(10**6)
    rank = F.expr(
        f"greatest((sum(count) * {ratio.numerator} + {ratio.denominator - 1}) DIV {ratio.denominator}, 1)"
    )
    bin_index = F.floor(F.log2("perplexity") * _BINS_PER_DOUBLING)
    binned = scored.where("perplexity IS NOT NULL").select(
        "lang", "perplexity", bin_index.alias("bin")
    )
    target_bins = _get_value_at_rank(binned.groupBy("lang", "bin").count(), "bin", rank)
    value_counts = (
        lookup_join(binned, target_bins, ["lang", "bin"])
        .groupBy("lang", "perplexity", "rank")
        .count()
    )
    return _get_value_at_rank(value_counts, "perplexity", F.max("rank")).selectExpr(
        "lang", "perplexity AS threshold"
    )


def perplexities(
    docs: DataFrame, model: DataFrame, order: int, block_bytes: int
) -> DataFrame:
    """Return each row's document key, ``lang`` and per-byte ``perplexity`` under a ``kneser_ney.train`` model.

    The model can be any size. Documents are deduplicated, compressed and hash-partitioned into
    blocks of about ``block_bytes``. Each block's distinct n-grams are joined to the model partition
    by partition, and the matches are cogrouped with the block to score its documents. This limits
    skew: even an n-gram that occurs in every document produces only one row per block.
    """
    doc_sizes = materialize(
        select_with_document_key(
            docs, "lang", F.octet_length("text").alias("size")
        ).drop("text"),
        "sized-documents",
    )
    duplicate_keys = (
        doc_sizes.groupBy(*DOCUMENT_KEY)
        .count()
        .where("count > 1")
        .withColumn("keep_one", F.lit(True))
    )
    compressed = map_texts(
        select_with_document_key(drop_surplus_rows(docs, duplicate_keys)),
        _make_text_compressor,
        "size LONG, packed BINARY",
    )

    # A small block needs nearly as many n-gram lookups as a large one, so shrink blocks only to use all cores.
    total_bytes = doc_sizes.agg(F.sum("size")).first()[0] or 0
    block_count = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / block_bytes),
    )
    block_id = F.pmod(F.xxhash64(*DOCUMENT_KEY), F.lit(block_count)).cast("int")
    blocks = compressed.withColumn("block", block_id).repartitionById(
        block_count, "block"
    )

    def extract_ngrams(key: tuple, block: pa.Table) -> pa.Table:
        full_ngrams = np.concatenate(
            [
                table["gram"].to_numpy()
                for table in count_ngrams(_decompress_texts(block), order)
            ]
        )
        ngrams = np.concatenate(
            [
                np.unique(ngram_suffixes(full_ngrams, length))
                for length in range(order + 1)
            ]
        )
        return pa.table(
            {"asker": np.full(len(ngrams), key[0].as_py(), np.int32), "gram": ngrams}
        )

    def score_block(block: pa.Table, model_rows: pa.Table) -> pa.Table:
        bits = np.concatenate(
            list(
                map(Scorer(model_rows, order).bits_per_symbol, _decompress_texts(block))
            )
        )
        perplexity = pa.array(2**bits, mask=block["size"].to_numpy() == 0)
        return block.select(DOCUMENT_KEY).append_column("perplexity", perplexity)

    model_rows = (
        blocks.groupBy("block")
        .applyInArrow(extract_ngrams, "asker INT, gram LONG")
        .join(model, "gram")
    )
    cogrouped = blocks.groupBy("block").cogroup(
        model_rows.repartitionById(block_count, "asker").groupBy("asker")
    )
    scores = cogrouped.applyInArrow(
        score_block, "doc_id LONG, text_hash LONG, perplexity DOUBLE"
    )
    return lookup_join(doc_sizes.drop("size"), scores, DOCUMENT_KEY)


def _get_value_at_rank(
    value_counts: DataFrame, value_col: str, rank: Column
) -> DataFrame:
    """Return each language's ``value_col`` at the aggregate ``rank``, and the ``rank`` among rows with that value."""
    sorted_counts = F.sort_array(F.collect_list(F.struct(value_col, "count")))
    histograms = value_counts.groupBy("lang").agg(
        sorted_counts.alias("tallies"), rank.alias("rank")
    )

    def make_state(value: Column, count: Column, remaining_rank: Column) -> Column:
        return F.struct(
            value.alias(value_col), count.alias("count"), remaining_rank.alias("rank")
        )

    def update_state(acc: Column, entry: Column) -> Column:
        remaining_rank = acc["rank"] - acc["count"]
        return F.when(
            remaining_rank > 0,
            make_state(entry[value_col], entry["count"], remaining_rank),
        ).otherwise(acc)

    initial = make_state(
        F.col("tallies")[0][value_col], F.lit(0).cast("long"), F.col("rank")
    )
    return histograms.select(
        "lang", F.inline(F.array(F.aggregate("tallies", initial, update_state)))
    ).drop("count")


def _make_text_compressor() -> TextBatchFunction:
    compressor = zstandard.ZstdCompressor(level=1)
    return lambda texts: [list(map(len, texts)), list(map(compressor.compress, texts))]


def _decompress_texts(block: pa.Table) -> Iterator[list[bytes]]:
    decompressor = zstandard.ZstdDecompressor()
    for chunk in chunk_slices(block["size"].to_numpy()):
        yield list(map(decompressor.decompress, block["packed"][chunk].to_pylist()))
