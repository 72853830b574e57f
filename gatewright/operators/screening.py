"""A Bloom filter that identifies rows with no possible join match, without a shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatewright.functions.columns import quote, unique_column_name
from gatewright.session import get_key_filter_bytes
from gatewright.sources.scratch import materialize

# A key sets one bit in each word of one block. At 16 keys per block, the false positive rate is about
# 1 in 200; above 128 it exceeds 50%, and the filter is no longer worth broadcasting.
_WORDS_PER_BLOCK = 4
_KEYS_PER_BLOCK = 16
_KEYS_PER_FULL_BLOCK = 128

# Each broadcast row has about 50 bytes of overhead, so blocks are packed into pages, one page per row.
_BLOCKS_PER_PAGE = 16


@dataclass(frozen=True)
class KeyBloomFilter:
    """A split-block Bloom filter stored as a table, with its bitset capped at ``spark.gatewright.keyFilterBytes``."""

    layout: StructType
    block_count: int
    pages: DataFrame

    @classmethod
    def of(
        cls, keys: DataFrame, beside: Sequence[KeyBloomFilter] = ()
    ) -> KeyBloomFilter | None:
        """Build a filter from materialized keys, or return None if they would saturate the largest allowed filter.

        The size budget is shared with the filters in ``beside``, which are broadcast along with this one.
        """
        key_count = keys.count()
        max_blocks = get_key_filter_bytes(keys.sparkSession) // (8 * _WORDS_PER_BLOCK)
        max_blocks -= sum(other.block_count for other in beside)
        block_count = max(1, min(math.ceil(key_count / _KEYS_PER_BLOCK), max_blocks))
        if key_count > block_count * _KEYS_PER_FULL_BLOCK:
            return None
        block_index, masks = _place(keys.schema, block_count)
        blocks = keys.groupBy(block_index.alias("block")).agg(
            F.array(*map(F.bit_or, masks)).alias("words")
        )
        return cls(
            keys.schema,
            block_count,
            materialize(_group_blocks_into_pages(blocks, block_count), "key-filter"),
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose key is definitely absent and rows whose key may be present."""
        absent_col = unique_column_name("_absent", df)
        marked = self.mark_absent(df, absent_col)
        return marked.where(F.col(absent_col)).drop(absent_col), marked.where(
            ~F.col(absent_col)
        ).drop(absent_col)

    def mark_absent(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column ``flag_col`` that is true where the row's key is definitely absent."""
        block_index, masks = _place(self.layout, self.block_count)
        page_col, words_col = (
            unique_column_name(prefix, df) for prefix in ("_block", "_words")
        )
        joined = df.join(
            F.broadcast(self.pages.toDF(page_col, words_col)),
            _page_index(block_index) == F.col(page_col),
            "left",
        )
        offset = (block_index % _BLOCKS_PER_PAGE).cast("int") * _WORDS_PER_BLOCK
        block_words = [
            F.coalesce(F.get(words_col, offset + index), F.lit(0))
            for index in range(_WORDS_PER_BLOCK)
        ]
        is_absent = F.greatest(
            *[
                word.bitwiseAND(mask) == 0
                for word, mask in zip(block_words, masks, strict=True)
            ]
        )
        return joined.withColumn(flag_col, is_absent).drop(page_col, words_col)


def _page_index(block_index: Column) -> Column:
    return F.call_function("div", block_index, F.lit(_BLOCKS_PER_PAGE))


def _group_blocks_into_pages(blocks: DataFrame, block_count: int) -> DataFrame:
    """Return one row per non-empty ``page``, with the ``words`` of all its blocks flattened into one array."""
    words_by_block = F.map_from_entries(F.collect_list(F.struct("block", "words")))
    pages = blocks.groupBy(_page_index(F.col("block")).alias("page")).agg(
        words_by_block.alias("filled")
    )
    first_block = F.col("page") * _BLOCKS_PER_PAGE
    empty_block = F.array_repeat(F.lit(0).cast("long"), _WORDS_PER_BLOCK)
    block_indices = F.sequence(
        first_block, F.least(first_block + _BLOCKS_PER_PAGE, F.lit(block_count)) - 1
    )
    words = F.transform(
        block_indices,
        lambda index: F.coalesce(F.try_element_at("filled", index), empty_block),
    )
    return pages.select("page", F.flatten(words).alias("words"))


def _place(key_schema: StructType, block_count: int) -> tuple[Column, list[Column]]:
    """Return a key's block index and per-word bit masks. Keys are cast to the filter's schema before hashing."""
    key_hash = F.xxhash64(
        *[F.col(quote(field.name)).try_cast(field.dataType) for field in key_schema]
    )
    masks = [
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int"),
        )
        for index in range(_WORDS_PER_BLOCK)
    ]
    return F.shiftrightunsigned(key_hash, 6 * _WORDS_PER_BLOCK) % block_count, masks
