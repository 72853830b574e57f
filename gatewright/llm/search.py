"""Exact top-k search by inner product, with branch and bound over columns (de Vries et al., 2002)."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatewright.llm.arrays import expand_ranges
from gatewright.llm.corpus import get_shuffle_partitions

# Below this squared norm, all scores and score differences fit in int64.
MAX_SQUARED_NORM = 2.0**61
_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to floor(scale * x), clipped to int64. Null and non-finite values become null."""
    return F.transform(
        vector, lambda x: F.when(F.abs(x) < math.inf, F.floor(x.cast("double") * scale))
    )


class ColumnarVectors:
    """Vectors in column-major layout, with precomputed squared norms for each block of dimensions."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_width: int):
        self._ids = ids
        self._columns = np.ascontiguousarray(vectors.T)
        self._blocks = self._columns.reshape(
            len(self._columns) // block_width, block_width, len(ids)
        )
        self._masses = np.square(self._blocks).sum(axis=1)
        self._total_masses = self._masses.sum(axis=0)

    def best(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors, excluding ``query_id``."""
        candidates, scores = self.survivors(
            np.flatnonzero(self._ids != query_id), query, k
        )[-1]
        top_k = np.lexsort((self._ids[candidates], -scores))[:k]
        return self._ids[candidates[top_k]], scores[top_k]

    def survivors(
        self, candidates: np.ndarray, query: np.ndarray, k: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the unpruned candidates and their partial scores after each block of dimensions.

        Blocks are processed in descending order of the query's squared norm. By Cauchy-Schwarz, the
        remaining dimensions add at most the square root of the product of both remaining squared
        norms. The pruning threshold is the lowest full score among the current top ``k`` candidates.
        """
        query_blocks = query.reshape(len(self._blocks), -1)
        query_sq_norms = np.square(query_blocks).sum(axis=1)
        query_tail_sq_norm = query_sq_norms.sum()
        tail_sq_norms = self._total_masses[candidates]
        scores = np.zeros(len(candidates), np.int64)
        threshold = -int(MAX_SQUARED_NORM)
        steps = []
        for block in np.argsort(-query_sq_norms):
            scores = scores + self._products(query_blocks[block], block, candidates)
            query_tail_sq_norm = query_tail_sq_norm - query_sq_norms[block]
            tail_sq_norms = tail_sq_norms - self._masses[block].take(candidates)
            if len(candidates) > k:
                top_k = candidates[np.argpartition(scores, -k)[-k:]]
                threshold = max(threshold, (query @ self._columns[:, top_k]).min())
                # Inflate the bound slightly so that rounding error never prunes a tie.
                unpruned = np.flatnonzero(
                    np.sqrt(tail_sq_norms * (query_tail_sq_norm * (1 + 1e-9)))
                    >= threshold - scores
                )
                candidates = candidates[unpruned]
                scores = scores[unpruned]
                tail_sq_norms = tail_sq_norms[unpruned]
            steps.append((candidates, scores))
        return steps

    def _products(
        self, query_block: np.ndarray, block: int, candidates: np.ndarray
    ) -> np.ndarray:
        # When many candidates remain, scanning full columns is faster than gathering by index.
        if len(candidates) > len(self._ids) // 4:
            return np.einsum("d,dn->n", query_block, self._blocks[block]).take(
                candidates
            )
        return np.einsum(
            "d,dn->n", query_block, self._blocks[block].take(candidates, axis=1)
        )


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    block_width: int = 8,
    rows_per_side: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer array ``vector``. They are cogrouped into tiles of
    about ``rows_per_side`` rows per side, so neither input is broadcast or fully loaded into memory.
    Each tile emits only ``k`` rows per query. Candidates with the same id as the query are skipped.

    Vectors whose squared norm reaches ``MAX_SQUARED_NORM`` would overflow the bounds, so they are
    scored by brute force with arbitrary-precision integers. Scores are clipped to the int64 range.

    Ties go to the smaller id. Rows with a null id, vector or component are excluded, and shorter
    vectors are zero-padded. Duplicate candidates are ranked separately, duplicate queries count
    once, and different queries with the same id share one ranking. Other columns are ignored, and
    the output is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("At least one result per query must be asked for")
    query_block_count = max(1, math.ceil(queries.count() / rows_per_side))
    min_candidate_blocks = (
        get_shuffle_partitions(queries.sparkSession) / query_block_count
    )
    candidate_block_count = math.ceil(
        max(candidates.count() / rows_per_side, min_candidate_blocks)
    )

    def group_by_tile(
        df: DataFrame,
        row_hash: Column,
        block_col: str,
        block_count: int,
        other_col: str,
        other_count: int,
    ):
        partitioned = df.withColumn(
            block_col, F.pmod(row_hash, F.lit(block_count)).cast("int")
        )
        replicated = partitioned.withColumn(
            other_col, F.explode(F.sequence(F.lit(0), F.lit(other_count - 1)))
        )
        return replicated.groupBy("query_block", "block")

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        if len(query_table) and len(candidate_table):
            for query_id, ids, scores in _generate_top_k_candidates(
                query_table, candidate_table, k, block_width
            ):
                results.append(np.stack([np.full_like(ids, query_id), ids, scores]))
        return pa.table(
            list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
        )

    # Salt the candidate hash with the partition id so that even duplicate rows are spread across blocks.
    query_hash = F.xxhash64("vec_id", "vector")
    candidate_hash = F.xxhash64("vec_id", F.spark_partition_id())
    query_tiles = group_by_tile(
        _filter_valid_vectors(queries).distinct(),
        query_hash,
        "query_block",
        query_block_count,
        "block",
        candidate_block_count,
    )
    candidate_tiles = group_by_tile(
        _filter_valid_vectors(candidates),
        candidate_hash,
        "block",
        candidate_block_count,
        "query_block",
        query_block_count,
    )
    tile_top_k = query_tiles.cogroup(candidate_tiles).applyInArrow(
        search_tile, "query_id LONG, vec_id LONG, score LONG"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return tile_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _generate_top_k_candidates(
    query_table: pa.Table, candidate_table: pa.Table, k: int, block_width: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (query id, candidate ids, scores) tuples that together include each query's top ``k``."""
    max_dim = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (query_table, candidate_table)
    )
    width = max(1, math.ceil(max_dim / block_width)) * block_width
    ids = candidate_table["vec_id"].to_numpy()
    vectors = _to_matrix(candidate_table, width)
    queries = _to_matrix(query_table, width)
    overflow_mask = _may_overflow(vectors)
    columnar_vectors = ColumnarVectors(
        ids[~overflow_mask], vectors[~overflow_mask], block_width
    )
    for query_id, query, query_may_overflow in zip(
        query_table["vec_id"].to_numpy(), queries, _may_overflow(queries)
    ):
        if not query_may_overflow:
            yield query_id, *columnar_vectors.best(query_id, query, k)
        if query_may_overflow or overflow_mask.any():
            fallback_mask = (overflow_mask | query_may_overflow) & (ids != query_id)
            yield query_id, *_brute_force_top_k(
                ids[fallback_mask], vectors[fallback_mask], query, k
            )


def _may_overflow(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=float).sum(axis=1) >= MAX_SQUARED_NORM


def _brute_force_top_k(
    ids: np.ndarray, vectors: np.ndarray, query: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    scores = (
        (vectors.astype(object) @ query.astype(object))
        .clip(_INT64_INFO.min, _INT64_INFO.max)
        .astype(np.int64)
    )
    # Sort descending with bitwise NOT, because negation overflows on the minimum int64 value.
    top_k = np.lexsort((ids, ~scores))[:k]
    return ids[top_k], scores[top_k]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS ARRAY<BIGINT>) AS vector"
    )
    return typed.where(F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull))


def _to_matrix(table: pa.Table, width: int) -> np.ndarray:
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    matrix = np.zeros((len(table), width), np.int64)
    matrix[expand_ranges(np.zeros_like(lengths), lengths)] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    return matrix
