import math
import random
from operator import mul

import numpy as np
import pytest

from gatewright.llm import jobs
from gatewright.llm.search import ColumnarVectors, top_k_by_inner_product
from gatewright.operators.frames import create_local_dataframe
from tests.llm.corpora import read_parquet_rows, with_conflicting_columns
from tests.support import write_data_folder, collect_rows


def clip_to_int64(value):
    return max(-(2**63), min(value, 2**63 - 1))


def brute_force_search(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-clip_to_int64(sum(map(mul, query, vector))), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "vec_id BIGINT, vector ARRAY<BIGINT>")
    ).repartition(3)


def test_embedding_ranking_matches_brute_force(spark, sample_dir, tmp_path):
    valid_rows = [
        *read_parquet_rows(sample_dir, "embeddings", "vec_id", "embedding"),
        (-100, [0.5, -0.25]),
        (700, []),
        (701, [2.0**19]),
    ]
    valid_rows += [(1002, [3e38]), (1100, [0.0, 2.0**22])]
    invalid_rows = [
        (800, None),
        (900, [None, 1.0]),
        (1000, [math.nan]),
        (1001, [-math.inf]),
        (None, [9.0]),
    ]
    embeddings_df = create_local_dataframe(
        spark, valid_rows + invalid_rows, "vec_id BIGINT, embedding ARRAY<FLOAT>"
    )
    quantized = [
        (vec_id, [clip_to_int64(math.floor(1024 * x)) for x in vector])
        for vec_id, vector in valid_rows
    ]
    expected = brute_force_search(
        [row for row in quantized if row[0] % 100 == 0], quantized, 10
    )
    assert collect_rows(
        jobs.nearest_embeddings(
            spark, write_data_folder(tmp_path, embeddings=embeddings_df)
        )
    ) == sorted(expected)


@pytest.mark.parametrize(("k", "scale"), [(1, 1), (7, 1), (7, 2**28 + 1), (1000, 1)])
def test_handles_ties_and_duplicates_across_tiles(spark, k, scale):
    rng = random.Random(8)
    rows = [
        (n, [scale * rng.randint(-1, 1) for _ in range(rng.randint(9, 11))])
        for n in range(200)
    ]
    rows += [(n, rows[0][1]) for n in range(200, 300)] + [rows[5]] * 3
    queries = rows[:300:10]
    top_k_df = top_k_by_inner_product(
        make_vectors_df(spark, queries * 2),
        make_vectors_df(spark, rows),
        k,
        block_width=3,
        rows_per_side=25,
    )
    assert collect_rows(top_k_df) == sorted(brute_force_search(queries, rows, k))


@pytest.mark.parametrize("scales", [(1, 1, 1, 2**31 + 1, 2**58 + 1), (2**31 + 1,)])
def test_handles_large_magnitude_queries_and_candidates(spark, scales):
    rng = random.Random(3)
    rows = [
        (n, [scales[n % len(scales)] * rng.randint(-3, 3) + n for _ in range(4)])
        for n in range(60)
    ]
    top_k_df = top_k_by_inner_product(
        make_vectors_df(spark, rows),
        make_vectors_df(spark, rows),
        20,
        block_width=2,
        rows_per_side=30,
    )
    assert collect_rows(top_k_df) == sorted(brute_force_search(rows, rows, 20))


def test_bounds_prune_most_candidates_when_leading_dimensions_dominate():
    matrix = (
        np.random.default_rng(9).normal(size=(5000, 64)) * 1000 * 0.9 ** np.arange(64)
    ).astype(np.int64)
    steps = ColumnarVectors(np.arange(5000), matrix, 8).survivors(
        np.arange(1, 5000), matrix[0], 10
    )
    assert len(steps[1][0]) < 250 and len(steps[-1][0]) == 10


def test_empty_input_or_only_self_match_returns_no_rows(spark):
    single_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert [
        top_k_by_inner_product(*inputs, 3).count()
        for inputs in [
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        ]
    ] == [0, 0, 0]
