from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatewright.llm import jobs
from gatewright.llm.packing import (
    materialize_batches,
    compute_bucket_boundaries,
    plan_batches,
)
from gatewright.llm.tokens import Tokenizer
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_parquet_rows,
)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer(spark)


def padded_size(histogram, boundaries):
    return sum(
        count * min(edge for edge in boundaries if edge >= length)
        for length, count in histogram.items()
    )


def assert_valid_batch_plan(plan, bucket_count, token_budget):
    histogram = Counter(row.n_tokens for row in plan)
    assert sum(row.padded_length for row in plan) == padded_size(
        histogram, compute_bucket_boundaries(histogram, bucket_count)
    )
    batches = defaultdict(list)
    for row in plan:
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    partial_batch_counts = Counter()
    for rows in batches.values():
        ((bucket, padded_length),) = {(row.bucket, row.padded_length) for row in rows}
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
        assert (
            all(row.n_tokens <= padded_length for row in rows)
            and len(rows) * padded_length <= token_budget
        )
        partial_batch_counts[bucket] += (len(rows) + 1) * padded_length <= token_budget
    assert max(partial_batch_counts.values()) <= 1


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 1000), min_size=1, max_size=11),
    st.integers(1, 5),
)
def test_bucket_boundaries_minimize_padding(histogram, bucket_count):
    *shorter, longest = sorted(histogram)
    candidates = combinations(shorter, min(bucket_count - 1, len(shorter)))
    boundaries = compute_bucket_boundaries(histogram, bucket_count)
    assert len(boundaries) <= bucket_count
    assert padded_size(histogram, boundaries) == min(
        padded_size(histogram, [*edges, longest]) for edges in candidates
    )


def test_batch_plan_covers_every_sample_token(spark, sample_dir, tokenizer):
    plan = jobs.length_bucket_batches(spark, sample_dir).collect()
    token_counts = Counter()
    assert_valid_batch_plan(plan, 16, 65_536)
    for row in plan:
        token_counts[row.doc_id] += row.n_tokens
    encode = tokenizer.encoding.encode_ordinary
    rows = read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    assert token_counts == {doc_id: len(encode(text)) + 1 for doc_id, text in rows}


def test_materialized_batches_match_tokenized_documents(spark, tokenizer, either_size):
    rows = [
        *EDGE_CASE_ROWS,
        *[(n, generate_text(n, n)) for n in range(60)],
        *[(n, "same length") for n in range(100, 140)],
    ]
    docs_df = documents(spark, rows)
    plan_df = plan_batches(
        docs_df, tokenizer, max_length=128, bucket_count=4, token_budget=1000
    )
    assert_valid_batch_plan(plan_df.collect(), 4, 1000)

    sequences = Counter()
    for batch in materialize_batches(docs_df, plan_df, tokenizer).collect():
        assert len(set(map(len, batch.input_ids))) == 1
        for ids, length in zip(batch.input_ids, batch.lengths, strict=True):
            assert set(ids[length:]) <= {tokenizer.padding}
            sequences[tuple(ids[:length])] += 1
    encode = tokenizer.encode
    decode = tokenizer.encoding.decode
    encoded = [encode((text or "").encode()) for _, text in rows]
    assert [decode(ids[:-1]) for ids in encoded] == [text or "" for _, text in rows]
    assert sequences == Counter(
        tuple(ids[start : start + 128])
        for ids in encoded
        for start in range(0, len(ids), 128)
    )


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert plan_batches(documents(spark, []), tokenizer).count() == 0


def test_rejects_token_budget_below_max_length(spark, tokenizer):
    with pytest.raises(ValueError, match="room"):
        plan_batches(documents(spark, []), tokenizer, max_length=100, token_budget=99)
