import hashlib
import random
import re
from collections import defaultdict

import pytest

from gatewright.llm import decontamination, jobs
from gatewright.llm.decontamination import find_contamination
from gatewright.operators.frames import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import write_data_folder, collect_rows, sorted_rows


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        yield doc_id, len(words), len(hit_positions), len(matched_ids), digest, bool(
            hit_positions
        )


def benchmark(spark, items):
    return with_conflicting_columns(
        create_local_dataframe(spark, items, "item_id BIGINT, text STRING")
    )


def test_sample_report_matches_brute_force_ngram_search(spark, sample_dir):
    tables = read_parquet_rows(
        sample_dir, "documents", "doc_id", "text"
    ), read_parquet_rows(sample_dir, "benchmark", "item_id", "text")
    expected = sorted_rows(reference_contamination(*tables))
    assert any(row[-1] for row in expected)
    assert collect_rows(jobs.benchmark_contamination(spark, sample_dir)) == expected


@pytest.mark.parametrize("bitmap_words", [1, 2**20])
def test_handles_edge_cases_short_items_and_saturated_bitmap(
    spark, tmp_path, monkeypatch, either_size, bitmap_words
):
    monkeypatch.setattr(decontamination, "MAX_BITMAP_WORDS", bitmap_words)
    rng = random.Random(3)

    def make_random_text(word_count):
        return "".join(
            rng.choice(["a", "B", "é"]) + rng.choice([" ", ", ", "_"])
            for _ in range(word_count)
        )

    items = [(n, make_random_text(n)) for n in range(4, 25)]
    items += [
        (9, "ONE!"),
        (None, "34, 46"),
        (30, None),
        (31, "?!"),
        (32, generate_text(70, 905)),
        (100, generate_text(30, 908)),
    ] * 2
    rows = [
        *EDGE_CASE_ROWS,
        *[(n, make_random_text(rng.randrange(200))) for n in range(150)],
        (200, "34"),
        (201, "46"),
    ]
    data_dir = write_data_folder(
        tmp_path, documents=documents(spark, rows), benchmark=benchmark(spark, items)
    )
    assert collect_rows(jobs.benchmark_contamination(spark, data_dir)) == sorted_rows(
        reference_contamination(rows, items)
    )


def test_detects_spans_meeting_minimum_length_at_every_offset(spark):
    item = [f"w{n}" for n in range(30)]
    cases = [(size, offset) for size in (9, 10, 13) for offset in range(15)]
    rows = [
        (
            20 * size + offset,
            " ".join(["x"] * offset + item[offset : offset + size] + ["x"]),
        )
        for size, offset in cases
    ]
    matches_df = find_contamination(
        documents(spark, rows), benchmark(spark, [(7, " ".join(item))])
    ).where("n_hit > 0")
    expected = [
        (20 * size + offset, [(offset, offset + size)], [7])
        for size, offset in cases
        if size >= 10
    ]
    assert collect_rows(matches_df, "doc_id", "spans", "item_ids") == expected


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a b")])).count()
        == 0
    )
    uncontaminated_df = find_contamination(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    )
    assert collect_rows(uncontaminated_df, "n_words", "n_hit", "spans", "item_ids") == [
        (2, 0, [], [])
    ]
