import hashlib
import random

import pytest

from gatewright.llm import jobs
from gatewright.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_parquet_rows,
)
from tests.support import write_data_folder, collect_rows, sorted_rows


def reference_remove_passages(rows, window):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for pos in range(len(words) - window + 1):
            first_doc_ids.setdefault(b" ".join(words[pos : pos + window]), doc_id)
    for doc_id, words in tokenized:
        starts = range(0 if doc_id is None else len(words) - window + 1)
        duplicate_starts = [
            pos
            for pos in starts
            if first_doc_ids[b" ".join(words[pos : pos + window])] < doc_id
        ]
        removed = {pos + offset for pos in duplicate_starts for offset in range(window)}
        yield doc_id, len(words), len(removed), b" ".join(
            w for pos, w in enumerate(words) if pos not in removed
        ).decode()


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_cover_generates_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_repeated_passages_report_matches_brute_force(spark, sample_dir, tmp_path):
    passages = [generate_text(size, size, "bb") for size in (49, 50, 51, 130)]
    shifted = [
        f"{generate_text(offset, offset)} {passage} end{offset}"
        for passage in passages
        for offset in range(33)
    ]
    rows = [
        *read_parquet_rows(sample_dir, "documents", "doc_id", "text"),
        *EDGE_CASE_ROWS,
        *enumerate(shifted + passages, 3000),
    ]
    expected = [
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest())
        for row in reference_remove_passages(rows, 50)
    ]
    data_dir = write_data_folder(tmp_path, documents=documents(spark, rows))
    assert collect_rows(jobs.repeated_passages(spark, data_dir)) == sorted_rows(
        expected
    )


@pytest.mark.parametrize("window", [1, 5, 12, 50])
def test_removes_branching_and_overlapping_passages(spark, either_size, window):
    rng = random.Random(window)
    texts = [rng.choices("ab", k=150) for _ in range(3)] + [
        ["a"] * 120,
        ["a", "b"] * 60,
    ]
    while len(texts) < 120:
        parts = [
            rng.choice(texts)[rng.randrange(40) :][: rng.randrange(130)]
            for _ in range(2)
        ]
        texts.append([*parts[0], rng.choice("abA"), *parts[1]])
    rows = [(rng.choice([None, *range(100)]), " ".join(words)) for words in texts]
    cleaned_df = remove_repeated_passages(documents(spark, rows), window=window)
    assert collect_rows(
        cleaned_df, "doc_id", "n_words", "n_removed", "kept"
    ) == sorted_rows(reference_remove_passages(rows, window))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
