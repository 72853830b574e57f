import math
from collections import Counter, defaultdict
from functools import cache

import pytest

from gatewright.llm import jobs, kneser_ney
from gatewright.llm.quality import compute_language_thresholds, score_by_perplexity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_parquet_rows,
)
from tests.support import collect_rows, sorted_rows


class ReferenceKneserNeyModel:
    """Reference implementation of interpolated modified Kneser-Ney, following its recursive definition."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(gram for text in texts for gram in self.grams(text))
        for length in range(order, 0, -1):
            n = Counter(counts.values())
            if all(n[k] for k in (1, 2, 3, 4)):
                estimates = [
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ]
                if min(estimates) > 0:
                    self.discounts[length] = estimates
            for gram, count in counts.items():
                self.followers[gram[:-1]][gram[-1]] = count
            counts = Counter(gram[1:] for gram in counts)
        self.probability = cache(self._probability)

    def grams(self, text):
        padded = b"\xfe" * (self.order - 1) + text.encode() + b"\xff"
        return [
            padded[start : start + self.order]
            for start in range(len(padded) - self.order + 1)
        ]

    def perplexity(self, text):
        grams = self.grams(text)
        return 2 ** (
            -sum(math.log2(self.probability(gram)) for gram in grams) / len(grams)
        )

    def _probability(self, gram):
        if not gram:
            return 1 / 255
        lower_order_prob = self.probability(gram[1:])
        next_counts = self.followers.get(gram[:-1])
        if not next_counts:
            return lower_order_prob
        discounts = [0, *self.discounts.get(len(gram), (0.5, 1, 1.5))]
        count = next_counts.get(gram[-1], 0)
        backoff_mass = sum(discounts[min(n, 3)] for n in next_counts.values())
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(next_counts.values())


@pytest.mark.parametrize("order", [1, 3, 5, 7])
def test_perplexities_match_reference_model(spark, tiny_dir, as_if_large, order):
    sample = read_parquet_rows(tiny_dir, "documents", "doc_id", "text", "lang")[:60]
    train_rows = [*sample[:30], (1, None), (2, "")]
    rows = [*sample[25:], *EDGE_CASE_ROWS]
    model = ReferenceKneserNeyModel([row[1] for row in train_rows if row[1]], order)
    assert order == 1 or order in model.discounts
    for context in (b"\xfe" * 7, b" of the", b"unseen!"):
        grams = [
            (context + bytes([symbol]))[-order:]
            for symbol in range(256)
            if symbol != 0xFE
        ]
        assert sum(map(model.probability, grams)) == pytest.approx(1)

    scored_df = score_by_perplexity(
        documents(spark, rows),
        documents(spark, train_rows),
        order=order,
        block_bytes=100_000,
    )
    expected = sorted_rows(
        (row[0], model.perplexity(row[1]) if row[1] else None) for row in rows
    )
    expected_approx = [
        (doc_id, value and pytest.approx(value, abs=1e-4, rel=1e-9))
        for doc_id, value in expected
    ]
    assert collect_rows(scored_df, "doc_id", "perplexity") == expected_approx


def test_per_language_percentile_threshold_keeps_high_quality_text(spark, sample_dir):
    rows = jobs.perplexity_ratings(spark, sample_dir).collect()
    for lang in {row.lang for row in rows}:
        scores = sorted(row.perplexity for row in rows if row.lang == lang)
        assert {row.threshold for row in rows if row.lang == lang} == {
            scores[math.ceil(0.9 * len(scores)) - 1]
        }
    assert all(row.keep == (row.perplexity <= row.threshold) for row in rows)
    labels = dict(read_parquet_rows(sample_dir, "labels", "doc_id", "quality"))
    retained_counts = Counter(
        labels[row.doc_id] for row in rows if row.keep and row.doc_id in labels
    )
    label_counts = Counter(labels.values())
    assert (
        retained_counts[1] > 0.97 * label_counts[1]
        and retained_counts[0] < 0.5 * label_counts[0]
    )


def test_keeps_ties_and_rejects_null_or_empty_text(spark, either_size):
    clean_text, junk_text = generate_text(50, 1), "#?* " * 50
    rows = [
        (1, clean_text),
        (2, clean_text),
        (2, clean_text),
        (3, junk_text),
        (4, junk_text, "bb"),
        (5, None, "cc"),
        (6, "", "bb"),
    ]
    scored_df = score_by_perplexity(
        documents(spark, rows),
        documents(spark, [(0, generate_text(500, 0))]),
        order=2,
        keep_share=0.25,
    )
    assert collect_rows(scored_df.where("keep"), "doc_id") == [
        (1,),
        (2,),
        (2,),
        (4,),
    ] and scored_df.count() == len(rows)


@pytest.mark.parametrize(
    ("share", "kept"), [(0.0, 1), (0.07, 7), (0.55, 55), (1 / 3, 34), (1.0, 100)]
)
def test_thresholds_are_exact_across_and_within_bins(spark, as_if_large, share, kept):
    multi_bin_df = spark.range(100).selectExpr(
        "'aa' AS lang", "double(id + 1) AS perplexity"
    )
    narrow_range_df = multi_bin_df.selectExpr("NULL", "perplexity + 3000")
    unscored_df = multi_bin_df.selectExpr("explode(array('aa', 'bb'))", "NULL")
    thresholds_df = compute_language_thresholds(
        multi_bin_df.union(narrow_range_df).union(unscored_df), share
    )
    assert collect_rows(thresholds_df) == [(None, kept + 3000), ("aa", kept)]


def test_handles_empty_documents_or_training_data(spark):
    docs_df = documents(spark, [(1, "text")])
    empty_df = documents(spark, [])
    assert collect_rows(
        score_by_perplexity(docs_df, empty_df, order=2), "perplexity", "keep"
    ) == [(255.0, True)]
    assert score_by_perplexity(empty_df, docs_df, order=2).count() == 0


def test_ngram_counts_are_preserved_when_buffer_flushes_early(monkeypatch):
    monkeypatch.setattr(kneser_ney, "_PENDING_GRAMS", 300)
    texts = [generate_text(40, seed) for seed in range(20)]
    counts = Counter()
    tables = list(kneser_ney.count_ngrams(([text.encode()] for text in texts), 3))
    for table in tables:
        counts.update(dict(zip(*table.to_pydict().values())))
    assert len(tables) > 1 and counts.total() == sum(len(text) + 2 for text in texts)
