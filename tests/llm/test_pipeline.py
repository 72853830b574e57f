import pytest

import corpus_pipeline
from gatewright import Ledger
from gatewright.operators.frames import create_local_dataframe
from gatewright.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    read_parquet_rows,
)
from tests.support import write_data_folder, collect_rows, collect_values

BENCHMARK_TEXT = generate_text(30, "exam")


@pytest.fixture
def data(spark, tmp_path):
    return write_data_folder(
        tmp_path,
        benchmark=create_local_dataframe(
            spark, [(1, BENCHMARK_TEXT)], "item_id BIGINT, text STRING"
        ),
    )


def collect_stage_results(spark, docs_df, data_dir):
    results, input_dtypes = [], docs_df.dtypes
    for name, step in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(step(spark, docs_df, data_dir), name)
        results.append(docs_df)
    return results


def test_each_stage_removes_targeted_content_and_keeps_clean_documents(
    spark, data, either_size
):
    clean_rows = [
        (n, generate_text(2000, n, lang), lang, "site")
        for n, lang in enumerate([*SYLLABLES] * 4)
    ]
    secret_template = f"{generate_text(100, 50)} password=%s {generate_text(100, 51)}"
    dirty_rows = [
        (20, "123 456", "aa"),
        (21, clean_rows[0][1], "aa"),
        (22, clean_rows[1][1] + " ei", "bb"),
        (23, f"{generate_text(100, 52)} {BENCHMARK_TEXT}", "aa"),
        # This is a fake password, used only for testing.
        (24, secret_template % "k9Lm2Qx7vB4nR8", "aa"),
    ]
    results = collect_stage_results(
        spark, documents(spark, clean_rows + dirty_rows), data
    )
    remaining_ids = [[21, 22, 23, 24], [23, 24], [24], [24], [24]]
    assert [sorted(set(collect_values(df, "doc_id"))) for df in results] == [
        [*range(12), *ids] for ids in remaining_ids
    ]
    texts = [*(row[:2] for row in clean_rows), (24, secret_template % "[REDACTED]")]
    assert collect_rows(results[3], "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in texts
    ]


@pytest.mark.parametrize("step", [step for _, step in corpus_pipeline.STAGES])
def test_stage_handles_edge_cases_and_empty_input(spark, data, step):
    labelled = [
        (n, generate_text(300, n, lang), lang) for n, lang in enumerate(SYLLABLES)
    ]
    assert {0, 1, 2, 905, 908} <= set(
        collect_values(
            step(spark, documents(spark, labelled + EDGE_CASE_ROWS), data), "doc_id"
        )
    )
    assert step(spark, documents(spark, []), data).count() == 0


def test_run_persists_cleaned_documents_and_is_idempotent(
    spark, folder, tmp_path, data
):
    clean_rows = [
        (n, generate_text(300, n, lang), lang) for n, lang in enumerate(SYLLABLES)
    ]
    write_data_folder(
        tmp_path, documents=documents(spark, [*clean_rows, (9, clean_rows[0][1], "aa")])
    )
    plans = [
        collect_rows(corpus_pipeline.run(spark, data, str(folder / "prepared")))
        for _ in range(2)
    ]
    ledger = Ledger(folder / "prepared")
    assert plans[0] == plans[1] and len(ledger.commits) == len(corpus_pipeline.STAGES)
    assert (
        collect_rows(ledger.table("secret_scan").read(), "doc_id", "text", "lang")
        == clean_rows
    )


def test_run_packs_most_sample_documents_without_duplicates(spark, tiny_dir):
    texts = dict(read_parquet_rows(tiny_dir, "documents", "doc_id", "text"))
    packed = [
        texts[doc_id]
        for doc_id in collect_values(
            corpus_pipeline.run(spark, tiny_dir).where("piece = 0"), "doc_id"
        )
    ]
    assert len(set(packed)) == len(packed) > 0.85 * len(texts)
