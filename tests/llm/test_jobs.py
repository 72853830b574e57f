"""Tests that compare the corpus reports with their reference SQL and run them through the CLI."""

import pytest

from gatewright.llm import jobs, sql
from gatewright.llm.__main__ import main
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (jobs.benchmark_contamination, sql.BENCHMARK_CONTAMINATION),
        (jobs.repeated_passages, sql.REPEATED_PASSAGES),
    ],
    ids=["contamination", "passages"],
)
def test_word_level_report_matches_reference_sql(spark, sample_dir, job, expected):
    rows = assert_matches_sql(job(spark, sample_dir), expected, sample_dir)
    assert {row[2] > 0 for row in rows} == {False, True}


def test_cli_writes_nearest_embeddings_report(spark, sample_dir, tmp_path):
    assert (
        main(
            [
                "nearest_embeddings",
                "--data-dir",
                sample_dir,
                "--output-dir",
                str(tmp_path),
            ],
            spark,
        )
        == 0
    )
    report_df = spark.read.parquet(f"{tmp_path}/reports/nearest_embeddings")
    assert assert_matches_sql(report_df, sql.NEAREST_EMBEDDINGS, sample_dir)


def test_cli_returns_nonzero_exit_code_for_missing_table(spark, tmp_path):
    assert main(["balanced_shards", "--data-dir", str(tmp_path)], spark) == 1
