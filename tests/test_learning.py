from decimal import Decimal

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from gatewright import evaluate, load_rules
from gatewright.learning.jobs import learn_review_triage, learn_rules_from_history
from gatewright.learning.sql import REVIEW_LABELS
from gatewright.learning.triage import with_risk
from gatewright.sources.folder import DataFolder
from tests.support import (
    CHECKS,
    at,
    write_data_folder,
    connect_duckdb,
    collect_rows,
    sorted_rows,
    make_staging_table,
    table,
    collect_values,
)


@pytest.fixture(scope="module")
def triage(spark, sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("triage")
    return collect_rows(learn_review_triage(spark, sample_dir, str(output_dir))), max(
        (output_dir / "risk_models").iterdir()
    )


def test_risk_scores_rank_held_out_rejections_higher(sample_dir, triage):
    scored_rows = triage[0]
    labels = sorted_rows(connect_duckdb(sample_dir).sql(REVIEW_LABELS).fetchall())
    assert [row[:2] for row in scored_rows] == [label[:2] for label in labels]
    assert all(0 <= risk <= 1 for _, _, risk in scored_rows)

    held_out = [
        (row[2], label[2])
        for row, label in zip(scored_rows, labels, strict=True)
        if row[1] == "test"
    ]
    rejected, accepted = (
        [risk for risk, label in held_out if label == target_label]
        for target_label in (True, False)
    )
    roc_auc = sum(
        rejected_risk > accepted_risk
        for rejected_risk in rejected
        for accepted_risk in accepted
    ) / (len(rejected) * len(accepted))
    assert len(rejected) >= 50 and roc_auc >= 0.75


def test_held_out_labels_do_not_leak_into_risk_scores(
    spark, sample_dir, triage, tmp_path
):
    data = DataFolder(spark, sample_dir)
    flipped_reviews_df = data["reviews"].withColumn(
        "rejected", F.expr("rejected = (reviewed_at < '2024-03-01')")
    )
    modified_dir = write_data_folder(
        tmp_path, staging_payments=data["staging_payments"], reviews=flipped_reviews_df
    )
    risk_scores = [
        risk for _, _, risk in collect_rows(learn_review_triage(spark, modified_dir))
    ]
    assert risk_scores == pytest.approx([risk for _, _, risk in triage[0]], abs=1e-9)


def test_saved_model_scores_out_of_distribution_payments(spark, triage):
    outlier = {
        "feed": "new",
        "amount": Decimal("-999999999999.99"),
        "event_time": at("9999-01-01"),
    }
    scored_df = with_risk(
        make_staging_table(spark, "staging_payments", [{}, outlier]),
        PipelineModel.load(str(triage[1])),
    )
    assert [0 <= risk <= 1 for risk in collect_values(scored_df, "risk")] == [
        True,
        True,
    ]


def test_risk_defaults_to_half_without_training_reviews(spark, tmp_path):
    reviews_df = table(
        spark,
        "reviews",
        [{"record_id": 1, "reviewed_at": at("2024-03-01"), "rejected": True}],
    )
    payments_df = make_staging_table(
        spark, "staging_payments", [{"record_id": key} for key in (1, 2, None)]
    )
    scored_df = learn_review_triage(
        spark,
        write_data_folder(tmp_path, staging_payments=payments_df, reviews=reviews_df),
    )
    assert collect_rows(scored_df) == [(1, "test", 0.5), (2, "unreviewed", 0.5)]


def test_suggested_rules_start_inactive_and_find_predicted_failures_when_activated(
    spark, tiny_dir, tmp_path
):
    data = DataFolder(spark, tiny_dir)
    suggestions_df = learn_rules_from_history(spark, tiny_dir, str(tmp_path))
    saved_rules_df = spark.read.parquet(str(tmp_path / "suggested_rules"))
    assert saved_rules_df.schema == data["check_rules"].schema and set(
        collect_values(saved_rules_df, "active")
    ) == {False}

    active_rules = load_rules(
        saved_rules_df.withColumn("active", F.lit(True)), data["check_catalog"]
    )
    failure_counts = evaluate(
        data["staging_payments"], active_rules, key="ingest_id"
    ).failed_keys
    assert {
        (rule.target_column, rule.check_id): failure_counts[rule.rule_id]
        for rule in active_rules
    } == {
        (row.column_name, CHECKS[row.check_kind].check_id): row.train_failures
        + row.test_failures
        for row in suggestions_df.collect()
    }


def test_no_rule_is_suggested_for_column_without_training_values(
    spark, tiny_dir, tmp_path
):
    held_out = {
        "loaded_at": at("2024-03-01"),
        "amount": Decimal(2),
        "status": "new",
        "feed": "other",
    }
    rows = [{"fee": Decimal(1)}, held_out]
    catalog_df = DataFolder(spark, tiny_dir)["check_catalog"]
    data_dir = write_data_folder(
        tmp_path,
        staging_payments=make_staging_table(spark, "staging_payments", rows),
        check_catalog=catalog_df,
    )
    assert collect_rows(learn_rules_from_history(spark, data_dir)) == [
        ("fee", "range", 1, 1, None, 0, 0),
        ("feed", "allowed_values", None, None, "shop", 0, 1),
    ]
