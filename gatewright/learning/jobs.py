"""Learning jobs configured for the payments and audit log tables of a data folder."""

from __future__ import annotations

import logging
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewright.functions.times import timestamp_literal, seconds_between
from gatewright.learning import outliers, suggestions, triage
from gatewright.learning.thresholds import fit_thresholds
from gatewright.operators.frames import union_all
from gatewright.plans.checks import KEY
from gatewright.sources.folder import DataFolder
from gatewright.sources.scratch import resolve_output_folder, materialize
from gatewright.sources.tables import FolderTable

logger = logging.getLogger(__name__)

# Train/test cutoffs: data before these dates is used for training, and the rest is held out.
PAYMENTS_TEST_FROM = date(2024, 3, 1)
LOG_TEST_FROM = date(2023, 12, 15)

MONEY_COLUMNS = ("amount", "fee", "net_amount")
CODE_COLUMNS = ("feed", "status", "currency")
EXPECTED_COLUMNS = (
    "account_id",
    "event_time",
    "currency",
    "amount",
    "invoice_ref",
    "memo",
)


def learn_rules_from_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: date = PAYMENTS_TEST_FROM,
) -> DataFrame:
    """Suggest payment rules from earlier loads, store them as inactive rules, and evaluate them on later loads."""
    data = DataFolder(spark, data_dir)
    value_cols = (*MONEY_COLUMNS, *CODE_COLUMNS)
    # The other columns only need null checks, so reduce them to flags to avoid shuffling their values.
    presence_flags = [
        F.when(F.col(name).isNotNull(), True).alias(name)
        for name in EXPECTED_COLUMNS
        if name not in value_cols
    ]
    is_training = (F.col("loaded_at") < timestamp_literal(test_from)).alias(
        "is_training"
    )
    history = (
        data["staging_payments"]
        .select("ingest_id", is_training, *value_cols, *presence_flags)
        .distinct()
    )
    history = materialize(history.drop("ingest_id"), "history")
    suggestion_dfs = [
        suggestions.suggest_not_null(history, EXPECTED_COLUMNS),
        suggestions.suggest_ranges(history, MONEY_COLUMNS),
        suggestions.suggest_allowed_values(history, CODE_COLUMNS),
    ]
    all_suggestions = materialize(union_all(suggestion_dfs), "suggestions")
    rules = suggestions.to_inactive_rules(
        all_suggestions, data["check_catalog"], "payments_suggested", "staging_payments"
    )
    FolderTable(resolve_output_folder(spark, output_dir) / "suggested_rules").replace(
        rules
    )
    return all_suggestions.withColumn("allowed", F.array_join("allowed", ",")).select(
        "column_name",
        "check_kind",
        "low_bound",
        "high_bound",
        "allowed",
        "train_failures",
        "test_failures",
    )


def learn_thresholds(
    spark: SparkSession, data_dir: str, test_from: date = LOG_TEST_FROM
) -> DataFrame:
    """Learn a threshold for each logged rule, and compare its alarms with the logged ones."""
    return fit_thresholds(DataFolder(spark, data_dir)["audit_log"], test_from)


def learn_joint_outliers(
    spark: SparkSession, data_dir: str, test_from: date = PAYMENTS_TEST_FROM
) -> DataFrame:
    """Fit each feed's joint distribution of amount and ingestion delay, and score later payments against it."""
    loaded_at = F.col("loaded_at")
    event_time = F.col("event_time")
    payments = DataFolder(spark, data_dir)["staging_payments"].where(
        (F.col("amount") > 0) & (event_time < loaded_at)
    )
    features = [
        F.ln("amount").alias("x"),
        F.ln(seconds_between(event_time, loaded_at)).alias("y"),
    ]
    train_df = (
        payments.where(loaded_at < timestamp_literal(test_from))
        .select("ingest_id", "feed", *features)
        .distinct()
    )
    test_df = payments.where(loaded_at >= timestamp_literal(test_from)).select(
        "ingest_id", KEY, "feed", *features
    )
    return (
        outliers.score_points(test_df, outliers.fit_gaussians(train_df, "feed"), "feed")
        .drop("x", "y")
        .distinct()
    )


def learn_review_triage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: date = PAYMENTS_TEST_FROM,
) -> DataFrame:
    """Train a model on earlier reviews, and score every payment's risk of rejection.

    Each model is saved under ``risk_models``; load one with ``PipelineModel.load`` to score later loads.
    """
    data = DataFolder(spark, data_dir)
    is_training = F.col("reviewed_at") < timestamp_literal(test_from)
    latest_train_label = F.max_by(
        "rejected", F.when(is_training, F.struct("reviewed_at", "review_id"))
    )
    split = F.when(F.bool_or(is_training), "train").otherwise("test")
    labelled_reviews = data["reviews"].dropna(subset=["rejected"])
    labels = labelled_reviews.groupBy(KEY).agg(
        latest_train_label.alias("rejected"), split.alias("data_split")
    )
    latest_payments = data.newest("staging_payments", *triage.INPUT_COLUMNS).dropna(
        subset=[KEY]
    )
    payments = materialize(
        latest_payments.join(labels, KEY, "left").fillna({"data_split": "unreviewed"}),
        "payments",
    )

    train_df = payments.where("data_split = 'train'")
    num_examples, num_rejected = train_df.agg(
        F.count("*"), F.count_if("rejected")
    ).first()
    if num_rejected in (0, num_examples):
        logger.warning(
            "No model can be trained without both kinds of decision; all payments get the same risk"
        )
        return payments.select(
            KEY,
            "data_split",
            F.lit((num_rejected + 1) / (num_examples + 2)).alias("risk"),
        )
    model = triage.train_risk_model(train_df)
    model.save(
        str(
            resolve_output_folder(spark, output_dir)
            / "risk_models"
            / f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        )
    )
    return triage.with_risk(payments, model).select(KEY, "data_split", "risk")
