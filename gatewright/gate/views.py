"""Individual gate steps exposed as jobs on a data folder, for previewing a run."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewright.functions.grading import failed_percent
from gatewright.gate.evaluation import Evaluation, evaluate
from gatewright.gate.log import AUDIT_FIELDS, Batch, audit_rows
from gatewright.gate.run import GateRun, publish
from gatewright.gate.targets import (
    Targets,
    create_schema,
    destination,
    union_with_destination,
)
from gatewright.operators.dedup import deduplicate_by_key
from gatewright.plans.checks import KEY
from gatewright.plans.preflight import preflight
from gatewright.plans.rules import Rule, RuleSet
from gatewright.plans.verdicts import (
    CLEAN,
    SOFT_ONLY,
    failed_rules,
    summarize_rule_results,
    evaluate_keys,
    tally,
)
from gatewright.sources.folder import VERSION_ORDER, DataFolder
from gatewright.sources.scratch import resolve_output_folder
from gatewright.sources.tables import conform_to_schema


def rule_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's preflight state and rendered SQL."""
    data = DataFolder(spark, data_dir)
    preflight_df = preflight(data["check_rules"], data["check_catalog"])
    return preflight_df.select(
        "rule_id", "rule_set", "rule_state", "missing_names", "filled_sql"
    )


# Payments


def key_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each payment key as quarantined, soft_only or clean, with its failure counts."""
    verdicts_df, _ = DataFolder(spark, data_dir).judge("staging_payments", "payments")
    return verdicts_df.select(KEY, "hard_failures", "soft_failures", "verdict")


def rule_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per payment key and failed rule, with the severity."""
    return failed_rules(
        *DataFolder(spark, data_dir).judge("staging_payments", "payments")
    )


def threshold_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment rule's failure percentage, threshold and resulting status."""
    verdicts_df, rules = DataFolder(spark, data_dir).judge(
        "staging_payments", "payments"
    )
    fail_pct = failed_percent(F.col("failed_rows"), F.col("total_rows")).alias(
        "fail_pct"
    )
    return summarize_rule_results(tally(verdicts_df, rules), rules).select(
        "rule_id", fail_pct, "threshold", "status"
    )


def key_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct payment keys with their row counts. All failure rates are relative to these keys."""
    return evaluate_keys(
        DataFolder(spark, data_dir)["staging_payments"], RuleSet()
    ).select(KEY, "row_count")


def dedup_source_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest payment row per key, with the key's row count before deduplication."""
    columns = ("ingest_id", "loaded_at", "account_id", "status", "currency", "amount")
    payments_df = DataFolder(spark, data_dir)["staging_payments"]
    latest_df = deduplicate_by_key(
        payments_df,
        [KEY],
        newest_by=VERSION_ORDER,
        columns=columns,
        count_as="source_rows",
    )
    return latest_df.select(KEY, "source_rows", *columns)


# People


def check_templated_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failing person keys for each rule whose template needs only a table and a column."""
    return _get_people_failures(spark, data_dir, lambda rule: not rule.check_params)


def check_parameterized_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failing person keys for each rule with template parameters."""
    return _get_people_failures(spark, data_dir, lambda rule: bool(rule.check_params))


def distinct_failed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct failing person keys for each cross-row rule."""
    return _get_people_failures(spark, data_dir, lambda rule: not rule.row_level)


def rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, passed and failed person keys for each rule."""
    verdicts_df, rules = DataFolder(spark, data_dir).judge("staging_people", "people")
    return summarize_rule_results(tally(verdicts_df, rules), rules).select(
        "rule_id", "total_rows", "passed_rows", "failed_rows"
    )


def failed_keys_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failing person keys by severity. A key can appear under both hard and soft."""
    severities_sql = "array(if(hard_failures > 0, 'hard', NULL), if(soft_failures > 0, 'soft', NULL))"
    exploded_df = _get_people_verdicts(spark, data_dir).selectExpr(
        f"explode({severities_sql}) AS severity", KEY
    )
    return exploded_df.where("severity IS NOT NULL")


def any_failed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the person keys that fail at least one rule."""
    return (
        _get_people_verdicts(spark, data_dir)
        .where(F.col("verdict") != CLEAN)
        .select(KEY)
    )


def soft_only_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the person keys that fail only soft rules and so still pass."""
    return (
        _get_people_verdicts(spark, data_dir)
        .where(F.col("verdict") == SOFT_ONLY)
        .select(KEY)
    )


def clean_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the person keys that pass every rule."""
    return (
        _get_people_verdicts(spark, data_dir)
        .where(F.col("verdict") == CLEAN)
        .select(KEY)
    )


def classify_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the destination that each person key would be routed to."""
    return _get_people_verdicts(spark, data_dir).select(
        KEY, destination().alias("destination")
    )


def dedup_output_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each person based on all of their versions, then keep only the latest version."""
    data = DataFolder(spark, data_dir)
    evaluation = evaluate(
        data["staging_people"], data.rules("people").hard, lookups=data
    )
    routed_df = union_with_destination(evaluation.passed(), evaluation.quarantined())
    return deduplicate_by_key(
        routed_df, [KEY], newest_by=VERSION_ORDER, columns=["ingest_id", "destination"]
    )


def _get_people_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).judge("staging_people", "people")[0]


def _get_people_failures(
    spark: SparkSession, data_dir: str, rule_filter: Callable[[Rule], bool]
) -> DataFrame:
    data = DataFolder(spark, data_dir)
    rules = data.rules("people").where(rule_filter)
    return failed_rules(
        evaluate_keys(data["staging_people"], rules, lookups=data), rules
    ).select("rule_id", KEY)


# Orders


def route_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order failure tagged as hard or soft, regardless of the rule's overall status."""
    return failed_rules(
        *DataFolder(spark, data_dir).judge("orders", "orders", key="o_orderkey")
    )


def passed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that pass every hard rule."""
    return _evaluate_orders(spark, data_dir).passed()


def quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that fail at least one hard rule."""
    return _evaluate_orders(spark, data_dir).quarantined()


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that a run would pass and quarantine."""
    return (
        GateRun(Batch(), _evaluate_orders(spark, data_dir))
        .summary_frame(spark)
        .drop("batch_id")
    )


def audit_log_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the audit rows that publishing the orders to ``output_dir`` would append."""
    evaluation = _evaluate_orders(spark, data_dir)
    targets = Targets.in_folder(resolve_output_folder(spark, output_dir))
    return audit_rows(evaluation.grades(), Batch(), targets, evaluation.seconds)


def conform_log_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Conform the order audit rows to the data folder's audit log schema, excluding ``log_id``."""
    return conform_to_schema(
        audit_log_rows(spark, data_dir, output_dir),
        DataFolder(spark, data_dir)["audit_log"].schema,
    )


def write_split_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the orders to the passed and quarantine catalog tables, and read both back."""
    targets = Targets.in_schema(
        spark, create_schema(resolve_output_folder(spark, output_dir))
    )
    publish(_evaluate_orders(spark, data_dir), targets)
    return targets.read_outputs()


def append_log_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the orders with a catalog log seeded from the data folder, and return the new audit rows."""
    targets = Targets.in_schema(
        spark, create_schema(resolve_output_folder(spark, output_dir))
    )
    if not targets.log.exists():
        targets.log.replace(DataFolder(spark, data_dir)["audit_log"])
    run = publish(_evaluate_orders(spark, data_dir), targets)
    return (
        targets.log.read()
        .where(F.col("batch_id") == run.batch.batch_id)
        .select(*AUDIT_FIELDS)
    )


def _evaluate_orders(spark: SparkSession, data_dir: str) -> Evaluation:
    data = DataFolder(spark, data_dir)
    return evaluate(
        data["orders"], data.rules("orders"), key="o_orderkey", lookups=data
    )
