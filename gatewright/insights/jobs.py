"""Jobs that run the rule reports on the payments in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewright.functions.times import month_of
from gatewright.insights import (
    backlog,
    precision,
    redundancy,
    rollup,
    sampling,
    segments,
    what_if,
)
from gatewright.operators.dedup import deduplicate_by_key
from gatewright.plans.checks import KEY
from gatewright.plans.rules import RuleSet
from gatewright.plans.verdicts import evaluate_keys, evaluate_rows
from gatewright.sources.folder import VERSION_ORDER, DataFolder
from gatewright.sources.scratch import resolve_output_folder
from gatewright.sources.tables import FolderTable


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap in failing keys between rules to find redundant rules and correlated failures."""
    return redundancy.overlap(
        *DataFolder(spark, data_dir).judge("staging_payments", "payments")
    )


def rule_sole_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hard rule, count the keys and rows that would leave quarantine if it became soft."""
    return redundancy.count_exclusive_failures(
        *_get_hard_rule_verdicts(spark, data_dir)
    )


def minimal_rule_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a small set of hard rules that covers all quarantined keys, largest contribution first."""
    return redundancy.compute_greedy_cover(*_get_hard_rule_verdicts(spark, data_dir))


def rule_review_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the manual review rejection rate of each rule's failing keys, as a guide to its severity."""
    data = DataFolder(spark, data_dir)
    reviews_df = data["reviews"].dropna(subset=["rejected"])
    decisions_df = deduplicate_by_key(
        reviews_df, [KEY], newest_by=["reviewed_at", "review_id"], columns=["rejected"]
    )
    return precision.compute_rule_precision(
        *data.judge("staging_payments", "payments"), decisions_df
    )


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys that the proposed payment rules would release or newly quarantine, and any broken rules."""
    data = DataFolder(spark, data_dir)
    current = data.rules("payments")
    proposed = data.rules("payments_next")
    return what_if.compute_rule_change_impact(
        data["staging_payments"], current, proposed, data, report_broken=True
    )


def quarantine_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of payments held in quarantine, released, and held for over a week."""
    data = DataFolder(spark, data_dir)
    row_verdicts_df = evaluate_rows(
        data["staging_payments"], data.rules("payments").row_level.hard
    )
    return backlog.compute_daily_backlog(row_verdicts_df, VERSION_ORDER, overdue_days=7)


def dedup_mode_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys whose outcome depends on whether all their rows are checked or only the latest."""
    data = DataFolder(spark, data_dir)
    return what_if.compute_dedup_impact(
        data["staging_payments"], data.rules("payments"), VERSION_ORDER, data
    )


def segment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize verdicts by feed and load month, with subtotals and a grand total."""
    data = DataFolder(spark, data_dir)
    verdicts_df, _ = data.judge("staging_payments", "payments")
    dimensions = {"feed": F.col("feed"), "load_month": month_of(F.col("loaded_at"))}
    return segments.build_segment_scorecard(
        data["staging_payments"], verdicts_df, dimensions
    )


def failure_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the currencies and statuses in each feed where a rule fails at least twice as often as overall."""
    data = DataFolder(spark, data_dir)
    rules = data.rules("payments").row_level
    row_verdicts_df = evaluate_rows(data["staging_payments"], rules)
    return segments.find_root_causes(
        row_verdicts_df,
        rules,
        "ingest_id",
        "feed",
        ["currency", "status"],
        min_failures=5,
        min_lift=2,
    )


def failure_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 20 failing keys per rule for manual review."""
    return sampling.sample_failures(
        *DataFolder(spark, data_dir).judge("staging_payments", "payments"), size=20
    )


def approx_gate_by_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each row-level rule's failure rate from a 10% sample of the keys."""
    data = DataFolder(spark, data_dir)
    return sampling.estimate_failure_rates(
        data["staging_payments"], data.rules("payments").row_level, one_in=10
    )


def approx_failed_key_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write key sketches per load day and use them to estimate failing keys over a rolling 7-day window."""
    data = DataFolder(spark, data_dir)
    sketch_table = FolderTable(
        resolve_output_folder(spark, output_dir) / "daily_key_sketches"
    )
    sketch_table.replace(
        rollup.build_daily_sketches(
            evaluate_rows(
                data["staging_payments"], data.rules("payments").row_level.hard
            )
        )
    )
    return rollup.estimate_rolling_key_counts(sketch_table.read(), days=7)


def _get_hard_rule_verdicts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, RuleSet]:
    data = DataFolder(spark, data_dir)
    rules = data.rules("payments").hard
    return evaluate_keys(data["staging_payments"], rules, lookups=data), rules
