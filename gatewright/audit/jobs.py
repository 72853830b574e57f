"""Jobs that run the audit reports on a data folder's audit log."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from gatewright.audit import history
from gatewright.audit.compaction import compact_log, read_monthly_history
from gatewright.audit.integrity import find_log_problems
from gatewright.sources.folder import DataFolder
from gatewright.sources.scratch import resolve_output_folder

KEEP_DETAIL_FROM = date(2023, 12, 1)


def audit_batch_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each past run."""
    return history.build_batch_scorecard(DataFolder(spark, data_dir)["audit_log"])


def audit_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each logged rule's latest status and whether it lags the latest run by more than 48 hours."""
    return history.get_latest_status(
        DataFolder(spark, data_dir)["audit_log"], overdue_after=timedelta(hours=48)
    )


def audit_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each logged rule's week-over-week failure rate."""
    return history.compute_weekly_trend(DataFolder(spark, data_dir)["audit_log"])


def audit_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each rule's consecutive failing runs into incidents with a start, run count and recovery time."""
    return history.find_failure_streaks(DataFolder(spark, data_dir)["audit_log"])


def audit_slow_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three slowest rules per source and their share of its total execution time."""
    return history.find_slowest_rules(
        DataFolder(spark, data_dir)["audit_log"], per_table=3
    )


def audit_log_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log rows that are duplicates or have invalid counts, an inconsistent status or an unknown check."""
    data = DataFolder(spark, data_dir)
    return find_log_problems(data["audit_log"], data["check_catalog"])


def audit_log_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_from: date = KEEP_DETAIL_FROM,
) -> DataFrame:
    """Compact a working copy of the log and return its monthly metrics."""
    log = DataFolder(spark, data_dir).ledger_copy(
        "audit_log", resolve_output_folder(spark, output_dir)
    )
    compact_log(log, keep_from)
    return read_monthly_history(log)
