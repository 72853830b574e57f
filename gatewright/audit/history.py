"""Run history reports built from the audit log.

A *series* is the history of one logged rule: the rows that share table, column and check.
"""

from __future__ import annotations

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatewright.functions.grading import FAIL, failed_percent
from gatewright.functions.times import interval_literal, week_of
from gatewright.operators.ordered import with_running_sums
from gatewright.operators.quantiles import quantile_from_ranks, rank_values
from gatewright.plans.rules import HARD
from gatewright.sources.scratch import materialize

SERIES_KEY = ("target_table", "target_column", "check_id")


def deduplicate_log(log: DataFrame) -> DataFrame:
    """Drop ``log_id`` and remove the duplicate rows caused by appending a batch twice."""
    return log.drop("log_id").distinct()


def is_failure() -> Column:
    return F.col("status") == FAIL


def build_batch_scorecard(log: DataFrame) -> DataFrame:
    """Return one row per run with its rule and failure counts, highest failure rate and execution time."""
    fail_pct = F.when(
        F.col("total_rows") > 0,
        failed_percent(F.col("failed_rows"), F.col("total_rows")),
    )
    return (
        deduplicate_log(log)
        .groupBy("batch_id")
        .agg(
            F.min("run_timestamp").alias("run_timestamp"),
            F.count("*").alias("rules_run"),
            F.count_if(is_failure()).alias("rules_failed"),
            F.count_if(is_failure() & (F.col("criticality") == HARD)).alias(
                "hard_rules_failed"
            ),
            F.max(fail_pct).alias("worst_pct"),
            F.sum("execution_time").alias("total_seconds"),
        )
    )


def get_latest_status(log: DataFrame, overdue_after: timedelta) -> DataFrame:
    """Return each series' latest run and pass, and whether it is overdue relative to the log's latest run."""
    latest_run = F.max(F.struct("run_timestamp", "batch_id", "failing"))
    lag = log.agg(F.max("run_timestamp")).scalar() - F.col("last_run_at")
    return (
        _aggregate_runs(log)
        .groupBy(*SERIES_KEY)
        .agg(
            latest_run["run_timestamp"].alias("last_run_at"),
            latest_run["batch_id"].alias("last_batch_id"),
            latest_run["failing"].alias("failing"),
            F.expr("max(run_timestamp) FILTER (WHERE NOT failing)").alias(
                "last_pass_at"
            ),
        )
        .withColumn("overdue", lag > interval_literal(overdue_after))
    )


def compute_weekly_trend(log: DataFrame) -> DataFrame:
    """Compute each series' weekly failure rate and its rate in the previous calendar week."""
    # The window sees one row per series and calendar week, regardless of the number of runs.
    week_window = Window.partitionBy(*SERIES_KEY).orderBy("week_start")
    is_consecutive_week = (
        F.datediff("week_start", F.lag("week_start").over(week_window)) == 7
    )
    return (
        deduplicate_log(log)
        .groupBy(*SERIES_KEY, week_of(F.col("run_timestamp")).alias("week_start"))
        .agg(
            F.sum("total_rows").alias("checked_keys"),
            F.sum("failed_rows").alias("failed_keys"),
        )
        .withColumn(
            "fail_pct", failed_percent(F.col("failed_keys"), F.col("checked_keys"))
        )
        .withColumn(
            "previous_pct",
            F.when(is_consecutive_week, F.lag("fail_pct").over(week_window)),
        )
    )


def find_failure_streaks(log: DataFrame) -> DataFrame:
    """Return one numbered incident per streak of consecutive failing runs in a series."""
    runs = _aggregate_runs(log).withColumn("passes", (~F.col("failing")).cast("long"))
    # Gaps and islands: the count of preceding passes identifies a streak and its recovery run.
    streaks = (
        with_running_sums(runs, SERIES_KEY, ["run_timestamp", "batch_id"], ["passes"])
        .groupBy(*SERIES_KEY, "passes_before")
        .agg(
            F.expr("min(run_timestamp) FILTER (WHERE failing)").alias("started_at"),
            F.expr("max(run_timestamp) FILTER (WHERE failing)").alias("last_failed_at"),
            F.count_if("failing").alias("run_count"),
            F.expr("max(run_timestamp) FILTER (WHERE NOT failing)").alias(
                "recovered_at"
            ),
        )
        .where("run_count > 0")
    )
    streaks = materialize(streaks, "streaks").withColumn("streaks", F.lit(1))
    return with_running_sums(
        streaks, SERIES_KEY, ["passes_before"], ["streaks"]
    ).selectExpr(
        *SERIES_KEY,
        "int(streaks_before + 1) AS streak_no",
        "started_at",
        "last_failed_at",
        "run_count",
        "recovered_at",
    )


def find_slowest_rules(log: DataFrame, per_table: int) -> DataFrame:
    """Return each table's slowest series by exact p95 execution time, with their share of its total time."""
    timings = (
        rank_values(deduplicate_log(log), SERIES_KEY, "execution_time")
        .groupBy(*SERIES_KEY)
        .agg(
            quantile_from_ranks("execution_time", Fraction(95, 100)).alias(
                "p95_seconds"
            ),
            F.sum(F.col("execution_time") * F.col("tally")).alias("seconds"),
        )
    )
    timings = materialize(timings, "timings")
    totals = timings.groupBy("target_table").agg(
        F.sum("seconds").alias("table_seconds")
    )
    # Spark applies the rank limit within each task before the shuffle.
    rank_window = Window.partitionBy("target_table").orderBy(
        F.desc("p95_seconds"), "target_column", "check_id"
    )
    return (
        timings.withColumn("slow_rank", F.row_number().over(rank_window))
        .where(F.col("slow_rank") <= per_table)
        .join(totals, "target_table")
        .select(
            *SERIES_KEY,
            "slow_rank",
            "p95_seconds",
            F.try_divide("seconds", "table_seconds").alias("time_share"),
        )
    )


def _aggregate_runs(log: DataFrame) -> DataFrame:
    """Return one row per series and run, marked ``failing`` if any of its log rows failed."""
    return log.groupBy(*SERIES_KEY, "run_timestamp", "batch_id").agg(
        F.bool_or(is_failure()).alias("failing")
    )
