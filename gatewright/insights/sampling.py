"""Deterministic sampling by key hash, independent of row order and duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatewright.plans.checks import KEY
from gatewright.plans.rules import RuleSet
from gatewright.plans.verdicts import (
    failed_rules,
    summarize_rule_results,
    evaluate_rows,
    aggregate_row_verdicts,
    tally,
)
from gatewright.sources.scratch import materialize


def sample_failures(
    verdicts_df: DataFrame, rules: RuleSet, size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` failing keys per rule, numbered from 1, with the rule's ``failed_keys`` count."""
    failures_df = materialize(
        failed_rules(verdicts_df, rules).drop("severity"), "failures"
    )
    failure_counts_df = failures_df.groupBy("rule_id").agg(
        F.count("*").alias("failed_keys")
    )
    # Spark pushes the rank limit down into each task, so a task shuffles at most `size` keys per rule.
    sample_window = Window.partitionBy("rule_id").orderBy(
        F.xxhash64("rule_id", _sampling_hash(seed)), KEY
    )
    return (
        failures_df.withColumn("sample_no", F.row_number().over(sample_window))
        .where(F.col("sample_no") <= size)
        .join(F.broadcast(failure_counts_df), "rule_id")
        .select("rule_id", "sample_no", KEY, "failed_keys")
    )


def estimate_failure_rates(
    source_df: DataFrame, rules: RuleSet, one_in: int, seed: int = 0
) -> DataFrame:
    """Estimate each row-level rule's percentage of failing keys, using all rows of 1 in ``one_in`` keys."""
    sample_df = source_df.where(F.pmod(_sampling_hash(seed), F.lit(one_in)) == 0)
    verdicts_df = aggregate_row_verdicts(evaluate_rows(sample_df, rules), rules, [KEY])
    return summarize_rule_results(tally(verdicts_df, rules), rules).selectExpr(
        "rule_id",
        "total_rows AS sampled_keys",
        "try_divide(failed_rows, total_rows) * 100 AS estimated_pct",
    )


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), KEY)
