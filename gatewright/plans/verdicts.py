"""Compute verdicts per key or row, and derive each rule's status from them.

A verdict DataFrame has a failure mask, ``hard_failures`` and ``soft_failures`` (the number of
failed rules of each severity) and ``verdict``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewright.functions.columns import quote
from gatewright.functions.grading import rule_status
from gatewright.plans.checks import KEY, CheckPlan, LookupTables, with_row_failures
from gatewright.plans.mask import FailureMask
from gatewright.plans.rules import RuleSet

QUARANTINED = "quarantined"
SOFT_ONLY = "soft_only"
CLEAN = "clean"
VERDICTS = (QUARANTINED, SOFT_ONLY, CLEAN)

_RULE_FIELDS = {
    "rule_id": "BIGINT",
    "check_id": "BIGINT",
    "target_table": "STRING",
    "target_column": "STRING",
    "criticality": "INT",
    "threshold": "DOUBLE",
}


def with_record_id(source_df: DataFrame, key: str) -> DataFrame:
    """Copy the ``key`` column to ``record_id``, the name that templates expect."""
    if key.lower() not in (name.lower() for name in source_df.columns):
        raise ValueError(f"The source has no key column {key!r}")
    return source_df if key == KEY else source_df.withColumn(KEY, F.col(quote(key)))


def evaluate_keys(
    source_df: DataFrame,
    rules: RuleSet,
    *,
    key: str = KEY,
    lookups: LookupTables | None = None,
) -> DataFrame:
    """Return a verdict and ``row_count`` for each distinct source key, output as ``record_id``.

    Null is treated as a regular key. Keys returned by a template but absent from the source are
    ignored. All rules share one shuffle, after each task partially aggregates the masks by key.
    """
    plan = CheckPlan(with_record_id(source_df, key), rules, lookups)
    return aggregate_key_verdicts(plan.marks(plan.queries), rules)


def aggregate_key_verdicts(masks_df: DataFrame, rules: RuleSet) -> DataFrame:
    """Aggregate the output of ``CheckPlan.marks`` into one verdict per key."""
    aggregated_df = masks_df.groupBy(KEY).agg(
        F.sum("row_count").alias("row_count"), *FailureMask(rules).merged()
    )
    return with_verdict(aggregated_df.where("row_count > 0"), rules)


def evaluate_rows(
    source_df: DataFrame,
    rules: RuleSet,
    *,
    key: str = KEY,
    lookups: LookupTables | None = None,
) -> DataFrame:
    """Add a verdict to each source row, independently of other rows. Supports streaming DataFrames."""
    if unsupported_rules := [str(rule) for rule in rules if not rule.row_level]:
        raise ValueError(
            f"Single rows cannot be judged by {', '.join(unsupported_rules)}"
        )
    return with_verdict(
        with_row_failures(with_record_id(source_df, key), rules, lookups), rules
    )


def aggregate_row_verdicts(
    row_verdicts_df: DataFrame, rules: RuleSet, group_columns: Sequence[str]
) -> DataFrame:
    """Aggregate row-level verdicts into one verdict and ``row_count`` per group."""
    aggregated_df = row_verdicts_df.groupBy(*group_columns).agg(
        F.count("*").alias("row_count"), *FailureMask(rules).merged()
    )
    return with_verdict(aggregated_df, rules)


def with_verdict(masks_df: DataFrame, rules: RuleSet) -> DataFrame:
    mask = FailureMask(rules)
    hard_count = mask.count(rules.hard)
    soft_count = mask.count(rules.soft)
    verdict_expr = f"CASE WHEN {hard_count} > 0 THEN '{QUARANTINED}' WHEN {soft_count} > 0 THEN '{SOFT_ONLY}' ELSE '{CLEAN}' END"
    return masks_df.selectExpr(
        "*",
        f"{hard_count} AS hard_failures",
        f"{soft_count} AS soft_failures",
        f"{verdict_expr} AS verdict",
    )


def failed_rules(verdicts_df: DataFrame, rules: RuleSet) -> DataFrame:
    """Return one row per key and failed rule, with ``rule_id``, ``record_id`` and ``severity``."""
    is_hard = F.col("rule_id").isin([rule.rule_id for rule in rules.hard])
    return (
        verdicts_df.where("hard_failures + soft_failures > 0")
        .selectExpr(f"explode({FailureMask(rules).rule_ids(rules)}) AS rule_id", KEY)
        .withColumn("severity", F.when(is_hard, "hard").otherwise("soft"))
    )


def tally(
    verdicts_df: DataFrame, rules: RuleSet, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute ``total_rows``, the count of each verdict and per-rule ``failure_counts`` for each group."""
    verdict_counts = [
        F.expr(f"count_if(verdict = '{verdict}')").alias(verdict)
        for verdict in VERDICTS
    ]
    failure_counts = F.expr(FailureMask(rules).failure_counts()).alias("failure_counts")
    return verdicts_df.groupBy(*group_columns).agg(
        F.count("*").alias("total_rows"), *verdict_counts, failure_counts
    )


def rule_details(rules: RuleSet) -> Column:
    """Return a constant array with one metadata struct per rule, in rule order."""
    details = [{name: getattr(rule, name) for name in _RULE_FIELDS} for rule in rules]
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in _RULE_FIELDS.items()
    )
    return F.from_json(F.lit(json.dumps(details)), f"ARRAY<STRUCT<{fields}>>")


def summarize_rule_results(counts_df: DataFrame, rules: RuleSet) -> DataFrame:
    """Explode each ``tally`` row into one row per rule, with the rule's fields, counts and status.

    The counts are named ``total_rows``, ``passed_rows`` and ``failed_rows`` to match the audit log,
    but they follow the grain of the verdicts, so they usually count keys.
    """
    group_columns = [
        name
        for name in counts_df.columns
        if name not in (*VERDICTS, "total_rows", "failure_counts")
    ]
    total = F.col("total_rows")
    failed = F.col("failed_rows")
    return (
        counts_df.select(
            "*", F.posexplode(rule_details(rules)).alias("position", "rule")
        )
        .selectExpr(
            *group_columns,
            "rule.*",
            "total_rows",
            "failure_counts[position] AS failed_rows",
        )
        .withColumns(
            {
                "passed_rows": total - failed,
                "status": rule_status(failed, total, F.col("threshold")),
            }
        )
    )
