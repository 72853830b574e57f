"""Overlap and redundancy analysis for a rule set.

Keys that fail the same rules are interchangeable here, so all functions first aggregate the key
verdicts to one row per combination of failed rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatewright.operators.frames import create_local_dataframe
from gatewright.plans.mask import FailureMask
from gatewright.plans.rules import Rule, RuleSet
from gatewright.sources.scratch import materialize


def overlap(verdicts_df: DataFrame, rules: RuleSet) -> DataFrame:
    """Return key counts and Jaccard similarity for each pair of rules that share a failing key."""

    def key_count(rule_col: str) -> Column:
        return F.max(
            F.when(F.col("rule_a") == F.col("rule_b"), F.col("keys_both"))
        ).over(Window.partitionBy(rule_col))

    # A rule paired with itself gives its total key count, which the window copies to its other pairs.
    return (
        _count_failure_combinations(verdicts_df, rules)
        .selectExpr("keys", f"{FailureMask(rules).rule_ids(rules)} AS rule_ids")
        .selectExpr("keys", "rule_ids", "posexplode(rule_ids) AS (position, rule_a)")
        .selectExpr(
            "keys",
            "rule_a",
            "explode(slice(rule_ids, position + 1, size(rule_ids))) AS rule_b",
        )
        .groupBy("rule_a", "rule_b")
        .agg(F.sum("keys").alias("keys_both"))
        .select(
            "rule_a",
            "rule_b",
            key_count("rule_a").alias("keys_a"),
            key_count("rule_b").alias("keys_b"),
            "keys_both",
        )
        .where("rule_a < rule_b")
        .withColumn("jaccard", F.expr("keys_both / (keys_a + keys_b - keys_both)"))
    )


def count_exclusive_failures(verdicts_df: DataFrame, rules: RuleSet) -> DataFrame:
    """Count each hard rule's failing keys, and the keys and rows quarantined by that rule alone."""
    counts_df = (
        _count_failure_combinations(verdicts_df, rules)
        .selectExpr(
            "*", f"explode({FailureMask(rules).rule_ids(rules.hard)}) AS rule_id"
        )
        .groupBy("rule_id")
        .agg(
            F.sum("keys").alias("failed_keys"),
            F.expr("sum(keys) FILTER (WHERE hard_failures = 1)").alias("sole_keys"),
            F.expr("sum(rows) FILTER (WHERE hard_failures = 1)").alias("sole_rows"),
        )
    )
    hard_rules_df = create_local_dataframe(
        verdicts_df.sparkSession,
        [(rule.rule_id,) for rule in rules.hard],
        "rule_id BIGINT",
    )
    return hard_rules_df.join(counts_df, "rule_id", "left").fillna(0)


def compute_greedy_cover(verdicts_df: DataFrame, rules: RuleSet) -> DataFrame:
    """Compute a greedy set cover: repeatedly select the hard rule that adds the most quarantined keys.

    Ties go to the lowest rule id. Each iteration runs one aggregation over the materialized combinations.
    """
    mask = FailureMask(rules)
    combinations_df = materialize(
        _count_failure_combinations(verdicts_df, rules), "combinations"
    )
    selected_rules: list[Rule] = []
    result_rows, covered_count, candidates = [], 0, list(rules.hard)
    while candidates:
        uncovered_df = combinations_df.where(f"{mask.count(selected_rules)} = 0")
        key_counts = uncovered_df.selectExpr(
            *[f"sum(keys) FILTER (WHERE {mask.fails(rule)})" for rule in candidates]
        ).first()
        gains = {
            rule: key_count
            for rule, key_count in zip(candidates, key_counts, strict=True)
            if key_count
        }
        if not gains:
            break
        best_rule = max(gains, key=gains.get)
        selected_rules.append(best_rule)
        covered_count += gains[best_rule]
        result_rows.append(
            (len(selected_rules), best_rule.rule_id, gains[best_rule], covered_count)
        )
        candidates = [rule for rule in gains if rule != best_rule]
    schema = "pick_no INT, rule_id BIGINT, new_keys BIGINT, covered_keys BIGINT"
    return create_local_dataframe(verdicts_df.sparkSession, result_rows, schema)


def _count_failure_combinations(verdicts_df: DataFrame, rules: RuleSet) -> DataFrame:
    return (
        verdicts_df.where("hard_failures + soft_failures > 0")
        .groupBy(*FailureMask(rules).columns, "hard_failures")
        .agg(F.count("*").alias("keys"), F.sum("row_count").alias("rows"))
    )
