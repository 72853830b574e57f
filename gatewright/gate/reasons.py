"""Annotate quarantined rows with the rules their key failed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gatewright.operators.joins import SparseLookup
from gatewright.plans.checks import KEY, LookupTables
from gatewright.plans.mask import FailureMask
from gatewright.plans.rules import RuleSet
from gatewright.plans.verdicts import evaluate_keys
from gatewright.sources.scratch import materialize


def with_quarantine_reasons(
    source_df: DataFrame, rules: RuleSet, lookups: LookupTables | None = None
) -> DataFrame:
    """Return the rows of quarantined keys, with the failed rule ids in ``hard_rules`` and ``soft_rules``."""
    mask = FailureMask(rules)
    verdicts_df = materialize(
        evaluate_keys(source_df, rules, lookups=lookups), "verdicts"
    )
    reasons_df = verdicts_df.where("hard_failures > 0").selectExpr(
        KEY,
        f"array_join(CAST({mask.rule_ids(rules.hard)} AS ARRAY<STRING>), ',') AS hard_rules",
        f"array_join(CAST({mask.rule_ids(rules.soft)} AS ARRAY<STRING>), ',') AS soft_rules",
    )
    return SparseLookup(
        reasons_df, [KEY], load=verdicts_df.select(KEY, "row_count")
    ).join(source_df)
