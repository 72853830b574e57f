"""Find the keys whose destination would change under a different rule set or deduplication strategy."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewright.errors import BadParams
from gatewright.gate.targets import destination
from gatewright.operators.dedup import deduplicate_by_key
from gatewright.operators.frames import create_local_dataframe, union_all
from gatewright.operators.joins import null_safe_join
from gatewright.plans.checks import KEY, SOURCE_VIEW, LookupTables
from gatewright.plans.mask import FailureMask
from gatewright.plans.rules import Rule, RuleSet
from gatewright.plans.verdicts import evaluate_keys
from gatewright.sources.scratch import materialize


def compute_rule_change_impact(
    source: DataFrame,
    current: RuleSet,
    proposed: RuleSet,
    lookups: LookupTables | None = None,
    *,
    report_broken: bool = False,
) -> DataFrame:
    """Return the keys quarantined by only one of two rule sets, with that set's lowest failed hard rule id.

    Both sets are evaluated in a single pass. A rule in either set whose SQL cannot be rendered would
    abort a gate run, and raises ``BadParams`` here too. With ``report_broken`` it is skipped instead
    and reported in a separate row with ``effect`` set to ``broken_rule``.
    """
    broken_rules = [
        rule
        for rule in dict.fromkeys([*current, *proposed])
        if _is_broken(rule, tolerate=report_broken)
    ]
    current, proposed = (
        rules.hard.where(lambda rule: rule not in broken_rules)
        for rules in (current, proposed)
    )
    original_rules = [*current, *proposed]
    # Rule ids can collide across the two sets, so renumber the rules for the combined plan.
    combined = RuleSet(
        replace(rule, rule_id=index) for index, rule in enumerate(original_rules)
    )
    old_rules = combined[: len(current)]
    new_rules = combined[len(current) :]
    mask = FailureMask(combined)

    def lowest_failed_rule_id(rules: Sequence[Rule]) -> Column:
        failed_ids = [
            F.when(F.expr(mask.fails(rule)), original_rules[rule.rule_id].rule_id)
            for rule in rules
        ]
        return F.coalesce(*failed_ids, F.lit(None).cast("long"))

    affected_keys = (
        evaluate_keys(source, combined, lookups=lookups)
        .where("hard_failures > 0")
        .select(
            KEY,
            lowest_failed_rule_id(old_rules).alias("old"),
            lowest_failed_rule_id(new_rules).alias("new"),
        )
        .where("old IS NULL OR new IS NULL")
        .selectExpr(
            KEY,
            "if(new IS NULL, 'released', 'newly_quarantined') AS effect",
            "nvl(old, new) AS rule_id",
        )
    )
    broken_rule_rows = [("broken_rule", rule.rule_id) for rule in broken_rules]
    return union_all(
        [
            affected_keys,
            create_local_dataframe(
                source.sparkSession, broken_rule_rows, "effect STRING, rule_id BIGINT"
            ),
        ]
    )


def compute_dedup_impact(
    source: DataFrame,
    rules: RuleSet,
    newest_by: Sequence[str],
    lookups: LookupTables | None = None,
) -> DataFrame:
    """Return the keys whose destination changes when only their latest row is checked instead of all rows."""
    deduplicated = materialize(
        deduplicate_by_key(source, [KEY], newest_by=newest_by), "survivors"
    )
    all_rows = evaluate_keys(source, rules.hard, lookups=lookups).withColumn(
        "with_all_rows", destination()
    )
    latest_only = evaluate_keys(deduplicated, rules.hard, lookups=lookups).select(
        KEY, destination().alias("with_newest_row")
    )
    return (
        null_safe_join(all_rows, latest_only, [KEY])
        .where("with_all_rows != with_newest_row")
        .select(KEY, "with_all_rows", "with_newest_row", "row_count")
    )


def _is_broken(rule: Rule, *, tolerate: bool) -> bool:
    try:
        rule.sql(SOURCE_VIEW)
    except BadParams:
        if tolerate:
            return True
        raise
    return False
