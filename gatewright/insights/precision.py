"""Rule precision measured against manual review decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewright.plans.checks import KEY
from gatewright.plans.rules import RuleSet
from gatewright.plans.verdicts import summarize_rule_results, tally


def compute_rule_precision(
    verdicts_df: DataFrame, rules: RuleSet, decisions_df: DataFrame
) -> DataFrame:
    """Count how many of each rule's failing keys were reviewed, and how many of those were rejected.

    ``decisions_df`` has one boolean ``rejected`` per key. ``lift`` is the rule's rejection rate
    divided by that of all reviewed keys: a hard rule near 1 mostly quarantines keys that a
    reviewer would accept, and a soft rule far above 1 is a candidate for promotion to hard.
    """
    decision_counts_df = summarize_rule_results(
        tally(verdicts_df.join(decisions_df, KEY, "left"), rules, ["rejected"]), rules
    )
    return (
        decision_counts_df.groupBy("rule_id", "criticality")
        .agg(
            F.expr("sum(if(rejected IS NULL, 0, failed_rows))").alias("reviewed_keys"),
            F.expr("sum(if(rejected, failed_rows, 0))").alias("rejected_keys"),
            F.expr("sum(if(rejected IS NULL, 0, total_rows))").alias("all_reviewed"),
            F.expr("sum(if(rejected, total_rows, 0))").alias("all_rejected"),
        )
        .withColumn("rejected_share", F.try_divide("rejected_keys", "reviewed_keys"))
        .withColumn(
            "lift",
            F.try_divide(
                "rejected_share", F.try_divide("all_rejected", "all_reviewed")
            ),
        )
        .drop("all_reviewed", "all_rejected")
    )
