"""Break down a source's rule failures by segment."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewright.functions.columns import explode_labelled_rows, alias_columns
from gatewright.operators.joins import null_safe_join
from gatewright.plans.checks import KEY
from gatewright.plans.mask import FailureMask
from gatewright.plans.rules import RuleSet
from gatewright.plans.verdicts import VERDICTS, summarize_rule_results, tally
from gatewright.sources.scratch import materialize


def build_segment_scorecard(
    source: DataFrame, verdicts: DataFrame, dimensions: Mapping[str, Column]
) -> DataFrame:
    """Count distinct keys by verdict for every segment and subtotal. A null dimension means "all".

    The dimensions must be non-null and low-cardinality, such as feed and month, because each key
    contributes one row per segment it occurs in.
    """
    dimension_names = list(dimensions)
    grouping_options = [
        (F.col(name), F.lit(None).alias(name)) for name in dimension_names
    ]
    grouping_sets = F.array(
        *[F.struct(*grouping_set) for grouping_set in product(*grouping_options)]
    )
    key_segments = source.select(KEY, *alias_columns(dimensions)).distinct()
    # Only multi-row keys can be double-counted in a subtotal, so the rest need no deduplication.
    recurring_key = F.when(F.col("row_count") > 1, F.struct(KEY)).alias("recurring_key")
    grand_total_placeholder = source.sparkSession.sql("SELECT 0L AS keys")
    return (
        null_safe_join(key_segments, verdicts, [KEY])
        .select(recurring_key, "verdict", F.inline(grouping_sets))
        .groupBy(*dimension_names, "verdict", "recurring_key")
        .agg(F.expr("if(recurring_key IS NULL, count(*), 1)").alias("keys"))
        .unionByName(grand_total_placeholder, allowMissingColumns=True)
        .groupBy(*dimension_names)
        .agg(
            *[
                F.expr(f"sum(if(verdict = '{verdict}', keys, 0))").alias(verdict)
                for verdict in VERDICTS
            ]
        )
        .withColumn(
            "pass_share",
            F.expr("try_divide(soft_only + clean, quarantined + soft_only + clean)"),
        )
    )


def find_root_causes(
    row_verdicts: DataFrame,
    rules: RuleSet,
    row_id_col: str,
    group_col: str,
    attributes: Sequence[str],
    *,
    min_failures: int,
    min_lift: int,
) -> DataFrame:
    """Find the segments (group, attribute, value) in which a rule has an unusually high failure rate.

    ``lift`` is the segment's failure rate divided by the overall failure rate.
    """
    required_cols = [
        row_id_col,
        group_col,
        *attributes,
        *FailureMask(rules).columns,
        "verdict",
    ]
    segments = explode_labelled_rows(
        "segment_column", {name: {"segment_value": F.col(name)} for name in attributes}
    )
    rows = row_verdicts.select(required_cols).distinct().select("*", segments)
    counts = summarize_rule_results(
        materialize(
            tally(rows, rules, [group_col, "segment_column", "segment_value"]),
            "segments",
        ),
        rules,
    )
    # Null values are still included, so summing the segments of any one attribute gives the overall totals.
    rule_totals = (
        counts.where(F.col("segment_column") == attributes[0])
        .groupBy("rule_id")
        .agg(
            F.sum("total_rows").alias("all_rows"),
            F.sum("failed_rows").alias("all_failed"),
        )
    )
    return (
        counts.where(
            F.col("segment_value").isNotNull() & (F.col("failed_rows") >= min_failures)
        )
        .join(F.broadcast(rule_totals), "rule_id")
        .where(
            f"failed_rows::DECIMAL(18) * all_rows >= total_rows::DECIMAL(18) * all_failed * {min_lift}"
        )
        .selectExpr(
            "rule_id",
            group_col,
            "segment_column",
            "segment_value",
            "total_rows AS segment_rows",
            "failed_rows",
            "(failed_rows / total_rows) / (all_failed / all_rows) AS lift",
        )
    )
