"""Suggest rules from past loads, and count their failures on later ones.

The ``suggest_*`` functions take deduplicated rows with a boolean ``is_training``. They return one row per
suggestion: ``column_name``, ``check_kind``, its parameters, ``train_failures`` and ``test_failures``.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewright.functions.columns import explode_labelled_rows, labelled_structs
from gatewright.operators.ordered import with_running_sums
from gatewright.operators.quantiles import quantile_from_ranks
from gatewright.sources.scratch import materialize

MAX_NULL_SHARE = Fraction(1, 100)
RANGE_TAIL = Fraction(1, 100)
MIN_VALUE_SHARE = Fraction(1, 200)


def suggest_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Suggest not-null checks for the columns that are almost never null in the training data."""
    null_counts = {
        name: {
            "train_failures": F.count_if(F.col("is_training") & F.col(name).isNull()),
            "test_failures": F.count_if(~F.col("is_training") & F.col(name).isNull()),
        }
        for name in columns
    }
    train_rows = F.col("trained")
    train_nulls = F.col("train_failures")
    counts_by_column = labelled_structs("column_name", null_counts)
    return (
        df.agg(
            F.count_if("is_training").alias("trained"), counts_by_column.alias("nulls")
        )
        .select("trained", F.inline("nulls"), F.lit("not_null").alias("check_kind"))
        .where(
            (train_nulls < train_rows)
            & (
                train_nulls * MAX_NULL_SHARE.denominator
                <= train_rows * MAX_NULL_SHARE.numerator
            )
        )
        .drop("trained")
    )


def suggest_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Suggest range checks from the exact 1st and 99th percentiles of the training data.

    All columns must have the same numeric type.
    """
    histogram = _build_histogram(df, columns).dropna(subset=["value"])
    column_bounds = (
        with_running_sums(
            histogram.where("tally > 0"), ["column_name"], ["value"], ["tally"]
        )
        .groupBy("column_name")
        .agg(
            quantile_from_ranks("value", RANGE_TAIL).alias("low_bound"),
            quantile_from_ranks("value", 1 - RANGE_TAIL).alias("high_bound"),
        )
    )
    return (
        histogram.join(F.broadcast(column_bounds), "column_name")
        .groupBy(
            "column_name", F.lit("range").alias("check_kind"), "low_bound", "high_bound"
        )
        .agg(
            *_failure_counts(
                ~F.col("value").between(F.col("low_bound"), F.col("high_bound"))
            )
        )
    )


def suggest_allowed_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Suggest allowed-value checks from the frequent strings in the training data, at most 200 per column."""
    histogram = _build_histogram(df, columns)
    column_totals = histogram.groupBy("column_name").agg(
        F.sum("tally").alias("trained")
    )
    is_frequent = (
        F.col("tally") * MIN_VALUE_SHARE.denominator
        >= F.col("trained") * MIN_VALUE_SHARE.numerator
    )
    return (
        histogram.dropna(subset=["value"])
        .join(F.broadcast(column_totals.where("trained > 0")), "column_name")
        .groupBy("column_name", F.lit("allowed_values").alias("check_kind"))
        .agg(
            F.sort_array(F.collect_list(F.when(is_frequent, F.col("value")))).alias(
                "allowed"
            ),
            *_failure_counts(~is_frequent),
        )
        .where("size(allowed) > 0 OR train_failures > 0")
    )


def to_inactive_rules(
    suggestions: DataFrame, catalog: DataFrame, rule_set: str, target_table: str
) -> DataFrame:
    """Convert suggestions to the rule table's schema, as soft rules that stay inactive until enabled.

    Each rule references the catalog check whose ``check_name`` matches its ``check_kind``. Its id is a
    hash, so it is stable across retraining and avoids collisions with manually assigned ids.
    """
    checks = catalog.groupBy(F.col("check_name").alias("check_kind")).agg(
        F.min("check_id").alias("check_id")
    )
    params = F.expr(
        "to_json(named_struct('min', low_bound, 'max', high_bound, 'values', allowed))"
    )
    return suggestions.join(checks, "check_kind").select(
        F.shiftrightunsigned(
            F.xxhash64(F.lit(rule_set), "column_name", "check_kind"), 1
        ).alias("rule_id"),
        F.lit(rule_set).alias("rule_set"),
        "check_id",
        F.lit(target_table).alias("target_table"),
        F.col("column_name").alias("target_column"),
        F.lit(0).alias("criticality"),
        F.lit(None).cast("double").alias("threshold"),
        params.alias("check_params"),
        F.lit(False).alias("active"),
    )


def _build_histogram(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count training rows (``tally``) and test rows (``later``) per column and value, including nulls."""
    values = explode_labelled_rows(
        "column_name", {name: {"value": F.col(name)} for name in columns}
    )
    counts = [
        F.count_if("is_training").alias("tally"),
        F.count_if(~F.col("is_training")).alias("later"),
    ]
    return materialize(
        df.select("is_training", values).groupBy("column_name", "value").agg(*counts),
        "histogram",
    )


def _failure_counts(is_violation: Column) -> list[Column]:
    return [
        F.sum(F.when(is_violation, F.col("tally")).otherwise(0)).alias(
            "train_failures"
        ),
        F.sum(F.when(is_violation, F.col("later")).otherwise(0)).alias("test_failures"),
    ]
