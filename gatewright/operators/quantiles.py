"""Exact quantiles per group, without buffering a group's values in a single task as ``percentile`` does."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewright.operators.ordered import with_running_sums


def rank_values(df: DataFrame, group: Sequence[str], value_col: str) -> DataFrame:
    """Return frequency and cumulative counts for each distinct non-null value in each group.

    ``tally`` counts the rows with that value, ``tally_before`` the rows with a smaller value, and
    ``tally_overall`` all non-null values in the group.
    """
    value_counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group, value_col)
        .agg(F.count("*").alias("tally"))
    )
    return with_running_sums(value_counts, group, [value_col], ["tally"])


def quantile_from_ranks(value_col: str, fraction: Fraction) -> Column:
    """Build an aggregate over ``rank_values`` output that selects the value at ascending rank ceil(fraction * n)."""
    rank_condition = f"(tally_before + tally) * {fraction.denominator} >= tally_overall * {fraction.numerator}"
    return F.expr(f"min({value_col}) FILTER (WHERE {rank_condition})")


def exact_quantiles(
    df: DataFrame,
    group: Sequence[str],
    value_col: str,
    fractions: Mapping[str, Fraction],
) -> DataFrame:
    """Return one row per group with a quantile column for each entry in ``fractions``, without interpolation."""
    quantiles = [
        quantile_from_ranks(value_col, fraction).alias(name)
        for name, fraction in fractions.items()
    ]
    return rank_values(df, group, value_col).groupBy(*group).agg(*quantiles)


def exact_median(df: DataFrame, group: Sequence[str], value_col: str) -> DataFrame:
    """Return ``value_count`` and ``median`` per group, averaging the two middle values if the count is even."""
    lower = quantile_from_ranks(value_col, Fraction(1, 2))
    upper = F.expr(
        f"min({value_col}) FILTER (WHERE (tally_before + tally) * 2 > tally_overall)"
    )
    return (
        rank_values(df, group, value_col)
        .groupBy(*group)
        .agg(F.sum("tally").alias("value_count"), ((lower + upper) / 2).alias("median"))
    )
