"""Per-group outlier detection using the interquartile range (IQR)."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewright.functions.columns import first_matching_label
from gatewright.operators.joins import lookup_join
from gatewright.operators.quantiles import exact_quantiles


def find_iqr_outliers(
    df: DataFrame,
    id_columns: Sequence[str],
    group_column: str,
    value_column: str,
    multiplier: int = 3,
) -> DataFrame:
    """Return rows more than ``multiplier`` IQRs below their group's exact ``q1`` or above its ``q3``."""
    df = df.select(*id_columns, group_column, value_column).dropna(
        subset=[group_column, value_column]
    )
    quartiles = exact_quantiles(
        df.distinct(),
        [group_column],
        value_column,
        {"q1": Fraction(1, 4), "q3": Fraction(3, 4)},
    )
    q1, q3 = F.col("q1"), F.col("q3")
    side = first_matching_label(
        {
            "low": F.col(value_column) < q1 - multiplier * (q3 - q1),
            "high": F.col(value_column) > q3 + multiplier * (q3 - q1),
        }
    )
    return (
        lookup_join(df, quartiles, [group_column])
        .withColumn("side", side)
        .where("side IS NOT NULL")
        .distinct()
    )
