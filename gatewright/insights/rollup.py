"""Distinct failing keys over any date range. Daily distinct counts are not additive, but HLL sketches can be merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewright.functions.sketches import distinct_estimate, distinct_sketch, lane
from gatewright.functions.times import day_of
from gatewright.plans.checks import KEY


def build_daily_sketches(row_verdicts_df: DataFrame) -> DataFrame:
    """Build fixed-size HLL sketches per ``load_day`` for all non-null keys and for those with a hard failure."""
    return (
        row_verdicts_df.dropna(subset=[KEY])
        .groupBy(day_of(F.col("loaded_at")).alias("load_day"), lane())
        .agg(
            distinct_sketch(F.col(KEY)).alias("keys"),
            distinct_sketch(F.when(F.col("hard_failures") > 0, F.col(KEY))).alias(
                "failed"
            ),
        )
        .groupBy("load_day")
        .agg(
            F.hll_union_agg("keys").alias("keys"),
            F.hll_union_agg("failed").alias("failed"),
        )
    )


def estimate_rolling_key_counts(sketches_df: DataFrame, days: int) -> DataFrame:
    """Estimate total and failing distinct keys over a trailing window of ``days``, for each day with a sketch."""
    window_end_day = F.explode(F.sequence("load_day", F.date_add("load_day", days - 1)))
    return (
        sketches_df.withColumn("last_day", window_end_day)
        .groupBy("last_day")
        .agg(
            F.max("load_day").alias("load_day"),
            distinct_estimate("keys").alias("keys_estimate"),
            distinct_estimate("failed").alias("failed_estimate"),
        )
        .where("load_day = last_day")
        .drop("last_day")
    )
