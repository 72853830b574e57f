"""Feed freshness and volume monitors. Inputs require ``feed``, ``ingest_id`` and ``loaded_at`` columns."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatewright.functions.columns import first_matching_label
from gatewright.functions.times import day_of, interval_literal, whole_seconds_between
from gatewright.operators.ordered import with_lag
from gatewright.sources.scratch import materialize

BASELINE_DAYS = 7


def compute_freshness(
    df: DataFrame, *, stale_after: timedelta, late_after: timedelta
) -> DataFrame:
    """Return each feed's last load time, longest load gap, and counts of rows loaded late or before ``event_time``.

    ``stale`` is measured against the latest load across all feeds, not against wall-clock time.
    """
    loaded_at = F.col("loaded_at")
    delay = F.col("loaded_at") - F.col("event_time")
    is_late = delay > interval_literal(late_after)
    is_future = F.col("event_time") > loaded_at
    timeliness_df = (
        df.where(is_late | is_future)
        .select("feed", "ingest_id", is_late.alias("late"))
        .distinct()
        .groupBy("feed")
        .agg(
            F.count_if("late").alias("late_rows"),
            F.count_if(~F.col("late")).alias("future_rows"),
        )
    )
    gap_seconds = whole_seconds_between(F.col("previous_loaded_at"), loaded_at)
    load_stats_df = (
        with_lag(
            df.select("feed", "loaded_at").distinct(),
            ["feed"],
            ["loaded_at"],
            ["loaded_at"],
        )
        .groupBy("feed")
        .agg(
            F.max(loaded_at).alias("last_loaded_at"),
            F.max(gap_seconds).alias("longest_pause_seconds"),
        )
    )
    is_stale = df.agg(F.max(loaded_at)).scalar() - F.col(
        "last_loaded_at"
    ) > interval_literal(stale_after)
    return (
        load_stats_df.select(
            "feed", "last_loaded_at", is_stale.alias("stale"), "longest_pause_seconds"
        )
        .join(timeliness_df, "feed", "left")
        .fillna({"late_rows": 0, "future_rows": 0})
    )


def compute_daily_volume(df: DataFrame) -> DataFrame:
    """Compare each feed's daily ``row_count`` with its ``baseline`` over the table's date range, including empty days.

    The baseline is the median of the previous seven days. Counts below 0.5x baseline are drops; above 2x, spikes.
    """
    ingested_df = df.select(
        "feed", "ingest_id", day_of(F.col("loaded_at")).alias("load_day")
    ).distinct()
    counts_df = materialize(
        ingested_df.groupBy("feed", "load_day").agg(F.count("*").alias("row_count")),
        "daily",
    )
    date_range = counts_df.agg(
        F.sequence(F.min("load_day"), F.max("load_day"))
    ).scalar()
    feeds_df = counts_df.select("feed").distinct()
    date_spine_df = feeds_df.withColumn("days", date_range).selectExpr(
        "feed", "explode(days) AS load_day"
    )

    # Window partitions stay small: each feed has one row per day, regardless of its volume.
    baseline_window = (
        Window.partitionBy("feed").orderBy("load_day").rowsBetween(-BASELINE_DAYS, -1)
    )
    trailing_counts = F.sort_array(F.collect_list("row_count").over(baseline_window))
    row_count = F.col("row_count")
    baseline = F.col("baseline")
    verdict_conditions = {
        "no_baseline": baseline.isNull() | (baseline == 0),
        "drop": row_count * 2 < baseline,
        "spike": row_count > baseline * 2,
    }
    return (
        date_spine_df.join(counts_df, ["feed", "load_day"], "left")
        .fillna({"row_count": 0})
        .withColumn(
            "baseline",
            F.when(
                F.size(trailing_counts) == BASELINE_DAYS,
                trailing_counts[BASELINE_DAYS // 2],
            ),
        )
        .withColumn(
            "verdict", first_matching_label(verdict_conditions, otherwise="normal")
        )
    )
