"""Daily backlog of quarantined keys awaiting a valid version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatewright.functions.columns import alias_columns
from gatewright.functions.times import day_of
from gatewright.operators.frames import union_all
from gatewright.plans.checks import KEY


def compute_daily_backlog(
    row_verdicts_df: DataFrame, newest_by: Sequence[str], overdue_days: int
) -> DataFrame:
    """Count the held, entered, released and overdue keys for every ``load_day`` from first to last.

    A key is held while its latest row to date has a hard failure, and overdue if it was also held
    throughout the previous ``overdue_days``. The first ``newest_by`` column is the load timestamp.
    Only the boundaries of quarantine intervals are counted, so cost does not grow with their length.
    """
    load_day = day_of(F.col(newest_by[0]))
    # The window sees at most one row per key and day, regardless of the number of versions.
    key_window = Window.partitionBy(KEY).orderBy("since")
    intervals_df = (
        row_verdicts_df.groupBy(KEY, load_day.alias("since"))
        .agg(F.max_by(F.col("hard_failures") > 0, F.struct(*newest_by)).alias("held"))
        .withColumn("turns", F.col("held") != F.lag("held", 1, False).over(key_window))
        .where("turns")
        .withColumn("until", F.lead("since").over(key_window))
        .where("held")
    )
    since = F.col("since")
    until = F.col("until")
    due = F.date_add("since", overdue_days)
    is_overdue = until.isNull() | (due < until)
    events = {
        "entered": since,
        "released": until,
        "due": F.when(is_overdue, due),
        "settled": F.when(is_overdue, until),
    }
    events_df = intervals_df.select(*alias_columns(events)).unpivot(
        [], list(events), "event", "load_day"
    )
    calendar_df = row_verdicts_df.agg(
        F.explode(F.sequence(F.min(load_day), F.max(load_day))).alias("load_day")
    )
    daily_counts_df = (
        union_all([events_df, calendar_df.withColumn("event", F.lit("in_calendar"))])
        .groupBy("load_day")
        .agg(
            *[
                F.count_if(F.col("event") == name).alias(name)
                for name in [*events, "in_calendar"]
            ]
        )
        .where("in_calendar > 0")
    )

    def running_balance(inflow_col: str, outflow_col: str) -> Column:
        return F.sum(F.col(inflow_col) - F.col(outflow_col)).over(
            Window.orderBy("load_day")
        )

    counts = {
        "held_keys": running_balance("entered", "released"),
        "entered_keys": F.col("entered"),
        "released_keys": F.col("released"),
        "overdue_keys": running_balance("due", "settled"),
    }
    return daily_counts_df.select("load_day", *alias_columns(counts))
