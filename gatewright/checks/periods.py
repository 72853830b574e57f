"""Checks on validity periods ``[valid_from, valid_to)``. A null ``valid_to`` means the period is open-ended."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewright.operators.dedup import deduplicate_by_key
from gatewright.operators.frames import union_all
from gatewright.operators.joins import lookup_join
from gatewright.operators.ordered import with_running_max
from gatewright.sources.scratch import materialize

_OPEN_END_DAY = 2**31 - 1

# Ratio between consecutive block sizes, which are measured in days.
_FAN_OUT = 8


def find_period_problems(
    periods: DataFrame, period_id: str, entity_key: str
) -> DataFrame:
    """Return periods that are empty, overlap an earlier period of the same entity, or follow a gap of ``gap_days``."""
    is_empty = F.expr("valid_to <= valid_from").eqNullSafe(True)
    empty_periods = periods.where(is_empty).select(
        period_id, entity_key, F.lit("empty").alias("problem")
    )
    non_empty_periods = periods.where(~is_empty).selectExpr(
        period_id,
        entity_key,
        "unix_date(valid_from) AS start",
        f"nvl(unix_date(valid_to), {_OPEN_END_DAY}) AS reach",
    )
    gaps_and_overlaps = (
        with_running_max(
            non_empty_periods, [entity_key], ["start", period_id], ["reach"]
        )
        .where("start != reach_before")
        .selectExpr(
            period_id,
            entity_key,
            "if(start < reach_before, 'overlap', 'gap') AS problem",
            "if(start > reach_before, start - reach_before, NULL) AS gap_days",
        )
    )
    return union_all([gaps_and_overlaps, empty_periods])


def with_effective_period(
    df: DataFrame,
    periods: DataFrame,
    period_id: str,
    entity_key: str,
    date_column: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``period_id`` and ``columns`` from the entity's period in effect on each row's date, or nulls.

    If several periods match, the latest start wins, then the highest id. A direct range join is
    avoided because an entity may have many periods and many dates. Instead, each period is split
    into aligned blocks of 1, 8, 64 or more days, each block keeps its top-ranked period, and each
    date is equi-joined to the one block of each size that contains it.
    """
    entity_dates = materialize(
        df.select(entity_key, date_column).dropna().distinct(), "owner-days"
    )
    min_day, max_day = (
        epoch_day or 0
        for epoch_day in entity_dates.agg(
            F.min(F.unix_date(date_column)), F.max(F.unix_date(date_column))
        ).first()
    )
    day_count = max_day - min_day + 1
    block_sizes = takewhile(
        lambda block_size: block_size <= day_count,
        (_FAN_OUT**level for level in count()),
    )
    exploded_sizes = F.explode(F.lit(list(block_sizes)))
    block_size = F.col("_size")

    def to_day_offset(column: str) -> Column:
        return F.unix_date(column).cast("long") - min_day

    def select_latest_period(
        candidates: DataFrame, key_columns: Sequence[str]
    ) -> DataFrame:
        output_columns = list(dict.fromkeys(["valid_from", period_id, *columns]))
        return deduplicate_by_key(
            candidates,
            key_columns,
            newest_by=["valid_from", period_id],
            columns=output_columns,
        )

    start = F.greatest(to_day_offset("valid_from"), F.lit(0))
    stop = F.least(to_day_offset("valid_to"), F.lit(day_count))
    periods_by_size = (
        periods.dropna(subset=[entity_key, "valid_from"])
        .where(start < stop)
        .withColumn("_size", exploded_sizes)
    )
    block_key = [entity_key, "_size", "_block"]
    period_blocks = select_latest_period(
        periods_by_size.withColumn(
            "_block", F.explode(_covering_block_ids(start, stop, block_size))
        ),
        block_key,
    )
    date_blocks = entity_dates.withColumn("_size", exploded_sizes).withColumn(
        "_block", F.floor(to_day_offset(date_column) / block_size)
    )
    effective_periods = select_latest_period(
        date_blocks.join(period_blocks, block_key), [entity_key, date_column]
    ).select(entity_key, date_column, period_id, *columns)
    return lookup_join(df, effective_periods, [entity_key, date_column], "left")


def _covering_block_ids(start: Column, stop: Column, block_size: Column) -> Column:
    """Return the ids of the ``block_size``-day blocks within ``[start, stop)`` where no larger block fits."""

    def build_range(low: Column, high: Column) -> Column:
        return F.when(low < high, F.sequence(low, high - 1)).otherwise(F.array())

    first = F.ceil(start / block_size)
    end = F.floor(stop / block_size)
    aligned_first = F.ceil(first / _FAN_OUT) * _FAN_OUT
    aligned_end = F.floor(end / _FAN_OUT) * _FAN_OUT
    return F.array_union(
        build_range(first, F.least(end, aligned_first)),
        build_range(F.greatest(first, aligned_end), end),
    )
