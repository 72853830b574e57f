"""Checks that compare each row with preceding rows and scale to groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewright.functions.times import interval_literal, whole_seconds_between
from gatewright.operators.ordered import with_lag, with_running_sums

_BOOKING, _READING = 0, 1


def find_sequence_gaps(df: DataFrame, group_col: str, sequence_col: str) -> DataFrame:
    """Return the ranges of missing integers between each group's minimum and maximum ``sequence_col``."""
    sequence_df = (
        df.select(group_col, F.col(sequence_col).alias("number")).dropna().distinct()
    )
    return (
        with_lag(sequence_df, [group_col], ["number"], ["number"])
        .where("previous_number + 1 < number")
        .selectExpr(
            group_col,
            "previous_number + 1 AS first_missing",
            "number - 1 AS last_missing",
            "try_subtract(number - 1, previous_number) AS missing_count",
        )
    )


def find_invalid_transitions(
    df: DataFrame,
    row_id_col: str,
    key_col: str,
    timestamp_col: str,
    state_col: str,
    transitions: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Return rows whose state changed from the previous row in a way ``transitions`` does not allow.

    Rows with a null key or a state that is not a key of ``transitions`` are dropped first. Adds
    ``previous_<row_id_col>`` and ``previous_<state_col>``.
    """
    versions_df = df.where(
        F.col(key_col).isNotNull() & F.col(state_col).isin(*transitions)
    ).select(row_id_col, key_col, timestamp_col, state_col)
    previous_state = F.col(f"previous_{state_col}")
    transition_checks = [
        F.when(
            previous_state == from_state, F.col(state_col).isin(from_state, *to_states)
        )
        for from_state, to_states in transitions.items()
    ]
    return with_lag(
        versions_df.distinct(),
        [key_col],
        [timestamp_col, row_id_col],
        [row_id_col, state_col],
    ).where(~F.coalesce(*transition_checks))


def find_duplicates_within_interval(
    df: DataFrame,
    key_col: str,
    match_cols: Sequence[str],
    timestamp_col: str,
    max_interval: timedelta,
) -> DataFrame:
    """Return records at most ``max_interval`` after the previous record with the same ``match_cols``.

    Adds ``previous_<key_col>`` and ``seconds_apart``. A burst of n records yields n - 1 rows.
    """
    previous_ts = F.col(f"previous_{timestamp_col}")
    current_ts = F.col(timestamp_col)
    return (
        with_lag(df, match_cols, [timestamp_col, key_col], [key_col, timestamp_col])
        .where(current_ts - previous_ts <= interval_literal(max_interval))
        .withColumn("seconds_apart", whole_seconds_between(previous_ts, current_ts))
    )


def compute_rolling_totals(
    df: DataFrame,
    key_col: str,
    group_cols: Sequence[str],
    timestamp_col: str,
    amount_col: str,
    window_duration: timedelta,
) -> DataFrame:
    """Compute each record's ``rolling_amount``: its group's sum over ``(timestamp - window_duration, timestamp]``.

    A range frame would put the whole group in one task. Instead, each amount is added to a running
    sum at its timestamp and subtracted ``window_duration`` later. Each record reads the running sum
    after all changes at its timestamp have been applied.
    """

    def build_event(timestamp: Column, step: int, delta: Column) -> Column:
        return F.struct(
            timestamp.alias("at"), F.lit(step).alias("step"), delta.alias("change")
        )

    events = F.array(
        build_event(F.col(timestamp_col), _BOOKING, F.col(amount_col)),
        build_event(
            F.col(timestamp_col) + interval_literal(window_duration),
            _BOOKING,
            -F.col(amount_col),
        ),
        build_event(F.col(timestamp_col), _READING, F.lit(None)),
    )
    running_sums_df = with_running_sums(
        df.select(key_col, *group_cols, F.inline(events)),
        group_cols,
        ["at", "step", key_col],
        ["change"],
    )
    return running_sums_df.where(F.col("step") == _READING).select(
        key_col, *group_cols, F.col("change_before").alias("rolling_amount")
    )
