"""Data drift monitors for each feed. Inputs must have ``feed``, ``ingest_id`` and ``loaded_at`` columns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewright.functions import json_text
from gatewright.functions.columns import first_matching_label
from gatewright.functions.times import day_of, timestamp_literal
from gatewright.operators.ordered import with_running_sums
from gatewright.sources.scratch import materialize

BINS = 10


def compute_distribution_drift(
    df: DataFrame, column: str, current_from: date
) -> DataFrame:
    """Compute two exact drift metrics per feed, comparing a column's current values with its baseline.

    ``psi`` is the population stability index over the baseline's deciles, with add-one smoothing.
    ``ks`` is the Kolmogorov-Smirnov distance. Feeds missing either period are excluded.
    """
    is_current = F.col("loaded_at") >= timestamp_literal(current_from)
    histogram = (
        df.select(
            "feed",
            "ingest_id",
            F.col(column).alias("value"),
            is_current.alias("is_current"),
        )
        .dropna(subset=["value"])
        .distinct()
        .groupBy("feed", "value")
        .agg(
            F.count_if(~F.col("is_current")).alias("old"),
            F.count_if("is_current").alias("new"),
        )
    )
    # A value is above the k-th decile if and only if at least k tenths of the baseline are below it,
    # so the running sums determine its bin without a join against the bin edges.
    bins = (
        with_running_sums(
            materialize(histogram, "histogram"), ["feed"], ["value"], ["old", "new"]
        )
        .where("old_overall > 0 AND new_overall > 0")
        .selectExpr(
            "feed",
            "old_overall AS baseline_rows",
            "new_overall AS current_rows",
            f"least(old_before * {BINS} DIV old_overall, {BINS - 1}) AS bin",
            "abs((old_before + old) / old_overall - (new_before + new) / new_overall) AS distance",
            "old",
            "new",
        )
        .groupBy("feed", "baseline_rows", "current_rows", "bin")
        .agg(
            F.sum("old").alias("old"),
            F.sum("new").alias("new"),
            F.max("distance").alias("distance"),
        )
    )
    psi = F.sum(_psi_term(F.col("old"), F.col("new"))) + (
        BINS - F.count("*")
    ) * _psi_term(F.lit(0), F.lit(0))
    return bins.groupBy("feed", "baseline_rows", "current_rows").agg(
        psi.alias("psi"), F.max("distance").alias("ks")
    )


def _psi_term(baseline_count: Column, current_count: Column) -> Column:
    baseline_share = (baseline_count + 1) / (F.col("baseline_rows") + BINS)
    current_share = (current_count + 1) / (F.col("current_rows") + BINS)
    return (current_share - baseline_share) * F.ln(current_share / baseline_share)


def detect_json_schema_drift(
    df: DataFrame, column: str, current_from: date
) -> DataFrame:
    """Classify each top-level key and type in a JSON column as ``new``, ``gone`` or ``steady``, per feed."""
    member_types = F.transform_values(
        json_text.members(F.col(column)), lambda _, token: json_text.json_type(token)
    )
    load_day = day_of(F.col("loaded_at"))
    drift = first_matching_label(
        {
            "new": F.col("first_day") >= current_from,
            "gone": F.col("last_day") < current_from,
        },
        "steady",
    )
    # Extract key names and types before deduplicating to avoid shuffling the payloads.
    return (
        df.select(
            "feed",
            "ingest_id",
            load_day.alias("day"),
            F.map_entries(member_types).alias("types"),
        )
        .distinct()
        .select(
            "feed", "day", F.inline_outer("types").alias("member_name", "json_type")
        )
        .where("member_name IS NOT NULL")
        .groupBy("feed", "member_name", "json_type")
        .agg(
            F.count("*").alias("row_count"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
        .withColumn("drift", drift)
    )
