"""Monitoring jobs for the payment feeds in a data folder."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from gatewright.monitors.delivery import compute_daily_volume, compute_freshness
from gatewright.monitors.drift import (
    compute_distribution_drift,
    detect_json_schema_drift,
)
from gatewright.sources.folder import DataFolder

# Loads on or after this date form the current period; earlier loads form the baseline.
CURRENT_PERIOD_START = date(2024, 3, 1)


def monitor_feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stale feeds (no loads for two days), gaps between loads, and rows arriving over a day late."""
    payments = DataFolder(spark, data_dir)["staging_payments"]
    return compute_freshness(
        payments, stale_after=timedelta(hours=48), late_after=timedelta(hours=24)
    )


def monitor_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag drops and spikes in each feed's daily volume relative to the preceding week."""
    return compute_daily_volume(DataFolder(spark, data_dir)["staging_payments"])


def monitor_distribution_drift(
    spark: SparkSession, data_dir: str, current_from: date = CURRENT_PERIOD_START
) -> DataFrame:
    """Measure how far each feed's payment amounts have drifted from the baseline distribution."""
    return compute_distribution_drift(
        DataFolder(spark, data_dir)["staging_payments"], "amount", current_from
    )


def monitor_json_schema_drift(
    spark: SparkSession, data_dir: str, current_from: date = CURRENT_PERIOD_START
) -> DataFrame:
    """Detect added or removed payment attributes and type changes, per feed."""
    return detect_json_schema_drift(
        DataFolder(spark, data_dir)["staging_payments"], "attrs", current_from
    )
