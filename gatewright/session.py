"""Recommended Spark session settings and the library's own configuration options."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROWS_PER_SLICE = "spark.gatewright.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 50_000

BYTES_PER_BATCH = "spark.gatewright.bytesPerBatch"
DEFAULT_BYTES_PER_BATCH = 4 * 2**30

KEY_FILTER_BYTES = "spark.gatewright.keyFilterBytes"
DEFAULT_KEY_FILTER_BYTES = 128 * 2**20

# The JVM does not JIT-compile methods over 8000 bytes, a size reached by about forty rule conditions.
# With this limit, Spark falls back to generating smaller methods.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Settings that only take effect when the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run compiles more plans than the default cache holds, and later sources and batches reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Above 2000 partitions Spark averages shuffle block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
}

# Defaults that the cluster configuration or spark-submit can override.
QUERY_DEFAULTS = {
    **CODEGEN_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    # Check templates can join on arbitrary keys, so AQE must be free to split skewed partitions.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when the key partitions are small, to avoid sorting the wide rows.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def build_session(
    app_name: str = "gatewright", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    _set_if_unset(spark, QUERY_DEFAULTS)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``defaults`` that are not already set on the session."""
    applied_keys = _set_if_unset(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def forced_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings with ``values``, restoring the originals on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the per-key row count above which joins and windows split a key across tasks."""
    return int(spark.conf.get(ROWS_PER_SLICE, str(DEFAULT_ROWS_PER_SLICE)))


def get_bytes_per_batch(spark: SparkSession) -> int:
    """Return the maximum bytes of new files to read per micro-batch, regardless of the backlog."""
    return int(spark.conf.get(BYTES_PER_BATCH, str(DEFAULT_BYTES_PER_BATCH)))


def get_key_filter_bytes(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a broadcast key filter, regardless of the key count."""
    return int(spark.conf.get(KEY_FILTER_BYTES, str(DEFAULT_KEY_FILTER_BYTES)))


def _set_if_unset(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys
