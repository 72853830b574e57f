"""Sessionize each source's hard-rule failures from the audit log stream into alerts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gatewright.audit.history import is_failure
from gatewright.functions.times import (
    interval_literal,
    timestamp_literal,
    seconds_between,
)
from gatewright.operators.frames import cached
from gatewright.operators.joins import null_safe_join, salted_join
from gatewright.plans.rules import HARD
from gatewright.sources.storage import StoragePath
from gatewright.streaming.base import StreamJob, UpsertTable

_SOURCE_COLUMN = "target_table"
_RUN_COLUMNS = (_SOURCE_COLUMN, "batch_id", "run_timestamp")


class AlertSessionizer(StreamJob):
    """Groups failures into alerts, which close once a source has no failures for longer than ``session_gap``.

    A session window could only evict state by dropping late rows, and a late row may merge two
    alerts of any age. The stream therefore counts failures per run. When a source has a new
    failure, all its alerts are recomputed from its bucket of these counts and upserted together.
    """

    def __init__(
        self, folder: StoragePath, session_gap: timedelta, interval: str | None = None
    ):
        super().__init__(folder, interval)
        self._quiet = session_gap
        self._failing_runs = UpsertTable(
            folder / "failing_runs", _RUN_COLUMNS, bucket_by=_SOURCE_COLUMN
        )
        self._alerts = UpsertTable(folder / "alerts", [_SOURCE_COLUMN, "stretch"])

    def start(self, audit_log: DataFrame) -> StreamingQuery:
        failures = audit_log.where((F.col("criticality") == HARD) & is_failure())
        return self._start(
            failures.groupBy(*_RUN_COLUMNS).agg(F.count("*").alias("failures")),
            self._store,
        )

    def read(self) -> DataFrame:
        return self._alerts.read().where("opened_at IS NOT NULL").drop("stretch")

    def _store(self, changed_runs: DataFrame, micro_batch_id: int) -> None:
        with cached(changed_runs):
            self._failing_runs.upsert(changed_runs, micro_batch_id)
            bucket_runs = self._failing_runs.read_near(changed_runs)
            changed_sources = changed_runs.select(_SOURCE_COLUMN).distinct()
            with cached(
                salted_join(bucket_runs, changed_sources, [_SOURCE_COLUMN], "left_semi")
            ) as runs:
                self._alerts.upsert(
                    sessionize_alerts(runs, self._quiet), micro_batch_id
                )


def sessionize_alerts(failing_runs: DataFrame, session_gap: timedelta) -> DataFrame:
    """Sessionize failing runs (source, batch, timestamp and ``failures`` count) into alerts.

    Time is divided into bins of length ``session_gap``, identified by the ``stretch`` column. Each
    bin with a failure yields one row per source: the alert that opens in it, or else nulls, which
    act as a tombstone for an alert that has since been merged into another.
    """
    # A session boundary cannot fall between runs in the same bin, so the window needs only one row per bin.
    run_timestamp = F.col("run_timestamp")
    time_bin = F.floor(
        seconds_between(timestamp_literal(date(1970, 1, 1)), run_timestamp)
        / int(session_gap.total_seconds())
    ).cast("long")
    runs = failing_runs.withColumn("stretch", time_bin)
    source_window = Window.partitionBy(_SOURCE_COLUMN).orderBy("stretch")
    is_within_gap = F.col("first_at") - F.lag("last_at").over(
        source_window
    ) <= interval_literal(session_gap)
    time_bins = (
        runs.groupBy(_SOURCE_COLUMN, "stretch")
        .agg(
            F.min(run_timestamp).alias("first_at"),
            F.max(run_timestamp).alias("last_at"),
        )
        .withColumn(
            "opens_at", F.when(is_within_gap, None).otherwise(F.col("first_at"))
        )
        .select(
            _SOURCE_COLUMN,
            "stretch",
            F.max("opens_at").over(source_window).alias("opened_at"),
        )
    )
    alerts = (
        salted_join(runs, time_bins, [_SOURCE_COLUMN, "stretch"])
        .groupBy(_SOURCE_COLUMN, "opened_at")
        .agg(
            F.min("stretch").alias("stretch"),
            F.max(run_timestamp).alias("last_failure_at"),
            F.sum("failures").alias("failure_count"),
            F.count_distinct("batch_id").alias("batch_count"),
        )
    )
    return null_safe_join(
        time_bins.drop("opened_at"), alerts, [_SOURCE_COLUMN, "stretch"], "left"
    )
