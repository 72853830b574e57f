"""Reconcile a stream of records against a stream of load manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gatewright.checks.reconcile import MANIFEST_ORDER
from gatewright.functions.columns import first_matching_label
from gatewright.operators.frames import union_all
from gatewright.sources.storage import StoragePath
from gatewright.streaming.base import StreamJob, UpsertTable, deduplicate_stream


class LoadTracker(StreamJob):
    """Tracks the state of each load: ``undeclared``, ``waiting``, ``complete`` or ``excess``.

    The two streams are unioned and aggregated per load. Unlike a stream-stream join, this buffers
    no rows, and either side may arrive first with any delay.
    """

    def __init__(self, folder: StoragePath, interval: str | None = None):
        super().__init__(folder, interval)
        self._states = UpsertTable(folder / "loads", ["load_id"])

    def start(self, records: DataFrame, manifests: DataFrame) -> StreamingQuery:
        received_records = deduplicate_stream(
            records.select("load_id", "ingest_id"), ["ingest_id"]
        )
        manifest_versions = manifests.select(
            "load_id", F.struct(*MANIFEST_ORDER, "declared_rows").alias("manifest")
        )
        declared_count = F.col("declared_rows")
        received_count = F.col("received_rows")
        load_state = first_matching_label(
            {
                "undeclared": declared_count.isNull(),
                "waiting": received_count < declared_count,
                "complete": received_count == declared_count,
            },
            otherwise="excess",
        )
        loads = (
            union_all([received_records, manifest_versions])
            .groupBy("load_id")
            .agg(
                F.max("manifest")["declared_rows"].alias("declared_rows"),
                F.count("ingest_id").alias("received_rows"),
            )
            .withColumn("load_state", load_state)
        )
        return self._start(loads, self._states.upsert)

    def read(self) -> DataFrame:
        return self._states.read()
