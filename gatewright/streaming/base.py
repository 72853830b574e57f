"""Shared components for streaming jobs: query startup, deduplication and upserts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gatewright.functions.columns import unique_column_name
from gatewright.operators.dedup import deduplicate_by_key
from gatewright.session import default_settings
from gatewright.sources.storage import StoragePath
from gatewright.sources.tables import FolderTable

# Append-only tables have one partition per micro-batch, so a replayed batch overwrites its own rows.
MICRO_BATCH = "micro_batch"

_SLOT = "slot"
_BUCKET = "bucket"

# These jobs have no watermark, so their state must be able to grow beyond the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # RocksDB would otherwise preallocate 4 MiB for each store's tiny manifest, per partition, operator and job start.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


class StreamJob:
    """Base class for streaming jobs that store their checkpoint and tables in ``folder``.

    With a trigger ``interval`` such as ``"1 minute"``, the job runs indefinitely. Without one, it
    processes the available data and stops, which suits scheduled runs.
    """

    def __init__(self, folder: StoragePath, interval: str | None = None):
        self.folder = folder
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def _start(
        self, changes: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch's new or updated rows to an idempotent ``write_batch``."""
        writer = (
            changes.writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .trigger(**self._trigger)
        )
        with default_settings(changes.sparkSession, _ROCKSDB_STATE_SETTINGS):
            return writer.option(
                "checkpointLocation", str(self.folder / "checkpoint")
            ).start()


def deduplicate_stream(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row for each key over the lifetime of the stream.

    Streaming ``dropDuplicates`` shuffles every row, so all duplicates of a key would go to one
    task. To avoid this skew, a salted first pass reduces them to one row per input partition.
    """
    salt_column = unique_column_name("_salt", df)
    partially_deduplicated = df.withColumn(
        salt_column, F.spark_partition_id()
    ).dropDuplicates([*key, salt_column])
    return partially_deduplicated.drop(salt_column).dropDuplicates(list(key))


class UpsertTable:
    """A keyed, file-based merge-on-read table whose upsert cost scales with the changes, not the table.

    Each micro-batch is written to its own partition. Reads return the latest row for each key,
    ordered by ``newest_by`` and then by micro-batch ID. Every ``fold_every`` batches, the whole
    table is instead compacted into one of two alternating partitions, after which the others are
    reused. This keeps storage bounded, and a partition is only overwritten once all its live rows
    are stored elsewhere.

    If ``bucket_by`` names a key column, partitions are bucketed by its hash for ``read_near``.
    """

    def __init__(
        self,
        path: StoragePath,
        key: Sequence[str],
        *,
        newest_by: Sequence[str] = (),
        fold_every: int = 32,
        bucket_by: str | None = None,
        bucket_count: int = 64,
    ):
        self._files = FolderTable(path, partition_by=_SLOT)
        self._key = list(key)
        self._newest_by = [*newest_by, MICRO_BATCH]
        self._fold_every = fold_every
        self._bucket = (
            None
            if bucket_by is None
            else F.pmod(F.hash(bucket_by), F.lit(bucket_count))
        )

    def upsert(self, changes: DataFrame, micro_batch_id: int) -> None:
        """Upsert a micro-batch with one row per changed key. Must be called for every batch, even if empty."""
        df = changes.withColumn(MICRO_BATCH, F.lit(micro_batch_id).cast("long"))
        cycle, step = divmod(micro_batch_id + 1, self._fold_every)
        slot = f"changes-{step}" if step else f"whole-{cycle % 2}"
        if not step:
            df = self._newest(
                self._stored(changes)
                .where(F.col(_SLOT) != slot)
                .select(df.columns)
                .union(df)
            )
        partition = self._files.partition(slot)
        if self._bucket is not None:
            partition = FolderTable(partition.path, partition_by=_BUCKET)
            df = df.withColumn(_BUCKET, self._bucket).hint("rebalance", _BUCKET)
        partition.replace(df)

    def read(self) -> DataFrame:
        return self._newest(self._files.read().drop(_SLOT, _BUCKET)).drop(MICRO_BATCH)

    def read_near(self, changes: DataFrame) -> DataFrame:
        """Read the latest rows from only the buckets affected by ``changes``."""
        buckets = [row[0] for row in changes.select(self._bucket).distinct().collect()]
        df = self._stored(changes).where(F.col(_BUCKET).isin(buckets))
        return self._newest(df.drop(_SLOT, _BUCKET)).drop(MICRO_BATCH)

    def _stored(self, template_df: DataFrame) -> DataFrame:
        return self._files.read(
            f"{template_df.schema.toDDL()}, {MICRO_BATCH} BIGINT, {_SLOT} STRING, {_BUCKET} INT"
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return deduplicate_by_key(df, self._key, newest_by=self._newest_by)
