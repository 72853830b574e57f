"""Streaming jobs that validate each row independently and route it to the passed or quarantine table."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gatewright.gate.log import Batch, audit_rows
from gatewright.gate.targets import LOG, PASSED, QUARANTINE, Targets
from gatewright.operators.dedup import deduplicate_by_key
from gatewright.operators.frames import cached
from gatewright.plans.checks import KEY
from gatewright.plans.rules import RuleSet
from gatewright.plans.verdicts import (
    summarize_rule_results,
    evaluate_rows,
    aggregate_row_verdicts,
    tally,
)
from gatewright.sources.storage import StoragePath
from gatewright.sources.tables import FolderTable
from gatewright.streaming.base import (
    MICRO_BATCH,
    StreamJob,
    UpsertTable,
    deduplicate_stream,
)


class RowRouter(StreamJob):
    """Appends each row once to passed or quarantine, with its failure counts, and logs every micro-batch."""

    def __init__(self, folder: StoragePath, interval: str | None = None):
        super().__init__(folder, interval)
        log = FolderTable(folder / LOG, partition_by=MICRO_BATCH)
        self.targets = Targets.in_folder(folder, partition_by=MICRO_BATCH, log=log)

    def start(
        self, stream_df: DataFrame, rules: RuleSet, row_id: str = "ingest_id"
    ) -> StreamingQuery:
        """Start the query, deduplicating on ``row_id`` so redelivered rows are dropped however late they arrive."""
        output_columns = [*stream_df.columns, "hard_failures", "soft_failures"]
        is_invalid = F.col("hard_failures") > 0

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            start_time = time.monotonic()
            with cached(evaluate_rows(batch_df, rules)) as evaluated_df:
                self.targets.passed.partition(batch_id).replace(
                    evaluated_df.where(~is_invalid).select(output_columns)
                )
                self.targets.quarantine.partition(batch_id).replace(
                    evaluated_df.where(is_invalid).select(output_columns)
                )
                summary = summarize_rule_results(
                    tally(aggregate_row_verdicts(evaluated_df, rules, [KEY]), rules),
                    rules,
                )
                seconds_per_rule = (time.monotonic() - start_time) / max(len(rules), 1)
                self.targets.log.partition(batch_id).replace(
                    audit_rows(summary, Batch(), self.targets, seconds_per_rule)
                )

        return self._start(deduplicate_stream(stream_df, [row_id]), write_batch)

    def read(self) -> DataFrame:
        return self.targets.read_outputs().drop(MICRO_BATCH)


class ValidVersionUpserter(StreamJob):
    """Upserts the latest valid version of each key and quarantines rows with hard failures or a null key."""

    def __init__(
        self, folder: StoragePath, newest_by: Sequence[str], interval: str | None = None
    ):
        super().__init__(folder, interval)
        self.quarantine = FolderTable(folder / QUARANTINE, partition_by=MICRO_BATCH)
        self._passed = UpsertTable(folder / PASSED, [KEY], newest_by=newest_by)
        self._newest_by = newest_by

    def start(self, stream_df: DataFrame, rules: RuleSet) -> StreamingQuery:
        is_invalid = (F.col("hard_failures") > 0) | F.col(KEY).isNull()

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(evaluate_rows(batch_df, rules.hard)) as evaluated_df:
                self.quarantine.partition(batch_id).replace(
                    evaluated_df.where(is_invalid).select(stream_df.columns)
                )
                valid_df = evaluated_df.where(~is_invalid).select(stream_df.columns)
                self._passed.upsert(
                    deduplicate_by_key(valid_df, [KEY], newest_by=self._newest_by),
                    batch_id,
                )

        return self._start(stream_df, write_batch)

    def read(self) -> DataFrame:
        return self._passed.read()
