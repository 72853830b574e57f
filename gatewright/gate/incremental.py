"""Run the quality gate incrementally on an append-only source."""

from __future__ import annotations

import re
import time
from collections import defaultdict
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewright.functions.times import timestamp_literal
from gatewright.gate.log import Batch, audit_rows
from gatewright.gate.targets import Targets, union_with_destination
from gatewright.operators.frames import union_all
from gatewright.operators.joins import (
    SparseLookup,
    lookup_join,
    null_safe_join,
    split_by_keys,
)
from gatewright.plans.checks import KEY
from gatewright.plans.rules import RuleSet
from gatewright.plans.verdicts import (
    summarize_rule_results,
    evaluate_rows,
    aggregate_row_verdicts,
    tally,
)
from gatewright.sources.ledger import TableChange, Ledger
from gatewright.sources.scratch import materialize
from gatewright.sources.storage import StoragePath

INCREMENT = "increment"

# Spark reports the same path as file:///x in file listings and as file:/x in row metadata.
_SCHEME_SEPARATOR_PATTERN = ":/+"


class IncrementalQualityGate:
    """Quality gate that validates each source row once and produces the same outputs as a full run.

    The source must read immutable files; only new files may be added. Watermarks are tracked per
    file, so late-arriving rows are still validated and fully processed files are not read again.
    Once a key fails a hard rule, its later rows are quarantined and its earlier rows are moved to
    quarantine, rewriting only the files that contain them. Each increment is a single ``Ledger``
    commit covering both outputs, the audit log and the checkpoint. Rules must be row-level.
    """

    def __init__(
        self, source_df: DataFrame, folder: StoragePath, *, loaded_at: str = "loaded_at"
    ):
        self._ledger = Ledger(folder)
        self.targets = Targets.in_ledger(self._ledger)
        self.targets.require_apart_from(source_df)
        self._source = source_df
        self._file = F.regexp_replace(
            source_df.metadataColumn("_metadata")["file_path"],
            _SCHEME_SEPARATOR_PATTERN,
            ":/",
        )
        self._loaded_at = F.col(loaded_at)
        self._bad_keys = self._ledger.table("bad_keys")
        self._key_layout = f"{source_df.select(KEY).schema.toDDL()}, quarantined_in INT"

    def advance(self, rules: RuleSet, until: datetime | None = None) -> int | None:
        """Validate all unprocessed rows, excluding those loaded at or after ``until``.

        Returns the increment number, or None if every file is already processed up to ``until``.
        """
        until = until or datetime.max
        pending_files = self._files_by_mark(until)
        if not pending_files:
            return None
        new_rows_df = union_all(
            self._rows_between(files, watermark, until)
            for watermark, files in pending_files.items()
        )
        increment_number = len(self._ledger.commits) + 1
        checkpoint = {
            "until": until.isoformat(),
            "files": [file for files in pending_files.values() for file in files],
        }
        self._ledger.commit(
            *self._changes(new_rows_df, rules, increment_number), note=checkpoint
        )
        return increment_number

    def read_outputs(self) -> DataFrame:
        """Return all rows with ``destination`` and ``quarantined_in``, the increment where the key first failed."""
        passed_df = self.targets.passed.read(self._source.schema).withColumn(
            "quarantined_in", F.lit(None)
        )
        quarantined_df = self.targets.quarantine.read(self._source.schema)
        return union_with_destination(
            passed_df,
            lookup_join(quarantined_df, self._bad_keys.read(self._key_layout), [KEY]),
        )

    def _files_by_mark(self, until: datetime) -> dict[datetime | None, list[str]]:
        """Return the files that may contain unprocessed rows before ``until``, grouped by watermark."""
        watermarks = {}
        for commit in self._ledger.commits:
            watermarks |= dict.fromkeys(
                commit["note"]["files"], datetime.fromisoformat(commit["note"]["until"])
            )
        pending_files = defaultdict(list)
        for file in (
            re.sub(_SCHEME_SEPARATOR_PATTERN, ":/", uri)
            for uri in self._source.select(self._file).inputFiles()
        ):
            if file not in watermarks or watermarks[file] < until:
                pending_files[watermarks.get(file)].append(file)
        return pending_files

    def _rows_between(
        self, files: list[str], watermark: datetime | None, until: datetime
    ) -> DataFrame:
        """Return rows loaded in ``[watermark, until)``, including null timestamps on a file's first read."""
        df = self._source.where(self._file.isin(files))
        if watermark is not None:
            df = df.where(self._loaded_at >= timestamp_literal(watermark))
        if until < datetime.max:
            df = df.where(
                (self._loaded_at < timestamp_literal(until)) | self._loaded_at.isNull()
            )
        return df

    def _changes(
        self, new_rows_df: DataFrame, rules: RuleSet, increment_number: int
    ) -> list[TableChange]:
        start_time = time.monotonic()
        verdicts_df = materialize(
            aggregate_row_verdicts(evaluate_rows(new_rows_df, rules), rules, [KEY]),
            "verdicts",
        )
        seconds_per_rule = (time.monotonic() - start_time) / max(len(rules), 1)

        quarantined_keys_df = self._bad_keys.read(self._key_layout).select(KEY)
        failed_keys_df = verdicts_df.where("hard_failures > 0").select(KEY)
        newly_failed_keys_df = materialize(
            null_safe_join(failed_keys_df, quarantined_keys_df, [KEY], "left_anti"),
            "bad-keys",
        )
        passed_keys_df = null_safe_join(
            verdicts_df.where("hard_failures = 0").select(KEY),
            quarantined_keys_df,
            [KEY],
            "left_anti",
        )
        row_counts_df = verdicts_df.select(KEY, "row_count")
        split = split_by_keys(
            new_rows_df,
            quarantined_keys_df.union(newly_failed_keys_df),
            load=row_counts_df,
            others=passed_keys_df,
        )

        newly_failed_lookup = SparseLookup(newly_failed_keys_df, [KEY])
        passed_table = self.targets.passed
        removal, moved_df = passed_table.removal(
            newly_failed_lookup.split, new_rows_df.schema
        )
        audit_df = audit_rows(
            summarize_rule_results(tally(verdicts_df, rules), rules),
            Batch(),
            self.targets,
            seconds_per_rule,
        )
        return [
            removal,
            *self._ledger.write_apart(
                split.marked, split.flag, passed_table, self.targets.quarantine
            ),
            TableChange(self.targets.quarantine, moved_df if removal.retired else None),
            TableChange(
                self._bad_keys,
                newly_failed_keys_df.withColumn(
                    "quarantined_in", F.lit(increment_number)
                ),
            ),
            TableChange(
                self.targets.log,
                audit_df.withColumn(INCREMENT, F.lit(increment_number)),
            ),
        ]
