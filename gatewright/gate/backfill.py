"""Backfill the quality gate by load day, processing all days in a single query plan."""

from __future__ import annotations

import time
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewright.functions.times import day_of, timestamp_literal
from gatewright.gate.log import Batch, audit_rows
from gatewright.gate.targets import PASSED, QUARANTINE, Targets
from gatewright.operators.joins import split_by_keys
from gatewright.plans.checks import KEY
from gatewright.plans.rules import RuleSet
from gatewright.plans.verdicts import (
    summarize_rule_results,
    evaluate_rows,
    aggregate_row_verdicts,
    tally,
)
from gatewright.sources.scratch import materialize
from gatewright.sources.storage import StoragePath

LOAD_DAY = "load_day"


class DailyQualityGate:
    """Validates each load day as an independent batch and partitions the outputs by day.

    Rows with the same key and day are routed together, regardless of other days. Rules must be row-level.
    """

    def __init__(self, folder: StoragePath, *, loaded_at: str = "loaded_at"):
        self.targets = Targets.in_folder(folder, partition_by=LOAD_DAY)
        self._loaded_at = F.col(loaded_at)

    def backfill(self, source_df: DataFrame, rules: RuleSet) -> None:
        """Process all days in ``source_df`` and overwrite the outputs."""
        self._run(source_df, rules, None)

    def rerun(self, source_df: DataFrame, rules: RuleSet, day: date) -> None:
        """Overwrite only the partition for ``day`` in both outputs, even if it now has no rows."""
        # A range filter on the stored column is pushed down to the scan; a filter on its derived date is not.
        day_filter = (self._loaded_at >= timestamp_literal(day)) & (
            self._loaded_at < timestamp_literal(day + timedelta(days=1))
        )
        self._run(source_df.where(day_filter), rules, day)

    def days(self) -> list[date]:
        """Return the load days present in the outputs, in ascending order."""
        dir_names = [
            *self.targets.passed.path.child_names(),
            *self.targets.quarantine.path.child_names(),
        ]
        prefix = f"{LOAD_DAY}="
        return sorted(
            {
                date.fromisoformat(name.removeprefix(prefix))
                for name in dir_names
                if name.startswith(prefix)
            }
        )

    def daily_counts(self) -> DataFrame:
        """Count the keys and rows per day in each stored output."""
        key_counts_df = (
            self.targets.read_outputs()
            .groupBy(LOAD_DAY, "destination", KEY)
            .agg(F.count("*").alias("rows"))
        )
        is_passed = F.col("destination") == PASSED
        is_quarantined = F.col("destination") == QUARANTINE
        return key_counts_df.groupBy(LOAD_DAY).agg(
            F.count_if(is_passed).alias("passed_keys"),
            F.count_if(is_quarantined).alias("quarantined_keys"),
            F.sum(F.when(is_passed, F.col("rows")).otherwise(0)).alias(
                "rows_in_passed"
            ),
            F.sum(F.when(is_quarantined, F.col("rows")).otherwise(0)).alias(
                "rows_in_quarantine"
            ),
        )

    def _run(
        self, source_df: DataFrame, rules: RuleSet, target_day: date | None
    ) -> None:
        self.targets.require_apart_from(source_df)
        start_time = time.monotonic()
        dated_df = source_df.withColumn(LOAD_DAY, day_of(self._loaded_at))
        verdicts_df = materialize(
            aggregate_row_verdicts(
                evaluate_rows(dated_df, rules), rules, [LOAD_DAY, KEY]
            ),
            "verdicts",
        )
        elapsed_seconds = time.monotonic() - start_time

        failed_keys_df = verdicts_df.where("hard_failures > 0").select(LOAD_DAY, KEY)
        passed_df, quarantined_df = split_by_keys(
            dated_df,
            failed_keys_df,
            load=verdicts_df.select(LOAD_DAY, KEY, "row_count"),
        )
        # Passed rows are written by the task that read them, and each source file spans few load days.
        # Quarantined rows may be shuffled, so rebalance them to avoid one small file per task per day.
        outputs = {
            self.targets.passed: passed_df,
            self.targets.quarantine: quarantined_df.hint("rebalance", LOAD_DAY),
        }
        for table, output_df in outputs.items():
            if target_day is None:
                table.replace(output_df)
            else:
                table.partition(target_day).replace(output_df.drop(LOAD_DAY))

        audit_row_count = len(rules) * (1 if target_day else len(self.days()))
        rule_results_df = summarize_rule_results(
            tally(verdicts_df, rules, [LOAD_DAY]), rules
        )
        seconds_per_audit_row = elapsed_seconds / max(audit_row_count, 1)
        self.targets.log.append(
            audit_rows(
                rule_results_df,
                Batch(),
                self.targets,
                seconds_per_audit_row,
                per=LOAD_DAY,
            )
        )
