"""Run the quality gate end to end."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gatewright.gate.evaluation import Evaluation, evaluate
from gatewright.gate.log import Batch, audit_rows, is_logged
from gatewright.gate.targets import Targets, require_distinct_tables
from gatewright.operators.dedup import deduplicate_by_key
from gatewright.operators.frames import create_local_dataframe
from gatewright.plans.checks import KEY, LookupTables
from gatewright.plans.rules import Rule, RuleSet, load_rules
from gatewright.sources.database import Database, DatabaseTable
from gatewright.sources.scratch import materialize
from gatewright.sources.tables import CatalogTable, Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class GateRun:
    """The result of a run. ``evaluation`` is None if the batch was already complete."""

    batch: Batch
    evaluation: Evaluation | None

    def summary(self) -> dict[str, int | None]:
        """Return the batch id and this run's passed and quarantined key counts."""
        return {
            "batch_id": self.batch.batch_id,
            "passed": self.evaluation and self.evaluation.passed_count,
            "quarantined": self.evaluation and self.evaluation.quarantined_count,
        }

    def summary_frame(self, spark: SparkSession) -> DataFrame:
        schema = "batch_id BIGINT, passed BIGINT, quarantined BIGINT"
        return create_local_dataframe(spark, [tuple(self.summary().values())], schema)


def run_gate(
    source_df: DataFrame,
    rules: RuleSet,
    targets: Targets,
    *,
    key: str = KEY,
    lookups: LookupTables | None = None,
    dedup: bool = False,
    newest_by: Sequence[str] = (),
    batch_id: int | None = None,
    time_rules: bool | Collection[Rule] = False,
    quoted_identifiers: bool = False,
) -> GateRun:
    """Validate ``source_df``, overwrite both outputs and append one audit row per rule.

    All rows of a key go to the same output: quarantine if the key fails a hard rule, regardless of
    the rule's threshold. With ``dedup``, only one row per key is validated and written: the one
    with the highest ``newest_by`` values, or an arbitrary one if ``newest_by`` is empty. A
    ``GateError`` means that no target was modified; one is raised if a target overlaps any input
    of the run. See ``evaluate`` for the other options.

    A fixed ``batch_id`` makes the run idempotent: a retry after an interruption rewrites
    everything, and a rerun after the batch is logged is a no-op.
    """
    batch = Batch() if batch_id is None else Batch(batch_id)
    if batch_id is not None and is_logged(targets.log, batch_id):
        logger.info(
            "Batch %d is already complete; its targets stay as they are", batch_id
        )
        return GateRun(batch, None)
    targets.require_apart_from(source_df)
    if dedup:
        source_df = materialize(
            deduplicate_by_key(source_df, [key], newest_by=newest_by), "survivors"
        )
    options = {"time_rules": time_rules, "quoted_identifiers": quoted_identifiers}
    return publish(
        evaluate(source_df, rules, key=key, lookups=lookups, **options), targets, batch
    )


def publish(
    evaluation: Evaluation, targets: Targets, batch: Batch | None = None
) -> GateRun:
    """Write both outputs before the audit log, so that a logged batch is always complete."""
    run = GateRun(batch or Batch(), evaluation)
    targets.require_apart_from(*evaluation.inputs)
    targets.quarantine.require_replaceable()
    targets.passed.replace(evaluation.passed())
    targets.quarantine.replace(evaluation.quarantined())
    if evaluation.rules:
        # The audit rows come from a single task, so they are written as one file or one transaction.
        targets.log.append(
            audit_rows(evaluation.grades(), run.batch, targets, evaluation.seconds)
        )
    logger.info("Gate run finished: %s", run.summary())
    return run


@dataclass(frozen=True)
class Schema:
    """A database or Spark catalog schema whose tables rules can look up by name."""

    spark: SparkSession
    name: str
    database: Database | None = None
    file_format: str = "parquet"

    def table(self, name: str, split_by: str | None = None) -> Table:
        if self.database is None:
            return CatalogTable(
                self.spark, f"{self.name}.{name}", file_format=self.file_format
            )
        return DatabaseTable(
            self.spark, self.database, f"{self.name}.{name}", split_by=split_by
        )

    def __contains__(self, name: str) -> bool:
        return self.table(name).exists()

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name).read()


def gate_tables(
    spark: SparkSession,
    *,
    schema: str,
    rule_table: str,
    catalog_table: str,
    source_table: str,
    quarantine_table: str,
    passed_table: str,
    log_table: str,
    rule_set: str | None = None,
    database: Database | None = None,
    split_by: str | None = None,
    output_schema: str | None = None,
    file_format: str = "parquet",
    **run_options,
) -> GateRun:
    """Run the gate using only table names, for example from a scheduler.

    Tables are resolved in ``schema`` of the Spark catalog, or of ``database`` if given. A database
    source is read in parallel, range-partitioned on ``split_by``. With ``output_schema``, the three
    targets are resolved in that ``[catalog.]schema`` of the Spark catalog instead. ``run_options``
    are forwarded to ``run_gate``.
    """
    required_names = {
        "schema": schema,
        "rule_table": rule_table,
        "catalog_table": catalog_table,
        "source_table": source_table,
        "quarantine_table": quarantine_table,
        "passed_table": passed_table,
        "log_table": log_table,
    }
    if missing := [
        argument
        for argument, name in required_names.items()
        if not (name or "").strip()
    ]:
        raise ValueError(f"A name is needed for {', '.join(missing)}")

    inputs = Schema(spark, schema, database, file_format)
    outputs = (
        Schema(spark, output_schema, None, file_format) if output_schema else inputs
    )
    targets = Targets(
        outputs.table(passed_table),
        outputs.table(quarantine_table),
        outputs.table(log_table),
    )
    rules = inputs.table(rule_table)
    catalog = inputs.table(catalog_table)
    source = inputs.table(source_table, split_by)
    require_distinct_tables(
        rules, catalog, source, targets.passed, targets.quarantine, targets.log
    )
    loaded_rules = load_rules(rules.read(), catalog.read(), rule_set)
    return run_gate(
        source.snapshot(), loaded_rules, targets, **{"lookups": inputs, **run_options}
    )
