"""Build the audit log rows for a run, one per executed rule."""

from __future__ import annotations

import secrets
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewright.functions.times import timestamp_literal
from gatewright.gate.targets import Targets
from gatewright.sources.tables import Table

# Audit log columns, in the order used when a new log table is created.
AUDIT_FIELDS = (
    "batch_id",
    "check_id",
    "target_table",
    "target_column",
    "total_rows",
    "passed_rows",
    "failed_rows",
    "threshold",
    "status",
    "criticality",
    "run_timestamp",
    "execution_time",
    "quarantine_table",
    "passed_table",
)


def new_batch_id() -> int:
    return secrets.randbits(63)


@dataclass(frozen=True)
class Batch:
    """Metadata shared by all audit rows of a run. The timestamp is in UTC."""

    batch_id: int = field(default_factory=new_batch_id)
    run_timestamp: datetime = field(
        default_factory=lambda: datetime.now(UTC).replace(tzinfo=None)
    )


def audit_rows(
    rule_results_df: DataFrame,
    batch: Batch,
    targets: Targets,
    seconds: float | Mapping[int, float],
    *,
    per: str | None = None,
) -> DataFrame:
    """Add batch metadata, execution times and output table names to the rule results.

    ``seconds`` is either a single value used for every rule or a mapping keyed by rule id.
    If ``per`` names the outputs' partition column, each partition is logged as a separate batch:
    its id is derived from the run's batch id, its table names include the partition, and the
    partition column is retained.
    """
    batch_id = F.lit(batch.batch_id).cast("long")
    partition_suffix = F.lit("")
    if per is not None:
        batch_id = F.shiftrightunsigned(F.xxhash64(batch_id, per), 1)
        partition_suffix = F.concat(F.lit(f"/{per}="), F.col(per).cast("string"))
    if isinstance(seconds, Mapping):
        entries = ", ".join(
            f"{rule_id}L, {duration}D" for rule_id, duration in seconds.items()
        )
        execution_time = F.expr(f"CAST(map({entries}) AS MAP<BIGINT, DOUBLE>)[rule_id]")
    else:
        execution_time = F.lit(float(seconds))
    metadata_columns = {
        "batch_id": batch_id,
        "run_timestamp": timestamp_literal(batch.run_timestamp),
        "execution_time": execution_time,
        "quarantine_table": F.concat(F.lit(targets.quarantine.name), partition_suffix),
        "passed_table": F.concat(F.lit(targets.passed.name), partition_suffix),
    }
    return rule_results_df.withColumns(metadata_columns).select(
        *AUDIT_FIELDS, *([per] if per else [])
    )


def is_logged(log_table: Table, batch_id: int) -> bool:
    return (
        log_table.exists()
        and not log_table.read().where(F.col("batch_id") == batch_id).isEmpty()
    )
