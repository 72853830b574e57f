"""Compact the append-only audit log by rolling up old rows into monthly summaries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewright.audit.history import SERIES_KEY, deduplicate_log, is_failure
from gatewright.functions.columns import quote
from gatewright.functions.times import timestamp_literal, month_of
from gatewright.operators.frames import union_all
from gatewright.operators.joins import null_safe_join
from gatewright.sources.ledger import TableChange, LedgerTable

MONTHLY_SUMMARY_TABLE = "audit_months"
COMPACTED_ENTRIES_TABLE = "folded_entries"

_ENTRY_KEY = ("batch_id", "entry_hash")
_GRAIN = (*SERIES_KEY, "run_month")
_METRIC_COLUMNS = ("entry_count", "fail_count", "checked_keys", "failed_keys")


def aggregate_monthly_metrics(distinct_entries: DataFrame) -> DataFrame:
    return distinct_entries.groupBy(
        *SERIES_KEY, month_of(F.col("run_timestamp")).alias("run_month")
    ).agg(
        F.count("*").alias("entry_count"),
        F.count_if(is_failure()).alias("fail_count"),
        F.sum("total_rows").alias("checked_keys"),
        F.sum("failed_rows").alias("failed_keys"),
    )


def compact_log(log: LedgerTable, keep_from: date) -> None:
    """Roll up rows before the month of ``keep_from`` into the summary table and delete them from the log.

    Late-arriving rows are added to their month's summary unless they duplicate a compacted entry;
    each entry's batch id and hash are retained to detect this. All changes are committed atomically,
    so no row is lost or double-counted, and only log files containing old rows are touched.
    """
    is_expired = (
        F.col("run_timestamp") < timestamp_literal(keep_from.replace(day=1))
    ).eqNullSafe(True)
    removal, expired_entries = log.removal(
        lambda df: (df.where(~is_expired), df.where(is_expired)), log.read().schema
    )
    if removal.retired:
        uncompacted = _exclude_compacted_entries(log, expired_entries)
        summary_change = TableChange(
            log.ledger.table(MONTHLY_SUMMARY_TABLE),
            aggregate_monthly_metrics(uncompacted),
        )
        log.ledger.commit(
            summary_change,
            TableChange(
                log.ledger.table(COMPACTED_ENTRIES_TABLE),
                uncompacted.select(*_ENTRY_KEY),
            ),
            removal,
        )


def read_monthly_history(log: LedgerTable) -> DataFrame:
    """Return the monthly metrics of a compacted log, labelled by storage ``tier``: summary or detail."""
    detail = aggregate_monthly_metrics(_exclude_compacted_entries(log, log.read()))
    totals = [F.sum(name).alias(name) for name in _METRIC_COLUMNS]
    tiers = {
        "summary": log.ledger.table(MONTHLY_SUMMARY_TABLE)
        .read(detail.schema)
        .groupBy(*_GRAIN)
        .agg(*totals),
        "detail": detail,
    }
    return union_all(
        df.select(*_GRAIN, F.lit(tier).alias("tier"), *_METRIC_COLUMNS)
        for tier, df in tiers.items()
    )


def _exclude_compacted_entries(log: LedgerTable, entries: DataFrame) -> DataFrame:
    entries = deduplicate_log(entries)
    content_columns = [F.col(quote(name)) for name in entries.columns]
    # xxhash64 skips nulls, so include null flags to capture their positions.
    hashed = entries.withColumn(
        "entry_hash", F.xxhash64(*content_columns, *map(F.isnull, content_columns))
    )
    compacted_keys = log.ledger.table(COMPACTED_ENTRIES_TABLE).read(
        hashed.select(*_ENTRY_KEY).schema
    )
    return null_safe_join(hashed, compacted_keys, _ENTRY_KEY, "left_anti")
