"""Apply corrections to quarantined records and release those that pass revalidation."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType

from gatewright.functions.columns import first_matching_label, unique_column_name
from gatewright.functions.text import try_parse_int
from gatewright.operators.joins import SparseLookup, lookup_join, null_safe_join
from gatewright.plans.checks import KEY
from gatewright.plans.rules import RuleSet
from gatewright.plans.verdicts import evaluate_rows
from gatewright.sources.ledger import TableChange, LedgerTable
from gatewright.sources.scratch import materialize
from gatewright.sources.tables import Table

RELEASED = "released"
HELD = "held"


def apply_corrections(
    records_df: DataFrame, corrections_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Overwrite each of ``fields`` with its latest correction, even if the new value is null.

    ``corrections_df`` must have ``record_id``, ``field_name``, ``new_value``, ``corrected_at`` and
    ``correction_id``. Adds ``corrections_applied``, the number of fields that had a correction.
    """
    corrected_columns, applied_count = {}, F.lit(0)
    for field in fields:
        correction = F.col("_fixes")[field]
        new_value = _try_cast_text(
            correction["new_value"], records_df.schema[field].dataType
        )
        corrected_columns[field] = F.when(correction.isNull(), F.col(field)).otherwise(
            new_value
        )
        applied_count += correction.isNotNull().cast("int")
    joined_df = records_df.join(
        _get_latest_corrections(corrections_df, fields), KEY, "left"
    )
    return joined_df.withColumns(corrected_columns).select(
        *records_df.columns, applied_count.alias("corrections_applied")
    )


def classify_corrections(
    records_df: DataFrame, corrections_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Label each correction with its ``effect`` on ``records_df``, which must have one row per key.

    The effect is the first match among unknown_field, unknown_key, superseded (the same field has
    a later correction), unreadable (the value cannot be cast to the field's type), needless (the
    field already has that value) and changes.
    """
    field_name = F.col("field_name")
    new_value = F.col("new_value")
    current_state_df = records_df.select(KEY, F.struct(*fields).alias("_record")).join(
        _get_latest_corrections(corrections_df, fields), KEY
    )
    cast_values = {
        field: _try_cast_text(new_value, records_df.schema[field].dataType)
        for field in fields
    }

    def check_target_field(condition: Callable[[str], Column]) -> Column:
        return F.coalesce(
            *[F.when(field_name == field, condition(field)) for field in fields]
        )

    effect_conditions = {
        "unknown_field": ~field_name.isin(*fields),
        "unknown_key": F.col("_record").isNull(),
        "superseded": check_target_field(
            lambda field: F.col("_fixes")[field]["correction_id"]
            != F.col("correction_id")
        ),
        "unreadable": check_target_field(
            lambda field: cast_values[field].isNull() & new_value.isNotNull()
        ),
        "needless": check_target_field(
            lambda field: cast_values[field].eqNullSafe(F.col("_record")[field])
        ),
    }
    effect = first_matching_label(effect_conditions, otherwise="changes").alias(
        "effect"
    )
    return lookup_join(corrections_df, current_state_df, [KEY], "left").select(
        "correction_id", KEY, "field_name", effect
    )


def reprocess_quarantine(
    passed_table: Table,
    quarantine_table: LedgerTable,
    corrections_df: DataFrame,
    fields: Sequence[str],
    rules: RuleSet,
) -> DataFrame:
    """Correct quarantined records and move those that now pass to the passed table.

    Both tables must have one row per key and ``rules`` must be row-level. Returns every previously
    quarantined record after correction, with ``corrections_applied`` and its ``outcome`` (released
    or held). Released records are appended to the passed table before they are removed from
    quarantine, and existing keys are skipped, so an interrupted call is safe to retry. Only
    quarantine files that contain a released or modified record are rewritten.
    """
    quarantined_df = quarantine_table.read()
    outcome = (
        F.when(F.col("hard_failures") > 0, HELD).otherwise(RELEASED).alias("outcome")
    )
    original_col, modified_col = (
        unique_column_name(base_name, quarantined_df)
        for base_name in ("_before", "_altered")
    )
    corrected_df = apply_corrections(
        quarantined_df.withColumn(original_col, F.struct(*fields)),
        corrections_df,
        fields,
    )
    evaluated_df = evaluate_rows(
        corrected_df.withColumn(
            modified_col, ~F.col(original_col).eqNullSafe(F.struct(*fields))
        ),
        rules.hard,
    )
    outcomes_df = materialize(
        evaluated_df.select(
            *quarantined_df.columns, "corrections_applied", outcome, modified_col
        ),
        "outcomes",
    )

    changed_df = outcomes_df.where(F.col(modified_col) | (F.col("outcome") == RELEASED))
    if not changed_df.isEmpty():
        released_df, held_df = (
            changed_df.where(F.col("outcome") == name).select(quarantined_df.columns)
            for name in (RELEASED, HELD)
        )
        removal, _ = quarantine_table.removal(
            SparseLookup(changed_df.select(KEY), [KEY]).split, quarantined_df.schema
        )
        passed_table.append(
            null_safe_join(
                released_df, passed_table.read().select(KEY), [KEY], "left_anti"
            )
        )
        quarantine_table.ledger.commit(removal, TableChange(quarantine_table, held_df))
    return outcomes_df.drop(modified_col)


def _get_latest_corrections(
    corrections_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return one row per key with a ``_fixes`` struct that holds each field's latest correction or null."""
    correction = F.struct("corrected_at", "correction_id", "new_value")
    latest_corrections = [
        F.max(F.when(F.col("field_name") == field, correction)).alias(field)
        for field in fields
    ]
    return (
        corrections_df.where(F.col("field_name").isin(*fields))
        .groupBy(KEY)
        .agg(F.struct(*latest_corrections).alias("_fixes"))
    )


def _try_cast_text(text: Column, data_type: DataType) -> Column:
    """Cast manually entered text to ``data_type``, or null on failure. An INT must contain only digits."""
    return (
        try_parse_int(text, "[0-9]{1,9}")
        if isinstance(data_type, IntegerType)
        else text.try_cast(data_type)
    )
