"""Integrity checks for the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewright.functions.columns import explode_labelled_rows
from gatewright.functions.grading import rule_status
from gatewright.operators.frames import union_all
from gatewright.operators.joins import SparseLookup, lookup_join
from gatewright.sources.scratch import materialize


def find_log_problems(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per log row and ``problem``: bad_counts, wrong_status, repeat or unknown_check.

    Among rows that are identical apart from ``log_id``, all but the lowest id are flagged as ``repeat``.
    Logs stored as plain files have no ids; such rows rank last and are reported with a null ``log_id``.
    """
    content_columns = [name for name in log.columns if name.lower() != "log_id"]
    if content_columns == log.columns:
        log = log.withColumn("log_id", F.lit(None).cast("long"))
    duplicates = materialize(
        log.groupBy(*content_columns)
        .agg(
            F.min("log_id").alias("original_id"),
            F.count("*").alias("copies"),
            F.count("log_id").alias("numbered"),
        )
        .where("copies > 1"),
        "twins",
    )
    duplicates_without_id = F.array_repeat(
        F.lit("repeat"), F.expr("int(copies - greatest(numbered, 1))")
    )
    known_checks = catalog.select(
        "check_id", F.lit(True).alias("catalogued")
    ).distinct()
    total = F.col("total_rows")
    passed = F.col("passed_rows")
    failed = F.col("failed_rows")
    problems = {
        "bad_counts": (F.least(total, passed, failed) < 0)
        | ~F.try_add(passed, failed).eqNullSafe(total),
        "wrong_status": ~F.col("status").eqNullSafe(
            rule_status(failed, total, F.col("threshold"))
        ),
        "repeat": F.col("original_id") < F.col("log_id"),
        "unknown_check": F.col("catalogued").isNull(),
    }
    candidates = explode_labelled_rows(
        "problem", {name: {"found": condition} for name, condition in problems.items()}
    )
    enriched_log = SparseLookup(
        duplicates, content_columns, load=duplicates.select(*content_columns, "copies")
    ).join(log, "left")
    violations = (
        lookup_join(enriched_log, known_checks, ["check_id"], "left")
        .select("log_id", candidates, "batch_id")
        .where("found")
    )
    return union_all(
        [
            violations.drop("found"),
            duplicates.select(
                F.explode(duplicates_without_id).alias("problem"), "batch_id"
            ),
        ]
    )
