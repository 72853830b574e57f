"""Reconcile ingested data against manifests and published tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewright.functions.columns import (
    first_matching_label,
    concat_matching_labels,
    alias_columns,
    quote,
)
from gatewright.operators.dedup import deduplicate_by_key
from gatewright.operators.frames import union_all

# Use each load's most recently sent manifest, breaking ties by highest id.
MANIFEST_ORDER = ("sent_at", "manifest_id")


def control_totals(payments: DataFrame, manifests: DataFrame) -> DataFrame:
    """Compare each load's declared and actual row count and amount, and report the first mismatch.

    Totals omitted from the manifest are not compared.
    """
    declared = deduplicate_by_key(
        manifests,
        ["load_id"],
        newest_by=MANIFEST_ORDER,
        columns=["manifest_id", "declared_rows", "declared_amount"],
    )
    actual = (
        payments.select("ingest_id", "load_id", "amount")
        .distinct()
        .groupBy("load_id")
        .agg(F.count("*").alias("actual_rows"), F.sum("amount").alias("actual_amount"))
    )
    outcome = first_matching_label(
        {
            "no_manifest": F.col("manifest_id").isNull(),
            "no_rows": F.col("actual_rows") == 0,
            "row_mismatch": F.col("declared_rows") != F.col("actual_rows"),
            "amount_mismatch": F.col("declared_amount") != F.col("actual_amount"),
        },
        otherwise="matched",
    )
    joined = declared.join(actual, "load_id", "full").fillna(
        {"actual_rows": 0, "actual_amount": 0}
    )
    return joined.withColumn("outcome", outcome).drop("manifest_id")


def diff_tables(
    source: DataFrame, target: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the keys that differ, labelled only_source, only_target or changed (with ``changed_columns``).

    Both tables must have unique, non-null keys. Column comparisons are null-safe.
    """
    source_row = F.col("source")
    target_row = F.col("target")
    joined = source.select(key, F.struct(*columns).alias("source")).join(
        target.select(key, F.struct(*columns).alias("target")), key, "full"
    )
    changed_columns = concat_matching_labels(
        {name: ~source_row[name].eqNullSafe(target_row[name]) for name in columns}
    )
    difference = first_matching_label(
        {
            "only_source": target_row.isNull(),
            "only_target": source_row.isNull(),
            "changed": changed_columns != "",
        }
    )
    return (
        joined.withColumn("difference", difference)
        .where("difference IS NOT NULL")
        .select(
            key,
            "difference",
            F.when(F.col("difference") == "changed", changed_columns).alias(
                "changed_columns"
            ),
        )
    )


def compare_checksums(
    source: DataFrame, target: DataFrame, group_by: Mapping[str, Column]
) -> DataFrame:
    """Return ``source_rows``, ``target_rows`` and a ``same_content`` flag for each segment.

    Content is compared by summing row hashes, which is order-independent and detects missing or
    duplicated rows. Only partial aggregates are shuffled, so this scales to tables of any size.
    """
    # Spark's hashes skip nulls, so without null flags a value could shift to an adjacent null column undetected.
    values = [F.col(quote(name)) for name in source.columns]
    checksum = (
        F.xxhash64(*values, *[value.isNull() for value in values])
        .cast("decimal(20,0)")
        .alias("checksum")
    )
    dfs_by_sign = {1: source, -1: target}
    return (
        union_all(
            df.select(*alias_columns(group_by), checksum, F.lit(sign).alias("sign"))
            for sign, df in dfs_by_sign.items()
        )
        .groupBy(*group_by)
        .agg(
            F.expr("count_if(sign > 0)").alias("source_rows"),
            F.expr("count_if(sign < 0)").alias("target_rows"),
            F.expr("sum(sign) = 0 AND sum(sign * checksum) = 0").alias("same_content"),
        )
    )
