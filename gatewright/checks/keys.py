"""Key and functional dependency checks. All aggregate to counts before comparing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewright.functions.columns import concat_matching_labels, quote
from gatewright.functions.text import normalize_text, is_missing
from gatewright.operators.joins import lookup_join


def shared_values(df: DataFrame, row_id: str, key: str, column: str) -> DataFrame:
    """Return values shared by multiple keys, with ``key_count``, ``row_count`` and the smallest key."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column, key)
        .agg(F.count_distinct(row_id).alias("rows"))
        .groupBy(column)
        .agg(
            F.count("*").alias("key_count"),
            F.sum("rows").alias("row_count"),
            F.min(key).alias("first_key"),
        )
        .where("key_count > 1")
    )


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return keys with a ``row_count`` above one. ``distinct_rows`` is 1 if the rows are exact duplicates."""
    return (
        df.groupBy(*map(quote, df.columns))
        .agg(F.count("*").alias("_copies"))
        .groupBy(*key_columns)
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .where("row_count > 1")
    )


def find_version_conflicts(
    df: DataFrame, row_id: str, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return keys with multiple rows, listing the columns whose values differ in ``conflicts``."""

    def has_conflict(name: str) -> Column:
        # Using min, max and counts avoids a distinct aggregate per column.
        partly_null = F.count(name).between(1, F.count("*") - 1)
        return (F.min(name) != F.max(name)) | partly_null

    versions = df.groupBy(key, row_id, *columns).agg(F.count("*").alias("_copies"))
    return (
        versions.groupBy(key)
        .agg(
            F.sum("_copies").alias("row_count"),
            F.count("*").alias("version_count"),
            concat_matching_labels(
                {name: has_conflict(name) for name in columns}
            ).alias("conflicts"),
        )
        .where("row_count > 1")
    )


def find_key_variants(df: DataFrame, row_id: str, key: str) -> DataFrame:
    """Return string keys that differ only by case or padding from the most common spelling, ``usual_key``.

    Ties are broken by shortest key, then smallest. ``row_count`` counts the variant's rows.
    """
    spellings = (
        df.where(~is_missing(F.col(key)))
        .groupBy(key)
        .agg(F.count_distinct(row_id).alias("row_count"))
        .withColumn("folded_key", normalize_text(F.col(key)))
    )
    sort_key = F.struct(-F.col("row_count"), F.length(key), key)
    canonical_keys = (
        spellings.groupBy("folded_key")
        .agg(
            F.min_by(key, sort_key).alias("usual_key"), F.count("*").alias("spellings")
        )
        .where("spellings > 1")
    )
    variants = lookup_join(spellings, canonical_keys, ["folded_key"]).where(
        F.col(key) != F.col("usual_key")
    )
    return variants.select(key, "usual_key", "row_count")


def find_orphan_keys(
    child_df: DataFrame, child_column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return each non-null foreign key with no matching parent as ``orphan_value``, with its ``row_count``.

    Both tables are unioned and aggregated together. Unlike an anti join, partial aggregation reduces
    a skewed key on either side to one row per task before the shuffle.
    """
    child_keys = child_df.select(
        F.col(child_column).alias("orphan_value"), F.lit(False).alias("is_parent")
    )
    return (
        child_keys.union(parent_df.select(parent_column, F.lit(True)))
        .dropna()
        .groupBy("orphan_value")
        .agg(
            F.count("*").alias("row_count"), F.bool_or("is_parent").alias("has_parent")
        )
        .where("NOT has_parent")
        .drop("has_parent")
    )


def find_dependency_violations(
    df: DataFrame, id_columns: Sequence[str], determinant: str, dependent: str
) -> DataFrame:
    """Return rows whose ``dependent`` differs from the most common value for their ``determinant``.

    Adds that value as ``expected_<dependent>`` (the smallest, if tied) and its ``expected_share``.
    """
    df = df.select(*id_columns, determinant, dependent).dropna(
        subset=[determinant, dependent]
    )
    expected_column = f"expected_{dependent}"
    modes = (
        df.distinct()
        .groupBy(determinant, dependent)
        .agg(F.count("*").alias("rows"))
        .groupBy(determinant)
        .agg(
            F.min_by(dependent, F.struct(-F.col("rows"), dependent)).alias(
                expected_column
            ),
            (F.max("rows") / F.sum("rows")).alias("expected_share"),
        )
        .where("expected_share < 1")
    )
    return (
        lookup_join(df, modes, [determinant])
        .where(F.col(dependent) != F.col(expected_column))
        .distinct()
    )
