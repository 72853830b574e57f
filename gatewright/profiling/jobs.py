"""Profiling jobs for the payments and people tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatewright.profiling.estimated import (
    estimate_distinct_counts,
    find_frequent_values,
    estimate_percentiles,
)
from gatewright.profiling.exact import (
    column_profiles,
    find_functional_dependencies,
    find_inclusion_dependencies,
    profile_value_patterns,
)
from gatewright.sources.folder import DataFolder

ID_COLUMNS = {
    "staging_payments": ("record_id", "load_id", "account_id"),
    "load_manifests": ("load_id",),
    "accounts": ("account_id", "parent_id"),
    "account_terms": ("account_id",),
    "reviews": ("record_id",),
}


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts, summary statistics and string lengths for every payment column."""
    return column_profiles(DataFolder(spark, data_dir)["staging_payments"])


def profile_value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the formats of record IDs, phone numbers, signup dates and postal codes in the people table."""
    columns = ["record_id", "phone", "signup_date", "address.postal_code"]
    return profile_value_patterns(
        DataFolder(spark, data_dir)["staging_people"], "ingest_id", columns
    )


def profile_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearly unique columns and approximate functional dependencies, using each person's latest record."""
    people_df = DataFolder(spark, data_dir).newest(
        "staging_people", "email", "phone", "age", "country", "address"
    )
    return find_functional_dependencies(
        people_df.select(
            "email", "phone", "age", "country", "address.city", "address.postal_code"
        )
    )


def profile_inclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate inclusion dependencies between ID columns, as candidates for referential integrity rules."""
    tables = DataFolder(spark, data_dir)
    return find_inclusion_dependencies(
        {
            f"{table}.{column}": tables[table].select(column)
            for table, columns in ID_COLUMNS.items()
            for column in columns
        }
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each payment column per feed."""
    return estimate_distinct_counts(
        DataFolder(spark, data_dir)["staging_payments"], "feed"
    )


def approx_range_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the monetary columns per currency, as candidate bounds for range rules."""
    payments_df = DataFolder(spark, data_dir)["staging_payments"].dropna(
        subset=["currency"]
    )
    return estimate_percentiles(
        payments_df, "currency", ["amount", "fee", "net_amount"], [1, 25, 50, 75, 99]
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find record IDs, account IDs and invoice numbers in over 0.2% of payments, such as placeholder values."""
    payments_df = DataFolder(spark, data_dir)["staging_payments"]
    return find_frequent_values(
        payments_df, ["record_id", "account_id", "invoice_ref"], min_share=0.002
    )
