"""Duplicate detection jobs for the person records in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewright.functions.columns import alias_columns
from gatewright.functions.text import (
    normalize_text,
    normalize_email,
    normalize_phone,
    normalize_or_null,
)
from gatewright.matching.clusters import cluster_by_identifiers
from gatewright.matching.linkage import RecordLinker
from gatewright.operators.similarity import find_similar_records
from gatewright.plans.checks import KEY
from gatewright.sources.folder import DataFolder
from gatewright.sources.scratch import resolve_output_folder
from gatewright.sources.tables import FolderTable

# For shorter names, an edit distance of two is too permissive to indicate the same person.
MIN_NAME_LENGTH = 8

# Two records are a candidate pair only if they agree on every field of at least one blocking key.
PERSON_BLOCKING_KEYS = (("email",), ("phone",), ("given_name", "family_name"))


def duplicate_person_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster people who are linked, directly or transitively, by email or phone number."""
    people_df = _read_latest_people(spark, data_dir, "email", "phone")
    contact_columns = {
        "email": normalize_email(F.col("email")),
        "phone": normalize_phone(F.col("phone")),
    }
    return cluster_by_identifiers(
        people_df.withColumns(contact_columns), KEY, list(contact_columns)
    )


def approx_name_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of people with the same postal code and names within an edit distance of two."""
    people_df = _read_latest_people(spark, data_dir, "name", "address")
    names_df = people_df.select(
        KEY, "address.postal_code", normalize_text(F.col("name"))
    ).toDF("id", "block", "text")
    eligible_df = names_df.where(
        (F.col("block") != "") & (F.length("text") >= MIN_NAME_LENGTH)
    )
    return find_similar_records(eligible_df).toDF(
        "record_a", "record_b", "edit_distance"
    )


def learn_record_matching(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit per-field match weights and flag staged people already published under another key.

    Returns the best match for every staged person who shares an email, phone number or full name
    with a published record. The fitted weights are written to ``match_weights``.
    """
    staged_df = _select_comparison_fields(
        _read_latest_people(
            spark, data_dir, "name", "email", "phone", "age", "country", "signup_date"
        )
    )
    published_df = _select_comparison_fields(
        DataFolder(spark, data_dir)["people_master"]
    )
    linker = RecordLinker(
        staged_df, published_df, KEY, staged_df.drop(KEY).columns, PERSON_BLOCKING_KEYS
    )
    model = linker.fit()
    FolderTable(resolve_output_folder(spark, output_dir) / "match_weights").replace(
        linker.field_weights(model)
    )
    return linker.best_matches(model).withColumn(
        "is_duplicate", F.col("match_probability") >= 0.5
    )


def _read_latest_people(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return (
        DataFolder(spark, data_dir)
        .newest("staging_people", *columns)
        .dropna(subset=[KEY])
    )


def _select_comparison_fields(people_df: DataFrame) -> DataFrame:
    """Select normalized comparison fields. Names are split so one part can match despite a typo in the other."""
    given_name_first = F.regexp_replace(
        normalize_or_null(F.col("name")), r"^([^,]+),\s*([^,]+)$", "$2 $1"
    )
    name_parts = F.split(given_name_first, r"\s+")
    fields = {
        "email": normalize_email(F.col("email")),
        "phone": normalize_phone(F.col("phone")),
        "given_name": F.when(F.size(name_parts) > 1, name_parts[0]),
        "family_name": F.element_at(name_parts, -1),
        "age": F.col("age"),
        "country": normalize_or_null(F.col("country")),
        "signup_date": normalize_or_null(F.col("signup_date")),
    }
    return people_df.select(KEY, *alias_columns(fields))
