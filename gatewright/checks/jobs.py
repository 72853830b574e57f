"""Jobs that run the checks on a data folder's payments, people and accounts."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewright.checks import (
    keys,
    outliers,
    periods,
    reconcile,
    sequences,
    structure,
    values,
)
from gatewright.functions.text import normalize_text, is_missing
from gatewright.functions.times import day_of
from gatewright.operators.frames import union_all
from gatewright.operators.graphs import resolve_hierarchy
from gatewright.operators.joins import lookup_join, count_rows_per_key
from gatewright.plans.checks import KEY
from gatewright.sources.folder import DataFolder
from gatewright.sources.scratch import materialize

ROW_ID = "ingest_id"
ID_COLUMNS = (ROW_ID, KEY)

CURRENCIES = ("USD", "EUR", "GBP", "CHF", "JPY")
TAGS = ("newsletter", "trial", "premium", "staff", "reseller")
MAX_TEXT_BYTES = 256

# Maps each payment status to its allowed next statuses.
STATUS_TRANSITIONS = {
    "pending": ("authorized", "settled", "cancelled"),
    "authorized": ("settled", "cancelled"),
    "settled": ("refunded",),
    "refunded": (),
    "cancelled": (),
}

PAYMENT_BOUNDS = {
    "amount": (Decimal("0.01"), Decimal(50_000)),
    "fee": (Decimal(0), Decimal(1000)),
    "fx_rate": (0.001, 10.0),
}

CONTACT_PATTERNS = {
    "email": "[A-Za-z0-9._+-]++@[A-Za-z0-9-]++(?:[.][A-Za-z0-9-]++)++",
    "phone": "[+][0-9](?:[ -]?[0-9]){6,14}",
    "address.postal_code": "[0-9]{5}",
}

# Maps each foreign key to the column it references.
FOREIGN_KEYS = {
    "staging_payments.account_id": "accounts.account_id",
    "accounts.parent_id": "accounts.account_id",
    "staging_payments.load_id": "load_manifests.load_id",
    "reviews.record_id": "staging_payments.record_id",
}


def check_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank and placeholder values in each payment text column, per feed."""
    columns = ["status", "currency", "value_date", "invoice_ref", "attrs", "memo"]
    return values.compute_completeness(
        _read_payments(spark, data_dir), ROW_ID, "feed", columns
    )


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-range amounts, fees and exchange rates, and report which bound each violates."""
    violations = values.find_range_violations(
        _read_payments(spark, data_dir), ID_COLUMNS, PAYMENT_BOUNDS
    )
    return violations.select(ROW_ID, "column_name", KEY, "reason")


def check_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown currencies and statuses, with their frequency and a suggested correction."""
    allowed = {"currency": CURRENCIES, "status": tuple(STATUS_TRANSITIONS)}
    return values.find_disallowed_values(
        _read_payments(spark, data_dir), ROW_ID, KEY, allowed
    )


def check_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails, phone numbers and postal codes that do not match the required pattern."""
    violations = values.find_pattern_violations(
        _read_people(spark, data_dir), ID_COLUMNS, CONTACT_PATTERNS
    )
    return violations.select(ROW_ID, "column_name", KEY, "bad_value")


def check_date_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find value dates that cannot be parsed as calendar dates, with the reason."""
    return values.find_invalid_dates(
        _read_payments(spark, data_dir), ID_COLUMNS, "value_date"
    )


def check_cross_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that have an inconsistent net amount, postdate their load, or settled without an invoice."""
    violation_conditions = {
        "unbalanced": F.col("net_amount") != F.col("amount") - F.col("fee"),
        "after_load": F.col("event_time") > F.col("loaded_at"),
        "invoice_missing": (F.col("status") == "settled")
        & is_missing(F.col("invoice_ref")),
    }
    return values.find_flagged_rows(
        _read_payments(spark, data_dir), ID_COLUMNS, violation_conditions
    )


def check_text_hygiene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names and memos that have padding, invisible characters or encoding errors, or exceed the byte limit."""
    findings = []
    for column, df in (
        ("name", _read_people(spark, data_dir)),
        ("memo", _read_payments(spark, data_dir)),
    ):
        labelled = df.withColumn("column_name", F.lit(column))
        flags = values.hygiene_flags(F.col(column), MAX_TEXT_BYTES)
        findings.append(
            values.find_flagged_rows(labelled, ["column_name", ROW_ID], flags)
        )
    return union_all(findings)


def check_json_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose JSON attributes lack a valid channel or attempt count, or have a malformed device."""
    field_validators = {
        "channel": structure.a_string,
        "attempts": structure.a_count,
        "device": structure.optional(structure.expect_object(os=structure.a_string)),
    }
    return structure.find_json_problems(
        _read_payments(spark, data_dir), ID_COLUMNS, "attrs", field_validators
    )


def check_nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people with a missing or incomplete address, or with null, duplicate or unknown tags."""
    address, tags = F.col("address"), F.col("tags")
    counts = {
        "no_address": address.isNull(),
        "blank_address_field": structure.count_blank_fields(
            address, ["street", "city", "postal_code"]
        ),
        "null_tag": structure.count_null_elements(tags),
        "repeated_tag": structure.count_duplicate_elements(tags),
        "unknown_tag": structure.count_unknown_elements(tags, TAGS),
    }
    violations = structure.count_problems(
        _read_people(spark, data_dir), ID_COLUMNS, counts
    )
    return violations.select(ROW_ID, "problem", KEY, "occurrences")


def check_group_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts more than three interquartile ranges outside their currency's quartiles."""
    return outliers.find_iqr_outliers(
        _read_payments(spark, data_dir), ID_COLUMNS, "currency", "amount"
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find email addresses shared by multiple people, ignoring case and padding."""
    people = (
        _read_people(spark, data_dir)
        .withColumn("email", normalize_text(F.col("email")))
        .where("email != ''")
    )
    return keys.shared_values(people, ROW_ID, KEY, "email")


def check_composite_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate line numbers within an order, whether the rows are identical or conflicting."""
    return keys.find_duplicate_keys(
        DataFolder(spark, data_dir)["lineitem"], ["l_orderkey", "l_linenumber"]
    )


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payment keys and the columns where deduplication would discard conflicting values."""
    compare_columns = ["account_id", "amount", "currency", "invoice_ref", "status"]
    return keys.find_version_conflicts(
        _read_payments(spark, data_dir), ROW_ID, KEY, compare_columns
    )


def check_key_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find person keys that differ only by case or padding, which the gate treats as separate records."""
    return keys.find_key_variants(_read_people(spark, data_dir), ROW_ID, KEY)


def check_referential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values that reference a nonexistent account, load or payment."""
    data = DataFolder(spark, data_dir)
    findings = []
    for child, parent in FOREIGN_KEYS.items():
        (child_table, child_column), (parent_table, parent_column) = child.split(
            "."
        ), parent.split(".")
        orphans = keys.find_orphan_keys(
            data[child_table], child_column, data[parent_table], parent_column
        )
        findings.append(
            orphans.select(
                F.lit(child).alias("child_column"), "orphan_value", "row_count"
            )
        )
    return union_all(findings)


def check_functional_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people whose city differs from the most common city for their postal code."""
    addresses = _read_people(spark, data_dir).select(
        *ID_COLUMNS, "address.postal_code", "address.city"
    )
    complete_addresses = addresses.where(
        ~is_missing(F.col("postal_code")) & ~is_missing(F.col("city"))
    )
    return keys.find_dependency_violations(
        complete_addresses, ID_COLUMNS, "postal_code", "city"
    )


def check_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each account's parent chain reaches a root, a missing parent or a cycle."""
    hierarchy = resolve_hierarchy(
        DataFolder(spark, data_dir)["accounts"].selectExpr(
            "account_id AS node", "parent_id AS parent"
        )
    )
    return hierarchy.selectExpr(
        "node AS account_id", "state AS chain_state", "top AS top_id", "steps AS depth"
    )


def check_interval_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account terms that are empty, overlap an earlier term or follow a gap."""
    return periods.find_period_problems(
        DataFolder(spark, data_dir)["account_terms"], "term_id", "account_id"
    )


def check_temporal_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that have no account term in effect on their date, or exceed the effective term's cap."""
    data = DataFolder(spark, data_dir)
    payments = data["staging_payments"].select(
        *ID_COLUMNS, "account_id", "amount", day_of(F.col("event_time")).alias("day")
    )
    payments = payments.dropna(subset=["account_id", "day"])
    return (
        periods.with_effective_period(
            payments,
            data["account_terms"],
            "term_id",
            "account_id",
            "day",
            ["max_amount"],
        )
        .where("term_id IS NULL OR amount > max_amount")
        .selectExpr(
            *ID_COLUMNS,
            "account_id",
            "if(term_id IS NULL, 'no_term', 'over_cap') AS problem",
            "term_id",
        )
        .distinct()
    )


def check_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each account's sequence numbers, which indicate missing payments."""
    return sequences.find_sequence_gaps(
        _read_payments(spark, data_dir), "account_id", "seq_no"
    )


def check_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid status transitions between consecutive versions of a payment."""
    payments = _read_payments(spark, data_dir).withColumn(
        "status", normalize_text(F.col("status"))
    )
    violations = sequences.find_invalid_transitions(
        payments, ROW_ID, KEY, "loaded_at", "status", STATUS_TRANSITIONS
    )
    return violations.selectExpr(
        *ID_COLUMNS,
        "previous_ingest_id",
        "previous_status AS from_status",
        "status AS to_status",
    )


def check_double_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that duplicate another payment's account, currency and amount within a minute."""
    payments = _read_current_payments(spark, data_dir)
    match_columns = ["account_id", "currency", "amount"]
    duplicates = sequences.find_duplicates_within_interval(
        payments, KEY, match_columns, "event_time", timedelta(seconds=60)
    )
    return duplicates.select(KEY, "account_id", "previous_record_id", "seconds_apart")


def check_rolling_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments where the account's rolling 24-hour total, per currency, exceeds its daily limit."""
    limits = (
        DataFolder(spark, data_dir)["accounts"]
        .select("account_id", "daily_limit")
        .dropna()
    )
    payments = lookup_join(
        _read_current_payments(spark, data_dir),
        limits.select("account_id"),
        ["account_id"],
        "left_semi",
    )
    payments = materialize(payments, "limited-payments")
    group_columns = ["account_id", "currency"]
    totals = sequences.compute_rolling_totals(
        payments, KEY, group_columns, "event_time", "amount", timedelta(hours=24)
    )
    return (
        lookup_join(
            totals,
            limits,
            ["account_id"],
            load=count_rows_per_key(payments, ["account_id"]),
        )
        .where("rolling_amount > daily_limit")
        .withColumn("rolling_amount", F.col("rolling_amount").cast("decimal(24,2)"))
    )


def reconcile_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each load's row count and total amount against the sender's manifest."""
    data = DataFolder(spark, data_dir)
    return reconcile.control_totals(data["staging_payments"], data["load_manifests"])


def reconcile_source_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest staged people records with the published ones, by key and column."""
    data = DataFolder(spark, data_dir)
    columns = ["name", "email", "age", "country", "signup_date", "phone"]
    staged = data.newest("staging_people", *columns).dropna(subset=[KEY])
    return reconcile.diff_tables(staged, data["people_master"], KEY, columns)


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir)["staging_payments"]


def _read_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir)["staging_people"]


def _read_current_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each payment, unless its key, account, currency, amount or time is null."""
    latest_payments = DataFolder(spark, data_dir).newest(
        "staging_payments", "account_id", "currency", "amount", "event_time"
    )
    return materialize(latest_payments.dropna(), "payments")
