"""Predefined quality gate jobs that run on a data folder.

Each job writes its tables under ``output_dir`` and returns a report on what it wrote. If
``output_dir`` is omitted, the tables are temporary and last only as long as the Spark application.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewright.checks.reconcile import compare_checksums
from gatewright.errors import GateError
from gatewright.functions.grading import FAIL
from gatewright.functions.times import day_of
from gatewright.gate.backfill import DailyQualityGate
from gatewright.gate.cascade import propagate_to_descendants
from gatewright.gate.consolidation import build_golden_records
from gatewright.gate.incremental import IncrementalQualityGate
from gatewright.gate.log import AUDIT_FIELDS
from gatewright.gate.merge import upsert_newer_records
from gatewright.gate.reasons import with_quarantine_reasons
from gatewright.gate.reprocess import classify_corrections, reprocess_quarantine
from gatewright.gate.run import gate_tables, run_gate
from gatewright.gate.targets import (
    LOG,
    PASSED,
    QUARANTINE,
    Targets,
    create_schema,
    destination,
)
from gatewright.operators.frames import create_local_dataframe, union_all
from gatewright.operators.joins import SparseLookup
from gatewright.plans.checks import KEY
from gatewright.plans.verdicts import VERDICTS, evaluate_keys, evaluate_rows
from gatewright.sources.folder import VERSION_ORDER, DataFolder
from gatewright.sources.ledger import Ledger
from gatewright.sources.scratch import resolve_output_folder, materialize
from gatewright.sources.tables import FolderTable

logger = logging.getLogger(__name__)

SIGN_UP_FIELDS = ("name", "email", "age", "country", "signup_date")

# Maps each nightly source table to its rule set and key column.
NIGHTLY_SOURCES = {
    "staging_payments": ("payments", KEY),
    "staging_people": ("people", KEY),
    "accounts": ("accounts", "account_id"),
}


def gate_keep_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all payment rows, routing every version of a key to the same output. Returns both outputs."""
    data = DataFolder(spark, data_dir)
    targets = Targets.in_folder(resolve_output_folder(spark, output_dir))
    run_gate(data["staging_payments"], data.rules("payments"), targets, lookups=data)
    return targets.read_outputs()


def reconcile_gate_outputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all payment rows, then reconcile the written outputs with the source by feed and day."""
    outputs_df = gate_keep_duplicates(spark, data_dir, output_dir)
    segments = {"feed": F.col("feed"), "load_day": day_of(F.col("loaded_at"))}
    return compare_checksums(
        DataFolder(spark, data_dir)["staging_payments"], outputs_df, segments
    )


def gate_dedup_first(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate only each person's latest record and write to catalog tables. Returns both outputs."""
    data = DataFolder(spark, data_dir)
    targets = Targets.in_schema(
        spark, create_schema(resolve_output_folder(spark, output_dir))
    )
    run_gate(
        data["staging_people"],
        data.rules("people"),
        targets,
        lookups=data,
        dedup=True,
        newest_by=VERSION_ORDER,
    )
    return targets.read_outputs().select(
        KEY, "ingest_id", "loaded_at", *SIGN_UP_FIELDS, "phone", "destination"
    )


def gate_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate orders, which must have line items, and report which rules breached their threshold."""
    data = DataFolder(spark, data_dir)
    targets = Targets.in_folder(resolve_output_folder(spark, output_dir))
    run = run_gate(
        data["orders"], data.rules("orders"), targets, key="o_orderkey", lookups=data
    )
    return run.evaluation.grades().select(
        "rule_id",
        "target_column",
        "criticality",
        "threshold",
        "total_rows",
        "passed_rows",
        "failed_rows",
        "status",
    )


def gate_append_audit_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate payments and append to the existing audit log. Returns the audit rows added by this run."""
    data = DataFolder(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    log_table = data.working_copy("audit_log", folder)
    run = run_gate(
        data["staging_payments"],
        data.rules("payments"),
        Targets.in_folder(folder, log=log_table),
        lookups=data,
    )
    return (
        log_table.read()
        .where(F.col("batch_id") == run.batch.batch_id)
        .select(*AUDIT_FIELDS)
    )


def gate_timed_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate payments and rank the rules by logged execution time. Only row-level rules are timed together."""
    data = DataFolder(spark, data_dir)
    rules = data.rules("payments")
    targets = Targets.in_folder(resolve_output_folder(spark, output_dir))
    cross_row_rules = rules.where(lambda rule: not rule.row_level)
    evaluation = run_gate(
        data["staging_payments"],
        rules,
        targets,
        lookups=data,
        time_rules=cross_row_rules,
    ).evaluation
    failure_counts = evaluation.failed_keys
    seconds = evaluation.seconds
    ranked_rules = enumerate(
        sorted(rules, key=lambda rule: -seconds[rule.rule_id]), start=1
    )
    rows = [
        (
            rule.rule_id,
            rule.check_id,
            failure_counts[rule.rule_id],
            seconds[rule.rule_id],
            rank,
        )
        for rank, rule in ranked_rules
    ]
    schema = "rule_id BIGINT, check_id BIGINT, failed_rows BIGINT, execution_time DOUBLE, slow_rank INT"
    return create_local_dataframe(spark, rows, schema)


def gate_entry_point(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register the payment tables in a catalog schema and run the gate by table name. Returns the summary."""
    data = DataFolder(spark, data_dir)
    schema = create_schema(resolve_output_folder(spark, output_dir))
    data.register(
        schema, "check_rules", "check_catalog", "staging_payments", "accounts"
    )
    run = gate_tables(
        spark,
        schema=schema,
        rule_table="check_rules",
        catalog_table="check_catalog",
        source_table="staging_payments",
        quarantine_table=QUARANTINE,
        passed_table=PASSED,
        log_table=LOG,
        rule_set="payments",
    )
    return run.summary_frame(spark)


def gate_rerun(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate people with three rule sets in turn, reusing the targets. Returns their counts after each run."""
    data = DataFolder(spark, data_dir)
    targets = Targets.in_folder(resolve_output_folder(spark, output_dir))
    counts = []
    for run_no, rule_set in enumerate(("people", "draft_f", "draft_d"), start=1):
        run_gate(data["staging_people"], data.rules(rule_set), targets, lookups=data)
        log_counts = (
            targets.log.read("batch_id BIGINT")
            .agg(F.count("*"), F.count_distinct("batch_id"))
            .first()
        )
        counts.append(
            (
                run_no,
                targets.passed.read().count(),
                targets.quarantine.read().count(),
                *log_counts,
            )
        )
    schema = "run_no INT, rows_in_passed BIGINT, rows_in_quarantine BIGINT, rows_in_log BIGINT, batches_in_log BIGINT"
    return create_local_dataframe(spark, counts, schema)


def gate_abort_guards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run every rule set defined for the people table, each with its own outputs, and report the outcomes.

    An invalid rule set aborts before writing anything and does not prevent the others from running.
    """
    data = DataFolder(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    log_table = FolderTable(folder / LOG)
    outcomes = []
    for rule_set in data.rule_sets_for("staging_people"):
        targets = Targets.in_folder(
            (folder / "rule_sets").named_after(rule_set), log=log_table
        )
        try:
            evaluation = run_gate(
                data["staging_people"], data.rules(rule_set), targets, lookups=data
            ).evaluation
        except GateError as error:
            logger.warning("The rule set %s was stopped: %s", rule_set, error)
            outcomes.append((rule_set, error.outcome, None, None, None))
        else:
            counts = (
                evaluation.passed_count,
                evaluation.quarantined_count,
                len(evaluation.rules),
            )
            outcomes.append((rule_set, "completed", *counts))
    schema = "rule_set STRING, outcome STRING, passed BIGINT, quarantined BIGINT, audit_rows BIGINT"
    return create_local_dataframe(spark, outcomes, schema)


def gate_many_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the nightly validation of payments, people and accounts with a shared log, and summarize each source."""
    data = DataFolder(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    log_table = FolderTable(folder / LOG)
    summary_dfs = []
    for name, (rule_set, key) in NIGHTLY_SOURCES.items():
        targets = Targets.in_folder(folder / name, log=log_table)
        evaluation = run_gate(
            data[name], data.rules(rule_set), targets, key=key, lookups=data
        ).evaluation
        summary_dfs.append(
            evaluation.grades().agg(
                F.lit(name).alias("source_table"),
                *[
                    F.lit(evaluation.key_counts[verdict]).cast("long").alias(verdict)
                    for verdict in VERDICTS
                ],
                F.count("*").alias("rules_run"),
                F.count_if(F.col("status") == FAIL).alias("rules_failed"),
            )
        )
    return union_all(summary_dfs)


def gate_upsert_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each person's latest record and upsert the passed records into the people master table.

    Returns the merged table with each row's ``merge_action``: inserted, updated or kept.
    """
    data = DataFolder(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    targets = Targets.in_folder(folder)
    run_gate(
        data["staging_people"],
        data.rules("people"),
        targets,
        lookups=data,
        dedup=True,
        newest_by=VERSION_ORDER,
    )
    master_table = data.ledger_copy("people_master", folder)
    actions_df = upsert_newer_records(master_table, targets.passed.read())
    return (
        master_table.read()
        .join(actions_df, KEY, "left")
        .fillna({"merge_action": "kept"})
    )


def consolidate_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each person's versions field by field into a golden record, then validate those records.

    Returns each record's sign-up fields, the fields taken from older versions, and its destination.
    """
    data = DataFolder(spark, data_dir)
    people_df = data["staging_people"]
    rules = data.rules("people").row_level
    evaluated_df = evaluate_rows(
        build_golden_records(
            people_df, rules, [*SIGN_UP_FIELDS, "phone"], VERSION_ORDER
        ),
        rules.hard,
    )
    routed_df = materialize(
        evaluated_df.select(
            *people_df.columns, "borrowed_fields", destination().alias("destination")
        ),
        "records",
    )
    folder = resolve_output_folder(spark, output_dir)
    for name in (PASSED, QUARANTINE):
        FolderTable(folder / name).replace(
            routed_df.where(F.col("destination") == name).select(people_df.columns)
        )
    return routed_df.select(
        KEY, *SIGN_UP_FIELDS, "phone", "borrowed_fields", "destination"
    )


def gate_daily_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill payments for every load day, rerun the latest day, and return the output counts per day."""
    data = DataFolder(spark, data_dir)
    rules = data.rules("payments").row_level
    gate = DailyQualityGate(resolve_output_folder(spark, output_dir))
    gate.backfill(data["staging_payments"], rules)
    for latest_day in gate.days()[-1:]:
        gate.rerun(data["staging_payments"], rules, latest_day)
    return gate.daily_counts()


def gate_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate payments in three increments: through January 2024, February 2024, and everything later."""
    data = DataFolder(spark, data_dir)
    rules = data.rules("payments").row_level
    gate = IncrementalQualityGate(
        data["staging_payments"], resolve_output_folder(spark, output_dir)
    )
    for until in (datetime(2024, 2, 1), datetime(2024, 3, 1), None):
        gate.advance(rules, until)
    return gate.read_outputs().select(KEY, "ingest_id", "destination", "quarantined_in")


def quarantine_reprocess(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each person's latest record, then release quarantined records that pass after correction."""
    data = DataFolder(spark, data_dir)
    rules = data.rules("people").row_level.hard
    targets = Targets.in_ledger(Ledger(resolve_output_folder(spark, output_dir)))
    run_gate(
        data["staging_people"], rules, targets, dedup=True, newest_by=VERSION_ORDER
    )
    outcomes_df = reprocess_quarantine(
        targets.passed, targets.quarantine, data["corrections"], SIGN_UP_FIELDS, rules
    )
    return outcomes_df.select(KEY, *SIGN_UP_FIELDS, "corrections_applied", "outcome")


def correction_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the effect of each manual correction on the person's latest record without applying it."""
    data = DataFolder(spark, data_dir)
    return classify_corrections(
        data.newest("staging_people", *SIGN_UP_FIELDS),
        data["corrections"],
        SIGN_UP_FIELDS,
    )


def quarantine_with_reasons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated quarantined payment rows with the rules their key failed, to support remediation."""
    data = DataFolder(spark, data_dir)
    table = FolderTable(
        resolve_output_folder(spark, output_dir) / "quarantine_with_reasons"
    )
    table.replace(
        with_quarantine_reasons(
            data["staging_payments"], data.rules("payments"), data
        ).dropDuplicates(["ingest_id"])
    )
    return table.read().select("ingest_id", KEY, "feed", "hard_rules", "soft_rules")


def cascade_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine accounts that fail a hard rule, their descendants, and the payments of all those accounts.

    Returns each quarantined account with its nearest cause in the hierarchy and its payment row count.
    """
    data = DataFolder(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    accounts_df = data["accounts"]
    verdicts_df = evaluate_keys(
        accounts_df, data.rules("accounts").hard, key="account_id", lookups=data
    )
    failed_accounts_df = (
        verdicts_df.where("hard_failures > 0").select(KEY).toDF("account_id")
    )
    affected_df = materialize(
        propagate_to_descendants(
            accounts_df, failed_accounts_df, "account_id", "parent_id"
        ),
        "affected",
    )

    quarantine_lookup = SparseLookup(affected_df.select("account_id"), ["account_id"])
    FolderTable(folder / "accounts" / PASSED).replace(
        quarantine_lookup.join(accounts_df, "left_anti")
    )
    FolderTable(folder / "accounts" / QUARANTINE).replace(
        quarantine_lookup.join(accounts_df, "left_semi")
    )
    payments_table = FolderTable(folder / "staging_payments" / QUARANTINE)
    payments_table.replace(
        quarantine_lookup.join(data["staging_payments"], "left_semi")
    )

    payment_counts_df = (
        payments_table.read()
        .groupBy("account_id")
        .agg(F.count("*").alias("payment_rows"))
    )
    return affected_df.join(payment_counts_df, "account_id", "left").fillna(
        {"payment_rows": 0}
    )
