"""The input folder for the built-in jobs, with one ``<table>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatewright.operators.dedup import deduplicate_by_key
from gatewright.plans.checks import KEY
from gatewright.plans.rules import RuleSet, load_rules, rule_sets_for
from gatewright.plans.verdicts import evaluate_keys
from gatewright.session import get_bytes_per_batch
from gatewright.sources.ledger import Ledger, LedgerTable
from gatewright.sources.storage import StoragePath
from gatewright.sources.tables import FolderTable

# Record versions are ordered by load time, with the ingest ID as the tiebreaker.
VERSION_ORDER = ("loaded_at", "ingest_id")

SCHEMAS = {
    "check_catalog": "check_id BIGINT, query_template STRING, check_name STRING, row_level BOOLEAN",
    "check_rules": """
        rule_id BIGINT, rule_set STRING, check_id BIGINT, target_table STRING, target_column STRING,
        criticality INT, threshold DOUBLE, check_params STRING, active BOOLEAN""",
    "audit_log": """
        log_id BIGINT, batch_id BIGINT, check_id BIGINT, target_table STRING, target_column STRING,
        total_rows BIGINT, passed_rows BIGINT, failed_rows BIGINT, threshold DOUBLE, status STRING, criticality INT,
        run_timestamp TIMESTAMP_NTZ, execution_time DOUBLE, quarantine_table STRING, passed_table STRING""",
    "staging_payments": """
        record_id BIGINT, ingest_id BIGINT, load_id BIGINT, feed STRING, loaded_at TIMESTAMP_NTZ, account_id BIGINT,
        seq_no BIGINT, event_time TIMESTAMP_NTZ, status STRING, currency STRING, amount DECIMAL(14,2),
        fee DECIMAL(14,2), net_amount DECIMAL(14,2), fx_rate DOUBLE, value_date STRING, invoice_ref STRING,
        attrs STRING, memo STRING""",
    "staging_people": """
        record_id STRING, ingest_id BIGINT, loaded_at TIMESTAMP_NTZ, name STRING, email STRING, age INT,
        country STRING, signup_date STRING, phone STRING,
        address STRUCT<street: STRING, city: STRING, postal_code: STRING>, tags ARRAY<STRING>""",
    "landing_lines": "line_id BIGINT, file_name STRING, file_format STRING, raw_line STRING",
    "load_manifests": """
        manifest_id BIGINT, load_id BIGINT, feed STRING, sent_at TIMESTAMP_NTZ, declared_rows BIGINT,
        declared_amount DECIMAL(14,2)""",
    "people_master": """
        record_id STRING, name STRING, email STRING, age INT, country STRING, signup_date STRING, phone STRING,
        loaded_at TIMESTAMP_NTZ""",
    "accounts": "account_id BIGINT, parent_id BIGINT, owner_id STRING, kind STRING, daily_limit DECIMAL(14,2)",
    "account_terms": "term_id BIGINT, account_id BIGINT, valid_from DATE, valid_to DATE, max_amount DECIMAL(14,2)",
    "corrections": """
        correction_id BIGINT, record_id STRING, field_name STRING, new_value STRING, corrected_at TIMESTAMP_NTZ""",
    "reviews": "review_id BIGINT, record_id BIGINT, reviewed_at TIMESTAMP_NTZ, rejected BOOLEAN",
}


class DataFolder:
    """Provides access to a folder's tables by name. Also supplies the lookup tables for a rule set."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = StoragePath(spark, path)

    def location(self, name: str) -> StoragePath:
        return self.path / f"{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.load(
            str(self.location(name)), format="parquet", schema=SCHEMAS.get(name)
        )

    def __contains__(self, name: str) -> bool:
        return self.location(name).exists()

    def stream(self, name: str) -> DataFrame:
        """Read a table's folder as a file stream, in micro-batches of bounded size."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", get_bytes_per_batch(self.spark)
        )
        return reader.parquet(str(self.location(name)))

    def rules(self, rule_set: str) -> RuleSet:
        """Load the active rules of a rule set whose checks are in the check catalog."""
        return load_rules(self["check_rules"], self["check_catalog"], rule_set)

    def rule_sets_for(self, name: str) -> list[str]:
        return rule_sets_for(self["check_rules"], name)

    def judge(
        self, name: str, rule_set: str, key: str = KEY
    ) -> tuple[DataFrame, RuleSet]:
        """Evaluate a rule set against a table and return the per-key verdicts and the rules."""
        rules = self.rules(rule_set)
        return evaluate_keys(self[name], rules, key=key, lookups=self), rules

    def newest(self, name: str, *columns: str) -> DataFrame:
        """Return the key and ``columns`` of the latest version of each record in a staging table."""
        return deduplicate_by_key(
            self[name], [KEY], newest_by=VERSION_ORDER, columns=columns
        )

    def working_copy(self, name: str, folder: StoragePath) -> FolderTable:
        """Return an appendable copy of a table in ``folder``, creating it on first use."""
        table = FolderTable(folder / name)
        if not table.exists():
            table.replace(self[name])
        return table

    def ledger_copy(self, name: str, folder: StoragePath) -> LedgerTable:
        """Like ``working_copy``, but backed by its own ledger, for jobs that also update or delete rows."""
        table = Ledger(folder / f"{name}_ledger").table(name)
        if not table.exists():
            table.replace(self[name])
        return table

    def register(self, schema: str, *names: str) -> None:
        """Register the named tables as external tables in a catalog schema, without copying data."""
        for name in names:
            columns_ddl = self[name].schema.toDDL()
            statement = f"CREATE TABLE IF NOT EXISTS {schema}.{name} ({columns_ddl}) USING parquet LOCATION {{path}}"
            self.spark.sql(statement, path=self.location(name).absolute())
