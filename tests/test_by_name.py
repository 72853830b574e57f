"""Tests for gate runs configured by table name: in the Spark catalog, in a database, and from the CLI."""

import json
import uuid

import pytest

from gatewright import (
    gate_tables,
    standard_catalog,
)
from gatewright.cli import main
from gatewright.gate.run import Schema
from gatewright.gate.targets import create_schema
from tests.people import RULES, people, rule_table
from tests.support import collect_values

TABLE_NAMES = {
    "rule_table": "rules",
    "catalog_table": "checks",
    "source_table": "people",
    "quarantine_table": "bad",
    "passed_table": "good",
    "log_table": "audit",
}


def populate_schema(schema, rules=RULES):
    schema.table("rules").replace(rule_table(schema.spark, rules).coalesce(1))
    schema.table("checks").replace(standard_catalog(schema.spark).coalesce(1))
    schema.table("people").replace(people(schema.spark).coalesce(1))
    return schema


def build_cli_args(schema, **overrides):
    options = {"schema": schema.name, **TABLE_NAMES, **overrides}
    return [
        "gate",
        *[
            arg
            for name, value in options.items()
            for arg in (f"--{name.replace('_', '-')}", value)
        ],
    ]


def execute(schema, statement):
    connection = schema.spark._jvm.java.sql.DriverManager.getConnection(
        schema.database.url
    )
    connection.createStatement().execute(statement)
    connection.close()


@pytest.fixture
def in_catalog(spark, folder):
    return Schema(spark, create_schema(folder))


def test_cli_prints_summary_and_exits_zero_when_rules_fail(spark, in_catalog, capsys):
    assert (
        main([*build_cli_args(populate_schema(in_catalog)), "--batch-id", "5"], spark)
        == 0
    )
    assert json.loads(capsys.readouterr().out) == {
        "batch_id": 5,
        "passed": 7,
        "quarantined": 3,
    }
    assert "FAIL" in collect_values(in_catalog.table("audit").read(), "status")
    assert set(collect_values(in_catalog.table("audit").read(), "passed_table")) == {
        f"{in_catalog.name}.good"
    }


def test_cli_exits_nonzero_on_error(spark, in_catalog):
    assert main(build_cli_args(in_catalog), spark) == 1


def test_rejects_missing_names_before_using_spark_session(in_catalog):
    with pytest.raises(SystemExit) as exc_info:
        main(build_cli_args(in_catalog)[:-2])
    assert exc_info.value.code == 2
    with pytest.raises(ValueError, match="schema, log_table"):
        gate_tables(None, schema=None, **{**TABLE_NAMES, "log_table": " "})


def test_rejects_source_table_as_target(spark):
    with pytest.raises(ValueError, match="must all differ"):
        gate_tables(spark, schema="any", **{**TABLE_NAMES, "passed_table": "PEOPLE"})


def test_builtin_job_writes_report(spark, tiny_dir, tmp_path):
    assert (
        main(
            [
                "job",
                "gate_orders",
                "--data-dir",
                tiny_dir,
                "--output-dir",
                str(tmp_path),
            ],
            spark,
        )
        == 0
    )
    assert collect_values(
        spark.read.parquet(str(tmp_path / "reports" / "gate_orders")), "failed_rows"
    ) == [0, 27, 69, 493]
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 95
