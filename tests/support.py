"""Test helpers for building small inputs and comparing results."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql.types import StructType

from gatewright import FolderTable, Rule, RuleSet
from gatewright.operators.frames import create_local_dataframe
from gatewright.plans.standard import STANDARD_CHECKS
from gatewright.session import forced_settings
from gatewright.sources import ledger
from gatewright.sources.folder import SCHEMAS

CHECKS = {check.check_name: check for check in STANDARD_CHECKS}

settings = forced_settings


class SimulatedCrash(Exception):
    pass


class UnreachableTable(FolderTable):
    """Test stub that simulates an unreachable target table."""

    def replace(self, rows):
        raise SimulatedCrash


def interrupt_next_commit(monkeypatch, suffix):
    """Crash the next ledger commit after it writes the data files to the folder ending in ``suffix``."""
    original_write = ledger._write_new_files

    def write_then_crash(rows, folder):
        files = original_write(rows, folder)
        if str(folder).endswith(suffix):
            monkeypatch.setattr(ledger, "_write_new_files", original_write)
            raise SimulatedCrash
        return files

    monkeypatch.setattr(ledger, "_write_new_files", write_then_crash)


def interrupt_next_overwrite(monkeypatch, suffix):
    """Crash the next overwrite of a folder table whose name ends in ``suffix``, leaving it truncated."""
    original_replace = FolderTable.replace

    def truncate_then_crash(table, rows):
        if not table.name.endswith(suffix):
            return original_replace(table, rows)
        original_replace(table, rows.limit(0))
        monkeypatch.setattr(FolderTable, "replace", original_replace)
        raise SimulatedCrash

    monkeypatch.setattr(FolderTable, "replace", truncate_then_crash)


def at(text):
    return datetime.fromisoformat(text)


def standard_rule(rule_id, check_name, column, params=None, **fields):
    check = CHECKS[check_name]
    rule_kwargs = {"check_params": params, "row_level": check.row_level, **fields}
    return Rule(rule_id, check.check_id, check.query_template, column, **rule_kwargs)


def custom_rules(*templates, **fields):
    return RuleSet(
        Rule(rule_id, rule_id, template, "age", **fields)
        for rule_id, template in enumerate(templates, 1)
    )


def table(spark, name, rows, **defaults):
    """Build a DataFrame from dicts with a data-folder table's schema. Omitted columns use ``defaults`` or null."""
    columns = StructType.fromDDL(SCHEMAS[name]).names
    filled_rows = [{**defaults, **row} for row in rows]
    return create_local_dataframe(
        spark,
        [tuple(row.get(column) for column in columns) for row in filled_rows],
        SCHEMAS[name],
    )


def make_staging_table(spark, name, rows, **defaults):
    """Build a staging DataFrame via ``table``, with sequential ingest IDs and defaults for other required columns."""
    numbered_rows = [
        {"ingest_id": ingest_id, **row} for ingest_id, row in enumerate(rows, 1)
    ]
    return table(
        spark,
        name,
        numbered_rows,
        **{"loaded_at": at("2024-01-01"), "load_id": 1, "feed": "shop", **defaults},
    )


def write_data_folder(path, **tables):
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def collect_rows(df, *columns):
    """Collect the rows as sorted tuples, nulls first."""
    return sorted_rows((df.select(*columns) if columns else df).collect())


def collect_values(df, column):
    return [value for (value,) in collect_rows(df, column)]


def sorted_rows(rows):
    def sort_key(row):
        return [
            (
                value is not None,
                f"{value:+020.6f}" if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_matches_sql(df, sql, data_dir):
    """Assert that columns and rows match the DuckDB result, ignoring row order and float summation error."""
    relation = connect_duckdb(data_dir).sql(sql)
    assert df.columns == list(relation.columns), f"{df.columns} != {relation.columns}"
    actual = collect_rows(df)
    expected = sorted_rows(relation.fetchall())
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    return actual


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df, column):
    """Execute the DataFrame and count the records written by shuffles whose schema includes ``column``."""

    def sum_shuffle_records(node):
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        children = node.children()
        shuffles_column = node.nodeName() == "Exchange" and column in list(
            node.schema().fieldNames()
        )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())
