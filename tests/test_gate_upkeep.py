"""Tests for jobs that update stored tables in place, including recovery from interrupted commits."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from gatewright import RuleSet, Targets, run_gate
from gatewright.audit.compaction import compact_log, read_monthly_history
from gatewright.gate.backfill import DailyQualityGate
from gatewright.gate.cascade import propagate_to_descendants
from gatewright.gate.incremental import IncrementalQualityGate
from gatewright.gate.merge import upsert_newer_records
from gatewright.gate.reprocess import reprocess_quarantine
from gatewright.operators.frames import create_local_dataframe
from gatewright.sources.ledger import TableChange, Ledger
from tests.support import (
    SimulatedCrash,
    at,
    interrupt_next_commit,
    collect_rows,
    standard_rule,
    table,
    collect_values,
)

SCHEMA = "record_id INT, age INT, loaded_at TIMESTAMP_NTZ"
CORRECTION_SCHEMA = "correction_id INT, record_id STRING, field_name STRING, new_value STRING, corrected_at TIMESTAMP_NTZ"
AGE_REQUIRED = RuleSet([standard_rule(1, "not_null", "age")])
DAY_1 = at("2024-01-01")
DAY_2 = at("2024-01-02")
DAY_3 = at("2024-01-03")


def append_and_read_source(folder, *rows):
    """Append the rows to the source as one Parquet file and return the full source."""
    path = str(folder / "source 100%")
    create_local_dataframe(folder.spark, rows, SCHEMA).coalesce(1).write.parquet(
        path, mode="append"
    )
    return folder.spark.read.schema(SCHEMA).parquet(path)


def test_rerun_overwrites_only_target_day_even_with_empty_output(spark, folder):
    gate = DailyQualityGate(folder)
    gate.backfill(
        create_local_dataframe(
            spark, [(1, 5, DAY_1), (1, 5, DAY_2), (1, None, DAY_2)], SCHEMA
        ),
        AGE_REQUIRED,
    )
    assert collect_rows(gate.daily_counts()) == [
        (DAY_1.date(), 1, 0, 1, 0),
        (DAY_2.date(), 0, 1, 0, 2),
    ]

    corrected_df = create_local_dataframe(
        spark, [(1, None, DAY_1), (1, 5, DAY_2), (None, 6, DAY_2)], SCHEMA
    )
    DailyQualityGate(folder).rerun(corrected_df, AGE_REQUIRED, DAY_2.date())
    assert collect_rows(DailyQualityGate(folder).daily_counts()) == [
        (DAY_1.date(), 1, 0, 1, 0),
        (DAY_2.date(), 2, 0, 2, 0),
    ]
    log_df = gate.targets.log.read()
    assert collect_rows(log_df, "load_day", "failed_rows") == [
        (DAY_1.date(), 0),
        (DAY_2.date(), 0),
        (DAY_2.date(), 1),
    ]
    assert len(set(collect_values(log_df, "batch_id"))) == 3


def test_backfill_without_failures_is_readable_by_later_job(spark, folder):
    DailyQualityGate(folder).backfill(
        create_local_dataframe(spark, [(1, 5, DAY_1)], SCHEMA), AGE_REQUIRED
    )
    assert collect_rows(DailyQualityGate(folder).daily_counts()) == [
        (DAY_1.date(), 1, 0, 1, 0)
    ]


@pytest.mark.parametrize("stop_at", ["quarantine", "passed", "log"])
def test_incremental_run_reroutes_earlier_rows_and_recovers_from_crash(
    spark, folder, monkeypatch, stop_at
):
    rows = [
        (1, 1, DAY_1),
        (None, 2, DAY_1),
        (3, None, DAY_1),
        (None, None, DAY_2),
        (3, 4, DAY_2),
        (1, 5, DAY_2),
    ]
    source_df = append_and_read_source(folder, *rows)
    assert IncrementalQualityGate(source_df, folder).advance(AGE_REQUIRED, DAY_2) == 1
    interrupt_next_commit(monkeypatch, stop_at)
    with pytest.raises(SimulatedCrash):
        IncrementalQualityGate(source_df, folder).advance(AGE_REQUIRED)

    gate = IncrementalQualityGate(source_df, folder)
    gate.advance(AGE_REQUIRED)
    assert (
        gate.advance(AGE_REQUIRED) is None and gate.advance(AGE_REQUIRED, DAY_2) is None
    )
    assert collect_rows(
        gate.read_outputs(), "record_id", "age", "destination", "quarantined_in"
    ) == [
        (None, None, "quarantine", 2),
        (None, 2, "quarantine", 2),
        (1, 1, "passed", None),
        (1, 5, "passed", None),
        (3, None, "quarantine", 1),
        (3, 4, "quarantine", 1),
    ]
    assert collect_rows(
        gate.targets.log.read(), "increment", "total_rows", "failed_rows"
    ) == [(1, 3, 1), (2, 3, 1)]


def test_incremental_runs_match_full_run_with_out_of_order_rows(
    spark, folder, either_size
):
    batches = [
        ([(1, 1, DAY_1), (2, 2, DAY_2), (3, 3, DAY_3)], DAY_3),
        ([(1, None, DAY_1), (4, 4, DAY_1), (5, 5, DAY_2), (6, 6, None)], DAY_2),
        ([(7, 7, DAY_3)], None),
        ([(5, None, DAY_1), (8, 8, DAY_1), (8, 8, DAY_1), (1, 9, DAY_2)], None),
    ]
    for increment, (rows, cutoff) in enumerate(batches, start=1):
        source_df = append_and_read_source(folder, *rows)
        assert (
            IncrementalQualityGate(source_df, folder).advance(AGE_REQUIRED, cutoff)
            == increment
        )
    full_run_targets = Targets.in_folder(folder / "at_once")
    gate = IncrementalQualityGate(source_df, folder)
    run_gate(source_df, AGE_REQUIRED, full_run_targets)
    assert collect_rows(gate.read_outputs().drop("quarantined_in")) == collect_rows(
        full_run_targets.read_outputs()
    )
    assert collect_rows(gate.targets.log.read(), "increment", "total_rows") == [
        (1, 2),
        (2, 3),
        (3, 3),
        (4, 3),
    ]


def test_incremental_run_skips_processed_files_and_rewrites_only_files_with_rerouted_keys(
    folder, tmp_path
):
    for key in (1, 2):
        gate = IncrementalQualityGate(
            append_and_read_source(folder, (key, 1, DAY_1), (key + 10, 1, DAY_1)),
            folder,
        )
        gate.advance(AGE_REQUIRED)
    paths_before = dict(
        gate.targets.passed.read().select("record_id", "_metadata.file_path").collect()
    )
    # Corrupt the processed files so that reading one again would raise an error.
    for processed_file in (tmp_path / "source 100%").glob("part-*"):
        processed_file.write_text("damaged")

    gate = IncrementalQualityGate(
        append_and_read_source(folder, (2, None, DAY_1)), folder
    )
    gate.advance(AGE_REQUIRED)
    paths_after = dict(
        gate.targets.passed.read().select("record_id", "_metadata.file_path").collect()
    )
    assert {key: path == paths_before[key] for key, path in paths_after.items()} == {
        1: True,
        11: True,
        12: False,
    }


def test_increment_is_scanned_once_for_validation_and_once_for_both_outputs(
    folder, monkeypatch
):
    source_df = append_and_read_source(
        folder, (1, 1, DAY_1), (2, None, DAY_1), (2, 2, DAY_1)
    )
    original_write = DataFrameWriter.parquet
    scanned_files = []

    def write_and_track_scans(writer, *args, **kwargs):
        scanned_files.extend(set(writer._df.inputFiles()) & set(source_df.inputFiles()))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_track_scans)
    gate = IncrementalQualityGate(source_df, folder)
    gate.advance(AGE_REQUIRED)
    assert len(scanned_files) == 2
    assert collect_rows(gate.targets.passed.read()) == [(1, 1, DAY_1)]
    assert collect_rows(gate.targets.quarantine.read()) == [
        (2, None, DAY_1),
        (2, 2, DAY_1),
    ]


def test_incremental_run_handles_empty_batches_null_keys_and_duplicates(
    folder, either_size
):
    valid_rows = [(None, 1, DAY_1)] * 2
    invalid_rows = [(None, None, DAY_2)] * 2
    gate = IncrementalQualityGate(
        append_and_read_source(folder, *valid_rows, *invalid_rows), folder
    )
    for cutoff, expected in [
        (DAY_1, [[], []]),
        (DAY_2, [valid_rows, []]),
        (None, [[], invalid_rows + valid_rows]),
    ]:
        gate.advance(AGE_REQUIRED, cutoff)
        outputs = [gate.targets.passed.read(), gate.targets.quarantine.read()]
        assert [collect_rows(df) for df in outputs] == expected
        assert all(df.columns == ["record_id", "age", "loaded_at"] for df in outputs)


def test_upsert_rewrites_only_files_with_updated_rows(spark, folder, either_size):
    master = Ledger(folder).table("master")
    for key in (1, 2):
        master.append(
            create_local_dataframe(
                spark, [(key, 10, DAY_1), (key + 10, 10, DAY_1)], SCHEMA
            ).coalesce(1)
        )
    upsert_newer_records(
        master, create_local_dataframe(spark, [(2, 0, DAY_2), (3, 0, DAY_2)], SCHEMA)
    )
    assert collect_rows(master.read(), "record_id", "age") == [
        (1, 10),
        (2, 0),
        (3, 0),
        (11, 10),
        (12, 10),
    ]
    all_versions_df = spark.read.parquet(f"{master.path}/*")
    assert (
        len(master.retired_files()),
        collect_values(all_versions_df, "record_id"),
    ) == (1, [1, 2, 2, 3, 11, 12, 12])


def test_ledger_rejects_commit_from_stale_snapshot(spark, folder):
    first = Ledger(folder).table("numbers")
    second = Ledger(folder).table("numbers")
    first.ledger.commit(TableChange(first, spark.range(2)), note="first")
    with pytest.raises(FileExistsError):
        second.replace(spark.range(5))
    reopened = Ledger(folder)
    assert (
        collect_values(reopened.table("numbers").read(), "id"),
        reopened.commits[-1]["note"],
    ) == ([0, 1], "first")


def test_upsert_is_atomic_and_applies_only_newer_records(spark, folder, monkeypatch):
    master = Ledger(folder).table("master")
    master.replace(
        create_local_dataframe(
            spark, [(key, 10, DAY_2) for key in (1, 2, 3, 4)], SCHEMA
        )
    )
    incoming_rows = [
        (1, 0, DAY_1),
        (2, 0, DAY_2),
        (3, None, DAY_3),
        (5, 0, DAY_1),
        (None, 0, DAY_3),
    ]
    incoming_df = create_local_dataframe(spark, incoming_rows, SCHEMA)
    interrupt_next_commit(monkeypatch, "master")
    with pytest.raises(SimulatedCrash):
        upsert_newer_records(master, incoming_df)
    master = Ledger(folder).table("master")
    assert collect_values(master.read(), "age") == [10] * 4

    assert collect_rows(upsert_newer_records(master, incoming_df)) == [
        (3, "updated"),
        (5, "inserted"),
    ]
    assert collect_rows(upsert_newer_records(master, incoming_df)) == []
    assert collect_rows(master.read()) == [
        (1, 10, DAY_2),
        (2, 10, DAY_2),
        (3, None, DAY_3),
        (4, 10, DAY_2),
        (5, 0, DAY_1),
    ]


def test_reprocessing_rewrites_only_files_with_changed_records(
    spark, folder, either_size
):
    targets = Targets.in_ledger(Ledger(folder))
    schema = "record_id STRING, age INT, name STRING"
    targets.passed.replace(create_local_dataframe(spark, [("good", 1, None)], schema))
    for keys in (["cured", "renamed", None], ["untouched"]):
        targets.quarantine.append(
            create_local_dataframe(
                spark, [(key, None, None) for key in keys], schema
            ).coalesce(1)
        )
    corrections = [
        (1, "cured", "age", "7", DAY_1),
        (2, "renamed", "name", "N", DAY_1),
        (3, "untouched", "name", None, DAY_1),
    ]
    for _ in range(2):
        reprocess_quarantine(
            targets.passed,
            targets.quarantine,
            create_local_dataframe(spark, corrections, CORRECTION_SCHEMA),
            ["age", "name"],
            AGE_REQUIRED,
        )

    assert collect_rows(targets.passed.read(), "record_id", "age") == [
        ("cured", 7),
        ("good", 1),
    ]
    assert collect_rows(targets.quarantine.read().drop("age")) == [
        (None, None),
        ("renamed", "N"),
        ("untouched", None),
    ]
    all_written_ids = collect_values(
        spark.read.parquet(f"{targets.quarantine.path}/*"), "record_id"
    )
    assert all_written_ids == [None, None, "cured", "renamed", "renamed", "untouched"]


@pytest.mark.parametrize("stop_at", ["passed", "quarantine"])
def test_corrected_records_are_released_exactly_once(
    spark, folder, monkeypatch, stop_at
):
    targets = Targets.in_ledger(Ledger(folder))
    records = [
        ("good", 1),
        ("cured", None),
        ("mistyped", None),
        ("ignored", None),
        (None, None),
    ]
    run_gate(
        create_local_dataframe(spark, records, "record_id STRING, age INT"),
        AGE_REQUIRED,
        targets,
    )
    corrections = [
        (1, "cured", "age", "7", DAY_2),
        (2, "cured", "age", "8", DAY_2),
        (3, "cured", "age", None, DAY_1),
        (4, "mistyped", "age", "-3", DAY_1),
        (5, "ignored", "Age", "3", DAY_1),
        (6, "good", "age", "99", DAY_1),
    ]
    args = (
        targets.passed,
        targets.quarantine,
        create_local_dataframe(spark, corrections, CORRECTION_SCHEMA),
        ["age"],
        AGE_REQUIRED,
    )
    interrupt_next_commit(monkeypatch, stop_at)
    with pytest.raises(SimulatedCrash):
        reprocess_quarantine(*args)

    assert collect_rows(reprocess_quarantine(*args)) == [
        (None, None, 0, "held"),
        ("cured", 8, 1, "released"),
        ("ignored", None, 0, "held"),
        ("mistyped", None, 1, "held"),
    ]
    assert collect_rows(targets.passed.read()) == [("cured", 8), ("good", 1)]
    assert collect_values(targets.quarantine.read(), "record_id") == [
        None,
        "ignored",
        "mistyped",
    ]


def test_quarantine_cascade_reports_nearest_failed_ancestor_and_handles_cycles(spark):
    edges = [
        (1, None),
        (2, 1),
        (3, 2),
        (4, 3),
        (5, 4),
        (6, 7),
        (7, 6),
        (8, 9),
        (9, 8),
        (10, 99),
    ]
    failed_df = create_local_dataframe(spark, [(2,), (4,), (6,)], "id INT")
    affected_df = propagate_to_descendants(
        create_local_dataframe(spark, edges, "id INT, up INT"), failed_df, "id", "up"
    )
    assert collect_rows(affected_df) == [
        (2, 2, 0),
        (3, 2, 1),
        (4, 4, 0),
        (5, 4, 1),
        (6, 6, 0),
        (7, 6, 1),
    ]


def test_compaction_counts_each_row_once_despite_crashes_duplicates_and_late_rows(
    spark, folder, monkeypatch
):
    def make_log_entries(*timestamps):
        rows = [
            {"log_id": log_id, "run_timestamp": at(timestamp)}
            for log_id, timestamp in enumerate(timestamps)
        ]
        return table(
            spark,
            "audit_log",
            rows,
            target_table="t",
            total_rows=10,
            failed_rows=1,
            status="FAIL",
        )

    def collect_history():
        return collect_rows(
            read_monthly_history(Ledger(folder).table("log")),
            "run_month",
            "tier",
            "entry_count",
            "checked_keys",
        )

    log = Ledger(folder).table("log")
    november = date(2023, 11, 1)
    december = date(2023, 12, 1)
    log.replace(
        make_log_entries(
            "2023-11-01", "2023-11-01", "2023-11-30 23:59:59", "2023-12-01"
        ).coalesce(1)
    )
    interrupt_next_commit(monkeypatch, "/log")
    with pytest.raises(SimulatedCrash):
        compact_log(log, date(2023, 12, 9))
    assert collect_history() == [
        (november, "detail", 2, 20),
        (december, "detail", 1, 10),
    ]

    compact_log(log, date(2023, 12, 9))
    recent_files = set(log.files())
    log.append(make_log_entries("2023-11-01"))
    assert collect_history() == [
        (november, "summary", 2, 20),
        (december, "detail", 1, 10),
    ]
    log.append(make_log_entries("2023-11-15"))
    for _ in range(2):
        compact_log(log, date(2023, 12, 9))
    assert collect_values(log.read(), "run_timestamp") == [
        at("2023-12-01")
    ] and recent_files <= set(log.files())
    assert collect_history() == [
        (november, "summary", 3, 30),
        (december, "detail", 1, 10),
    ]
