from dataclasses import replace
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from gatewright import (
    BadParams,
    CatalogTable,
    CheckError,
    EmptySource,
    FolderTable,
    RuleSet,
    Targets,
    UnsafeTarget,
    evaluate,
    run_gate,
)
from gatewright.gate import evaluation as evaluating
from gatewright.gate.log import AUDIT_FIELDS
from gatewright.gate.targets import create_schema
from gatewright.operators.frames import cached, create_local_dataframe
from tests.people import (
    PASSED_KEYS,
    PEOPLE,
    QUARANTINED_KEYS,
    RULES,
    people,
    people_rules,
)
from tests.support import (
    UnreachableTable,
    SimulatedCrash,
    custom_rules,
    collect_rows,
    sorted_rows,
    standard_rule,
    collect_values,
)

FAIL_ALL_RULES = custom_rules("SELECT record_id FROM {table_name}")


@pytest.fixture(scope="module")
def rules(spark):
    return people_rules(spark)


@pytest.fixture
def targets(folder):
    return Targets.in_folder(folder)


def read_keys(table):
    return collect_values(table.read(), "record_id")


def test_run_routes_records_and_logs_each_rule(spark, rules, targets, either_size):
    run = run_gate(people(spark), rules, targets)

    assert collect_rows(targets.quarantine.read()) == [
        row for row in PEOPLE if row[0] in QUARANTINED_KEYS
    ]
    assert read_keys(targets.passed) == PASSED_KEYS
    assert run.summary() == {
        "batch_id": run.batch.batch_id,
        "passed": 7,
        "quarantined": 3,
    }
    assert 0 <= run.batch.batch_id < 2**63

    log_df = targets.log.read()
    assert tuple(log_df.columns) == AUDIT_FIELDS
    assert collect_rows(
        log_df,
        "check_id",
        "target_table",
        "criticality",
        "threshold",
        "failed_rows",
        "status",
    ) == [
        (1, "people", 1, 0.0, 2, "FAIL"),
        (2, "people", 1, 10.0, 1, "PASS"),
        (3, "some_other_label", 2, 50.0, 1, "PASS"),
        (4, "people", 0, 5.0, 2, "FAIL"),
        (5, "people", 0, 0.0, 2, "FAIL"),
        (6, "people", 0, 0.0, 1, "FAIL"),
    ]
    for row in log_df.collect():
        assert (row.batch_id, row.run_timestamp) == (
            run.batch.batch_id,
            run.batch.run_timestamp,
        )
        assert (row.passed_table, row.quarantine_table) == (
            targets.passed.name,
            targets.quarantine.name,
        )
        assert row.total_rows == row.passed_rows + row.failed_rows == 10
        assert row.execution_time > 0


def test_seven_percent_failure_rate_exceeds_threshold_of_seven(spark):
    seven_pct_rule = standard_rule(
        1, "free_predicate", "id", '{"predicate": "record_id < 7"}', threshold=7
    )
    five_pct_rule = standard_rule(
        2, "free_predicate", "id", '{"predicate": "record_id < 5"}', threshold=5
    )
    grades_df = evaluate(
        spark.range(100).toDF("record_id"), RuleSet([seven_pct_rule, five_pct_rule])
    ).grades()
    assert collect_rows(grades_df, "rule_id", "status") == [(1, "FAIL"), (2, "PASS")]


def test_invalid_version_quarantines_all_rows_for_key_unless_deduplicated(
    spark, rules, targets
):
    source_df = people(spark, (9, "Ivy", "ivy2@example.com", 200, "US", "2023-01-01"))
    assert run_gate(source_df, rules, targets).summary()["quarantined"] == 4
    assert read_keys(targets.quarantine) == [2, 4, 5, 9, 9]

    run_gate(source_df, rules, targets, dedup=True, newest_by=["signup_date"])
    assert read_keys(targets.passed) == PASSED_KEYS


def test_null_key_rows_count_as_one_record_and_are_preserved(spark, rules, either_size):
    valid_row = (None, "Kim", "kim@example.com", 30, "US", None)
    invalid_row = (None, None, None, 30, "US", None)
    assert collect_values(
        evaluate(people(spark, valid_row), rules.hard).passed(), "record_id"
    ) == [None, *PASSED_KEYS]
    evaluation = evaluate(people(spark, valid_row, invalid_row), rules.hard)
    assert collect_values(evaluation.quarantined(), "record_id") == [
        None,
        None,
        *QUARANTINED_KEYS,
    ]
    assert (evaluation.passed_count, evaluation.quarantined_count) == (7, 4)


def test_preserves_arbitrary_schema_with_custom_key(spark, targets):
    schema = "`the.key` STRING, record_id INT, price DECIMAL(9,3), tags ARRAY<STRING>, notes MAP<STRING,INT>"
    rows = [
        ("a", 1, Decimal("1.500"), ["x", None], {"k": 1}),
        ("A", 1, None, None, None),
        ("a ", 1, Decimal(2), [], {}),
    ]
    source_df = create_local_dataframe(spark, rows, schema)
    run_gate(
        source_df,
        RuleSet([standard_rule(1, "not_null", "price")]),
        targets,
        key="the.key",
        dedup=True,
    )
    assert FolderTable(targets.passed.path).read().schema == source_df.schema
    assert collect_rows(targets.passed.read()) == [rows[0], rows[2]]
    assert collect_rows(targets.quarantine.read()) == [rows[1]]


@pytest.mark.parametrize("kind", ["folder", "catalog"])
def test_reruns_overwrite_outputs_even_with_empty_results_and_append_to_log(
    spark, rules, folder, kind
):
    targets = (
        Targets.in_folder(folder)
        if kind == "folder"
        else Targets.in_schema(spark, create_schema(folder))
    )
    run_gate(people(spark), rules, targets)
    run_gate(people(spark), FAIL_ALL_RULES, targets)
    assert (read_keys(targets.passed), len(read_keys(targets.quarantine))) == ([], 10)

    run_gate(people(spark), people_rules(spark, RULES[-1:]), targets)
    assert (len(read_keys(targets.passed)), read_keys(targets.quarantine)) == (10, [])
    assert sorted(
        collect_values(targets.log.read().groupBy("batch_id").count(), "count")
    ) == [1, 6]


def test_duplicate_rule_is_logged_twice(spark):
    grades_df = evaluate(
        people(spark), people_rules(spark, [RULES[0], RULES[0]])
    ).grades()
    assert collect_rows(grades_df, "check_id", "failed_rows") == [(1, 2), (1, 2)]


def test_audit_rows_conform_to_existing_log_schema_and_use_default_id(
    spark, folder, targets
):
    log_table = CatalogTable(spark, f"{create_schema(folder / 'schema')}.log")
    columns = "STATUS STRING, log_id BIGINT DEFAULT -1, failed_rows INT, check_id STRING, batch_id BIGINT"
    spark.sql(f"CREATE TABLE {log_table.name} ({columns}) USING parquet")
    spark.sql(f"INSERT INTO {log_table.name} VALUES ('PASS', 1, 0, 'old', 1)")
    run_gate(people(spark), FAIL_ALL_RULES, replace(targets, log=log_table), batch_id=2)
    assert collect_rows(log_table.read()) == [
        ("FAIL", -1, 10, "1", 2),
        ("PASS", 1, 0, "old", 1),
    ]


@pytest.mark.parametrize(
    ("template", "error"),
    [
        ("SELECT record_id FROM {table_name} WHERE age > {max}", BadParams),
        ("SELECT record_id FROM {table_name} WHERE birth_place IS NULL", CheckError),
        ("SELECT name FROM {table_name}", CheckError),
        ("SELECT record_id FROM {table_name} WHERE age > 1) OR (age < 0", CheckError),
        (
            "SELECT record_id FROM {table_name} JOIN nowhere USING (record_id)",
            CheckError,
        ),
        (
            "SELECT record_id FROM {table_name} WHERE raise_error(name) IS NULL",
            CheckError,
        ),
    ],
)
def test_invalid_rule_raises_with_check_id_and_writes_nothing(
    spark, folder, targets, template, error
):
    rules = custom_rules(
        "SELECT record_id FROM {table_name} WHERE name IS NULL", template
    )
    with pytest.raises(error, match="check_id=2"):
        run_gate(people(spark), rules, targets)
    assert folder.child_names() == []


def test_error_precedence_is_empty_source_then_bad_params_then_invalid_sql(
    spark, folder, targets
):
    rules = custom_rules("SELECT nonsense", "SELECT {unfilled}")
    with pytest.raises(EmptySource):
        run_gate(people(spark).limit(0), rules, targets)
    with pytest.raises(BadParams):
        run_gate(people(spark), rules, targets)
    assert folder.child_names() == []


def test_rejects_source_missing_key_column(spark, rules):
    with pytest.raises(ValueError, match="record_id"):
        evaluate(people(spark).drop("record_id"), rules)


def test_rejects_duplicate_target_tables(targets):
    with pytest.raises(ValueError, match="must all differ"):
        replace(targets, quarantine=targets.passed)


@pytest.mark.parametrize("in_catalog", [False, True])
def test_rejects_target_used_as_input_and_leaves_targets_unchanged(
    spark, rules, folder, in_catalog
):
    targets = (
        Targets.in_schema(spark, create_schema(folder))
        if in_catalog
        else Targets.in_folder(folder)
    )
    run_gate(people(spark), rules, targets)
    part_files_df = spark.read.parquet(*targets.passed.read().inputFiles())
    unnormalized_path_df = spark.read.parquet(f"file://{folder}/./quarantine/")
    with cached(targets.quarantine.read()) as cached_df:
        for source_df, dedup in [
            (cached_df, False),
            (part_files_df, False),
            (unnormalized_path_df.where("age > 0"), True),
        ]:
            with pytest.raises(UnsafeTarget):
                run_gate(source_df, rules, targets, dedup=dedup)
    lookup_rules = custom_rules(
        "SELECT record_id FROM {table_name} WHERE age > (SELECT max(age) FROM earlier)"
    )
    with pytest.raises(UnsafeTarget):
        run_gate(
            people(spark),
            lookup_rules,
            targets,
            lookups={"earlier": targets.passed.read()},
        )
    assert (read_keys(targets.passed), read_keys(targets.quarantine)) == (
        PASSED_KEYS,
        QUARANTINED_KEYS,
    )
    assert targets.log.read().count() == len(rules)


def test_allows_sibling_target_paths_and_rejects_nested_paths(
    spark, rules, folder, targets
):
    source_table = FolderTable(folder / "passed_on")
    source_table.replace(people(spark))
    for unsafe_targets in (
        Targets.in_folder(source_table.path),
        replace(targets, log=FolderTable(folder / "passed" / "_log")),
    ):
        with pytest.raises(UnsafeTarget):
            run_gate(source_table.read(), rules, unsafe_targets)
    assert run_gate(source_table.read(), rules, targets).summary()["passed"] == len(
        PASSED_KEYS
    )


def test_supports_double_quoted_identifiers(spark):
    source_df = people(spark).withColumnRenamed("name", "full name")
    rules = custom_rules(
        'SELECT "record_id" FROM {table_name} WHERE "full name" IS NULL',
        """SELECT "record_id" FROM {table_name} GROUP BY 1 HAVING max("full name") IN ('Ada', '"full name"')""",
    )
    assert evaluate(source_df, rules, quoted_identifiers=True).failed_keys == {
        1: 2,
        2: 1,
    }
    assert spark.sql('SELECT "text"').first()[0] == "text"


@pytest.mark.parametrize("culprit", [1, 4, 7])
def test_identifies_rule_that_raises_data_error(spark, culprit):
    conditions = [
        "int(name) > 0" if check_id == culprit else f"age = {check_id}"
        for check_id in range(1, 8)
    ]
    with pytest.raises(CheckError, match=f"check_id={culprit}"):
        evaluate(
            people(spark),
            custom_rules(
                *(f"SELECT record_id FROM {{table_name}} WHERE {c}" for c in conditions)
            ),
        )


def test_rules_are_not_rerun_after_file_read_error(spark, rules, tmp_path, monkeypatch):
    people(spark).coalesce(1).write.parquet(str(tmp_path / "people"))
    source_df = spark.read.parquet(str(tmp_path / "people"))
    monkeypatch.setattr(source_df, "isEmpty", lambda: False)
    # Corrupt the Parquet file to trigger a read error.
    next((tmp_path / "people").glob("part-*")).write_text("damaged")
    monkeypatch.setattr(
        evaluating, "_first_to_throw", lambda *_: pytest.fail("A rule was suspected")
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="FAILED_READ_FILE"):
        evaluate(source_df, rules.hard)


def test_interrupted_run_logs_nothing_and_can_be_retried_with_same_batch_id(
    spark, rules, targets
):
    with pytest.raises(SimulatedCrash):
        run_gate(
            people(spark),
            rules,
            replace(targets, quarantine=UnreachableTable(targets.quarantine.path)),
            batch_id=42,
        )
    assert targets.passed.exists() and not targets.log.exists()

    retry_run = run_gate(people(spark), rules, targets, batch_id=42)
    assert retry_run.summary() == {"batch_id": 42, "passed": 7, "quarantined": 3}
    files = targets.passed.path.child_names()
    duplicate_run = run_gate(people(spark).limit(0), rules, targets, batch_id=42)
    assert duplicate_run.summary() == {
        "batch_id": 42,
        "passed": None,
        "quarantined": None,
    }
    assert targets.passed.path.child_names() == files
    assert (read_keys(targets.passed), read_keys(targets.quarantine)) == (
        PASSED_KEYS,
        QUARANTINED_KEYS,
    )
    assert collect_values(targets.log.read(), "batch_id") == [42] * 6


def test_per_rule_timing_changes_only_execution_times(spark, rules):
    baseline = evaluate(people(spark), rules.hard)
    timed = evaluate(people(spark), rules.hard, time_rules=True)
    assert (timed.key_counts, timed.failed_keys) == (
        baseline.key_counts,
        baseline.failed_keys,
    )
    assert (
        len(set(baseline.seconds.values())) == 1
        and len(set(timed.seconds.values())) == 2
    )


small_numbers = st.none() | st.integers(0, 5)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(st.tuples(small_numbers, small_numbers), min_size=4, max_size=20),
    limits=st.lists(
        st.tuples(st.integers(0, 5), st.integers(0, 2), st.sampled_from([0, 50, 100])),
        max_size=4,
    ),
)
def test_only_hard_failures_quarantine_and_each_row_is_routed_exactly_once(
    spark, rows, limits
):
    rules = RuleSet(
        standard_rule(
            n,
            "range",
            "size",
            f'{{"min": 0, "max": {max_size}}}',
            criticality=criticality,
            threshold=threshold,
        )
        for n, (max_size, criticality, threshold) in enumerate(limits)
    )
    failed_keys_by_rule = [
        {key for key, size in rows if size is not None and size > max_size}
        for max_size, _, _ in limits
    ]
    quarantined_keys = set().union(
        *(failed_keys_by_rule[rule.rule_id] for rule in rules.hard)
    )

    evaluation = evaluate(
        create_local_dataframe(spark, rows, "record_id INT, size INT"), rules
    )
    assert list(evaluation.failed_keys.values()) == [
        len(keys) for keys in failed_keys_by_rule
    ]
    assert collect_rows(evaluation.passed()) == sorted_rows(
        row for row in rows if row[0] not in quarantined_keys
    )
    assert collect_rows(evaluation.quarantined()) == sorted_rows(
        row for row in rows if row[0] in quarantined_keys
    )
