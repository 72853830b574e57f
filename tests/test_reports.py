"""Tests for reports on the gate's audit log, invalid rules and empty sources."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from gatewright import (
    BadParams,
    FolderTable,
    RuleSet,
    Targets,
    run_gate,
    standard_catalog,
)
from gatewright.audit import jobs as audit_jobs
from gatewright.audit.integrity import find_log_problems
from gatewright.cli import discover_jobs
from gatewright.insights.segments import build_segment_scorecard
from gatewright.insights.what_if import compute_rule_change_impact
from gatewright.plans.verdicts import evaluate_keys
from tests.people import people
from tests.support import collect_rows, standard_rule

NAME_REQUIRED = standard_rule(1, "not_null", "name", target_table="people")
EXPENSIVE_LOOKUP_RULE = standard_rule(
    2,
    "exists_elsewhere",
    "age",
    '{"ref_table": "ages", "ref_column": "age"}',
    target_table="people",
)


def test_all_audit_reports_can_read_gate_log(spark, folder):
    targets = Targets.in_folder(
        folder / "gated", log=FolderTable(folder / "audit_log.parquet")
    )
    ages_df = spark.range(20_000_000).selectExpr(
        "crc32(sha2(string(id), 512)) % 100 AS age"
    )
    rules = RuleSet(
        [
            NAME_REQUIRED,
            EXPENSIVE_LOOKUP_RULE,
            replace(NAME_REQUIRED, rule_id=3, target_column="email"),
        ]
    )
    for batch_id in (1, 2):
        run_gate(
            people(spark), rules, targets, lookups={"ages": ages_df}, batch_id=batch_id
        )
    targets.log.append(targets.log.read().where("batch_id = 1"))
    FolderTable(folder / "check_catalog.parquet").replace(standard_catalog(spark))

    reports = {
        name: job(spark, str(folder)) for name, job in discover_jobs(audit_jobs).items()
    }
    assert all(report_df.collect() for report_df in reports.values())
    assert collect_rows(reports["audit_batch_scorecard"], "batch_id", "rules_run") == [
        (1, 3),
        (2, 3),
    ]
    assert collect_rows(
        reports["audit_slow_rules"].where("slow_rank = 1"), "check_id"
    ) == [(EXPENSIVE_LOOKUP_RULE.check_id,)]
    for problems_df in (
        reports["audit_log_integrity"],
        find_log_problems(targets.log.read(), standard_catalog(spark)),
    ):
        assert collect_rows(problems_df) == [(None, "repeat", 1)] * 3


def test_log_row_with_null_id_is_flagged_as_duplicate_of_row_with_id(spark, folder):
    targets = Targets.in_folder(folder)
    run_gate(people(spark), RuleSet([NAME_REQUIRED]), targets, batch_id=5)
    log_df = targets.log.read().withColumn(
        "log_id", F.expr("explode(array(8L, NULL, 7L, NULL))")
    )
    assert collect_rows(find_log_problems(log_df, standard_catalog(spark))) == [
        *[(None, "repeat", 5)] * 2,
        (8, "repeat", 5),
    ]


def test_rule_change_impact_raises_on_invalid_rule_unless_report_broken_is_set(spark):
    current_rules = RuleSet(
        [NAME_REQUIRED, standard_rule(2, "range", "age", "{broken", criticality=0)]
    )
    proposed_rules = RuleSet(
        [
            standard_rule(3, "range", "age", '{"min": 0}'),
            standard_rule(4, "not_null", "age"),
        ]
    )
    with pytest.raises(BadParams):
        compute_rule_change_impact(people(spark), current_rules, proposed_rules)
    assert collect_rows(
        compute_rule_change_impact(
            people(spark), current_rules, proposed_rules, report_broken=True
        )
    ) == [
        (None, "broken_rule", 2),
        (None, "broken_rule", 3),
        (2, "released", 1),
        (5, "released", 1),
        (6, "newly_quarantined", 4),
    ]


def test_scorecard_includes_total_row_for_empty_source(spark):
    empty_df = people(spark).limit(0)
    scorecard_df = build_segment_scorecard(
        empty_df,
        evaluate_keys(empty_df, RuleSet([NAME_REQUIRED])),
        {"country": F.col("country")},
    )
    assert collect_rows(scorecard_df) == [(None, 0, 0, 0, None)]
