import pytest
from pyspark.sql import functions as F

from gatewright import BadControlTable, NoActiveRules, load_rules, standard_catalog
from gatewright.plans import rules as rules_module
from gatewright.plans.checks import SOURCE_VIEW
from gatewright.plans.preflight import preflight
from gatewright.sources.folder import DataFolder
from tests.people import RULES, people_rules, rule_table
from tests.support import collect_rows


def test_drops_inactive_rules_and_skips_unknown_checks_with_warning(spark, caplog):
    rules = people_rules(spark)
    assert [rule.check_id for rule in rules] == [1, 2, 3, 4, 5, 6]
    assert [rule.check_id for rule in rules.hard] == [1, 2]
    assert [rule.check_id for rule in rules.row_level] == [1, 2, 3, 4, 6]
    assert rules[0].threshold == 0
    assert "check_id=99" in caplog.text


def test_generated_rule_ids_are_independent_of_input_order(spark):
    assert people_rules(spark, RULES[::-1]) == people_rules(spark)


def test_accepts_missing_optional_columns_and_uppercase_column_names(spark):
    rules_df = rule_table(spark, RULES[:1]).drop("threshold", "check_params")
    catalog_df = standard_catalog(spark).select("check_id", "query_template")
    (rule,) = load_rules(rules_df.toDF(*map(str.upper, rules_df.columns)), catalog_df)
    assert (rule.threshold, rule.check_params, rule.row_level) == (0, None, False)


def test_raises_when_no_rules_are_active(spark):
    with pytest.raises(NoActiveRules):
        people_rules(spark, RULES[6:8])


def test_rejects_rule_with_null_criticality(spark):
    with pytest.raises(BadControlTable, match="criticality"):
        people_rules(spark, [(1, "people", "name", None, None, None, True)])


def test_accepts_duplicate_checks_but_rejects_conflicting_definitions(spark):
    catalog_df = standard_catalog(spark)
    assert len(load_rules(rule_table(spark), catalog_df.union(catalog_df))) == 6
    with pytest.raises(BadControlTable, match="two ways"):
        load_rules(
            rule_table(spark),
            catalog_df.union(
                catalog_df.withColumn("query_template", F.lit("SELECT 1"))
            ),
        )


def test_rejects_oversized_control_table_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(rules_module, "MAX_CONTROL_ROWS", 3)
    with pytest.raises(BadControlTable, match="more than 3 rows"):
        people_rules(spark)


def test_preflight_reports_each_rule_state(spark):
    rules = [
        (1, "t", "a", 1, None, "{broken", None),
        (99, "t", "b", 1, None, "{broken", True),
        (2, "t", "c", 1, None, "[1]", True),
        (7, "t", "d", 1, None, "", True),
        (3, "t", "e", 1, None, '{"values": ["{x}", 2]}', True),
    ]
    report_df = preflight(rule_table(spark, rules), standard_catalog(spark), "src")
    assert collect_rows(
        report_df, "target_column", "rule_state", "missing_names", "filled_sql"
    ) == [
        ("a", "inactive", None, None),
        ("b", "unknown_check", None, None),
        ("c", "bad_params", None, None),
        ("d", "unfilled", "ref_column,ref_table", None),
        ("e", "ready", None, "SELECT record_id FROM src WHERE e NOT IN ('{x}', 2)"),
    ]


def test_preflight_sql_matches_loaded_rules(spark, tiny_dir):
    data = DataFolder(spark, tiny_dir)
    report_df = preflight(data["check_rules"], data["check_catalog"])
    ready = collect_rows(
        report_df.where("rule_set = 'payments' AND rule_state = 'ready'"),
        "rule_id",
        "filled_sql",
    )
    assert ready == [
        (rule.rule_id, rule.sql(SOURCE_VIEW)) for rule in data.rules("payments")
    ]
