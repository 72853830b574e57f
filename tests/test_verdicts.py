"""Tests that each rule reports the same failures in a combined plan as its SQL does when run standalone."""

import random
from dataclasses import replace

import pytest

from gatewright import BadControlTable, CheckError, RuleSet, load_rules
from gatewright.operators.frames import create_local_dataframe
from gatewright.plans.checks import CheckPlan
from gatewright.plans.standard import get_optimized_template
from gatewright.plans.verdicts import failed_rules, evaluate_keys, evaluate_rows
from gatewright.sources.folder import DataFolder
from tests.people import people, people_rules, rule_table
from tests.support import (
    custom_rules,
    get_executed_plan,
    collect_rows,
    settings,
    sorted_rows,
    standard_rule,
    collect_values,
)

JOIN_RULES = [
    standard_rule(1, "unique_among_rows", "code"),
    standard_rule(2, "unique_among_records", "code"),
    standard_rule(
        3, "exists_elsewhere", "code", '{"ref_table": "known", "ref_column": "code"}'
    ),
    standard_rule(
        4, "far_above_group_mean", "age", '{"group_column": "code", "factor": 1.5}'
    ),
]


def respelled(rule):
    reformatted = (
        rule.template.lower()
        .replace(" ", "\n  ")
        .replace("(", " ( ")
        .replace("}\n  s\n", "} as s\n")
    )
    return replace(rule, template=f"-- reformatted\n{reformatted} ;\n")


def failures(source_df, rules, **options):
    return collect_rows(
        failed_rules(evaluate_keys(source_df, rules, **options), rules),
        "rule_id",
        "record_id",
    )


def reference_failures(spark, source_df, rules):
    source_df.createOrReplaceTempView("plain_source")
    queries = [
        f"SELECT DISTINCT {rule.rule_id}L, record_id FROM (\n{rule.sql('plain_source')}\n)"
        for rule in rules
    ]
    return sorted_rows(spark.sql(" UNION ALL ".join(queries)).collect())


def test_evaluate_keys_returns_expected_verdicts(spark):
    verdicts_df = evaluate_keys(people(spark), people_rules(spark))
    assert collect_rows(
        verdicts_df, "record_id", "hard_failures", "soft_failures", "verdict"
    ) == [
        (1, 0, 0, "clean"),
        (2, 1, 0, "quarantined"),
        (3, 0, 1, "soft_only"),
        (4, 1, 0, "quarantined"),
        (5, 1, 1, "quarantined"),
        (6, 0, 1, "soft_only"),
        (7, 0, 2, "soft_only"),
        (8, 0, 1, "soft_only"),
        (9, 0, 0, "clean"),
        (10, 0, 0, "clean"),
    ]


def test_custom_templates_match_standalone_sql_results(spark):
    rules = custom_rules(
        "select distinct p.record_id from {table_name} as p where p.age > 100",
        "SELECT * FROM {table_name} q\nWHERE q.name IS NULL -- a closing comment",
        "SELECT record_id FROM {table_name} WHERE {table_name}.age < 30;",
        "SELECT record_id FROM {table_name} WHERE age > 50 GROUP BY record_id HAVING count(*) > 1",
        "SELECT record_id FROM {table_name} WHERE age = 0 UNION SELECT record_id FROM {table_name} WHERE age = 23",
        "SELECT record_id FROM {table_name} WHERE age > 0 ORDER BY age LIMIT 2",
        "SELECT record_id FROM {table_name} WHERE age > (SELECT avg(age) FROM {table_name})",
        "WITH old AS (SELECT * FROM {table_name} WHERE age > 60) SELECT name, record_id FROM old",
        "SELECT record_id FROM {table_name} WHERE name = 'x WHERE y' OR age = 34",
    )
    source_df = people(
        spark, (8, "Hal", None, 68, "FR", None), (None, None, None, 0, None, None)
    )
    assert failures(source_df, rules) == reference_failures(spark, source_df, rules)


def test_filters_with_extra_columns_or_leading_comments_share_scan_and_support_streaming(
    spark, tmp_path
):
    filters = [
        "SELECT record_id, {column_name} FROM {table_name} WHERE age > 100",
        "SELECT DISTINCT p.name,p.record_id , `age` FROM {table_name} p WHERE p.name IS NULL",
        "-- SELECT nothing\n/* too\nyoung */ SELECT record_id FROM {table_name} WHERE age < 30",
    ]
    queries = [
        "SELECT age AS record_id, name FROM {table_name} WHERE age = 0",
        "SELECT record_id, explode(array_compact(array(name))) FROM {table_name} WHERE age > 0",
    ]
    source_df = people(spark, (0, "Zed", None, 50, None, None))
    rules = custom_rules(*filters, *queries)
    assert [rule.rule_id for rule in CheckPlan(source_df, rules).scanned] == [1, 2, 3]
    assert failures(source_df, rules) == reference_failures(spark, source_df, rules)
    stream_df = spark.readStream.schema(source_df.schema).parquet(str(tmp_path))
    assert evaluate_rows(stream_df, custom_rules(*filters, row_level=True)).isStreaming
    with pytest.raises(CheckError):
        evaluate_keys(
            source_df,
            custom_rules("SELECT record_id, absent FROM {table_name} WHERE age > 0"),
        )


def test_optimized_standard_checks_match_standalone_sql_results(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(70)]),
            rng.choice([None, 1, 2, 9]),
        )
        for _ in range(150)
    ]
    source_df = create_local_dataframe(
        spark,
        [*rows, (61, None, 99), (62, None, 1)],
        "record_id INT, code INT, age INT",
    )
    lookup_df = create_local_dataframe(
        spark, [(None,), (3,), *[(code,) for code in range(40)]], "code BIGINT"
    )
    lookup_df.createOrReplaceTempView("known")
    expression_rules = [
        standard_rule(5, "unique_among_rows", "abs(code - 30)"),
        standard_rule(6, "versions_agree", "age"),
        standard_rule(
            7,
            "versions_agree",
            "CASE age WHEN 1 THEN -0.0D WHEN 2 THEN 0.0D ELSE double('NaN') END",
        ),
        standard_rule(8, "versions_agree", "array(age)"),
    ]
    rules = RuleSet([*JOIN_RULES, *expression_rules])
    actual = failures(source_df, rules)
    assert actual == reference_failures(spark, source_df, rules)
    assert actual == failures(source_df, RuleSet(map(respelled, rules)))
    assert {rule_id for rule_id, _ in actual} == {rule.rule_id for rule in rules}


@pytest.mark.parametrize("rule", JOIN_RULES, ids=lambda rule: str(rule.check_id))
@pytest.mark.parametrize("spelling", [replace, respelled])
def test_aqe_splits_skewed_partitions_in_standard_joins(spark, rule, spelling):
    ids_df = spark.range(0, 40_000, numPartitions=8)
    source_df = ids_df.selectExpr(
        "id AS record_id", "if(id % 2 = 0, 0, id) AS code", "id AS age"
    )
    lookup_df = spark.range(0, 500).toDF("code")
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        verdicts_df = evaluate_keys(
            source_df, RuleSet([spelling(rule)]), lookups={"known": lookup_df}
        )
        assert "skew=true" in get_executed_plan(verdicts_df.groupBy("verdict").count())


def test_nonstandard_template_is_optimized_only_when_check_kind_is_declared(spark):
    assert get_optimized_template(JOIN_RULES[0].template.replace("> 1", "> 2")) is None
    assert (
        get_optimized_template(JOIN_RULES[3].template.replace("{factor}", "{FACTOR}"))
        is None
    )

    def load_rule(kind):
        template = "FROM (SELECT *, count(*) OVER (PARTITION BY {column_name}) AS n FROM {table_name}) WHERE n > 1"
        catalog_df = create_local_dataframe(
            spark,
            [(5, template, kind)],
            "check_id INT, query_template STRING, check_kind STRING",
        )
        return load_rules(rule_table(spark), catalog_df)[0]

    assert get_optimized_template(
        load_rule("unique_among_rows").template
    ) and not get_optimized_template(load_rule(None).template)
    with pytest.raises(BadControlTable, match="uniq"):
        load_rule("uniq")


def test_simple_filters_share_one_scan_and_one_shuffle(spark, tiny_dir):
    data = DataFolder(spark, tiny_dir)
    rules = data.rules("payments").row_level
    plan = get_executed_plan(evaluate_keys(data["staging_payments"], rules))
    assert len(rules) == 15
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "attrs" not in plan and "Python" not in plan


def test_rules_can_span_multiple_bitmask_columns(spark):
    rules = RuleSet(
        standard_rule(
            n,
            "free_predicate",
            "id",
            f'{{"predicate": "record_id % 130 = {n}"}}',
            criticality=n % 2,
        )
        for n in range(130)
    )
    source_df = spark.range(200).toDF("record_id")
    assert failures(source_df, rules) == sorted((key % 130, key) for key in range(200))
    assert collect_values(
        evaluate_keys(source_df, rules).where("hard_failures = 1"), "record_id"
    ) == list(range(1, 200, 2))


def test_ignores_keys_missing_from_source(spark):
    rules = custom_rules(
        "SELECT 999 AS record_id UNION ALL SELECT 3", "SELECT '4' AS record_id"
    )
    assert failures(people(spark), rules) == [(1, 3), (2, 4)]


def test_lookups_shadow_session_tables_without_leaking_views(spark):
    spark.range(100).createOrReplaceTempView("banned")
    views_before = spark.sql("SHOW VIEWS").collect()
    rules = custom_rules(
        "SELECT record_id FROM {table_name} WHERE record_id IN (SELECT id FROM BANNED)",
        "SELECT record_id FROM {table_name}, listed WHERE record_id = listed.id",
    )
    lookups = {"banned": spark.range(1, 2), "listed": spark.range(2, 3)}
    assert failures(people(spark), rules, lookups=lookups) == [(1, 1), (2, 2)]
    assert spark.sql("SHOW VIEWS").collect() == views_before


def test_cached_source_stays_cached(spark):
    source_df = people(spark).cache()
    evaluate_keys(source_df, people_rules(spark))
    assert source_df.storageLevel.useMemory
    source_df.unpersist()


def test_template_cannot_execute_ddl(spark):
    spark.range(1).createOrReplaceTempView("precious")
    with pytest.raises(CheckError, match="check_id=1"):
        evaluate_keys(people(spark), custom_rules("DROP VIEW precious"))
    assert spark.table("precious").count() == 1


def test_rows_are_evaluated_independently_even_with_non_filter_templates(spark):
    rules = custom_rules(
        "SELECT record_id FROM {table_name} WHERE age > 100",
        "SELECT record_id FROM {table_name} LATERAL VIEW explode(split(email, '@')) parts AS part WHERE part = 'bo'",
        row_level=True,
    )
    source_df = people(
        spark,
        (4, "Di", "di@example.com", 15, "FR", None),
        (2, "Bo", "other@example.com", 1, "DE", None),
    )
    failed_df = evaluate_rows(source_df, rules).where("hard_failures > 0")
    assert collect_rows(failed_df, "record_id", "age") == [(2, 41), (4, 150), (10, 120)]


def test_evaluate_rows_rejects_cross_row_rules(spark):
    with pytest.raises(ValueError, match="check_id=5"):
        evaluate_rows(people(spark), people_rules(spark))
