"""Tests for routing rows by key when the key set is too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from gatewright import evaluate
from gatewright.gate.backfill import DailyQualityGate
from gatewright.gate.reasons import with_quarantine_reasons
from gatewright.operators import joins
from gatewright.operators.joins import SparseLookup, split_by_keys
from gatewright.operators.screening import KeyBloomFilter
from gatewright.session import KEY_FILTER_BYTES
from tests.support import (
    custom_rules,
    get_executed_plan,
    collect_rows,
    settings,
    count_shuffled_rows,
)

FAIL_EVERY_TENTH_RULES = custom_rules(
    "SELECT record_id FROM {table_name} WHERE age % 10 = 0", row_level=True
)


@pytest.fixture
def source(spark):
    return spark.range(20_000).selectExpr(
        "nullif(id, 0) AS record_id", "id AS age", "string(id) AS payload"
    )


@pytest.mark.parametrize("key", ["record_id", "_load", "_SALT"])
def test_source_columns_do_not_collide_with_internal_columns(source, either_size, key):
    internal_columns = [
        name
        for name in ("_salt", "_salts", "_listed", "_key_0", "_block", "_words")
        if name != key.lower()
    ]
    df = source.where("age < 100").selectExpr(
        f"record_id AS {key}", "age", *[f"age AS {name}" for name in internal_columns]
    )
    evaluation = evaluate(df, FAIL_EVERY_TENTH_RULES, key=key)
    assert evaluation.passed().columns == evaluation.quarantined().columns == df.columns
    assert collect_rows(evaluation.passed()) == collect_rows(df.where("age % 10 > 0"))
    assert collect_rows(evaluation.quarantined()) == collect_rows(
        df.where("age % 10 = 0")
    )


def test_clean_rows_bypass_the_shuffle(source, as_if_large):
    evaluation = evaluate(source, FAIL_EVERY_TENTH_RULES)
    for routed_df, expected_count in [
        (evaluation.passed(), 18_000),
        (evaluation.quarantined(), 2_000),
        (with_quarantine_reasons(source, FAIL_EVERY_TENTH_RULES), 2_000),
    ]:
        assert 2_000 <= count_shuffled_rows(routed_df, "payload") < 2_300
        assert routed_df.count() == expected_count


def test_each_output_uses_single_scan_without_shuffle(spark, source):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "5k"}):
        evaluation = evaluate(source, FAIL_EVERY_TENTH_RULES)
        for routed_df, condition in [
            (evaluation.passed(), "age % 10 > 0"),
            (evaluation.quarantined(), "age % 10 = 0"),
        ]:
            plan = get_executed_plan(routed_df)
            assert (
                "_words" in plan
                and plan.count("Range (") == 1
                and "ShuffleQueryStage" not in plan
            )
            assert collect_rows(routed_df) == collect_rows(source.where(condition))


@pytest.mark.parametrize(
    ("too_large", "filter_bytes", "listed", "filters"),
    [
        (2, 2**20, "age % 10 = 0", 2),
        (3, 2**20, "age % 10 = 1", 3),
        (4, 2**20, "age < 9", 1),
        (2, 512, "age < 2000", 1),
    ],
)
def test_null_and_duplicate_keys_are_split_exactly_with_any_number_of_bloom_filters(
    spark, source, monkeypatch, too_large, filter_bytes, listed, filters
):
    broadcast_decisions = iter([False] * too_large + [True])
    monkeypatch.setattr(
        joins,
        "_measured",
        lambda df: (joins.materialize(df), next(broadcast_decisions)),
    )
    input_df = source.union(source.where("age < 5000")).selectExpr(
        "*", "age AS _listed", "age AS _absent"
    )
    keys_df, other_keys_df = (
        source.where(condition).select("record_id")
        for condition in (listed, f"NOT ({listed})")
    )
    with settings(spark, {KEY_FILTER_BYTES: str(filter_bytes)}):
        split = split_by_keys(input_df, keys_df, others=other_keys_df)
    assert [collect_rows(df) for df in split] == [
        collect_rows(input_df.where(f"NOT ({listed})")),
        collect_rows(input_df.where(listed)),
    ]
    assert collect_rows(split.marked) == collect_rows(input_df.selectExpr("*", listed))
    filter_dirs = {
        path.rpartition("/")[0]
        for path in split.marked.inputFiles()
        if "key-filter" in path
    }
    assert len(filter_dirs) == filters


def test_backfill_does_not_shuffle_clean_rows(source, folder, as_if_large, monkeypatch):
    gate, written_dfs = DailyQualityGate(folder), []
    monkeypatch.setattr(gate.targets.passed, "replace", written_dfs.append)
    loaded_at = F.expr("make_timestamp_ntz(2024, 1, age % 3 + 1, 0, 0, 0)")
    gate.backfill(source.withColumn("loaded_at", loaded_at), FAIL_EVERY_TENTH_RULES)
    assert 2_000 <= count_shuffled_rows(written_dfs[0], "payload") < 2_300


@pytest.mark.parametrize("filter_bytes", [0, 512, 2**20])
@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_saturated_bloom_filter_does_not_drop_rows(
    spark, source, as_if_large, filter_bytes, how
):
    lookup_df = source.where("age % 10 = 0").selectExpr(
        "int(record_id) AS record_id", "-age AS fact"
    )
    expected_df = source.join(
        lookup_df.toDF("key", "fact"), F.expr("record_id <=> key"), how
    ).drop("key")
    with settings(spark, {KEY_FILTER_BYTES: str(filter_bytes)}):
        assert collect_rows(
            SparseLookup(lookup_df, ["record_id"]).join(source, how)
        ) == collect_rows(expected_df)


def test_bloom_filter_respects_configured_size_limit(spark):
    with settings(spark, {KEY_FILTER_BYTES: "3200"}):
        pages_df = KeyBloomFilter.of(spark.range(10_000)).pages
        assert collect_rows(
            pages_df.selectExpr("count(*)", "8 * sum(size(words))")
        ) == [(7, 3200)]
        assert KeyBloomFilter.of(spark.range(20_000)) is None
