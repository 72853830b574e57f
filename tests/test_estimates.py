"""Tests that compare estimates, samples and the greedy set cover with exact results from DuckDB."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from gatewright.gate.sql import PAYMENT_FAILURES, PAYMENT_KEYS, PAYMENT_ROW_RULES
from gatewright.insights import jobs as insights
from gatewright.insights.sampling import sample_failures
from gatewright.insights.sql import EXACT_WEEKLY_KEYS
from gatewright.plans.verdicts import evaluate_keys
from gatewright.profiling import jobs as profiling
from gatewright.profiling.estimated import estimate_distinct_counts
from gatewright.profiling.sql import EXACT_DISTINCT_COUNTS, SORTED_MONEY_VALUES
from tests.support import custom_rules, connect_duckdb, collect_rows, sorted_rows


@pytest.fixture(scope="module")
def exact(sample_dir):
    return lambda sql: sorted_rows(connect_duckdb(sample_dir).sql(sql).fetchall())


@pytest.fixture(scope="module")
def failing_keys(exact):
    keys_by_rule = defaultdict(set)
    for rule_id, key, severity in exact(PAYMENT_FAILURES):
        keys_by_rule[rule_id, severity].add(key)
    return keys_by_rule


def is_within_tolerance(estimate, expected):
    return abs(estimate - expected) <= max(2, 0.05 * expected)


def test_distinct_estimates_are_within_five_percent(spark, sample_dir, exact):
    estimates = collect_rows(profiling.approx_distinct_profile(spark, sample_dir))
    for estimated, expected in zip(
        estimates, exact(EXACT_DISTINCT_COUNTS), strict=True
    ):
        assert estimated[:3] == expected[:3] and is_within_tolerance(
            estimated[3], expected[3]
        )


def test_distinct_estimates_handle_high_cardinality_nan_and_null_columns(spark):
    df = spark.range(300_000).selectExpr(
        "1 AS feed", "id AS many", "double('NaN') AS nan", "string(NULL) AS none"
    )
    unique_stats, nan_stats, null_stats = collect_rows(
        estimate_distinct_counts(df, "feed"),
        "column_name",
        "value_count",
        "distinct_estimate",
    )
    assert (
        is_within_tolerance(unique_stats[2], 300_000)
        and nan_stats[1:] == (300_000, 1)
        and null_stats[1:] == (0, 0)
    )


def test_percentile_estimates_are_input_values_within_rank_tolerance(
    spark, sample_dir, exact
):
    values_by_group = {
        (currency, column): values
        for currency, column, values in exact(SORTED_MONEY_VALUES)
    }
    estimates = collect_rows(profiling.approx_range_bounds(spark, sample_dir))
    assert len(estimates) == 5 * len(values_by_group)
    for currency, column, pct, count, estimate in estimates:
        values = values_by_group[currency, column]
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 0.001 * count + 1
        assert (
            count == len(values)
            and min_rank <= max_rank
            and min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance
        )


def test_rolling_weekly_estimates_use_only_stored_sketches(
    spark, sample_dir, exact, tmp_path
):
    rollup_df = insights.approx_failed_key_rollup(spark, sample_dir, str(tmp_path))
    assert all("daily_key_sketches" in path for path in rollup_df.inputFiles())
    for (day, key_count, failed_count), expected in zip(
        collect_rows(rollup_df), exact(EXACT_WEEKLY_KEYS), strict=True
    ):
        assert (
            day == expected[0]
            and is_within_tolerance(key_count, expected[1])
            and is_within_tolerance(failed_count, expected[2])
        )


def test_ten_percent_key_sample_estimates_failure_rates(
    spark, sample_dir, exact, failing_keys
):
    population_size = len(exact(PAYMENT_KEYS))
    failure_rates = {
        rule_id: len(keys) / population_size
        for (rule_id, _), keys in failing_keys.items()
    }
    estimates = collect_rows(insights.approx_gate_by_sample(spark, sample_dir))
    assert [estimate[0] for estimate in estimates] == sorted(PAYMENT_ROW_RULES)
    for rule_id, sample_size, percent in estimates:
        rate = failure_rates.get(rule_id, 0)
        assert (
            abs(sample_size - population_size / 10)
            <= 1.5 * math.sqrt(population_size) + 1
        )
        assert (
            abs(percent / 100 - rate)
            <= 5 * math.sqrt(rate * (1 - rate) / sample_size) + 5 / sample_size
        )


def test_failure_sample_has_up_to_twenty_distinct_failing_keys_per_rule(
    spark, sample_dir, failing_keys
):
    sample = insights.failure_sample(spark, sample_dir).collect()
    assert {row.rule_id for row in sample} == {rule_id for rule_id, _ in failing_keys}
    for (rule_id, _), keys in failing_keys.items():
        rule_sample = [row for row in sample if row.rule_id == rule_id]
        assert sorted(row.sample_no for row in rule_sample) == list(
            range(1, min(20, len(keys)) + 1)
        )
        assert len({row.record_id for row in rule_sample} & keys) == len(rule_sample)
        assert {row.failed_keys for row in rule_sample} == {len(keys)}


def test_failure_sample_is_uniform_and_ignores_row_order_and_duplicates(spark):
    rules = custom_rules("SELECT record_id FROM {table_name} WHERE true")
    keys_df = spark.range(1000).toDF("record_id")
    shuffled_df = keys_df.union(keys_df.where("record_id < 250")).repartition(7)
    sample = collect_rows(
        sample_failures(evaluate_keys(keys_df, rules), rules, size=400)
    )
    assert sample == collect_rows(
        sample_failures(evaluate_keys(shuffled_df, rules), rules, size=400)
    )
    quartile_counts = Counter(key // 250 for _, _, key, _ in sample)
    assert all(70 <= quartile_counts[quartile] <= 130 for quartile in range(4))


def test_rule_cover_matches_greedy_set_cover(spark, sample_dir, failing_keys):
    hard_failures = {
        rule_id: keys
        for (rule_id, severity), keys in sorted(failing_keys.items())
        if severity == "hard"
    }
    covered, expected = set(), []
    while (
        new_keys := hard_failures[
            best_rule_id := max(
                hard_failures, key=lambda rule_id: len(hard_failures[rule_id] - covered)
            )
        ]
        - covered
    ):
        covered |= new_keys
        expected.append((len(expected) + 1, best_rule_id, len(new_keys), len(covered)))
    assert collect_rows(insights.minimal_rule_cover(spark, sample_dir)) == expected
