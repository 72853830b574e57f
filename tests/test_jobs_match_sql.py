"""Compare each job that can be expressed in SQL against its DuckDB reference query."""

from pathlib import Path

import pytest

from gatewright.audit import sql as audit
from gatewright.checks import sql as checks
from gatewright.cli import get_available_jobs
from gatewright.gate import sql as gate
from gatewright.insights import sql as insights
from gatewright.learning import sql as learning
from gatewright.matching import sql as matching
from gatewright.monitors import sql as monitors
from gatewright.profiling import sql as profiling
from tests.support import assert_matches_sql, connect_duckdb, collect_rows

EXPECTED_SQL = {
    "gate_keep_duplicates": gate.ROUTED_PAYMENTS,
    "reconcile_gate_outputs": gate.RECONCILED_OUTPUTS,
    "gate_dedup_first": gate.ROUTED_NEWEST_PEOPLE,
    "gate_orders": gate.ORDER_GRADES,
    "gate_rerun": gate.TARGETS_AFTER_EACH_RUN,
    "gate_abort_guards": gate.RULE_SET_OUTCOMES,
    "gate_many_sources": gate.SOURCE_SCORES,
    "gate_upsert_master": gate.MERGED_PEOPLE,
    "consolidate_versions": gate.CONSOLIDATED_PEOPLE,
    "gate_daily_backfill": gate.DAILY_OUTPUT_COUNTS,
    "gate_incremental": gate.INCREMENTALLY_ROUTED_PAYMENTS,
    "quarantine_reprocess": gate.REPROCESSED_PEOPLE,
    "correction_preflight": gate.CORRECTION_EFFECTS,
    "quarantine_with_reasons": gate.QUARANTINE_REASONS,
    "cascade_quarantine": gate.CASCADED_ACCOUNTS,
    "key_verdicts": gate.PAYMENT_VERDICTS,
    "rule_failures": gate.PAYMENT_FAILURES,
    "threshold_verdict": gate.PAYMENT_RULE_STATUS,
    "key_population": gate.PAYMENT_KEYS,
    "dedup_source_by_key": gate.NEWEST_PAYMENTS,
    "check_templated_sql": gate.PEOPLE_FAILING_PLAIN_RULES,
    "check_parameterized_sql": gate.PEOPLE_FAILING_PARAMETERIZED_RULES,
    "distinct_failed_keys": gate.PEOPLE_FAILING_CROSS_ROW_RULES,
    "rule_counts": gate.PEOPLE_RULE_COUNTS,
    "failed_keys_by_severity": gate.PEOPLE_BY_SEVERITY,
    "any_failed_keys": gate.FAILING_PEOPLE,
    "soft_only_keys": gate.SOFT_ONLY_PEOPLE,
    "clean_keys": gate.CLEAN_PEOPLE,
    "classify_keys": gate.PEOPLE_DESTINATIONS,
    "dedup_output_by_key": gate.NEWEST_OF_ROUTED_PEOPLE,
    "route_by_severity": gate.ORDER_FAILURES,
    "passed_rows": gate.PASSED_ORDERS,
    "quarantined_rows": gate.QUARANTINED_ORDERS,
    "run_summary": gate.ORDER_SUMMARY,
    "write_split_tables": gate.ROUTED_ORDERS,
    "rule_overlap": insights.RULE_OVERLAP,
    "rule_sole_cause": insights.EXCLUSIVE_FAILURES,
    "rule_review_precision": insights.RULE_PRECISION,
    "rule_change_impact": insights.RULE_CHANGE_IMPACT,
    "quarantine_backlog": insights.DAILY_BACKLOG,
    "dedup_mode_differences": insights.DEDUP_IMPACT,
    "segment_scorecard": insights.SEGMENT_SCORECARD,
    "failure_root_causes": insights.ROOT_CAUSES,
    "check_completeness": checks.COMPLETENESS,
    "check_range": checks.RANGE_VIOLATIONS,
    "check_allowed_values": checks.DISALLOWED_VALUES,
    "check_pattern": checks.PATTERN_VIOLATIONS,
    "check_date_text": checks.INVALID_DATES,
    "check_cross_column": checks.CONTRADICTIONS,
    "check_text_hygiene": checks.TEXT_HYGIENE,
    "check_json_payload": checks.JSON_PROBLEMS,
    "check_nested_fields": checks.NESTED_PROBLEMS,
    "check_group_outliers": checks.GROUP_OUTLIERS,
    "check_unique": checks.SHARED_EMAILS,
    "check_composite_unique": checks.DUPLICATE_LINE_NUMBERS,
    "duplicate_key_conflicts": checks.VERSION_CONFLICTS,
    "check_key_spelling": checks.KEY_SPELLINGS,
    "check_referential": checks.ORPHANS,
    "check_functional_dependency": checks.MINORITY_CITIES,
    "check_hierarchy": checks.ACCOUNT_CHAINS,
    "check_interval_integrity": checks.TERM_PROBLEMS,
    "check_temporal_reference": checks.PAYMENTS_OUTSIDE_TERMS,
    "check_sequence_gaps": checks.SEQUENCE_GAPS,
    "check_status_transitions": checks.FORBIDDEN_TRANSITIONS,
    "check_double_posting": checks.DOUBLE_POSTINGS,
    "check_rolling_limit": checks.LIMIT_BREACHES,
    "reconcile_control_totals": checks.CONTROL_TOTALS,
    "reconcile_source_target": checks.PEOPLE_DIFFERENCES,
    "monitor_feed_freshness": monitors.FEED_FRESHNESS,
    "monitor_volume": monitors.DAILY_VOLUME,
    "monitor_distribution_drift": monitors.AMOUNT_DRIFT,
    "monitor_json_schema_drift": monitors.ATTRIBUTE_DRIFT,
    "profile_columns": profiling.COLUMN_PROFILES,
    "profile_value_shapes": profiling.VALUE_PATTERNS,
    "profile_dependencies": profiling.FUNCTIONAL_DEPENDENCIES,
    "profile_inclusions": profiling.INCLUSION_DEPENDENCIES,
    "approx_heavy_hitters": profiling.FREQUENT_VALUES,
    "audit_batch_scorecard": audit.BATCH_SCORECARD,
    "audit_latest_status": audit.LATEST_STATUS,
    "audit_weekly_trend": audit.WEEKLY_TREND,
    "audit_failure_streaks": audit.FAILURE_STREAKS,
    "audit_slow_rules": audit.SLOWEST_RULES,
    "audit_log_integrity": audit.LOG_PROBLEMS,
    "audit_log_compaction": audit.MONTHLY_HISTORY,
    "duplicate_person_clusters": matching.PERSON_CLUSTERS,
    "approx_name_duplicates": matching.SIMILAR_NAMES,
    "learn_rules_from_history": learning.SUGGESTED_RULES,
    "learn_thresholds": learning.LEARNED_THRESHOLDS,
    "learn_joint_outliers": learning.JOINT_OUTLIER_SCORES,
}

# These jobs also return columns that are nondeterministic or cannot be expressed in SQL.
IGNORED_COLUMNS = (
    "batch_id",
    "run_timestamp",
    "execution_time",
    "quarantine_table",
    "passed_table",
    "filled_sql",
)
PARTIAL_EXPECTED_SQL = {
    "gate_append_audit_log": gate.PAYMENT_AUDIT_ROWS,
    "gate_entry_point": gate.PAYMENT_SUMMARY,
    "audit_log_rows": gate.ORDER_AUDIT_ROWS,
    "conform_log_schema": gate.ORDER_AUDIT_ROWS,
    "append_log_table": gate.ORDER_AUDIT_ROWS,
    "rule_preflight": gate.RULE_STATES,
}

# Jobs that join or sort on a potentially skewed key.
SKEW_SENSITIVE_JOBS = [
    "gate_keep_duplicates",
    "gate_dedup_first",
    "gate_daily_backfill",
    "gate_incremental",
    "gate_upsert_master",
    "quarantine_backlog",
    "audit_log_compaction",
    "quarantine_with_reasons",
    "cascade_quarantine",
    "check_group_outliers",
    "check_functional_dependency",
    "check_interval_integrity",
    "check_temporal_reference",
    "check_sequence_gaps",
    "check_status_transitions",
    "check_double_posting",
    "check_rolling_limit",
    "monitor_feed_freshness",
    "monitor_distribution_drift",
    "audit_failure_streaks",
    "audit_slow_rules",
    "audit_log_integrity",
    "duplicate_person_clusters",
    "learn_rules_from_history",
    "learn_thresholds",
]

# Synthetic skew: assign a large share of the sample rows to a single key, timestamp or value.
SKEWED_TABLES = {
    "staging_payments": """
        SELECT * REPLACE (
            CASE hash(ingest_id) % 6 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE record_id END AS record_id,
            if(hash(ingest_id) % 6 >= 3, 1000, account_id) AS account_id,
            if(hash(ingest_id) % 6 >= 4, TIMESTAMP '2024-02-02 10:00:00.5', event_time) AS event_time,
            if(hash(ingest_id) % 6 = 5, 4000, amount) AS amount)
        FROM (FROM staging_payments
              UNION ALL SELECT p.* FROM (FROM staging_payments ORDER BY ingest_id LIMIT 1) p, range(500))""",
    "staging_people": """
        SELECT * REPLACE (
            if(hash(ingest_id) % 3 = 0, 'shared@example.com', email) AS email,
            if(hash(ingest_id) % 3 = 1, struct_update(address, postal_code := '00000'), address) AS address)
        FROM staging_people""",
    "accounts": "SELECT * REPLACE (if(account_id % 3 = 0, 1001, parent_id) AS parent_id) FROM accounts",
    "account_terms": "SELECT * REPLACE (if(term_id % 3 = 0, 1000, account_id) AS account_id) FROM account_terms",
    "audit_log": """
        SELECT * REPLACE ('busy' AS target_table, if(log_id % 2 = 0, 'id', target_column) AS target_column,
                          if(log_id % 2 = 0, 1, check_id) AS check_id)
        FROM (FROM audit_log
              UNION ALL SELECT l.* REPLACE (-2 * range AS log_id) FROM (FROM audit_log LIMIT 1) l, range(1, 150))""",
}


@pytest.fixture(scope="module")
def skewed_dir(tiny_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("skewed")
    connection = connect_duckdb(tiny_dir)
    for path in Path(tiny_dir).glob("*.parquet"):
        connection.execute(
            f"COPY ({SKEWED_TABLES.get(path.stem, f'FROM {path.stem}')}) TO '{output_dir / path.name}'"
        )
    return str(output_dir)


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_job_matches_reference_sql(spark, sample_dir, name):
    rows = assert_matches_sql(
        get_available_jobs()[name](spark, sample_dir), EXPECTED_SQL[name], sample_dir
    )
    assert rows


@pytest.mark.parametrize("name", PARTIAL_EXPECTED_SQL)
def test_comparable_columns_match_reference_sql(spark, sample_dir, name):
    comparable_df = get_available_jobs()[name](spark, sample_dir).drop(*IGNORED_COLUMNS)
    assert assert_matches_sql(comparable_df, PARTIAL_EXPECTED_SQL[name], sample_dir)


def test_timed_rules_are_ranked_by_logged_execution_time(spark, sample_dir, tmp_path):
    report_df = get_available_jobs()["gate_timed_rules"](
        spark, sample_dir, str(tmp_path)
    )
    assert_matches_sql(
        report_df.drop("execution_time", "slow_rank"),
        gate.PAYMENT_RULE_FAILURE_COUNTS,
        sample_dir,
    )
    sort_keys = [
        (-row.execution_time, row.rule_id)
        for row in report_df.orderBy("slow_rank").collect()
    ]
    assert (
        sort_keys == sorted(sort_keys)
        and sort_keys[-1][0] < 0
        and len({seconds for seconds, _ in sort_keys}) == 5
    )
    log_df = spark.read.parquet(str(tmp_path / "log"))
    assert collect_rows(log_df, "check_id", "execution_time") == collect_rows(
        report_df, "check_id", "execution_time"
    )


@pytest.mark.parametrize("name", SKEW_SENSITIVE_JOBS)
def test_splitting_hot_keys_preserves_results(spark, skewed_dir, as_if_large, name):
    assert assert_matches_sql(
        get_available_jobs()[name](spark, skewed_dir), EXPECTED_SQL[name], skewed_dir
    )
