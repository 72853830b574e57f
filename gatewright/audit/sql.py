"""DuckDB reference queries that the tests compare the audit reports against."""

SERIES_KEY = "target_table, target_column, check_id"
DISTINCT_ENTRIES = "(SELECT DISTINCT * EXCLUDE (log_id) FROM audit_log)"
_RUNS = f"(SELECT {SERIES_KEY}, run_timestamp, batch_id, bool_or(status = 'FAIL') AS failing FROM audit_log GROUP BY ALL)"

BATCH_SCORECARD = f"""
    SELECT batch_id, min(run_timestamp) AS run_timestamp, count(*) AS rules_run,
           count(*) FILTER (status = 'FAIL') AS rules_failed,
           count(*) FILTER (status = 'FAIL' AND criticality = 1) AS hard_rules_failed,
           max(failed_rows / total_rows * 100) FILTER (total_rows > 0) AS worst_pct,
           sum(execution_time) AS total_seconds
    FROM {DISTINCT_ENTRIES} GROUP BY 1"""

LATEST_STATUS = f"""
    SELECT {SERIES_KEY}, run_timestamp AS last_run_at, batch_id AS last_batch_id, failing,
           max(if(failing, NULL, run_timestamp)) OVER (PARTITION BY {SERIES_KEY}) AS last_pass_at,
           run_timestamp + INTERVAL 48 HOUR < max(run_timestamp) OVER () AS overdue
    FROM {_RUNS}
    QUALIFY row_number() OVER (PARTITION BY {SERIES_KEY} ORDER BY run_timestamp DESC, batch_id DESC) = 1"""

WEEKLY_TREND = f"""
    WITH weeks AS (
        SELECT {SERIES_KEY}, date_trunc('week', run_timestamp)::DATE AS week_start,
               sum(total_rows)::BIGINT AS checked_keys, sum(failed_rows)::BIGINT AS failed_keys,
               if(checked_keys > 0, failed_keys / checked_keys * 100, 0) AS fail_pct
        FROM {DISTINCT_ENTRIES} GROUP BY 1, 2, 3, 4)
    FROM weeks LEFT JOIN (SELECT {SERIES_KEY}, week_start + 7 AS week_start, fail_pct AS previous_pct FROM weeks)
    USING ({SERIES_KEY}, week_start)"""

FAILURE_STREAKS = f"""
    WITH marked AS (
        SELECT *, failing AND lag(failing) OVER runs IS NOT TRUE AS opens, lead(run_timestamp) OVER runs AS next_at
        FROM {_RUNS} WINDOW runs AS (PARTITION BY {SERIES_KEY} ORDER BY run_timestamp, batch_id)),
    numbered AS (
        SELECT *, sum(opens::INT) OVER (PARTITION BY {SERIES_KEY} ORDER BY run_timestamp, batch_id)::INT AS streak_no
        FROM marked WHERE failing)
    SELECT {SERIES_KEY}, streak_no, min(run_timestamp) AS started_at, max(run_timestamp) AS last_failed_at,
           count(*) AS run_count, last(next_at ORDER BY run_timestamp, batch_id) AS recovered_at
    FROM numbered GROUP BY 1, 2, 3, 4"""

SLOWEST_RULES = f"""
    SELECT {SERIES_KEY},
           row_number() OVER (
               PARTITION BY target_table ORDER BY p95_seconds DESC, target_column, check_id)::INT AS slow_rank,
           p95_seconds, spent / nullif(sum(spent) OVER (PARTITION BY target_table), 0) AS time_share
    FROM (SELECT {SERIES_KEY}, sum(execution_time) AS spent,
                 list(execution_time ORDER BY execution_time)[(95 * count(*) + 99) // 100] AS p95_seconds
          FROM {DISTINCT_ENTRIES} GROUP BY 1, 2, 3)
    QUALIFY slow_rank <= 3"""

LOG_PROBLEMS = f"""
    SELECT log_id, problem, batch_id
    FROM (SELECT log_id, batch_id,
                 least(total_rows, passed_rows, failed_rows) < 0
                     OR passed_rows + failed_rows <> total_rows AS bad_counts,
                 status <> if(if(total_rows > 0, failed_rows / total_rows * 100, 0) > threshold, 'FAIL', 'PASS')
                     AS wrong_status,
                 log_id > min(log_id) OVER (
                     PARTITION BY {SERIES_KEY}, batch_id, total_rows, passed_rows, failed_rows, threshold, status,
                                  criticality, run_timestamp, execution_time, quarantine_table, passed_table) AS repeat,
                 check_id NOT IN (SELECT check_id FROM check_catalog) AS unknown_check
          FROM audit_log)
    UNPIVOT (found FOR problem IN (bad_counts, wrong_status, repeat, unknown_check))
    WHERE found"""

MONTHLY_HISTORY = f"""
    SELECT {SERIES_KEY}, date_trunc('month', run_timestamp)::DATE AS run_month,
           if(run_timestamp < '2023-12-01', 'summary', 'detail') AS tier, count(*) AS entry_count,
           count(*) FILTER (status = 'FAIL') AS fail_count,
           sum(total_rows)::BIGINT AS checked_keys, sum(failed_rows)::BIGINT AS failed_keys
    FROM {DISTINCT_ENTRIES} GROUP BY ALL"""
