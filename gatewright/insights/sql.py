"""DuckDB reference queries that give the tests the expected results of the rule reports."""

from gatewright.gate.sql import (
    PAYMENT_ROW_VERDICTS,
    PAYMENT_RULES,
    RULE_STATES,
    WITH_PAYMENTS,
    key_verdicts_sql,
    newest,
)

_PROPOSED_HARD_RULES = {
    123: PAYMENT_RULES[101],
    124: PAYMENT_RULES[102],
    125: PAYMENT_RULES[103],
    126: "event_time IS NULL",
    127: "abs(amount) NOT BETWEEN 0.01 AND 20000",
    128: "upper(trim(currency, ' ')) NOT IN ('USD', 'EUR', 'GBP', 'CHF', 'JPY')",
    130: PAYMENT_RULES[111],
    131: PAYMENT_RULES[112],
    132: "event_time > loaded_at AND (SELECT check_params IS NOT NULL FROM check_rules WHERE rule_id = 132)",
    133: PAYMENT_RULES[115],
}

RULE_OVERLAP = f"""{WITH_PAYMENTS},
    sized AS (SELECT *, count(*) OVER (PARTITION BY rule_id) AS keys FROM failures)
    SELECT a.rule_id AS rule_a, b.rule_id AS rule_b, a.keys AS keys_a, b.keys AS keys_b, count(*) AS keys_both,
           count(*) / (a.keys + b.keys - count(*)) AS jaccard
    FROM sized a JOIN sized b ON a.record_id IS NOT DISTINCT FROM b.record_id AND a.rule_id < b.rule_id
    GROUP BY 1, 2, 3, 4"""

EXCLUSIVE_FAILURES = f"""{WITH_PAYMENTS}
    SELECT r.rule_id, count(f.rule_id) AS failed_keys, count(*) FILTER (hard_failures = 1) AS sole_keys,
           sum(if(hard_failures = 1, row_count, 0))::BIGINT AS sole_rows
    FROM rules r
    LEFT JOIN (failures f JOIN verdicts v ON f.record_id IS NOT DISTINCT FROM v.record_id) ON r.rule_id = f.rule_id
    WHERE criticality = 1
    GROUP BY 1"""

RULE_PRECISION = f"""{WITH_PAYMENTS},
    decisions AS (
        SELECT record_id, last(rejected ORDER BY reviewed_at, review_id)::INT AS rejected
        FROM reviews SEMI JOIN source USING (record_id) WHERE rejected IS NOT NULL GROUP BY 1)
    SELECT rule_id, criticality, count(rejected) AS reviewed_keys, count(*) FILTER (rejected = 1) AS rejected_keys,
           avg(rejected) AS rejected_share, avg(rejected) / (SELECT avg(rejected) FROM decisions) AS lift
    FROM rules LEFT JOIN (failures JOIN decisions USING (record_id)) USING (rule_id)
    GROUP BY 1, 2"""

_LOWEST_HARD_RULE = "SELECT record_id, min(rule_id) AS rule_id FROM failures WHERE severity = 'hard' GROUP BY 1"
RULE_CHANGE_IMPACT = f"""
    SELECT record_id, effect, rule_id
    FROM (SELECT *, 'released' AS effect FROM ({WITH_PAYMENTS} {_LOWEST_HARD_RULE})
          UNION ALL
          SELECT *, 'newly_quarantined'
          FROM ({key_verdicts_sql("staging_payments", _PROPOSED_HARD_RULES)} {_LOWEST_HARD_RULE}))
    QUALIFY count(*) OVER (PARTITION BY record_id) = 1
    UNION ALL
    SELECT NULL, 'broken_rule', rule_id FROM ({RULE_STATES})
    WHERE rule_set IN ('payments', 'payments_next') AND rule_state IN ('bad_params', 'unfilled')"""

DAILY_BACKLOG = f"""
    WITH days AS (
        SELECT unnest(generate_series(min(loaded_at::DATE), max(loaded_at::DATE), INTERVAL 1 DAY))::DATE AS load_day
        FROM staging_payments),
    states AS (
        SELECT load_day, record_id, first(hard_failures > 0 ORDER BY loaded_at DESC, ingest_id DESC) AS held
        FROM days JOIN {PAYMENT_ROW_VERDICTS} ON loaded_at::DATE <= load_day GROUP BY 1, 2),
    histories AS (
        SELECT *, lag(held, 1, false) OVER own AS held_before,
               sum(held::INT) OVER (own ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS days_held
        FROM states WINDOW own AS (PARTITION BY record_id ORDER BY load_day))
    SELECT load_day, count(*) FILTER (held) AS held_keys, count(*) FILTER (held AND NOT held_before) AS entered_keys,
           count(*) FILTER (held_before AND NOT held) AS released_keys, count(*) FILTER (days_held = 8) AS overdue_keys
    FROM histories GROUP BY 1"""

DEDUP_IMPACT = f"""
    SELECT a.record_id, a.destination AS with_all_rows, n.destination AS with_newest_row, a.row_count
    FROM ({WITH_PAYMENTS} FROM verdicts) a
    JOIN ({key_verdicts_sql(newest("staging_payments"), PAYMENT_RULES)} FROM verdicts) n
      ON a.record_id IS NOT DISTINCT FROM n.record_id
    WHERE a.destination <> n.destination"""

SEGMENT_SCORECARD = f"""{WITH_PAYMENTS}
    SELECT feed, load_month, count(DISTINCT key) FILTER (verdict = 'quarantined') AS quarantined,
           count(DISTINCT key) FILTER (verdict = 'soft_only') AS soft_only,
           count(DISTINCT key) FILTER (verdict = 'clean') AS clean,
           (soft_only + clean) / count(DISTINCT key) AS pass_share
    FROM (SELECT feed, date_trunc('month', loaded_at)::DATE AS load_month, [s.record_id] AS key, verdict
          FROM source s JOIN verdicts v ON s.record_id IS NOT DISTINCT FROM v.record_id)
    GROUP BY CUBE (feed, load_month)"""

ROOT_CAUSES = f"""
    WITH outcomes AS (
        SELECT rule_id, feed, currency, status, list_contains(failed_rules, rule_id) AS failed
        FROM (SELECT DISTINCT ON (ingest_id) * FROM {PAYMENT_ROW_VERDICTS}), check_rules),
    overall AS (SELECT rule_id, count(*) AS all_rows, count(*) FILTER (failed) AS all_failed FROM outcomes GROUP BY 1),
    segments AS (
        SELECT rule_id, feed, segment_column, segment_value,
               count(*) AS segment_rows, count(*) FILTER (failed) AS failed_rows
        FROM outcomes UNPIVOT (segment_value FOR segment_column IN (currency, status))
        GROUP BY ALL)
    SELECT segments.*, (failed_rows / segment_rows) / (all_failed / all_rows) AS lift
    FROM segments JOIN overall USING (rule_id)
    WHERE failed_rows >= 5 AND failed_rows * all_rows >= 2 * segment_rows * all_failed"""

EXACT_WEEKLY_KEYS = f"""
    WITH judged AS (FROM {PAYMENT_ROW_VERDICTS} WHERE record_id IS NOT NULL)
    SELECT load_day, count(DISTINCT record_id) AS keys, count(DISTINCT record_id) FILTER (hard_failures > 0) AS failed
    FROM (SELECT DISTINCT loaded_at::DATE AS load_day FROM judged)
    JOIN judged ON loaded_at::DATE BETWEEN load_day - 6 AND load_day
    GROUP BY 1"""
