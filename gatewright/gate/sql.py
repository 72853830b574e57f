"""Reference DuckDB queries that compute the expected output of the gate jobs for tests.

The rules in the sample control tables are hand-coded here, so these queries are independent of
the code that renders and executes templates.
"""

from __future__ import annotations

from collections.abc import Mapping


def newest(table: str) -> str:
    window_spec = "PARTITION BY record_id ORDER BY loaded_at DESC, ingest_id DESC"
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER ({window_spec}) = 1)"


def _invalid_date_sql(column: str) -> str:
    """Build an invalid-date predicate. Like Spark, accept partial dates and ignore a time after the day."""
    trimmed = rf"regexp_replace({column}, '^\s+|\s+$', '', 'g')"
    return rf"""{column} IS NOT NULL AND try_cast(CASE
        WHEN regexp_full_match({trimmed}, '\d{{4,7}}') THEN {trimmed} || '-01-01'
        WHEN regexp_full_match({trimmed}, '\d{{4,7}}-\d\d?') THEN {trimmed} || '-01'
        ELSE regexp_extract({trimmed}, '^(\d{{4,7}}-\d\d?-\d\d?)($|[ T])', 1) END AS DATE) IS NULL"""


def _duplicate_value_sql(column: str, count_expr: str = "*") -> str:
    return f"{column} IN (SELECT {column} FROM source GROUP BY 1 HAVING count({count_expr}) > 1)"


def _orphan_key_sql(column: str, table: str, key: str) -> str:
    return f"{column} NOT IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL)"


_COUNTRIES = "('US', 'DE', 'FR', 'GB', 'CH', 'JP')"

PAYMENT_ROW_RULES = {
    101: "record_id IS NULL",
    102: "account_id IS NULL",
    103: "amount IS NULL",
    104: "feed IS NULL",
    105: "amount NOT BETWEEN 0.01 AND 50000",
    106: "fx_rate NOT BETWEEN 0.001 AND 10 OR isnan(fx_rate)",
    107: "currency NOT IN ('USD', 'EUR', 'GBP', 'CHF', 'JPY')",
    108: "lower(trim(status, ' ')) NOT IN ('pending', 'authorized', 'settled', 'refunded', 'cancelled')",
    109: "NOT regexp_full_match(invoice_ref, 'INV-[0-9]{10}\\n?')",
    110: _invalid_date_sql("value_date"),
    112: "net_amount <> amount - fee",
    113: "event_time > loaded_at",
    114: "status = 'settled' AND invoice_ref IS NULL",
    118: "amount IS NULL",
    122: "length(memo) > 500",
}
PAYMENT_RULES = {
    **PAYMENT_ROW_RULES,
    111: _orphan_key_sql("account_id", "accounts", "account_id"),
    115: _duplicate_value_sql("invoice_ref", "DISTINCT record_id"),
    116: """EXISTS (SELECT 1 FROM source other
                    WHERE other.record_id IS NOT DISTINCT FROM source.record_id AND other.amount <> source.amount)""",
    117: """amount * (SELECT count(other.amount) FROM source other WHERE other.currency = source.currency)
            > 15 * (SELECT sum(other.amount) FROM source other WHERE other.currency = source.currency)""",
}
PEOPLE_ROW_RULES = {
    134: "coalesce(trim(name, ' '), '') = ''",
    135: "length(name) > 80",
    136: "age NOT BETWEEN 0 AND 120",
    137: f"country NOT IN {_COUNTRIES}",
    138: "NOT regexp_full_match(email, '[^@ ]+@[^@ ]+')",
    141: _invalid_date_sql("signup_date"),
    142: "NOT regexp_full_match(address.postal_code, '[0-9]{5}\\n?')",
    143: "email IS NULL AND phone IS NULL",
}
PEOPLE_RULES = {
    **PEOPLE_ROW_RULES,
    139: _duplicate_value_sql("email"),
    140: _duplicate_value_sql("record_id"),
}
BASIC_PEOPLE_RULES = {
    146: "record_id IS NULL",
    147: _duplicate_value_sql("record_id"),
    148: PEOPLE_ROW_RULES[134],
    149: PEOPLE_ROW_RULES[136],
    150: PEOPLE_ROW_RULES[137],
    151: PEOPLE_ROW_RULES[138],
    152: PEOPLE_ROW_RULES[141],
}
ACCOUNT_RULES = {
    153: "owner_id IS NULL",
    154: "daily_limit NOT BETWEEN 1 AND 100000000",
    155: "kind NOT IN ('personal', 'business', 'clearing')",
    156: _orphan_key_sql("parent_id", "accounts", "account_id"),
}
ORDER_RULES = {
    157: "o_custkey IS NULL",
    158: "o_totalprice NOT BETWEEN 5000 AND 480000",
    159: "o_orderstatus NOT IN ('F', 'O')",
    160: _orphan_key_sql("o_orderkey", "lineitem", "l_orderkey"),
}


def key_verdicts_sql(source: str, conditions: Mapping[int, str]) -> str:
    """Build a ``WITH`` clause defining ``source``, ``failures``, ``verdicts``, ``routed`` and ``grades``."""
    failures_sql = " UNION ".join(
        f"SELECT DISTINCT {rule_id} AS rule_id, record_id FROM source WHERE {condition}"
        for rule_id, condition in conditions.items()
    )
    return f"""
    WITH RECURSIVE source AS (FROM {source}),
    rules AS (FROM check_rules WHERE rule_id IN {list(conditions)}),
    failures AS (
        SELECT rules.rule_id, record_id, if(criticality = 1, 'hard', 'soft') AS severity
        FROM ({failures_sql}) JOIN rules USING (rule_id)),
    verdicts AS (
        SELECT k.record_id, k.row_count,
               count(*) FILTER (severity = 'hard') AS hard_failures,
               count(*) FILTER (severity = 'soft') AS soft_failures,
               CASE WHEN hard_failures > 0 THEN 'quarantined' WHEN soft_failures > 0 THEN 'soft_only'
                    ELSE 'clean' END AS verdict,
               if(hard_failures > 0, 'quarantine', 'passed') AS destination
        FROM (SELECT record_id, count(*) AS row_count FROM source GROUP BY 1) k
        LEFT JOIN failures f ON k.record_id IS NOT DISTINCT FROM f.record_id
        GROUP BY k.record_id, k.row_count),
    routed AS (
        SELECT s.*, v.destination FROM source s JOIN verdicts v ON s.record_id IS NOT DISTINCT FROM v.record_id),
    counted AS (
        SELECT r.* REPLACE (coalesce(threshold, 0) AS threshold), (SELECT count(*) FROM verdicts) AS total_rows,
               (SELECT count(*) FROM failures f WHERE f.rule_id = r.rule_id) AS failed_rows
        FROM rules r),
    grades AS (
        SELECT *, total_rows - failed_rows AS passed_rows, failed_rows / total_rows * 100 AS fail_pct,
               if(fail_pct > threshold, 'FAIL', 'PASS') AS status
        FROM counted)"""


def row_verdicts_sql(source: str, conditions: Mapping[int, str]) -> str:
    """Build a subquery that adds ``failed_rules``, ``hard_failures`` and ``soft_failures`` to each row."""
    cases_sql = ", ".join(
        f"CASE WHEN {condition} THEN {rule_id} END"
        for rule_id, condition in conditions.items()
    )
    return f"""(
        SELECT *, list_distinct([{cases_sql}]) AS failed_rules,
               len(list_intersect(failed_rules, hard_rules)) AS hard_failures,
               len(failed_rules) - hard_failures AS soft_failures
        FROM (SELECT *, (SELECT list(rule_id) FROM check_rules WHERE criticality = 1) AS hard_rules FROM {source}))"""


WITH_PAYMENTS = key_verdicts_sql("staging_payments", PAYMENT_RULES)
WITH_PEOPLE = key_verdicts_sql("staging_people", PEOPLE_RULES)
WITH_NEWEST_PEOPLE = key_verdicts_sql(newest("staging_people"), PEOPLE_RULES)
WITH_ACCOUNTS = key_verdicts_sql(
    "(SELECT *, account_id AS record_id FROM accounts)", ACCOUNT_RULES
)
WITH_ORDERS = key_verdicts_sql(
    "(SELECT *, o_orderkey AS record_id FROM orders)", ORDER_RULES
)
PAYMENT_ROW_VERDICTS = row_verdicts_sql("staging_payments", PAYMENT_ROW_RULES)

# The audit fields that do not change from run to run.
STABLE_AUDIT_FIELDS = "check_id, target_table, target_column, total_rows, passed_rows, failed_rows, threshold, status, criticality"

RULE_STATES = r"""
    WITH resolved AS (
        SELECT r.*, query_template, coalesce(nullif(check_params, ''), '{}') AS params,
               if(json_valid(params), json_type(params), 'invalid') AS params_type
        FROM check_rules r LEFT JOIN check_catalog USING (check_id)),
    compared AS (
        SELECT *, if(params_type = 'OBJECT', json_keys(params), []) || ['table_name', 'column_name'] AS given,
               list_sort(list_distinct([
                   name FOR name IN regexp_extract_all(query_template, '\{([A-Za-z_]\w*)\}', 1)
                   IF NOT list_contains(given, name)])) AS missing
        FROM resolved)
    SELECT rule_id, rule_set,
           CASE WHEN active IS NOT TRUE THEN 'inactive' WHEN query_template IS NULL THEN 'unknown_check'
                WHEN params_type <> 'OBJECT' THEN 'bad_params' WHEN len(missing) > 0 THEN 'unfilled'
                ELSE 'ready' END AS rule_state,
           if(rule_state = 'unfilled', array_to_string(missing, ','), NULL) AS missing_names
    FROM compared"""

ROUTED_PAYMENTS = f"{WITH_PAYMENTS} FROM routed"
PAYMENT_VERDICTS = f"{WITH_PAYMENTS} SELECT record_id, hard_failures, soft_failures, verdict FROM verdicts"
PAYMENT_FAILURES = f"{WITH_PAYMENTS} FROM failures"
PAYMENT_RULE_STATUS = (
    f"{WITH_PAYMENTS} SELECT rule_id, fail_pct, threshold, status FROM grades"
)
PAYMENT_AUDIT_ROWS = f"{WITH_PAYMENTS} SELECT {STABLE_AUDIT_FIELDS} FROM grades"
PAYMENT_KEYS = (
    "SELECT record_id, count(*) AS row_count FROM staging_payments GROUP BY 1"
)

_KEY_COUNTS = """
    SELECT count(*) FILTER (destination = 'passed') AS passed, count(*) FILTER (destination <> 'passed') AS quarantined
    FROM verdicts"""
PAYMENT_SUMMARY = WITH_PAYMENTS + _KEY_COUNTS

NEWEST_PAYMENTS = f"""
    SELECT n.record_id, row_count AS source_rows, ingest_id, loaded_at, account_id, status, currency, amount
    FROM {newest("staging_payments")} n JOIN ({PAYMENT_KEYS}) k ON n.record_id IS NOT DISTINCT FROM k.record_id"""

QUARANTINE_REASONS = f"""{WITH_PAYMENTS}
    SELECT DISTINCT ingest_id, s.record_id, feed, hard_rules, soft_rules
    FROM source s JOIN (
        SELECT record_id, string_agg(rule_id, ',' ORDER BY rule_id) FILTER (severity = 'hard') AS hard_rules,
               coalesce(string_agg(rule_id, ',' ORDER BY rule_id) FILTER (severity = 'soft'), '') AS soft_rules
        FROM failures GROUP BY 1
    ) f ON s.record_id IS NOT DISTINCT FROM f.record_id
    WHERE hard_rules IS NOT NULL"""

RECONCILED_OUTPUTS = """
    SELECT feed, loaded_at::DATE AS load_day, count(*) AS source_rows, count(*) AS target_rows, true AS same_content
    FROM staging_payments GROUP BY 1, 2"""

DAILY_OUTPUT_COUNTS = f"""
    SELECT load_day, count(*) FILTER (NOT bad) AS passed_keys, count(*) FILTER (bad) AS quarantined_keys,
           sum(if(bad, 0, n))::BIGINT AS rows_in_passed, sum(if(bad, n, 0))::BIGINT AS rows_in_quarantine
    FROM (SELECT loaded_at::DATE AS load_day, record_id, count(*) AS n, max(hard_failures) > 0 AS bad
          FROM {PAYMENT_ROW_VERDICTS} GROUP BY 1, 2)
    GROUP BY 1"""

INCREMENTALLY_ROUTED_PAYMENTS = f"""
    SELECT record_id, ingest_id, if(quarantined_in IS NULL, 'passed', 'quarantine') AS destination, quarantined_in
    FROM (SELECT *, min(CASE WHEN hard_failures = 0 THEN NULL WHEN loaded_at < '2024-02-01' THEN 1
                             WHEN loaded_at < '2024-03-01' THEN 2 ELSE 3 END)
                    OVER (PARTITION BY record_id) AS quarantined_in
          FROM {PAYMENT_ROW_VERDICTS})"""

PEOPLE_FAILING_PLAIN_RULES = f"""{WITH_PEOPLE}
    SELECT rule_id, record_id FROM failures JOIN rules USING (rule_id) WHERE coalesce(check_params, '') = ''"""
PEOPLE_FAILING_PARAMETERIZED_RULES = f"""{WITH_PEOPLE}
    SELECT rule_id, record_id FROM failures JOIN rules USING (rule_id) WHERE check_params <> ''"""
PEOPLE_FAILING_CROSS_ROW_RULES = (
    f"{WITH_PEOPLE} SELECT rule_id, record_id FROM failures WHERE rule_id IN (139, 140)"
)
PEOPLE_RULE_COUNTS = (
    f"{WITH_PEOPLE} SELECT rule_id, total_rows, passed_rows, failed_rows FROM grades"
)
PEOPLE_BY_SEVERITY = f"{WITH_PEOPLE} SELECT DISTINCT severity, record_id FROM failures"
FAILING_PEOPLE = f"{WITH_PEOPLE} SELECT DISTINCT record_id FROM failures"
SOFT_ONLY_PEOPLE = f"""{WITH_PEOPLE}
    SELECT record_id FROM failures EXCEPT SELECT record_id FROM failures WHERE severity = 'hard'"""
CLEAN_PEOPLE = (
    f"{WITH_PEOPLE} SELECT record_id FROM source EXCEPT SELECT record_id FROM failures"
)
PEOPLE_DESTINATIONS = f"{WITH_PEOPLE} SELECT record_id, destination FROM verdicts"
NEWEST_OF_ROUTED_PEOPLE = (
    f"{WITH_PEOPLE} SELECT record_id, ingest_id, destination FROM {newest('routed')}"
)

ROUTED_NEWEST_PEOPLE = f"""{WITH_NEWEST_PEOPLE}
    SELECT record_id, ingest_id, loaded_at, name, email, age, country, signup_date, phone, destination FROM routed"""

MERGED_PEOPLE = f"""{WITH_NEWEST_PEOPLE}
    SELECT * EXCLUDE (is_stored),
           CASE WHEN is_stored THEN 'kept' WHEN count(*) OVER (PARTITION BY record_id) = 1 THEN 'inserted'
                ELSE 'updated' END AS merge_action
    FROM (SELECT *, true AS is_stored FROM people_master
          UNION ALL
          SELECT record_id, name, email, age, country, signup_date, phone, loaded_at, false
          FROM routed WHERE destination = 'passed' AND record_id IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, is_stored DESC) = 1"""

REPROCESSED_PEOPLE = f"""
    WITH fixes AS (
        SELECT record_id, map(list(field_name), list(new_value)) AS fix
        FROM (FROM corrections WHERE field_name IN ('name', 'email', 'age', 'country', 'signup_date')
              QUALIFY row_number() OVER (
                  PARTITION BY record_id, field_name ORDER BY corrected_at DESC, correction_id DESC) = 1)
        GROUP BY 1),
    corrected AS (
        SELECT record_id, phone, address, coalesce(cardinality(fix), 0)::INT AS corrections_applied,
               if(map_contains(fix, 'name'), fix['name'], name) AS name,
               if(map_contains(fix, 'email'), fix['email'], email) AS email,
               if(map_contains(fix, 'age'), try_cast(regexp_extract(fix['age'], '^[0-9]{{1,9}}$') AS INT), age) AS age,
               if(map_contains(fix, 'country'), fix['country'], country) AS country,
               if(map_contains(fix, 'signup_date'), fix['signup_date'], signup_date) AS signup_date
        FROM {row_verdicts_sql(newest("staging_people"), PEOPLE_ROW_RULES)} LEFT JOIN fixes USING (record_id)
        WHERE hard_failures > 0)
    SELECT record_id, name, email, age, country, signup_date, corrections_applied,
           if(hard_failures > 0, 'held', 'released') AS outcome
    FROM {row_verdicts_sql("corrected", PEOPLE_ROW_RULES)}"""

CORRECTION_EFFECTS = f"""
    SELECT correction_id, record_id, field_name,
           CASE WHEN NOT map_contains(stored, field_name) THEN 'unknown_field' WHEN ingest_id IS NULL THEN 'unknown_key'
                WHEN row_number() OVER (PARTITION BY record_id, field_name
                                        ORDER BY corrected_at DESC, correction_id DESC) > 1 THEN 'superseded'
                WHEN field_name = 'age' AND NOT regexp_full_match(new_value, '[0-9]{{1,9}}') THEN 'unreadable'
                WHEN if(field_name = 'age', new_value::INT::VARCHAR, new_value) IS NOT DISTINCT FROM stored[field_name]
                THEN 'needless' ELSE 'changes' END AS effect
    FROM (SELECT *, map(['name', 'email', 'age', 'country', 'signup_date'],
                        [name, email, age::VARCHAR, country, signup_date]) AS stored
          FROM corrections LEFT JOIN {newest("staging_people")} USING (record_id))"""

TARGETS_AFTER_EACH_RUN = f"""{WITH_PEOPLE}
    SELECT 1 AS run_no, count(*) FILTER (destination = 'passed') AS rows_in_passed,
           count(*) FILTER (destination <> 'passed') AS rows_in_quarantine,
           10::BIGINT AS rows_in_log, 1::BIGINT AS batches_in_log
    FROM routed
    UNION ALL SELECT 2, 0, count(*), 11, 2 FROM source
    UNION ALL SELECT 3, count(*), 0, 11, 2 FROM source"""

RULE_SET_OUTCOMES = f"""
    SELECT 'people' AS rule_set, 'completed' AS outcome, *, 10::BIGINT AS audit_rows FROM ({WITH_PEOPLE} {_KEY_COUNTS})
    UNION ALL SELECT 'draft_d', 'completed', count(DISTINCT [record_id]), 0, 0 FROM staging_people
    UNION ALL SELECT 'draft_f', 'completed', 0, count(DISTINCT [record_id]), 1 FROM staging_people
    UNION ALL SELECT 'draft_h', 'completed', *, 1
              FROM ({key_verdicts_sql("staging_people", {173: "email IS NULL"})} {_KEY_COUNTS})
    UNION ALL SELECT *, NULL, NULL, NULL
              FROM (VALUES ('draft_a', 'bad_params'), ('draft_b', 'bad_params'), ('draft_c', 'no_active_rules'),
                           ('draft_e', 'check_error'), ('draft_g', 'bad_params'))"""

_SOURCE_SCORE = """
    SELECT count(*) FILTER (verdict = 'quarantined') AS quarantined,
           count(*) FILTER (verdict = 'soft_only') AS soft_only, count(*) FILTER (verdict = 'clean') AS clean,
           (SELECT count(*) FROM grades) AS rules_run,
           (SELECT count(*) FROM grades WHERE status = 'FAIL') AS rules_failed
    FROM verdicts"""
SOURCE_SCORES = f"""
    SELECT 'staging_payments' AS source_table, * FROM ({WITH_PAYMENTS} {_SOURCE_SCORE})
    UNION ALL SELECT 'staging_people', * FROM ({WITH_PEOPLE} {_SOURCE_SCORE})
    UNION ALL SELECT 'accounts', * FROM ({WITH_ACCOUNTS} {_SOURCE_SCORE})"""

CASCADED_ACCOUNTS = f"""{WITH_ACCOUNTS},
    affected AS (
        SELECT account_id, account_id AS cause_id, 0 AS distance FROM routed WHERE destination = 'quarantine'
        UNION ALL
        SELECT child.account_id, cause_id, distance + 1
        FROM affected JOIN routed child ON child.parent_id = affected.account_id
        WHERE child.destination = 'passed')
    SELECT *, (SELECT count(*) FROM staging_payments p WHERE p.account_id = affected.account_id) AS payment_rows
    FROM affected"""

ORDER_GRADES = f"""{WITH_ORDERS}
    SELECT rule_id, target_column, criticality, threshold, total_rows, passed_rows, failed_rows, status FROM grades"""
ORDER_FAILURES = f"{WITH_ORDERS} FROM failures"
ORDER_AUDIT_ROWS = f"{WITH_ORDERS} SELECT {STABLE_AUDIT_FIELDS} FROM grades"
ORDER_SUMMARY = WITH_ORDERS + _KEY_COUNTS
ROUTED_ORDERS = f"{WITH_ORDERS} SELECT * EXCLUDE (record_id) FROM routed"
PASSED_ORDERS = f"SELECT * EXCLUDE (destination) FROM ({ROUTED_ORDERS}) WHERE destination = 'passed'"
QUARANTINED_ORDERS = f"SELECT * EXCLUDE (destination) FROM ({ROUTED_ORDERS}) WHERE destination = 'quarantine'"

PAYMENT_RULE_FAILURE_COUNTS = (
    f"{WITH_PAYMENTS} SELECT rule_id, check_id, failed_rows FROM grades"
)

_MERGED_FIELDS = ("name", "email", "age", "country", "signup_date", "phone")
_LATEST_VALID_VALUE = """first({{'value': {0}, 'place': place}} ORDER BY place) FILTER ({0} IS NOT NULL AND NOT list_has_any(
    failed_rules, (SELECT coalesce(list(rule_id), []) FROM check_rules WHERE target_column = '{0}'))) AS usable_{0}"""
_GOLDEN_RECORDS = f"""(
    SELECT n.* REPLACE ({", ".join(f"coalesce(usable_{name}.value, n.{name}) AS {name}" for name in _MERGED_FIELDS)}),
           concat_ws(',', {", ".join(f"if(usable_{name}.place > 1, '{name}', NULL)" for name in _MERGED_FIELDS)})
               AS borrowed_fields
    FROM {newest("staging_people")} n
    JOIN (SELECT record_id, {", ".join(map(_LATEST_VALID_VALUE.format, _MERGED_FIELDS))}
          FROM (SELECT *, rank() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, ingest_id DESC) AS place
                FROM {row_verdicts_sql("staging_people", PEOPLE_ROW_RULES)})
          GROUP BY 1) USING (record_id))"""
CONSOLIDATED_PEOPLE = f"""
    SELECT record_id, {", ".join(_MERGED_FIELDS)}, borrowed_fields,
           if(hard_failures > 0, 'quarantine', 'passed') AS destination
    FROM {row_verdicts_sql(_GOLDEN_RECORDS, PEOPLE_ROW_RULES)}"""
