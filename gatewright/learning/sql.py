"""DuckDB reference queries that give the tests the expected results of the learning jobs."""

from gatewright.audit.sql import DISTINCT_ENTRIES, SERIES_KEY

_PAYMENTS = (
    "(SELECT DISTINCT *, loaded_at < '2024-03-01' AS trains FROM staging_payments)"
)

SUGGESTED_RULES = f"""
    WITH nulls AS (
        FROM (SELECT trains, COLUMNS(['account_id', 'event_time', 'currency', 'amount', 'invoice_ref', 'memo']) IS NULL
              FROM {_PAYMENTS})
        UNPIVOT (violates FOR column_name IN (COLUMNS(* EXCLUDE (trains))))
        QUALIFY sum((trains AND violates)::INT) OVER (PARTITION BY column_name) * 100
                <= sum(trains::INT) OVER (PARTITION BY column_name)),
    numbers AS (FROM {_PAYMENTS} UNPIVOT (value FOR column_name IN (amount, fee, net_amount))),
    bounds AS (
        SELECT column_name, list(value ORDER BY value)[(count(*) + 99) // 100] AS low_bound,
               list(value ORDER BY value)[(99 * count(*) + 99) // 100] AS high_bound
        FROM numbers WHERE trains GROUP BY 1),
    codes AS (FROM {_PAYMENTS} UNPIVOT (value FOR column_name IN (feed, status, currency))),
    common AS (
        SELECT column_name, list(value ORDER BY value) AS listed
        FROM (SELECT column_name, value FROM codes WHERE trains GROUP BY 1, 2
              HAVING count(*) * 200 >= (SELECT count(*) FROM {_PAYMENTS} WHERE trains))
        GROUP BY 1)
    SELECT column_name, check_kind, low_bound, high_bound, allowed,
           count(*) FILTER (violates AND trains) AS train_failures,
           count(*) FILTER (violates AND NOT trains) AS test_failures
    FROM (SELECT column_name, 'not_null' AS check_kind, trains, violates FROM nulls
          UNION ALL BY NAME
          SELECT column_name, 'range' AS check_kind, low_bound, high_bound, trains,
                 value NOT BETWEEN low_bound AND high_bound AS violates
          FROM numbers JOIN bounds USING (column_name)
          UNION ALL BY NAME
          SELECT column_name, 'allowed_values' AS check_kind, array_to_string(listed, ',') AS allowed, trains,
                 NOT list_contains(listed, value) AS violates
          FROM codes JOIN common USING (column_name))
    GROUP BY ALL"""

LEARNED_THRESHOLDS = f"""
    WITH rates AS (
        SELECT {SERIES_KEY}, status, failed_rows / total_rows * 100 AS pct, run_timestamp >= '2023-12-15' AS is_test
        FROM {DISTINCT_ENTRIES} WHERE total_rows > 0),
    learned AS (
        SELECT {SERIES_KEY}, median(pct) AS usual_pct, least(median(pct) + 5 * mad(pct), 100) AS learned_threshold
        FROM rates WHERE NOT is_test GROUP BY 1, 2, 3 HAVING count(*) >= 10)
    SELECT {SERIES_KEY}, usual_pct, learned_threshold, count(*) FILTER (is_test) AS test_rows,
           count(*) FILTER (is_test AND pct > learned_threshold) AS learned_alarms,
           count(*) FILTER (is_test AND status = 'FAIL') AS logged_alarms
    FROM learned JOIN rates USING ({SERIES_KEY}) GROUP BY 1, 2, 3, 4, 5"""

JOINT_OUTLIER_SCORES = f"""
    WITH points AS (
        SELECT ingest_id, record_id, feed, trains, ln(amount) AS x,
               ln((epoch_us(loaded_at) - epoch_us(event_time)) / 1e6) AS y
        FROM {_PAYMENTS} WHERE amount > 0 AND event_time < loaded_at),
    models AS (
        SELECT feed, avg(x) AS mx, avg(y) AS my, stddev_pop(x) AS sx, stddev_pop(y) AS sy, corr(x, y) AS r
        FROM points WHERE trains GROUP BY 1
        HAVING count(*) >= 30 AND var_pop(x) * var_pop(y) - covar_pop(x, y) ** 2 >= 1e-9)
    SELECT ingest_id, record_id, feed, (zx * zx - 2 * r * zx * zy + zy * zy) / (1 - r * r) AS score,
           score > 13.8 AS unusual
    FROM (SELECT *, (x - mx) / sx AS zx, (y - my) / sy AS zy FROM points JOIN models USING (feed) WHERE NOT trains)"""

REVIEW_LABELS = """
    SELECT record_id,
           CASE WHEN min(reviewed_at) < '2024-03-01' THEN 'train' WHEN count(review_id) > 0 THEN 'test'
                ELSE 'unreviewed' END AS data_split,
           last(rejected ORDER BY reviewed_at, review_id) AS rejected
    FROM (SELECT DISTINCT record_id FROM staging_payments WHERE record_id IS NOT NULL)
    LEFT JOIN (FROM reviews WHERE rejected IS NOT NULL) USING (record_id)
    GROUP BY 1"""
