"""DuckDB reference queries that produce the expected results for the monitor tests."""

_PAYMENTS = "(SELECT DISTINCT * FROM staging_payments)"

FEED_FRESHNESS = f"""
    SELECT feed, max(loaded_at) AS last_loaded_at,
           max(loaded_at) + INTERVAL 48 HOUR < max(max(loaded_at)) OVER () AS stale,
           nullif(max(pause), 0) // 1000000 AS longest_pause_seconds,
           count(*) FILTER (loaded_at > event_time + INTERVAL 24 HOUR) AS late_rows,
           count(*) FILTER (event_time > loaded_at) AS future_rows
    FROM (SELECT *, epoch_us(loaded_at) - lag(epoch_us(loaded_at)) OVER (PARTITION BY feed ORDER BY loaded_at) AS pause
          FROM {_PAYMENTS})
    GROUP BY 1"""

DAILY_VOLUME = f"""
    WITH delivered AS (SELECT feed, loaded_at::DATE AS load_day, ingest_id FROM {_PAYMENTS}),
    days AS (
        SELECT unnest(generate_series(min(load_day), max(load_day), INTERVAL 1 DAY))::DATE AS load_day FROM delivered),
    counts AS (
        SELECT feed, load_day, count(ingest_id) AS row_count
        FROM (FROM (SELECT DISTINCT feed FROM delivered), days) LEFT JOIN delivered USING (feed, load_day)
        GROUP BY 1, 2)
    SELECT *, CASE WHEN coalesce(baseline, 0) = 0 THEN 'no_baseline' WHEN row_count < baseline / 2 THEN 'drop'
                   WHEN row_count > 2 * baseline THEN 'spike' ELSE 'normal' END AS verdict
    FROM (SELECT *, if(count(*) OVER week = 7, median(row_count) OVER week, NULL)::BIGINT AS baseline FROM counts
          WINDOW week AS (PARTITION BY feed ORDER BY load_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))"""

AMOUNT_DRIFT = f"""
    WITH amounts AS (SELECT feed, amount, loaded_at < '2024-03-01' AS is_old FROM {_PAYMENTS} WHERE amount IS NOT NULL),
    sizes AS (
        SELECT feed, count(*) FILTER (is_old) AS baseline_rows, count(*) FILTER (NOT is_old) AS current_rows,
               list(amount ORDER BY amount) FILTER (is_old) AS baseline
        FROM amounts GROUP BY 1 HAVING baseline_rows > 0 AND current_rows > 0),
    feeds AS (
        SELECT * EXCLUDE (baseline), [baseline[ceil(k * baseline_rows / 10)::BIGINT] FOR k IN range(1, 10)] AS edges
        FROM sizes),
    binned AS (
        SELECT feed, is_old, len([edge FOR edge IN edges IF edge < amount]) AS bin
        FROM amounts JOIN feeds USING (feed)),
    shares AS (
        SELECT feed, (count(*) FILTER (is_old) + 1) / (baseline_rows + 10) AS old_share,
               (count(*) FILTER (NOT is_old) + 1) / (current_rows + 10) AS new_share
        FROM (FROM feeds, range(10) AS bins (bin)) LEFT JOIN binned USING (feed, bin)
        GROUP BY feed, bin, baseline_rows, current_rows),
    distances AS (
        SELECT feed, abs(sum(is_old::INT) OVER up_to / baseline_rows
                         - sum(1 - is_old::INT) OVER up_to / current_rows) AS distance
        FROM amounts JOIN feeds USING (feed) WINDOW up_to AS (PARTITION BY feed ORDER BY amount))
    SELECT feed, baseline_rows, current_rows,
           (SELECT sum((new_share - old_share) * ln(new_share / old_share)) FROM shares s WHERE s.feed = f.feed) AS psi,
           (SELECT max(distance) FROM distances d WHERE d.feed = f.feed) AS ks
    FROM feeds f"""

ATTRIBUTE_DRIFT = f"""
    SELECT feed, member.key AS member_name,
           CASE WHEN member.type = 'VARCHAR' THEN 'string'
                WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(member.type) END AS json_type,
           count(*) AS row_count, min(loaded_at)::DATE AS first_day, max(loaded_at)::DATE AS last_day,
           CASE WHEN first_day >= '2024-03-01' THEN 'new' WHEN last_day < '2024-03-01' THEN 'gone'
                ELSE 'steady' END AS drift
    FROM (SELECT feed, loaded_at, if(json_valid(attrs), attrs, NULL) AS doc FROM {_PAYMENTS}), json_each(doc) AS member
    WHERE json_type(doc) = 'OBJECT'
    GROUP BY 1, 2, 3"""
