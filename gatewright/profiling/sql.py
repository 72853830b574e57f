"""Reference DuckDB queries that the tests compare with the exact and approximate profiling results."""

from gatewright.gate.sql import newest

COLUMN_PROFILES = """
    WITH cells AS (
        FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (fx_rate + 0 AS fx_rate) FROM staging_payments))
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
    measured AS (
        SELECT *, if(column_name IN ('amount', 'fee', 'net_amount', 'fx_rate'), value::DOUBLE, NULL) AS number,
               if(isfinite(number), number, NULL) AS finite,
               if(column_name IN ('feed', 'status', 'currency', 'value_date', 'invoice_ref', 'attrs', 'memo'),
                  length(value)::INT, NULL) AS characters
        FROM cells)
    SELECT column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
           count(DISTINCT value) AS distinct_count, min(finite) AS min_value, max(finite) AS max_value,
           avg(finite) AS mean_value, stddev_pop(finite) AS stddev_value,
           min(characters) AS min_length, max(characters) AS max_length
    FROM measured GROUP BY 1"""

VALUE_PATTERNS = """
    SELECT column_name,
           regexp_replace(regexp_replace(regexp_replace(value, '[A-Z]', 'A', 'g'), '[a-z]', 'a', 'g'),
                          '[0-9]', '9', 'g') AS shape,
           count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS row_share,
           min(value) AS example
    FROM (SELECT DISTINCT ingest_id, record_id, phone, signup_date, address.postal_code FROM staging_people)
    UNPIVOT (value FOR column_name IN (record_id, phone, signup_date, postal_code))
    GROUP BY 1, 2"""

FUNCTIONAL_DEPENDENCIES = f"""
    WITH cells AS (
        FROM (SELECT ingest_id, email, phone, age::VARCHAR AS age, country, address.city, address.postal_code
              FROM {newest("staging_people")})
        UNPIVOT (value FOR name IN (email, phone, age, country, city, postal_code))),
    value_pairs AS (
        SELECT a.name AS determinant, b.name AS dependent, a.value, b.value AS other, count(*) AS n
        FROM cells a JOIN cells b ON a.ingest_id = b.ingest_id AND a.name <> b.name GROUP BY ALL)
    SELECT determinant, dependent, sum(n)::BIGINT AS row_count, count(*) AS determinant_values,
           sum(n - most)::BIGINT AS violations, 1 - violations / row_count AS strength
    FROM (SELECT determinant, dependent, value, sum(n) AS n, max(n) AS most FROM value_pairs GROUP BY ALL)
    GROUP BY 1, 2"""

INCLUSION_DEPENDENCIES = """
    WITH ids AS (
        SELECT *, count(*) OVER (PARTITION BY name) AS n
        FROM (SELECT 'staging_payments.' || name AS name, id
              FROM staging_payments UNPIVOT (id FOR name IN (record_id, load_id, account_id))
              UNION SELECT 'accounts.' || name, id FROM accounts UNPIVOT (id FOR name IN (account_id, parent_id))
              UNION SELECT 'load_manifests.load_id', load_id FROM load_manifests
              UNION SELECT 'account_terms.account_id', account_id FROM account_terms
              UNION SELECT 'reviews.record_id', record_id FROM reviews))
    SELECT c.name AS child, p.name AS parent, c.n AS child_values, count(*) AS shared_values, count(*) / c.n AS coverage
    FROM ids c JOIN ids p ON c.id = p.id AND c.name <> p.name
    GROUP BY 1, 2, 3"""

EXACT_DISTINCT_COUNTS = """
    SELECT feed, column_name, count(value) AS value_count, count(DISTINCT value) AS distinct_count
    FROM (SELECT COLUMNS(*)::VARCHAR FROM staging_payments)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (feed))))
    GROUP BY 1, 2"""

SORTED_MONEY_VALUES = """
    SELECT currency, column_name, list(value ORDER BY value) AS sorted_values
    FROM staging_payments UNPIVOT (value FOR column_name IN (amount, fee, net_amount))
    WHERE currency IS NOT NULL
    GROUP BY 1, 2"""

FREQUENT_VALUES = """
    SELECT column_name, frequent_value, count(*) AS count_estimate
    FROM (SELECT COLUMNS(['record_id', 'account_id', 'invoice_ref'])::VARCHAR FROM staging_payments)
    UNPIVOT (frequent_value FOR column_name IN (record_id, account_id, invoice_ref))
    GROUP BY 1, 2
    QUALIFY count(*) > 0.002 * sum(count(*)) OVER (PARTITION BY column_name)"""
