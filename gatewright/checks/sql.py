"""DuckDB reference queries that the tests use to verify the output of the check jobs."""

from gatewright.gate.sql import newest

_PAYMENTS = "(SELECT DISTINCT * FROM staging_payments)"
_PEOPLE = "(SELECT DISTINCT * FROM staging_people)"
_STATUSES = "['pending', 'authorized', 'settled', 'refunded', 'cancelled']"
_CURRENT_PAYMENTS = f"""(
    SELECT record_id, account_id, currency, amount, event_time FROM {newest("staging_payments")}
    WHERE COLUMNS(['record_id', 'account_id', 'currency', 'amount', 'event_time']) IS NOT NULL)"""

COMPLETENESS = f"""
    SELECT feed, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
           count(*) FILTER (trim(value, ' ') = '') AS blank_count,
           count(*) FILTER (lower(trim(value, ' ')) IN ('n/a', 'null', 'none', 'unknown', '-')) AS stand_in_count,
           (row_count - null_count - blank_count - stand_in_count) / row_count AS filled_share
    FROM {_PAYMENTS}
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (status, currency, value_date, invoice_ref, attrs, memo))
    GROUP BY 1, 2"""

RANGE_VIOLATIONS = f"""
    SELECT ingest_id, column_name, record_id,
           CASE WHEN isnan(value) THEN 'nan' WHEN value < low THEN 'below' ELSE 'above' END AS reason
    FROM {_PAYMENTS},
         (VALUES ('amount', amount::DOUBLE, 0.01, 50000), ('fee', fee, 0, 1000), ('fx_rate', fx_rate, 0.001, 10))
         AS bounds (column_name, value, low, high)
    WHERE value NOT BETWEEN low AND high"""

DISALLOWED_VALUES = f"""
    SELECT column_name, bad_value, count(*) AS row_count, count(DISTINCT [record_id]) AS key_count,
           min([code FOR code IN allowed IF lower(code) = lower(trim(bad_value, ' '))][1]) AS suggestion
    FROM {_PAYMENTS},
         (VALUES ('currency', currency, ['USD', 'EUR', 'GBP', 'CHF', 'JPY']), ('status', status, {_STATUSES}))
         AS codes (column_name, bad_value, allowed)
    WHERE NOT list_contains(allowed, bad_value)
    GROUP BY 1, 2"""

PATTERN_VIOLATIONS = f"""
    SELECT ingest_id, column_name, record_id, bad_value
    FROM {_PEOPLE},
         (VALUES ('email', email, '[A-Za-z0-9._+-]+@[A-Za-z0-9-]+([.][A-Za-z0-9-]+)+'),
                 ('phone', phone, '[+][0-9]([ -]?[0-9]){{6,14}}'),
                 ('postal_code', address.postal_code, '[0-9]{{5}}')) AS forms (column_name, bad_value, form)
    WHERE NOT regexp_full_match(bad_value, form)"""

INVALID_DATES = f"""
    SELECT ingest_id, record_id, value_date,
           CASE WHEN NOT regexp_full_match(value_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN 'bad_format'
                WHEN coalesce(year(try_cast(value_date AS DATE)), 0) < 1 THEN 'no_such_day' END AS reason
    FROM {_PAYMENTS}
    WHERE value_date IS NOT NULL AND reason IS NOT NULL"""

CONTRADICTIONS = f"""
    SELECT ingest_id, record_id, (net_amount <> amount - fee) IS TRUE AS unbalanced,
           (event_time > loaded_at) IS TRUE AS after_load,
           (status = 'settled' AND coalesce(trim(invoice_ref, ' '), '') = '') IS TRUE AS invoice_missing
    FROM {_PAYMENTS}
    WHERE unbalanced OR after_load OR invoice_missing"""

TEXT_HYGIENE = r"""
    SELECT DISTINCT column_name, ingest_id, text <> trim(text, ' ') AS padded,
           regexp_matches(text, '[\x00-\x1F\x7F]') AS has_control,
           contains(text, chr(160)) OR contains(text, chr(8203)) OR contains(text, chr(65279)) AS has_invisible,
           contains(text, chr(65533)) AS damaged, regexp_matches(text, '[\x{300}-\x{36F}]') AS has_combining,
           strlen(text) > 256 AS too_long
    FROM (SELECT 'name' AS column_name, ingest_id, name AS text FROM staging_people
          UNION ALL SELECT 'memo', ingest_id, memo FROM staging_payments)
    WHERE padded OR has_control OR has_invisible OR damaged OR has_combining OR too_long"""

JSON_PROBLEMS = f"""
    SELECT ingest_id, record_id,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
                WHEN json_type(doc, '$.channel') IS DISTINCT FROM 'VARCHAR' THEN 'bad_channel'
                WHEN json_type(doc, '$.attempts') IS DISTINCT FROM 'UBIGINT' THEN 'bad_attempts'
                WHEN json_type(doc, '$.device') <> 'NULL' AND json_type(doc, '$.device.os') IS DISTINCT FROM 'VARCHAR'
                THEN 'bad_device' END AS problem
    FROM (SELECT *, if(json_valid(attrs), attrs, NULL) AS doc FROM {_PAYMENTS} WHERE attrs IS NOT NULL)
    WHERE problem IS NOT NULL"""

NESTED_PROBLEMS = f"""
    SELECT ingest_id, problem, record_id, occurrences::INT AS occurrences
    FROM (SELECT ingest_id, record_id, (address IS NULL)::BIGINT AS no_address,
                 len([field FOR field IN [address.street, address.city, address.postal_code]
                      IF address IS NOT NULL AND coalesce(trim(field, ' '), '') = '']) AS blank_address_field,
                 len([tag FOR tag IN tags IF tag IS NULL]) AS null_tag,
                 list_count(tags) - len(list_distinct(tags)) AS repeated_tag,
                 len([tag FOR tag IN tags
                      IF tag NOT IN ('newsletter', 'trial', 'premium', 'staff', 'reseller')]) AS unknown_tag
          FROM {_PEOPLE})
    UNPIVOT (occurrences FOR problem IN (no_address, blank_address_field, null_tag, repeated_tag, unknown_tag))
    WHERE occurrences > 0"""

GROUP_OUTLIERS = f"""
    WITH ranked AS (
        SELECT ingest_id, record_id, currency, amount, count(*) OVER (PARTITION BY currency) AS n,
               row_number() OVER (PARTITION BY currency ORDER BY amount) AS place
        FROM {_PAYMENTS} WHERE currency IS NOT NULL AND amount IS NOT NULL),
    quartiles AS (
        SELECT currency, min(amount) FILTER (place = ceil(n / 4)) AS q1,
               min(amount) FILTER (place = ceil(3 * n / 4)) AS q3
        FROM ranked GROUP BY 1)
    SELECT ingest_id, record_id, currency, amount, q1, q3, if(amount < q1, 'low', 'high') AS side
    FROM ranked JOIN quartiles USING (currency)
    WHERE amount NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)"""

SHARED_EMAILS = f"""
    SELECT email, count(DISTINCT [record_id]) AS key_count, count(*) AS row_count, min(record_id) AS first_key
    FROM (SELECT record_id, lower(trim(email, ' ')) AS email FROM {_PEOPLE})
    WHERE email <> ''
    GROUP BY 1 HAVING key_count > 1"""

DUPLICATE_LINE_NUMBERS = """
    SELECT l_orderkey, l_linenumber, count(*) AS row_count, count(DISTINCT lineitem) AS distinct_rows
    FROM lineitem GROUP BY 1, 2 HAVING row_count > 1"""

VERSION_CONFLICTS = """
    SELECT record_id, count(*) AS row_count, count(DISTINCT ingest_id) AS version_count,
           concat_ws(',', if(count(DISTINCT [account_id]) > 1, 'account_id', NULL),
                          if(count(DISTINCT [amount]) > 1, 'amount', NULL),
                          if(count(DISTINCT [currency]) > 1, 'currency', NULL),
                          if(count(DISTINCT [invoice_ref]) > 1, 'invoice_ref', NULL),
                          if(count(DISTINCT [status]) > 1, 'status', NULL)) AS conflicts
    FROM staging_payments GROUP BY 1 HAVING row_count > 1"""

KEY_SPELLINGS = f"""
    SELECT record_id,
           first(record_id) OVER (PARTITION BY lower(trim(record_id, ' '))
                                  ORDER BY count(*) DESC, length(record_id), record_id) AS usual_key,
           count(*) AS row_count
    FROM {_PEOPLE} WHERE trim(record_id, ' ') <> '' GROUP BY 1
    QUALIFY record_id <> usual_key"""

ORPHANS = """
    SELECT *, count(*) AS row_count
    FROM (SELECT 'staging_payments.account_id' AS child_column, account_id AS orphan_value
          FROM staging_payments ANTI JOIN accounts USING (account_id)
          UNION ALL SELECT 'accounts.parent_id', c.parent_id
          FROM accounts c ANTI JOIN accounts p ON c.parent_id = p.account_id
          UNION ALL SELECT 'staging_payments.load_id', load_id
          FROM staging_payments ANTI JOIN load_manifests USING (load_id)
          UNION ALL SELECT 'reviews.record_id', record_id FROM reviews ANTI JOIN staging_payments USING (record_id))
    WHERE orphan_value IS NOT NULL
    GROUP BY 1, 2"""

MINORITY_CITIES = f"""
    WITH addresses AS (
        SELECT ingest_id, record_id, address.postal_code, address.city FROM {_PEOPLE}
        WHERE trim(address.postal_code, ' ') <> '' AND trim(address.city, ' ') <> ''),
    majorities AS (
        SELECT postal_code, city AS expected_city,
               count(*) / sum(count(*)) OVER (PARTITION BY postal_code) AS expected_share
        FROM addresses GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY postal_code ORDER BY count(*) DESC, city) = 1)
    FROM addresses JOIN majorities USING (postal_code) WHERE city <> expected_city"""

ACCOUNT_CHAINS = """
    WITH RECURSIVE walks AS (
        SELECT account_id, [account_id] AS path, parent_id AS next_id FROM accounts
        UNION ALL
        SELECT w.account_id, list_append(path, a.account_id), a.parent_id
        FROM walks w JOIN accounts a ON a.account_id = w.next_id WHERE NOT list_contains(path, a.account_id))
    SELECT account_id,
           CASE WHEN next_id IS NULL THEN 'rooted' WHEN next_id = account_id THEN 'in_cycle'
                WHEN list_contains(path, next_id) THEN 'below_cycle' ELSE 'orphaned' END AS chain_state,
           if(chain_state LIKE '%cycle', NULL, path[-1]) AS top_id,
           if(chain_state LIKE '%cycle', NULL, len(path) - 1)::INT AS depth
    FROM walks QUALIFY len(path) = max(len(path)) OVER (PARTITION BY account_id)"""

TERM_PROBLEMS = """
    SELECT term_id, account_id, if(valid_from < reach, 'overlap', 'gap') AS problem,
           if(valid_from > reach, valid_from - reach, NULL)::INT AS gap_days
    FROM (SELECT *, max(coalesce(valid_to, DATE '99999-01-01')) OVER (
                        PARTITION BY account_id ORDER BY valid_from, term_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
          FROM account_terms WHERE (valid_to <= valid_from) IS NOT TRUE)
    WHERE valid_from <> reach
    UNION ALL SELECT term_id, account_id, 'empty', NULL FROM account_terms WHERE valid_to <= valid_from"""

PAYMENTS_OUTSIDE_TERMS = f"""
    SELECT ingest_id, record_id, p.account_id, if(term_id IS NULL, 'no_term', 'over_cap') AS problem, term_id
    FROM {_PAYMENTS} p
    LEFT JOIN account_terms t ON p.account_id = t.account_id AND valid_from <= event_time::DATE
                             AND event_time::DATE < coalesce(valid_to, DATE '99999-01-01')
    WHERE p.account_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ingest_id ORDER BY valid_from DESC, term_id DESC) = 1
        AND (term_id IS NULL OR amount > max_amount)"""

SEQUENCE_GAPS = """
    SELECT account_id, earlier + 1 AS first_missing, seq_no - 1 AS last_missing, seq_no - earlier - 1 AS missing_count
    FROM (SELECT account_id, seq_no, lag(seq_no) OVER (PARTITION BY account_id ORDER BY seq_no) AS earlier
          FROM staging_payments WHERE account_id IS NOT NULL AND seq_no IS NOT NULL)
    WHERE missing_count > 0"""

FORBIDDEN_TRANSITIONS = f"""
    SELECT ingest_id, record_id, lag(ingest_id) OVER versions AS previous_ingest_id,
           lag(cleaned) OVER versions AS from_status, cleaned AS to_status
    FROM (SELECT *, lower(trim(status, ' ')) AS cleaned FROM {_PAYMENTS})
    WHERE record_id IS NOT NULL AND cleaned IN {_STATUSES}
    WINDOW versions AS (PARTITION BY record_id ORDER BY loaded_at, ingest_id)
    QUALIFY NOT (from_status = to_status OR from_status = 'pending' AND to_status = 'authorized'
                 OR from_status IN ('pending', 'authorized') AND to_status IN ('settled', 'cancelled')
                 OR from_status = 'settled' AND to_status = 'refunded')"""

DOUBLE_POSTINGS = f"""
    SELECT record_id, account_id, previous_record_id, micros // 1000000 AS seconds_apart
    FROM (SELECT *, lag(record_id) OVER alike AS previous_record_id,
                 epoch_us(event_time) - lag(epoch_us(event_time)) OVER alike AS micros
          FROM {_CURRENT_PAYMENTS}
          WINDOW alike AS (PARTITION BY account_id, currency, amount ORDER BY event_time, record_id))
    WHERE micros <= 60000000"""

LIMIT_BREACHES = f"""
    SELECT record_id, account_id, currency,
           sum(amount) OVER (PARTITION BY account_id, currency ORDER BY epoch_us(event_time)
                             RANGE 86399999999 PRECEDING)::DECIMAL(24, 2) AS rolling_amount,
           daily_limit
    FROM {_CURRENT_PAYMENTS} JOIN accounts USING (account_id)
    QUALIFY rolling_amount > daily_limit"""

LATEST_MANIFESTS = """(
    FROM load_manifests QUALIFY row_number() OVER (PARTITION BY load_id ORDER BY sent_at DESC, manifest_id DESC) = 1)"""

CONTROL_TOTALS = f"""
    SELECT load_id, declared_rows, declared_amount, coalesce(n, 0) AS actual_rows,
           coalesce(total, 0)::DECIMAL(24, 2) AS actual_amount,
           CASE WHEN manifest_id IS NULL THEN 'no_manifest' WHEN n IS NULL THEN 'no_rows'
                WHEN declared_rows <> n THEN 'row_mismatch' WHEN declared_amount <> actual_amount THEN 'amount_mismatch'
                ELSE 'matched' END AS outcome
    FROM {LATEST_MANIFESTS}
    FULL JOIN (SELECT load_id, count(*) AS n, sum(amount) AS total FROM {_PAYMENTS} GROUP BY 1) USING (load_id)"""

PEOPLE_DIFFERENCES = f"""
    SELECT record_id, difference, if(difference = 'changed', changed, NULL) AS changed_columns
    FROM (SELECT record_id,
                 CASE WHEN t.loaded_at IS NULL THEN 'only_source' WHEN s.loaded_at IS NULL THEN 'only_target'
                      ELSE 'changed' END AS difference,
                 concat_ws(',', if(s.name IS DISTINCT FROM t.name, 'name', NULL),
                                if(s.email IS DISTINCT FROM t.email, 'email', NULL),
                                if(s.age IS DISTINCT FROM t.age, 'age', NULL),
                                if(s.country IS DISTINCT FROM t.country, 'country', NULL),
                                if(s.signup_date IS DISTINCT FROM t.signup_date, 'signup_date', NULL),
                                if(s.phone IS DISTINCT FROM t.phone, 'phone', NULL)) AS changed
          FROM {newest("staging_people")} s FULL JOIN people_master t USING (record_id))
    WHERE record_id IS NOT NULL AND (difference <> 'changed' OR changed <> '')"""
