"""Brute-force DuckDB reference queries for the corpus reports. IDs are assumed to be unique."""

_LOWERCASE_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH items AS (SELECT item_id, {_LOWERCASE_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (
    SELECT DISTINCT item_id, size, words[place] AS word, words[place:place + size - 1] AS phrase
    FROM (SELECT *, unnest(generate_series(1, len(words) - size + 1)) AS place FROM items WHERE size > 0)),
texts AS (SELECT doc_id, {_LOWERCASE_WORDS} AS words FROM documents),
places AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS hit
    FROM places JOIN windows USING (word) WHERE ahead[1:size] = phrase),
totals AS (
    SELECT doc_id, count(DISTINCT hit) AS hit_count, count(DISTINCT item) AS item_count,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hit_count, 0) AS n_hit, coalesce(item_count, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [try_cast(floor(1024 * x::DOUBLE) AS BIGINT) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT asked.vec_id AS query_id, held.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(asked.vector, held.vector)]), 0)::BIGINT AS score
    FROM vectors asked JOIN vectors held ON asked.vec_id != held.vec_id WHERE asked.vec_id % 100 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 10"""

REPEATED_PASSAGES = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
places AS (
    SELECT *, if(count(*) OVER ahead = 50, md5(string_agg(word, ' ') OVER ahead), NULL) AS passage
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
starts AS (SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats FROM places),
judged AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS lost FROM starts)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (lost) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT lost), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""
