"""DuckDB reference queries that provide the expected results for the duplicate detection tests."""

from gatewright.gate.sql import newest

_PEOPLE = f"(FROM {newest('staging_people')} WHERE record_id IS NOT NULL)"

PERSON_CLUSTERS = f"""
    WITH RECURSIVE contacts AS (
        SELECT record_id, lower(trim(email, ' ')) AS contact FROM {_PEOPLE}
        WHERE contains(contact, '@') AND contact <> 'none@example.com'
        UNION ALL
        SELECT record_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM {_PEOPLE} WHERE length(digits) >= 7),
    links AS (SELECT a.record_id AS one, b.record_id AS other FROM contacts a JOIN contacts b USING (contact)),
    reachable AS (
        SELECT record_id, record_id AS reached FROM {_PEOPLE}
        UNION
        SELECT record_id, other FROM reachable JOIN links ON one = reached)
    SELECT record_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY 1"""

# DuckDB computes edit distance on bytes, so each pair's characters are first remapped to codes starting at 1.
SIMILAR_NAMES = f"""
    WITH names AS (
        SELECT record_id, address.postal_code, string_to_array(lower(trim(name, ' ')), '') AS letters FROM {_PEOPLE}
        WHERE len(letters) >= 8 AND address.postal_code <> ''),
    pairs AS (
        SELECT a.record_id AS record_a, b.record_id AS record_b, a.letters AS one, b.letters AS other,
               list_distinct(one || other) AS alphabet
        FROM names a JOIN names b USING (postal_code) WHERE a.record_id < b.record_id)
    SELECT record_a, record_b,
           levenshtein(array_to_string([chr(list_position(alphabet, letter)) FOR letter IN one], ''),
                       array_to_string([chr(list_position(alphabet, letter)) FOR letter IN other], ''))::INT
               AS edit_distance
    FROM pairs WHERE edit_distance <= 2"""
