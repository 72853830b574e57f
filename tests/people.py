"""Ten synthetic person records and a rule set that covers every verdict and status."""

from gatewright import load_rules, standard_catalog
from gatewright.operators.frames import create_local_dataframe

SCHEMA = "record_id BIGINT, name STRING, email STRING, age INT, country STRING, signup_date STRING"
PEOPLE = [
    (1, "Ada", "ada@example.com", 34, "US", "2024-01-05"),
    (2, None, "bo@example.com", 41, "DE", "2024-01-06"),
    (3, "Cy", "not-an-email", 29, "US", "2024-01-07"),
    (4, "Di", "di@example.com", 150, "FR", "2024-01-08"),
    (5, None, "broken", 52, "US", "2024-01-09"),
    (6, "Flo", "flo@example.com", None, "XX", "2024-01-10"),
    (7, "Gus", "dup@example.com", 23, "DE", "2024-02-30"),
    (8, "Hal", "dup@example.com", 67, "FR", "2024-01-12"),
    (9, "Ivy", "ivy@example.com", 0, "US", "2024-01-13"),
    (10, "Jo", "jo@example.com", 120, "DE", "2024-01-14"),
]
QUARANTINED_KEYS = [2, 4, 5]
PASSED_KEYS = [1, 3, 6, 7, 8, 9, 10]

RULE_SCHEMA = (
    "check_id INT, target_table STRING, target_column STRING, criticality INT, threshold DOUBLE, "
    "check_params STRING, active BOOLEAN"
)
RULES = [
    (1, "people", "name", 1, None, None, True),
    (2, "people", "age", 1, 10.0, '{"min": 0, "max": 120}', True),
    (3, "some_other_label", "country", 2, 50.0, '{"values": ["US", "DE", "FR"]}', True),
    (4, "people", "email", 0, 5.0, '{"pattern": "^[^@]{1,64}@[^@]+$"}', True),
    (5, "people", "email", 0, 0.0, None, True),
    (6, "people", "signup_date", 0, 0.0, '{"type": "DATE", "unused": 1}', True),
    (1, "people", "age", 1, 0.0, None, False),
    (1, "people", "age", 1, 0.0, "{broken", None),
    (99, "people", "name", 1, 0.0, "{broken", True),
]


def people(spark, *extra_rows):
    return create_local_dataframe(spark, [*PEOPLE, *extra_rows], SCHEMA)


def rule_table(spark, rows=RULES):
    return create_local_dataframe(spark, rows, RULE_SCHEMA)


def people_rules(spark, rows=RULES):
    return load_rules(rule_table(spark, rows), standard_catalog(spark))
