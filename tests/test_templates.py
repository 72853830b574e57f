import pytest

from gatewright import BadControlTable, BadParams, Rule, RuleSet
from gatewright.plans.templates import render_template, missing_names, parse_params


def filled(template, params=None):
    return Rule(1, 7, template, "age", check_params=params).sql("people")


@pytest.mark.parametrize(
    ("member", "sql"),
    [
        ('"amount - fee"', "amount - fee"),
        ("0.10", "0.10"),
        ("1e3", "1e3"),
        ("12345678901234567890.123", "12345678901234567890.123"),
        ("true", "true"),
        ("null", "NULL"),
        ('["US", 1.50, null, false]', "'US', 1.50, NULL, false"),
        (r"""["O'Hara", "a\\b"]""", r"'O''Hara', 'a\\b'"),
        ('[[1, "a"], [2, "b"]]', "(1, 'a'), (2, 'b')"),
    ],
)
def test_converts_json_values_to_sql(member, sql):
    assert parse_params(f'{{"value": {member}}}') == {"value": sql}


@pytest.mark.parametrize("params", [None, "", "{}", '{"unused": 1}'])
def test_renders_table_and_column_placeholders_without_params(params):
    assert (
        filled("{column_name} of {table_name}, {column_name}", params)
        == "age of people, age"
    )


@pytest.mark.parametrize(
    "params", ["{min: 1", " ", "[1]", "null", '"text"', '{"min": NaN}', '{"min": 1} x']
)
def test_malformed_or_non_object_json_raises_with_check_id(params):
    with pytest.raises(BadParams, match="check_id=7"):
        filled("SELECT 1", params)


def test_reports_unresolved_placeholders():
    assert missing_names("{min} {Max} {max} {max} {table_name}", {"min": "1"}) == [
        "Max",
        "max",
    ]
    with pytest.raises(BadParams, match="lacks the parameters max"):
        filled("{min} {max}", '{"min": 1}')


def test_params_cannot_override_table_or_column():
    assert (
        filled("{table_name}.{column_name}", '{"table_name": "x", "column_name": "y"}')
        == "people.age"
    )


def test_braces_in_values_and_regex_quantifiers_are_not_placeholders():
    assert (
        render_template("[0-9]{5}{2,3} {a} {b}", "t", "c", {"a": "{b}", "b": r"\1"})
        == r"[0-9]{5}{2,3} {b} \1"
    )


def test_strips_trailing_semicolon():
    assert (
        filled("SELECT record_id FROM {table_name};\n")
        == "SELECT record_id FROM people"
    )


def test_rejects_duplicate_rule_ids():
    with pytest.raises(BadControlTable):
        RuleSet([Rule(1, 1, "a", "x"), Rule(1, 2, "b", "y")])
