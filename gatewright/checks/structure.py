"""Checks for nested data in JSON strings, structs and arrays."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewright.functions import json_text
from gatewright.functions.columns import (
    evaluate_once,
    first_matching_label,
    explode_labelled_rows,
)
from gatewright.functions.text import is_missing, is_full_match

# A predicate that validates a JSON member's token. The token is null if the member is absent or null.
Expectation = Callable[[Column], Column]


def a_string(token: Column) -> Column:
    return json_text.json_type(token) == "string"


def a_count(token: Column) -> Column:
    """Check that the token is an unquoted number containing only digits."""
    return F.coalesce(
        is_full_match(json_text.number_text(token), "[0-9]+"), F.lit(False)
    )


def optional(expectation: Expectation) -> Expectation:
    return lambda token: token.isNull() | expectation(token)


def expect_object(**expectations: Expectation) -> Expectation:
    return lambda token: _first_problem(
        json_text.nested_members(token), expectations
    ).isNull()


def find_json_problems(
    df: DataFrame,
    id_cols: Sequence[str],
    json_col: str,
    expectations: Mapping[str, Expectation],
) -> DataFrame:
    """Return rows whose non-null JSON fails validation, with ``problem`` set to not_object or bad_<first invalid member>."""
    problem = _first_problem(json_text.members(F.col(json_col)), expectations)
    non_null_df = df.where(F.col(json_col).isNotNull())
    return (
        non_null_df.select(*id_cols, problem.alias("problem"))
        .where("problem IS NOT NULL")
        .distinct()
    )


def _first_problem(members: Column, expectations: Mapping[str, Expectation]) -> Column:
    def validate_members(parsed: Column) -> Column:
        violations = {
            f"bad_{name}": ~is_valid(parsed[name])
            for name, is_valid in expectations.items()
        }
        return first_matching_label({"not_object": parsed.isNull(), **violations})

    return evaluate_once(members, validate_members)


def count_problems(
    df: DataFrame, id_cols: Sequence[str], problem_counts: Mapping[str, Column]
) -> DataFrame:
    """Return one row per input row and ``problem`` with a positive ``occurrences`` count."""
    fields_by_problem = {
        problem: {"occurrences": count.cast("int")}
        for problem, count in problem_counts.items()
    }
    return (
        df.select(*id_cols, explode_labelled_rows("problem", fields_by_problem))
        .where("occurrences > 0")
        .distinct()
    )


def count_blank_fields(struct: Column, fields: Sequence[str]) -> Column:
    """Count the string fields of a non-null struct that are null, empty or only spaces."""
    return F.when(
        struct.isNotNull(),
        sum(is_missing(struct[field]).cast("int") for field in fields),
    )


def count_null_elements(array: Column) -> Column:
    return F.array_size(array) - F.array_size(F.array_compact(array))


def count_duplicate_elements(array: Column) -> Column:
    non_null_elements = F.array_compact(array)
    return F.array_size(non_null_elements) - F.array_size(
        F.array_distinct(non_null_elements)
    )


def count_unknown_elements(array: Column, allowed_values: Sequence[str]) -> Column:
    return F.array_size(F.filter(array, lambda element: ~element.isin(*allowed_values)))
