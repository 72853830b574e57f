"""Row-level value checks. Each scans its columns once and shuffles only the check results."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewright.functions.columns import (
    first_matching_label,
    explode_labelled_rows,
    leaf_name,
    alias_columns,
)
from gatewright.functions.text import (
    normalize_ascii_text,
    is_placeholder,
    is_full_match,
)

# Characters that load without errors but break downstream comparisons or rendering.
_SUSPECT_CHARACTERS = {
    "has_control": r"[\x00-\x1F\x7F]",
    "has_invisible": r"[\x{00A0}\x{200B}\x{FEFF}]",
    "damaged": r"\x{FFFD}",
    "has_combining": r"[\x{0300}-\x{036F}]",
}


def find_flagged_rows(
    df: DataFrame, id_cols: Sequence[str], flags: Mapping[str, Column]
) -> DataFrame:
    """Return the IDs and all flags of rows where any flag is true. Null flags are treated as false."""
    coalesced_flags = {
        name: F.coalesce(flag, F.lit(False)) for name, flag in flags.items()
    }
    return (
        df.where(reduce(operator.or_, flags.values()))
        .select(*id_cols, *alias_columns(coalesced_flags))
        .distinct()
    )


def hygiene_flags(text: Column, max_bytes: int) -> dict[str, Column]:
    """Build flags for padding, hidden characters, encoding errors and UTF-8 length above ``max_bytes``."""
    return {
        "padded": text.startswith(" ") | text.endswith(" "),
        **{name: text.rlike(pattern) for name, pattern in _SUSPECT_CHARACTERS.items()},
        "too_long": F.octet_length(text) > max_bytes,
    }


def find_range_violations(
    df: DataFrame,
    id_cols: Sequence[str],
    bounds: Mapping[str, tuple[Decimal | float, Decimal | float]],
) -> DataFrame:
    """Return ``column_name`` and ``reason`` (nan, below or above) for each value outside its inclusive bounds."""
    checks = {}
    for name, (lower_bound, upper_bound) in bounds.items():
        value = F.col(name)
        reason = first_matching_label(
            {"nan": F.isnan(value), "below": value < lower_bound}, otherwise="above"
        )
        checks[name] = (
            (value < lower_bound) | (value > upper_bound),
            {"reason": reason},
        )
    return _explode_violations(df, id_cols, checks).distinct()


def find_pattern_violations(
    df: DataFrame, id_cols: Sequence[str], patterns: Mapping[str, str]
) -> DataFrame:
    """Return ``column_name`` and ``bad_value`` for each value that does not fully match its pattern. Nulls pass."""
    checks = {
        leaf_name(path): (
            ~is_full_match(F.col(path), pattern),
            {"bad_value": F.col(path)},
        )
        for path, pattern in patterns.items()
    }
    return _explode_violations(df, id_cols, checks).distinct()


def find_disallowed_values(
    df: DataFrame,
    row_id_col: str,
    key_col: str,
    allowed_values: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Return ``row_count`` and ``key_count`` for each ``column_name`` and disallowed ``bad_value``.

    ``suggestion`` is the allowed value that matches after trimming spaces and ignoring ASCII case.
    """
    checks = {
        name: (~F.col(name).isin(*values), {"bad_value": F.col(name)})
        for name, values in allowed_values.items()
    }
    suggestions = [
        F.when(
            (F.col("column_name") == name)
            & (
                normalize_ascii_text(F.col("bad_value"))
                == normalize_ascii_text(F.lit(value))
            ),
            value,
        )
        for name, values in allowed_values.items()
        for value in values
    ]
    return (
        _explode_violations(df, [row_id_col, key_col], checks)
        .groupBy("column_name", "bad_value", key_col)
        .agg(F.count_distinct(row_id_col).alias("rows"))
        .groupBy("column_name", "bad_value")
        .agg(F.sum("rows").alias("row_count"), F.count("*").alias("key_count"))
        .withColumn("suggestion", F.coalesce(*suggestions))
    )


def find_invalid_dates(
    df: DataFrame, id_cols: Sequence[str], date_col: str
) -> DataFrame:
    """Return rows whose non-null ``date_col`` is not a strict yyyy-MM-dd date, with ``reason`` bad_format or no_such_day."""
    text = F.col(date_col)
    reason = first_matching_label(
        {
            "bad_format": ~is_full_match(text, "[0-9]{4}-[0-9]{2}-[0-9]{2}"),
            "no_such_day": text.try_cast("date").isNull() | text.startswith("0000"),
        }
    )
    return (
        df.where(text.isNotNull() & reason.isNotNull())
        .select(*id_cols, date_col, reason.alias("reason"))
        .distinct()
    )


def compute_completeness(
    df: DataFrame, row_id_col: str, group_col: str, string_cols: Sequence[str]
) -> DataFrame:
    """Compute null, blank and placeholder counts and the fill rate for each group and string column."""
    missing_kinds = ("null", "blank", "stand_in")

    def encode_missing_kind(text: Column) -> Column:
        return (
            F.when(text.isNull(), 0)
            .when(F.trim(text) == "", 1)
            .when(is_placeholder(text), 2)
            .cast("byte")
        )

    # Encode values as numbers before deduplicating to avoid shuffling the strings.
    encoded_df = df.select(
        row_id_col,
        group_col,
        *[encode_missing_kind(F.col(name)).alias(name) for name in string_cols],
    ).distinct()
    counts = {
        f"{name}_{kind}": F.count_if(F.col(name) == missing_kinds.index(kind))
        for name in string_cols
        for kind in missing_kinds
    }
    counts_by_column = {
        name: {f"{kind}_count": F.col(f"{name}_{kind}") for kind in missing_kinds}
        for name in string_cols
    }
    return (
        encoded_df.groupBy(group_col)
        .agg(F.count("*").alias("row_count"), *alias_columns(counts))
        .select(
            group_col,
            "row_count",
            explode_labelled_rows("column_name", counts_by_column),
        )
        .select(
            group_col,
            "column_name",
            "row_count",
            *[f"{kind}_count" for kind in missing_kinds],
        )
        .withColumn(
            "filled_share",
            F.expr(
                "(row_count - null_count - blank_count - stand_in_count) / row_count"
            ),
        )
    )


def _explode_violations(
    df: DataFrame,
    id_cols: Sequence[str],
    checks: Mapping[str, tuple[Column, Mapping[str, Column]]],
) -> DataFrame:
    """Return one row per input row and column whose violation condition is true, with its detail fields."""
    has_violation = reduce(
        operator.or_, [condition for condition, _ in checks.values()]
    )
    fields_by_column = {
        name: {"_found": condition, **details}
        for name, (condition, details) in checks.items()
    }
    return (
        df.where(has_violation)
        .select(*id_cols, explode_labelled_rows("column_name", fields_by_column))
        .where("_found")
        .drop("_found")
    )
