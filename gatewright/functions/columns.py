"""Helpers for naming columns and for composing expressions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Quote a top-level column name so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that is not used in any of the DataFrames, ignoring case."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def leaf_name(path: str) -> str:
    """Return the last segment of a column path for use in reports: ``a.b`` becomes ``b``."""
    return path.rsplit(".", 1)[-1]


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if there is none."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.coalesce(*labels, F.lit(otherwise))


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions as a comma-separated string."""
    return F.concat_ws(
        ",", *[F.when(condition, label) for label, condition in conditions.items()]
    )


def labelled_structs(
    label_col: str, fields_by_label: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Build an array with one struct per label, containing the label as ``label_col`` and its fields."""
    return F.array(
        *[
            F.struct(F.lit(label).alias(label_col), *alias_columns(fields))
            for label, fields in fields_by_label.items()
        ]
    )


def explode_labelled_rows(
    label_col: str, fields_by_label: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Explode each input row into one row per entry of ``fields_by_label``, with the label in ``label_col``."""
    return F.inline(labelled_structs(label_col, fields_by_label))


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive expression without Catalyst inlining it at every reference."""
    return F.transform(F.array(expr), lambda value: func(value))[0]
