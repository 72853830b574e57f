"""Key-based deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewright.functions.columns import quote


def deduplicate_by_key(
    df: DataFrame,
    key_columns: Sequence[str],
    *,
    newest_by: Sequence[str] = (),
    columns: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Keep one whole row per key, treating null as a regular key value.

    Keeps the row with the highest ``newest_by`` values, or an arbitrary row if ``newest_by`` is empty.
    ``columns`` limits the non-key columns returned, and ``count_as`` adds a column with each key's row count.
    Uses an aggregation rather than a window, so each task shuffles at most one row per key.
    """
    output_columns = [*key_columns, *columns] if columns else df.columns
    payload = F.struct(
        *[quote(name) for name in output_columns if name not in key_columns]
    )
    selected_row = (
        F.max_by(payload, F.struct(*newest_by)) if newest_by else F.first(payload)
    )
    deduplicated = df.groupBy(*map(quote, key_columns)).agg(
        selected_row.alias("_survivor"), F.count("*").alias("_rows")
    )
    select_exprs = [
        quote(name) if name in key_columns else f"_survivor.{quote(name)}"
        for name in output_columns
    ]
    return deduplicated.selectExpr(
        *select_exprs, *([f"_rows AS {quote(count_as)}"] if count_as else [])
    )
