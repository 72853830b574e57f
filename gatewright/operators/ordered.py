"""Skew-resistant window functions over ordered groups of any size.

``Window.partitionBy(group)`` sorts each group in a single task. This module first range-partitions
large groups into slices of consecutive rows and runs the window per slice. Boundary rows are sampled
by hashing their group and sort key, about one per ``spark.gatewright.rowsPerSlice`` rows, so they
follow the data distribution whether it is skewed toward one account or one timestamp. Small groups
are rarely split, and splitting never changes the result.

All functions require ``order`` to be unique within a group.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatewright.operators.joins import null_safe_join
from gatewright.session import get_rows_per_slice

# Maximum number of slice boundaries per table, which bounds everything collected or broadcast
# below. A table that would exceed it gets larger slices instead.
MAX_CUTS = 2**17

_HELPER_COLUMNS = ("_slice", "_ends_slice", "_in_cut_group")


def with_lag(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous_<column>``, the value from the group's preceding row, or null for its first row."""
    # Copy each slice's last row into the next slice so that lag works across the boundary.
    with_overlap = slice_groups(rows, group, order).selectExpr(
        "*",
        "explode(if(_ends_slice, array(_slice, _slice + 1), array(_slice))) AS _host",
    )
    window = Window.partitionBy(*group, "_host").orderBy(*order)
    return (
        with_overlap.withColumns(
            {f"previous_{name}": F.lag(name).over(window) for name in columns}
        )
        .where("_host = _slice")
        .drop("_host", *_HELPER_COLUMNS)
    )


def with_running_sums(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_before``, the sum of the group's preceding rows, and ``<column>_overall``, the group total."""
    return _with_running_aggregate(
        rows, group, order, columns, "sum", "nvl({0}, 0) + nvl({1}, 0)"
    )


def with_running_max(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Like ``with_running_sums``, but for the maximum. ``<column>_before`` is null for a group's first row."""
    return _with_running_aggregate(
        rows, group, order, columns, "max", "greatest({0}, {1})"
    )


def slice_groups(
    rows: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``_slice``, the number of slice boundaries that precede the row in its group."""
    sort_key = f"struct({', '.join(order)})"
    boundaries, max_boundaries = _compute_slice_boundaries(rows, group, sort_key)
    if max_boundaries == 0:
        return rows.selectExpr(
            "*", "0 AS _slice", "false AS _ends_slice", "false AS _in_cut_group"
        )

    sliced = null_safe_join(rows, F.broadcast(boundaries), group, "left").selectExpr(
        "*", f"{sort_key} AS _place", "0 AS _slice"
    )
    # Unroll the binary search, because a lambda function would fall back from codegen and copy the
    # boundary array for every row.
    for step in (2**power for power in reversed(range(max_boundaries.bit_length()))):
        is_past_boundary = f"get(_cuts, _slice + {step - 1}) < _place"
        sliced = sliced.withColumn(
            "_slice", F.expr(f"if({is_past_boundary}, _slice + {step}, _slice)")
        )
    # Use a generator as an optimizer barrier. Catalyst would otherwise propagate downstream join and
    # filter conditions through the search steps, each of which triples the expression size.
    slice_struct = "struct(_slice, get(_cuts, _slice) <=> _place AS _ends_slice, _cuts IS NOT NULL AS _in_cut_group)"
    return sliced.selectExpr(*rows.columns, f"inline(array({slice_struct}))")


def _compute_slice_boundaries(
    rows: DataFrame, group: Sequence[str], place: str
) -> tuple[DataFrame, int]:
    """Return the sorted boundary array ``_cuts`` for each split group, and the maximum array length."""
    hash_expr = f"xxhash64({', '.join(group)}, {place})"
    boundaries = (
        rows.where(f"pmod({hash_expr}, {get_rows_per_slice(rows.sparkSession)}) = 0")
        .selectExpr(*group, f"{place} AS _place", f"{hash_expr} AS _draw")
        .orderBy("_draw")
        .limit(MAX_CUTS)
        .groupBy(*group)
        .agg(F.sort_array(F.collect_list("_place")).alias("_cuts"))
    )
    arrow_table = boundaries.toArrow()
    max_boundaries = pc.max(pc.list_value_length(arrow_table["_cuts"])).as_py()
    return (
        rows.sparkSession.createDataFrame(arrow_table, boundaries.schema),
        max_boundaries or 0,
    )


def _with_running_aggregate(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    agg_func: str,
    merge_template: str,
) -> DataFrame:
    """Aggregate within each slice, then merge in the preceding slices' aggregate using ``merge_template``."""
    sliced = slice_groups(rows, group, order)
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    full_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    across_slices = f"PARTITION BY {', '.join(group)} ORDER BY _slice"
    within_slice = (
        f"PARTITION BY {', '.join(group)}, _slice ORDER BY {', '.join(order)}"
    )

    slice_aggregates = (
        sliced.where("_in_cut_group")
        .groupBy(*group, "_slice")
        .agg(*[F.expr(f"{agg_func}({name})").alias(name) for name in columns])
        .selectExpr(
            *group,
            "_slice",
            *[
                f"{agg_func}({name}) OVER ({across_slices} {preceding_frame}) AS _{name}_carried"
                for name in columns
            ],
            *[
                f"{agg_func}({name}) OVER ({across_slices} {full_frame}) AS _{name}_overall"
                for name in columns
            ],
        )
    )
    select_exprs = []
    for name in columns:
        local_agg = f"{agg_func}({name}) OVER ({within_slice} {preceding_frame})"
        select_exprs.append(
            f"{merge_template.format(local_agg, f'_{name}_carried')} AS {name}_before"
        )
        select_exprs.append(
            f"nvl(_{name}_overall, {agg_func}({name}) OVER ({within_slice} {full_frame})) AS {name}_overall"
        )
    joined = null_safe_join(
        sliced, F.broadcast(slice_aggregates), [*group, "_slice"], "left"
    )
    return joined.selectExpr(*rows.columns, *select_exprs)
