"""Exact profiling of column statistics, value patterns and dependencies between columns."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import combinations, permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, StringType

from gatewright.functions.columns import explode_labelled_rows, leaf_name, quote
from gatewright.functions.text import shape
from gatewright.operators.frames import create_local_dataframe, union_all
from gatewright.sources.scratch import materialize

_MAX_COMPARED_COLUMNS = 63


def column_profiles(df: DataFrame) -> DataFrame:
    """Return one row of counts per column, plus summary statistics for fractional types and lengths for strings.

    Columns of the same type are unpivoted and aggregated together. Columnar files are then read
    only once overall, and each value is shuffled as a narrow row. Multiple distinct counts in one
    aggregate would instead pad each value to the full width of the table.
    """
    columns_by_type = defaultdict(list)
    for field in df.schema:
        columns_by_type[field.dataType].append(field.name)
    stats_df = union_all(
        _compute_column_stats(df, columns, data_type)
        for data_type, columns in columns_by_type.items()
    )
    all_columns_df = create_local_dataframe(
        df.sparkSession, [(name,) for name in df.columns], "column_name STRING"
    )
    return all_columns_df.join(stats_df, "column_name", "left").fillna(
        0, ["row_count", "null_count", "distinct_count"]
    )


def _compute_column_stats(
    df: DataFrame, columns: Sequence[str], data_type: DataType
) -> DataFrame:
    finite_value = "if(abs(double(value)) < double('Infinity'), double(value), NULL)"
    numeric_aggs = {
        "min_value": "min",
        "max_value": "max",
        "mean_value": "avg",
        "stddev_value": "stddev_pop",
    }
    length_aggs = {"min_length": "min", "max_length": "max"}
    is_fractional = isinstance(data_type, FractionalType)
    is_string = isinstance(data_type, StringType)
    agg_exprs = [
        "count(*) AS row_count",
        "count_if(value IS NULL) AS null_count",
        "count(DISTINCT value) AS distinct_count",
        *[
            (
                f"{agg_fn}({finite_value}) AS {name}"
                if is_fractional
                else f"double(NULL) AS {name}"
            )
            for name, agg_fn in numeric_aggs.items()
        ],
        *[
            (
                f"{agg_fn}(length(value)) AS {name}"
                if is_string
                else f"int(NULL) AS {name}"
            )
            for name, agg_fn in length_aggs.items()
        ],
    ]
    unpivoted_df = df.unpivot(
        [], [quote(name) for name in columns], "column_name", "value"
    )
    return unpivoted_df.groupBy("column_name").agg(*map(F.expr, agg_exprs))


def profile_value_patterns(
    df: DataFrame, id_column: str, columns: Sequence[str]
) -> DataFrame:
    """Return each string column's patterns (``shape``, e.g. ``A-99``) with row count, share and smallest example."""
    unpivot_expr = explode_labelled_rows(
        "column_name",
        {leaf_name(path): {"value": F.col(leaf_name(path))} for path in columns},
    )
    patterns_df = (
        df.select(id_column, *columns)
        .distinct()
        .select(unpivot_expr)
        .dropna(subset=["value"])
        .groupBy("column_name", shape(F.col("value")).alias("shape"))
        .agg(F.count("*").alias("row_count"), F.min("value").alias("example"))
    )
    patterns_df = materialize(patterns_df, "shapes")
    column_totals_df = patterns_df.groupBy("column_name").agg(
        F.sum("row_count").alias("value_count")
    )
    return patterns_df.join(F.broadcast(column_totals_df), "column_name").selectExpr(
        "column_name",
        "shape",
        "row_count",
        "row_count / value_count AS row_share",
        "example",
    )


def find_functional_dependencies(df: DataFrame) -> DataFrame:
    """Measure the functional dependency ``determinant`` -> ``dependent`` for each ordered column pair.

    ``violations`` is the minimum number of rows to remove for the dependency to hold, among rows
    where both are non-null. A column is nearly unique if its distinct count is close to its row count.
    """
    string_columns = {name: F.col(quote(name)).cast("string") for name in df.columns}
    column_structs = {
        name: F.struct(F.lit(name).alias("name"), string_columns[name].alias("value"))
        for name in df.columns
    }
    pairs = [
        F.struct(column_structs[a].alias("a"), column_structs[b].alias("b"))
        for a, b in combinations(df.columns, 2)
    ]
    # Count each value pair once, then reuse the count for both directions.
    stats_df = (
        df.select(F.inline(F.array(*pairs)))
        .selectExpr(
            "a.name AS a", "a.value AS a_value", "b.name AS b", "b.value AS b_value"
        )
        .dropna()
        .groupBy("a", "a_value", "b", "b_value")
        .agg(F.count("*").alias("rows"))
        .selectExpr(
            "stack(2, a, b, a_value, b, a, b_value) AS (determinant, dependent, value)",
            "rows",
        )
        .groupBy("determinant", "dependent", "value")
        .agg(F.sum("rows").alias("rows"), F.max("rows").alias("agreeing"))
        .groupBy("determinant", "dependent")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("determinant_values"),
            F.sum(F.col("rows") - F.col("agreeing")).alias("violations"),
        )
    )
    all_pairs_df = create_local_dataframe(
        df.sparkSession,
        permutations(df.columns, 2),
        "determinant STRING, dependent STRING",
    )
    return (
        all_pairs_df.join(stats_df, ["determinant", "dependent"], "left")
        .fillna(0)
        .withColumn("strength", 1 - F.try_divide("violations", "row_count"))
    )


def find_inclusion_dependencies(column_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Measure the share of ``child`` values in ``parent`` for each ordered pair of overlapping columns.

    Inputs are single-column DataFrames. ``child_values`` and ``shared_values`` count distinct non-null
    values. Each value is shuffled once to find the columns that contain it, avoiding a join per pair.
    """
    if len(column_dfs) > _MAX_COMPARED_COLUMNS:
        raise ValueError(
            f"At most {_MAX_COMPARED_COLUMNS} columns can be compared at once"
        )
    column_bits = {
        name: F.lit(1 << position).cast("long")
        for position, name in enumerate(column_dfs)
    }
    containing_columns = F.array(
        *[
            F.when(F.col("bits").bitwiseAND(bit) != 0, name)
            for name, bit in column_bits.items()
        ]
    )
    return (
        union_all(
            df.toDF("value").dropna().withColumn("bits", column_bits[name])
            for name, df in column_dfs.items()
        )
        .groupBy("value")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy("bits")
        .count()
        .select("count", F.array_compact(containing_columns).alias("holders"))
        .select("*", F.explode("holders").alias("child"))
        .select("*", F.explode("holders").alias("parent"))
        .groupBy("child", "parent")
        .agg(F.sum("count").alias("shared_values"))
        .withColumn(
            "child_values", F.max("shared_values").over(Window.partitionBy("child"))
        )
        .where("child != parent")
        .selectExpr(
            "child",
            "parent",
            "child_values",
            "shared_values",
            "shared_values / child_values AS coverage",
        )
    )
