"""Approximate profiling that shuffles fixed-size sketches instead of every distinct value."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatewright.functions import sketches
from gatewright.functions.columns import explode_labelled_rows, labelled_structs, quote

_BUCKETS_PER_COLUMN = 2**14


def estimate_distinct_counts(df: DataFrame, group_column: str) -> DataFrame:
    """Return the exact ``value_count`` and a ``distinct_estimate`` per group and non-grouping column."""
    columns = [name for name in df.columns if name != group_column]
    estimates_df = _build_sketches(
        df, group_column, columns, sketches.distinct_sketch, sketches.distinct_estimate
    )
    return estimates_df.withColumnRenamed("merged", "distinct_estimate")


def estimate_percentiles(
    df: DataFrame, group_column: str, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return an observed value as the ``estimate`` per group, column and ``pct``. Columns must share a type."""
    quantiles = F.kll_sketch_get_quantile_double(
        "merged", F.lit([percentile / 100 for percentile in percentiles])
    )
    estimates_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), quantiles)
    return (
        _build_sketches(
            df,
            group_column,
            columns,
            sketches.quantile_sketch,
            sketches.merged_quantile_sketch,
        )
        .where("value_count > 0")
        .select("*", F.explode(estimates_by_percentile).alias("pct", "estimate"))
        .select(
            group_column,
            "column_name",
            "pct",
            "value_count",
            F.col("estimate").cast(df.schema[columns[0]].dataType),
        )
    )


def _build_sketches(
    df: DataFrame,
    group_column: str,
    columns: Sequence[str],
    sketch_fn: Callable[[Column], Column],
    merge_fn: Callable[[str], Column],
) -> DataFrame:
    """Compute ``value_count`` and the ``merged`` sketch result per group and column in a single pass."""
    column_exprs = {name: F.col(quote(name)) for name in columns}
    aggregates = {
        name: {"value_count": F.count(expr), "sketch": sketch_fn(expr)}
        for name, expr in column_exprs.items()
    }
    return (
        df.groupBy(group_column, sketches.lane())
        .agg(labelled_structs("column_name", aggregates).alias("summaries"))
        .select(group_column, F.inline("summaries"))
        .groupBy(group_column, "column_name")
        .agg(
            F.sum("value_count").alias("value_count"),
            merge_fn("sketch").alias("merged"),
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return, as strings, the values that make up more than ``min_share`` of a column's non-null values.

    The first pass counts rows per hash bucket. A frequent value always falls in a frequent bucket,
    so the second pass only counts the values in those few buckets, with no false negatives.
    """
    string_columns = {
        name: {"frequent_value": F.col(name).cast("string")} for name in columns
    }
    bucket = F.pmod(F.xxhash64("frequent_value"), F.lit(_BUCKETS_PER_COLUMN))
    values_df = (
        df.select(explode_labelled_rows("column_name", string_columns))
        .dropna()
        .withColumn("bucket", bucket)
    )
    # At most 1 / min_share buckets per column can exceed the threshold, which bounds the broadcast size.
    frequent_buckets_df = (
        values_df.groupBy("column_name", "bucket")
        .agg(F.count("*").alias("rows"))
        .withColumn(
            "needed", F.sum("rows").over(Window.partitionBy("column_name")) * min_share
        )
        .where("rows > needed")
    )
    return (
        values_df.join(F.broadcast(frequent_buckets_df), ["column_name", "bucket"])
        .groupBy("column_name", "frequent_value", "needed")
        .agg(F.count("*").alias("count_estimate"))
        .where("count_estimate > needed")
        .drop("needed")
    )
