"""Mergeable sketches for approximate distinct counts and quantiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 HyperLogLog registers take 16 KiB and give a standard error of 0.8%.
_REGISTER_BITS = 14

# A KLL sketch of this size has a rank error below 0.02% at 99% confidence.
_KLL_SIZE = 16_384

_LANES = 1024


def lane() -> Column:
    """Return a salt column for pre-aggregating sketches before the final merge per group.

    Every task builds one sketch per group. Merging by salt first avoids sending potentially a
    million sketches to the single task that runs the group's final aggregation.
    """
    return (F.spark_partition_id() % _LANES).alias("_lane")


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch. Values are hashed first to support any type."""
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _REGISTER_BITS
    )


def distinct_estimate(sketches: Column | str) -> Column:
    """Aggregate HyperLogLog sketches into an estimate of their combined distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))


def quantile_sketch(value: Column) -> Column:
    """Aggregate a numeric column, cast to double, into a KLL quantile sketch."""
    return F.kll_sketch_agg_double(value.cast("double"), _KLL_SIZE)


def merged_quantile_sketch(sketches: Column | str) -> Column:
    return F.kll_merge_agg_double(sketches, _KLL_SIZE)
