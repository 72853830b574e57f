"""Size-balanced sharding of grouped rows using longest-processing-time-first (LPT) scheduling."""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewright.functions.columns import quote
from gatewright.llm.corpus import numbered
from gatewright.operators.frames import create_local_dataframe
from gatewright.operators.joins import lookup_join
from gatewright.operators.ordered import with_running_sums
from gatewright.sources.scratch import materialize


def assign_to_least_loaded(sizes: Sequence[int], loads: Sequence[float]) -> list[int]:
    """Assign each size in order to the least loaded shard, breaking ties by lowest shard index."""
    heap = sorted((load, shard) for shard, load in enumerate(loads))
    assignments = []
    for size in sizes:
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        assignments.append(shard)
    return assignments


def assign_shards(
    rows: DataFrame,
    *,
    group: Column,
    size: Column,
    shard_count: int,
    groups_per_shard: int = 128,
) -> DataFrame:
    """Add the ``shard`` of each row's group and the row's ``slot``, numbered consecutively from 0 per shard.

    Groups are assigned to the least loaded shard in descending order of size, using heaps that each
    handle about ``groups_per_shard * shard_count`` groups. The driver first assigns groups larger
    than the total size divided by that number, which bounds how many it collects. The remaining
    groups are hash-partitioned and assigned in parallel. Each partition starts from a proportional
    share of the driver's loads, so it fills the underloaded shards.

    Null is treated as a regular group, and a null or negative size counts as 0. Ties in size are
    ordered by group hash. A group's rows, including duplicates, get consecutive slots. Existing
    ``shard`` and ``slot`` columns are replaced and all others are preserved. Empty input produces
    empty output.
    """
    if shard_count < 1:
        raise ValueError("There must be at least one shard")
    payload = F.struct(*map(quote, rows.drop("shard", "slot").columns)).alias("payload")
    # A hash collision only causes two groups to be assigned together.
    group_hash = F.xxhash64(group)
    size = F.greatest(size.cast("long"), F.lit(0))
    sized_rows = numbered(
        rows.select(payload, group_hash.alias("unit"), size.alias("size")), "sized-rows"
    )
    groups = materialize(
        sized_rows.groupBy("unit").agg(
            F.sum("size").alias("size"), F.count("*").alias("rows")
        ),
        "groups",
    )
    assignments = _assign_groups_to_shards(
        groups.drop("rows"), shard_count, groups_per_shard * shard_count
    )
    sharded = materialize(
        lookup_join(
            sized_rows.drop("size"), assignments, ["unit"], load=groups.drop("size")
        ),
        "sharded",
    )
    ranked = with_running_sums(
        sharded.withColumn("place", F.lit(1)), ["shard"], ["unit", "row_id"], ["place"]
    )
    return ranked.selectExpr("payload.*", "shard", "place_before AS slot")


def _assign_groups_to_shards(
    groups: DataFrame, shard_count: int, groups_per_heap: int
) -> DataFrame:
    group_count, total_size = groups.agg(
        F.count("*"), F.coalesce(F.sum("size"), F.lit(0))
    ).first()
    is_large = F.col("size") > total_size // groups_per_heap
    large_groups = sorted(
        groups.where(is_large).collect(), key=lambda row: (-row["size"], row["unit"])
    )
    sizes = [row["size"] for row in large_groups]
    shards = assign_to_least_loaded(sizes, [0] * shard_count)
    loads = np.bincount(np.array(shards, int), sizes, shard_count)
    remaining_size = max(total_size - sum(sizes), 1)

    def schedule_partition(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by([("size", "descending"), ("unit", "ascending")])
        group_sizes = partition["size"].to_pylist()
        partition_id = partition["lane"][0].as_py()
        # Without jitter, every partition would assign its leftover groups to the same shards.
        jitter = (
            np.random.default_rng(partition_id).random(shard_count) * group_sizes[-1]
            if partition_id
            else 0
        )
        assignments = assign_to_least_loaded(
            group_sizes, (loads * (sum(group_sizes) / remaining_size) + jitter).tolist()
        )
        return pa.table(
            {"unit": partition["unit"], "shard": pa.array(assignments, pa.int32())}
        )

    schema = "unit BIGINT, shard INT"
    partition_count = max(
        1, math.ceil((group_count - len(large_groups)) / groups_per_heap)
    )
    small_groups = groups.where(~is_large).withColumn(
        "lane", F.pmod("unit", F.lit(partition_count))
    )
    large_assignments = create_local_dataframe(
        groups.sparkSession, zip((row["unit"] for row in large_groups), shards), schema
    )
    return large_assignments.unionByName(
        small_groups.groupBy("lane").applyInArrow(schedule_partition, schema)
    )
