"""Connected components over 64-bit node ids, using partition-local graph contraction."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewright.llm.arrays import splitmix64
from gatewright.operators.joins import lookup_join
from gatewright.session import get_rows_per_slice
from gatewright.sources.scratch import materialize

# An edge is only two integers, so a task can hold several times as many edges as typical rows.
_EDGES_PER_ROW = 4


def contract_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of the edges and the leader (root) of each node's component.

    Leaders are chosen in hash order, which avoids long chains of ascending node ids.
    """
    endpoints = np.concatenate([src, dst])
    _, first_indices, node_ranks = np.unique(
        splitmix64(endpoints), return_index=True, return_inverse=True
    )
    left = node_ranks[: len(src)]
    right = node_ranks[len(src) :]
    parents = np.arange(len(first_indices))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        left, right = parents[left], parents[right]
    return endpoints[first_indices], endpoints[first_indices[parents]]


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of the edges (``a``, ``b``) with the ``leader`` of its connected component.

    In each iteration, every task contracts a bounded partition of the edges. A node that appears in
    several partitions links their local leaders, and those links form the next, smaller graph. This
    limits skew: a high-degree node produces one row per task rather than one per edge. Iterations
    are materialized, so losing an executor only reruns its own tasks.
    """
    edges_per_task = _EDGES_PER_ROW * get_rows_per_slice(edges.sparkSession)
    edges = materialize(edges, "links")
    leader_mappings = []
    while edge_count := edges.count():
        coalesced_edges = edges.coalesce(math.ceil(edge_count / edges_per_task))
        contracted = coalesced_edges.mapInArrow(
            _contract_partition, "node LONG, leader LONG"
        )
        leader_sets = materialize(
            contracted.groupBy("node").agg(
                F.sort_array(F.collect_set("leader")).alias("leaders")
            ),
            "leaders",
        )
        leader_mappings.append(leader_sets.selectExpr("node", "leaders[0] AS leader"))
        next_edges = (
            leader_sets.where("size(leaders) > 1")
            .selectExpr("leaders[0] AS a", "explode(leaders) AS b")
            .where("a != b")
        )
        edges = materialize(next_edges.distinct(), "links")

    leaders = leader_mappings.pop() if leader_mappings else edges.toDF("node", "leader")
    for mapping in reversed(leader_mappings):
        joined = lookup_join(
            mapping, leaders.toDF("leader", "final"), ["leader"], "left"
        )
        leaders = materialize(
            joined.selectExpr("node", "nvl(final, leader) AS leader"), "leaders"
        )
    return leaders


def _contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        edges = pa.Table.from_batches(edge_batches)
        yield pa.record_batch(
            list(contract_edges(edges["a"].to_numpy(), edges["b"].to_numpy())),
            ["node", "leader"],
        )
