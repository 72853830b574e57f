"""Graph traversal to arbitrary depth in a logarithmic number of iterations.

Each iteration is materialized to shared storage, which truncates lineage so that losing an executor
reruns only its own tasks. Nodes with high in-degree are common, so the traversal uses broadcast or
salted joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewright.operators.frames import union_all
from gatewright.operators.joins import (
    fits_broadcast,
    lookup_join,
    null_safe_join,
    salted_join,
)
from gatewright.sources.scratch import materialize

ROOTED = "rooted"
ORPHANED = "orphaned"
IN_CYCLE = "in_cycle"
BELOW_CYCLE = "below_cycle"

# Broadcast joins need no shuffle, so one iteration can perform several pointer jumps.
_BROADCAST_JUMPS = 7


def resolve_hierarchy(edges: DataFrame) -> DataFrame:
    """Follow ``parent`` pointers from each ``node`` to its root. Nodes must be unique and non-null.

    Returns ``node`` and its ``state``: rooted (the path ends at a null parent), orphaned (it ends
    at ``missing_parent``, which is not a known node), in_cycle or below_cycle. Paths that terminate
    also have ``top``, the last node reached, and the number of ``steps`` to it.

    Uses pointer jumping: each iteration extends every open path by the full path of the node it has
    reached, so path lengths at least double. When an iteration neither terminates nor merges any
    paths, only cycles remain, and the open paths point at exactly the nodes on those cycles.
    """
    initial_paths = edges.selectExpr(
        "node",
        "node AS top",
        "0 AS steps",
        "parent AS next",
        "parent IS NOT NULL AS open",
    )
    paths = initial_paths
    completed_paths = []
    open_counts = None
    while True:
        all_paths = union_all([*completed_paths, paths])
        completed_paths.append(paths.where("NOT open"))
        paths = materialize(_extend_paths(paths.where("open"), all_paths), "walks")
        previous_counts = open_counts
        open_counts = tuple(
            paths.where("open").agg(F.count("*"), F.count_distinct("next")).first()
        )
        if open_counts[0] == 0 or open_counts == previous_counts:
            break

    resolved = union_all([*completed_paths, paths.where("NOT open")]).selectExpr(
        "node",
        f"if(next IS NULL, '{ROOTED}', '{ORPHANED}') AS state",
        "top",
        "steps",
        "next AS missing_parent",
    )
    if open_counts[0] == 0:
        return resolved
    cyclic_paths = paths.where("open")
    cycle_nodes = cyclic_paths.selectExpr(
        "next AS node", f"'{IN_CYCLE}' AS state"
    ).distinct()
    return union_all(
        [
            resolved,
            cyclic_paths.select("node")
            .join(cycle_nodes, "node", "left")
            .fillna({"state": BELOW_CYCLE}),
        ]
    )


def _extend_paths(paths: DataFrame, all_paths: DataFrame) -> DataFrame:
    next_paths = all_paths.selectExpr(
        "node AS next", "struct(top, steps, next, open) AS onward"
    )
    if not fits_broadcast(all_paths):
        return _jump_pointers(salted_join(paths, next_paths, ["next"], "left"))
    next_paths = F.broadcast(next_paths)
    for _ in range(_BROADCAST_JUMPS):
        paths = _jump_pointers(null_safe_join(paths, next_paths, ["next"], "left"))
    return paths


def _jump_pointers(joined: DataFrame) -> DataFrame:
    return joined.selectExpr(
        "node",
        "nvl(onward.top, top) AS top",
        "steps + nvl(onward.steps + 1, 0) AS steps",
        "if(onward IS NULL, next, onward.next) AS next",
        "nvl(onward.open, false) AS open",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with ``component``, the smallest node reachable over undirected edges (``a``, ``b``).

    The smallest node of each component is omitted from the result. Each iteration links every node
    to its smallest neighbour and contracts each resulting tree into one node, which halves the number
    of nodes that still have edges at least every two iterations.
    """
    labels = edges.selectExpr("a AS node", "a AS component").limit(0)
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        parents = materialize(
            edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("parent")),
            "hooks",
        )
        roots = resolve_hierarchy(parents).selectExpr(
            "node", "missing_parent AS component"
        )
        labels = materialize(
            _relabel_with_roots(labels, "component", roots).unionByName(roots), "labels"
        )
        edges = _normalize_edges(
            _relabel_with_roots(_relabel_with_roots(edges, "a", roots), "b", roots)
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct(),
        "edges",
    )


def _relabel_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = lookup_join(df, roots.toDF(column, "_root"), [column], "left")
    return joined.withColumn(column, F.coalesce("_root", column)).drop("_root")
