"""Propagate quarantine to descendants in a hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewright.operators.graphs import ROOTED, resolve_hierarchy
from gatewright.sources.scratch import materialize


def propagate_to_descendants(
    nodes_df: DataFrame, failed_keys_df: DataFrame, key_col: str, parent_col: str
) -> DataFrame:
    """Find the failed nodes and all their descendants, at any depth and through cycles.

    Returns ``key_col``, ``cause_id`` (the node itself if it failed, else its nearest failed ancestor) and ``distance``.
    """
    flagged_df = nodes_df.join(
        failed_keys_df.select(key_col, F.lit(True).alias("_bad")), key_col, "left"
    )
    is_failed = F.col("_bad").isNotNull()
    # Make failed nodes the only roots, so a path is rooted if and only if it reaches a failed node.
    edges_df = flagged_df.where(is_failed | F.col(parent_col).isNotNull()).select(
        key_col, F.when(~is_failed, F.col(parent_col))
    )
    hierarchy_df = resolve_hierarchy(
        materialize(edges_df.toDF("node", "parent"), "links")
    )
    return (
        hierarchy_df.where(F.col("state") == ROOTED)
        .select("node", "top", "steps")
        .toDF(key_col, "cause_id", "distance")
    )
