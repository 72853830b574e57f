"""Cluster records that are linked, directly or transitively, by shared identifiers."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewright.operators.frames import union_all
from gatewright.operators.graphs import connected_components
from gatewright.operators.joins import lookup_join, count_rows_per_key
from gatewright.sources.scratch import materialize


def cluster_by_identifiers(
    df: DataFrame, key: str, identifiers: Sequence[str]
) -> DataFrame:
    """Return each ``key`` with its ``cluster_id`` (the cluster's minimum key) and ``cluster_size``.

    Keys must be unique and non-null. Records that share an identifier value are represented by their
    minimum key, the anchor. Only records with two different anchors create edges, so the graph is
    much smaller than the table, and a value shared by millions of records is a single node.
    """
    df = anchored_df = materialize(df.select(key, *identifiers), "identified")
    for name in identifiers:
        shared_df = (
            df.dropna(subset=[name])
            .groupBy(name)
            .agg(F.min(key).alias(f"{name}_anchor"), F.count("*").alias("holders"))
            .where("holders > 1")
        )
        anchored_df = lookup_join(
            anchored_df,
            shared_df.drop("holders"),
            [name],
            "left",
            load=count_rows_per_key(df, [name]),
        )
    anchor_columns = [f"{name}_anchor" for name in identifiers]
    anchored_df = materialize(anchored_df.select(key, *anchor_columns), "anchored")

    members_df = anchored_df.select(
        key, F.coalesce(*anchor_columns).alias("node")
    ).dropna()
    if len(anchor_columns) > 1:
        edges_df = union_all(
            anchored_df.select(*pair).toDF("a", "b")
            for pair in combinations(anchor_columns, 2)
        )
        members_df = lookup_join(
            members_df, connected_components(edges_df), ["node"], "left"
        )
        members_df = members_df.withColumn("node", F.coalesce("component", "node"))
    members_df = materialize(
        members_df.select(key, F.col("node").alias("cluster_id")), "members"
    )
    sizes_df = members_df.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    singletons_df = anchored_df.where(F.coalesce(*anchor_columns).isNull()).selectExpr(
        key, f"{key} AS cluster_id", "1L AS cluster_size"
    )
    return lookup_join(members_df, sizes_df, ["cluster_id"]).unionByName(singletons_df)
