"""Upsert passed records into a published table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewright.operators.joins import SparseLookup
from gatewright.plans.checks import KEY
from gatewright.sources.ledger import TableChange, LedgerTable
from gatewright.sources.scratch import materialize


def upsert_newer_records(
    target_table: LedgerTable,
    source_df: DataFrame,
    *,
    key: str = KEY,
    version: str = "loaded_at",
) -> DataFrame:
    """Insert new keys and fully replace existing rows when the source ``version`` is strictly greater.

    Both sides must have one row per key. Records with a null key are skipped and nothing is
    deleted, so the upsert is idempotent. Only files that contain an updated row are rewritten.
    Returns the changed keys with their ``merge_action``, either inserted or updated.
    """
    target_df = target_table.read()
    target_versions_df = target_df.select(key, F.struct(version).alias("_stored"))
    is_new_key = F.col("_stored").isNull()
    is_newer_version = F.col(version) > F.col("_stored")[version]
    actions_df = materialize(
        source_df.where(F.col(key).isNotNull())
        .join(target_versions_df, key, "left")
        .where(is_new_key | is_newer_version)
        .select(
            key,
            F.when(is_new_key, "inserted").otherwise("updated").alias("merge_action"),
        ),
        "merge-actions",
    )
    if not actions_df.isEmpty():
        # Keys are unique, so no salting is needed.
        changed_keys_lookup = SparseLookup(
            actions_df.select(key),
            [key],
            load=actions_df.select(key, F.lit(1).alias("rows")),
        )
        removal, _ = target_table.removal(changed_keys_lookup.split, target_df.schema)
        target_table.ledger.commit(
            removal,
            TableChange(
                target_table,
                changed_keys_lookup.join(source_df, "left_semi").to(target_df.schema),
            ),
        )
    return actions_df
