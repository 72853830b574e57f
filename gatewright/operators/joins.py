"""Null-safe, skew-resistant equi-joins.

``rows`` is the large side and ``lookup_df`` is the lookup side. The join keys must have the same
names on both sides and appear once in the result. There are no restrictions on other column names.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewright.functions.columns import quote, unique_column_name
from gatewright.operators.screening import KeyBloomFilter
from gatewright.session import get_rows_per_slice
from gatewright.sources.scratch import materialize

# Only the hottest keys are salted. Any key beyond this limit accounts for less than 1/MAX_HOT_KEYS
# of the load and is joined unsalted.
MAX_HOT_KEYS = 50_000
MAX_SALTS = 32_768

# Each Bloom filter has a false positive rate of about 1 in 200, so a cascade of three leaves few
# false positives even among billions of keys.
MAX_KEY_FILTERS = 3


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is known to fit within ``spark.sql.autoBroadcastJoinThreshold``.

    Spark's size estimate after column pruning is heuristic, so the input files must fit as well.
    """
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    input_bytes = sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return max(input_bytes, int(plan.stats().sizeInBytes())) <= threshold


def null_safe_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, without skew handling."""
    aliases = {
        name: unique_column_name(f"_key_{index}", rows, lookup_df)
        for index, name in enumerate(on)
    }
    condition = F.expr(
        " AND ".join(f"{quote(name)} <=> {alias}" for name, alias in aliases.items())
    )
    return rows.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def count_rows_per_key(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Count rows per join key, for use as ``load`` when every row has the same cost."""
    return rows.groupBy(*map(quote, on)).agg(
        F.count("*").alias(unique_column_name("_load", rows))
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    load: DataFrame | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Run a shuffle join that salts hot keys across tasks and replicates their lookup rows for each salt.

    ``load`` contains the join keys plus one column with each key's cost. It defaults to the row
    count per key, which requires an extra scan of the key columns of ``rows``.

    The salt is derived from the partition ID, so it also spreads exact duplicates and is stable
    across task retries. ``spread_by`` adds columns to the hash to split a partition's rows further.
    """
    join_keys = [quote(name) for name in on]
    rows_per_slice = get_rows_per_slice(rows.sparkSession)
    if load is None:
        load = count_rows_per_key(rows, on)
    (load_col,) = (quote(name) for name in load.columns if name not in on)
    salt_col, salt_count_col = (
        unique_column_name(prefix, rows, lookup_df) for prefix in ("_salt", "_salts")
    )
    hot_keys = F.broadcast(
        load.where(f"{load_col} > {rows_per_slice}")
        .orderBy(F.desc(load_col), *join_keys)
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            *join_keys,
            f"least(ceil({load_col} / {rows_per_slice}), {MAX_SALTS}) AS {salt_count_col}",
        )
    )
    hash_args = ", ".join(["spark_partition_id()", *map(quote, spread_by)])
    salt_expr = f"pmod(xxhash64({hash_args}), nvl({salt_count_col}, 1))"
    all_salts_expr = f"explode(sequence(0L, nvl({salt_count_col}, 1) - 1))"
    salted = null_safe_join(rows, hot_keys, on, "left").selectExpr(
        "*", f"{salt_expr} AS {salt_col}"
    )
    replicated = null_safe_join(lookup_df, hot_keys, on, "left").selectExpr(
        "*", f"{all_salts_expr} AS {salt_col}"
    )
    if how == "inner" and (_contains_generator(rows) or _contains_generator(lookup_df)):
        # Force a sort-merge join: Spark could broadcast either side, and its size estimate ignores
        # the rows added by explode.
        salted = salted.hint("merge")
    return null_safe_join(
        salted.drop(salt_count_col),
        replicated.drop(salt_count_col),
        [*on, salt_col],
        how,
    ).drop(salt_col)


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    load: DataFrame | None = None,
) -> DataFrame:
    """Join to a lookup table, using a broadcast join if it is small enough and a salted join otherwise.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    lookup_df, can_broadcast = _measured(lookup_df)
    if can_broadcast:
        return null_safe_join(rows, F.broadcast(lookup_df), on, how)
    return salted_join(rows, lookup_df, on, how, load=load)


@dataclass(frozen=True)
class KeySplit:
    """Rows split by whether their key has a match. Unpacks into ``halves``: (unmatched, matched).

    ``marked`` holds all rows in one DataFrame, and the column named by ``flag`` is true for matched rows.
    """

    halves: tuple[DataFrame, DataFrame]
    marked: DataFrame
    flag: str

    def __iter__(self) -> Iterator[DataFrame]:
        return iter(self.halves)


class SparseLookup:
    """A variant of ``lookup_join`` for wide rows with a low match rate.

    If the lookup table is too large to broadcast, a Bloom filter of its keys is broadcast instead.
    Rows rejected by the filter skip the shuffle, and only the candidates are shuffled and joined.
    """

    def __init__(
        self, lookup_df: DataFrame, on: Sequence[str], *, load: DataFrame | None = None
    ):
        self._facts, self._small = _measured(lookup_df)
        self._filter = (
            None
            if self._small
            else KeyBloomFilter.of(self._facts.select(*map(quote, on)))
        )
        self._on, self._load = on, load

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        return self._join(rows, self._facts, how)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into (unmatched, matched)."""
        return self.join(rows, "left_anti"), self.join(rows, "left_semi")

    def divide(self, rows: DataFrame, others: DataFrame | None = None) -> KeySplit:
        """Like ``split``, but requires unique lookup keys. ``others`` holds the distinct unmatched keys of ``rows``.

        If ``others`` is given, the Bloom filter's few false positives are computed up front.
        If they can be broadcast, all rows are classified in a single scan without a shuffle.
        """
        flag_col = unique_column_name("_listed", rows)
        keys = self._facts.select(*map(quote, self._on))
        cascade = None if others is None else self._corrected_filters(keys, others)
        if cascade is None:
            joined = self._join(rows, keys.withColumn(flag_col, F.lit(True)), "left")
            return KeySplit(
                self.split(rows),
                joined.withColumn(flag_col, F.col(flag_col).isNotNull()),
                flag_col,
            )

        filters, false_positives = cascade
        joined = null_safe_join(
            rows,
            F.broadcast(false_positives.withColumn(flag_col, F.lit(True))),
            self._on,
            "left",
        )
        marked = joined.withColumn(flag_col, F.col(flag_col).isNotNull())
        absent_col = unique_column_name("_absent", rows)
        for bloom_filter in reversed(filters):
            # A key is in a filter's set if it passes the filter and is not one of its false positives.
            marked = (
                bloom_filter.mark_absent(marked, absent_col)
                .withColumn(flag_col, ~F.col(absent_col) & ~F.col(flag_col))
                .drop(absent_col)
            )
        return KeySplit(
            (
                marked.where(~F.col(flag_col)).drop(flag_col),
                marked.where(F.col(flag_col)).drop(flag_col),
            ),
            marked,
            flag_col,
        )

    def _corrected_filters(
        self, keys: DataFrame, others: DataFrame
    ) -> tuple[list[KeyBloomFilter], DataFrame] | None:
        """Build a Bloom filter cascade in which each filter holds the previous filter's false positives.

        Returns the filters and the last filter's false positives, or None if they cannot be broadcast.
        """
        if keys.sparkSession._jconf.autoBroadcastJoinThreshold() <= 0:
            return None
        filters, bloom_filter = [], self._filter
        while bloom_filter is not None:
            filters.append(bloom_filter)
            false_positives, can_broadcast = _measured(bloom_filter.split(others)[1])
            if can_broadcast:
                return filters, false_positives
            bloom_filter = (
                KeyBloomFilter.of(false_positives, beside=filters)
                if len(filters) < MAX_KEY_FILTERS
                else None
            )
            keys, others = false_positives, keys
        return None

    def _join(self, rows: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        if self._small:
            return null_safe_join(rows, F.broadcast(lookup_df), self._on, how)
        if self._filter is None:
            return salted_join(rows, lookup_df, self._on, how, load=self._load)
        unmatched, candidates = self._filter.split(rows)
        joined = salted_join(candidates, lookup_df, self._on, how, load=self._load)
        return (
            joined.unionByName(unmatched, allowMissingColumns=True)
            if how in ("left", "left_anti")
            else joined
        )


def split_by_keys(
    rows: DataFrame,
    keys: DataFrame,
    *,
    load: DataFrame | None = None,
    others: DataFrame | None = None,
) -> KeySplit:
    """Split ``rows`` into (unmatched, matched) by membership in ``keys``. See ``SparseLookup.divide``."""
    return SparseLookup(keys, keys.columns, load=load).divide(rows, others)


def _contains_generator(df: DataFrame) -> bool:
    """Return whether the plan of ``df`` contains ``explode`` or another generator."""
    generate_pattern = (
        df.sparkSession._jvm.org.apache.spark.sql.catalyst.trees.TreePattern.GENERATE()
    )
    return df._jdf.queryExecution().analyzed().containsPattern(generate_pattern)


def _measured(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return ``df``, materialized if necessary, and whether it can be broadcast.

    A result derived from large inputs may still be small; materializing it gives its actual size.
    """
    if fits_broadcast(df):
        return df, True
    materialized = materialize(df, "facts")
    return materialized, fits_broadcast(materialized)
