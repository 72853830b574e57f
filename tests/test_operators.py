"""Test the operators against brute-force implementations on random data with hot keys and nulls."""

import math
import random
import re
import statistics
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from gatewright.operators import graphs, joins, ordered
from gatewright.operators.dedup import deduplicate_by_key
from gatewright.operators.frames import create_local_dataframe
from gatewright.operators.quantiles import exact_median, exact_quantiles
from gatewright.operators.similarity import find_similar_records
from gatewright.session import ROWS_PER_SLICE
from tests.support import (
    get_executed_plan,
    collect_rows,
    settings,
    sorted_rows,
    collect_values,
)

SCHEMA = "grp STRING, tick INT, id INT, amount INT"


@pytest.fixture(scope="module")
def events():
    rng = random.Random(7)
    groups = ["hot"] * 6 + [None, None, "a", "b", "c"]
    rows = [
        (rng.choice(groups), rng.choice([0, 0, 1, 2, 9]), n, rng.randint(-9, 30))
        for n in range(300)
    ]
    return [*rows, ("single", 0, 0, 4)]


def group_and_sort_events(events):
    groups = defaultdict(list)
    for event in sorted(events, key=lambda event: event[1:3]):
        groups[event[0]].append(event)
    return groups


def largest_share(df, *columns):
    counts = collect_values(df.groupBy(*columns).count(), "count")
    return max(counts) / sum(counts)


def test_deduplication_keeps_one_intact_row_per_key(spark, events):
    df = create_local_dataframe(spark, events, SCHEMA)
    latest_df = deduplicate_by_key(
        df, ["grp"], newest_by=["tick", "id"], count_as="rows"
    )
    assert collect_rows(latest_df) == sorted_rows(
        (*group[-1], len(group)) for group in group_and_sort_events(events).values()
    )
    arbitrary_rows = collect_rows(deduplicate_by_key(df, ["grp"]))
    assert len(arbitrary_rows) == len(group_and_sort_events(events)) and set(
        arbitrary_rows
    ) <= set(events)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_null_safe_join(spark, events, either_size, how):
    df = create_local_dataframe(spark, events, SCHEMA)
    lookup_df = create_local_dataframe(
        spark,
        [("hot", 1), ("hot", 2), (None, 3), ("single", 4), ("spare", 5)],
        "grp STRING, fact INT",
    )
    expected_df = df.join(lookup_df, df["grp"].eqNullSafe(lookup_df["grp"]), how).drop(
        lookup_df["grp"]
    )
    assert collect_rows(joins.lookup_join(df, lookup_df, ["grp"], how)) == collect_rows(
        expected_df
    )


def test_rows_exploded_from_small_table_are_not_broadcast(spark):
    exploded_df = spark.range(10).selectExpr("explode(sequence(0L, 4999L)) AS id")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        joined_df = joins.lookup_join(
            exploded_df,
            spark.range(5000).selectExpr("id", "xxhash64(id) AS fact"),
            ["id"],
        )
        assert not re.search("BroadcastHashJoin.*Inner", get_executed_plan(joined_df))
        assert joined_df.count() == 50_000


def test_salted_join_keeps_hot_keys_beyond_salting_limit(
    spark, events, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 1)
    df = create_local_dataframe(spark, events, SCHEMA)
    assert collect_rows(
        joins.salted_join(df, df.select("grp").distinct(), ["grp"])
    ) == sorted_rows(events)


def test_lookup_is_broadcast_only_when_measured_size_is_small(spark):
    df = spark.range(200_000).selectExpr("id", "id % 3 AS grp")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        broadcast_join_df = joins.lookup_join(
            df, df.groupBy("grp").count(), ["grp"]
        ).where("id + count < 0")
        assert "Exchange hashpartitioning" not in get_executed_plan(broadcast_join_df)
        shuffle_join_df = (
            joins.lookup_join(df, df.select("id"), ["id"]).groupBy().count()
        )
        assert re.search(
            r"ShuffledHashJoin \[.*_salt", get_executed_plan(shuffle_join_df)
        )


def test_salting_distributes_identical_rows_across_partitions(spark):
    skewed_df = spark.range(0, 60_000, numPartitions=32).selectExpr(
        "if(id % 2 = 0, 0, id) AS id"
    )
    spark_conf = {
        ROWS_PER_SLICE: "1000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with settings(spark, spark_conf):
        joined_df = joins.salted_join(
            skewed_df, spark.range(60_000), ["id"]
        ).selectExpr("spark_partition_id() AS task")
        assert largest_share(joined_df, "task") < 0.2


def test_slices_stay_small_when_group_has_single_timestamp(spark):
    skewed_df = spark.range(50_000).selectExpr("'hot' AS grp", "0 AS tick", "id")
    with settings(spark, {ROWS_PER_SLICE: "500"}):
        assert (
            largest_share(
                ordered.slice_groups(skewed_df, ["grp"], ["tick", "id"]), "_slice"
            )
            < 0.1
        )


@pytest.mark.parametrize(
    ("per_slice", "max_cuts"), [(1, 1000), (7, 1000), (2, 3), (10**6, 1000)]
)
def test_window_results_are_independent_of_slice_boundaries(
    spark, events, monkeypatch, per_slice, max_cuts
):
    monkeypatch.setattr(ordered, "MAX_CUTS", max_cuts)
    expected_lags = []
    expected_sums = []
    expected_maxima = []
    for group in group_and_sort_events(events).values():
        amounts = [event[3] for event in group]
        for position, event in enumerate(group):
            expected_lags.append((*event, amounts[position - 1] if position else None))
            expected_sums.append((*event, sum(amounts[:position]), sum(amounts)))
            expected_maxima.append(
                (*event, max(amounts[:position], default=None), max(amounts))
            )

    args = (
        create_local_dataframe(spark, events, SCHEMA),
        ["grp"],
        ["tick", "id"],
        ["amount"],
    )
    with settings(spark, {ROWS_PER_SLICE: str(per_slice)}):
        assert collect_rows(ordered.with_lag(*args)) == sorted_rows(expected_lags)
        assert collect_rows(ordered.with_running_sums(*args)) == sorted_rows(
            expected_sums
        )
        assert collect_rows(ordered.with_running_max(*args)) == sorted_rows(
            expected_maxima
        )


def test_quantiles_and_medians_are_exact(spark, events, as_if_large):
    df = create_local_dataframe(
        spark, [*events, ("hot", 0, 0, None), ("empty", 0, 0, None)], SCHEMA
    )
    amounts = {
        name: sorted(event[3] for event in group)
        for name, group in group_and_sort_events(events).items()
    }
    quantiles = {"low": Fraction(1, 100), "third": Fraction(1, 3), "top": Fraction(1)}
    assert collect_rows(
        exact_quantiles(df, ["grp"], "amount", quantiles)
    ) == sorted_rows(
        (
            name,
            *[
                values[math.ceil(quantile * len(values)) - 1]
                for quantile in quantiles.values()
            ],
        )
        for name, values in amounts.items()
    )
    assert collect_rows(exact_median(df, ["grp"], "amount")) == sorted_rows(
        (name, len(values), float(statistics.median(values)))
        for name, values in amounts.items()
    )


def reference_resolve_node(parents, start):
    path = [start]
    while (parent := parents[path[-1]]) in parents:
        if parent in path:
            return (
                start,
                graphs.IN_CYCLE if parent == start else graphs.BELOW_CYCLE,
                None,
                None,
                None,
            )
        path.append(parent)
    return (
        start,
        graphs.ROOTED if parent is None else graphs.ORPHANED,
        path[-1],
        len(path) - 1,
        parent,
    )


def test_resolve_hierarchy_handles_long_chains_cycles_and_missing_parents(
    spark, either_size
):
    rng = random.Random(3)
    parents = {
        node: rng.choice([None, -1, node, *rng.sample(range(60), 9)])
        for node in range(60)
    }
    parents |= {100: None} | {node: node - 1 for node in range(101, 170)}
    parents |= {200: 232} | {node: node - 1 for node in range(201, 310)}
    resolved_df = graphs.resolve_hierarchy(
        create_local_dataframe(spark, parents.items(), "node INT, parent INT")
    )
    assert collect_rows(resolved_df) == sorted_rows(
        reference_resolve_node(parents, node) for node in parents
    )


def test_connected_components_handles_long_chains(spark):
    rng = random.Random(5)
    chain = rng.sample(range(100, 180), 80)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(99, n) for n in range(50, 70)],
        (3, 3),
        (1, 2),
        (2, 1),
        (7, None),
    ]
    expected = (
        {node: min(chain) for node in chain}
        | {node: 50 for node in [99, *range(50, 70)]}
        | {2: 1}
    )
    components_df = graphs.connected_components(
        create_local_dataframe(spark, edges, "a INT, b INT")
    )
    assert collect_rows(components_df) == sorted(
        (node, label) for node, label in expected.items() if node != label
    )


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        diagonal, costs[0] = costs[0], row
        for column, right_char in enumerate(right, 1):
            min_cost = min(
                costs[column] + 1,
                costs[column - 1] + 1,
                diagonal + (left_char != right_char),
            )
            diagonal, costs[column] = costs[column], min_cost
    return costs[-1]


def test_similarity_join_returns_exactly_the_pairs_within_max_edit_distance(
    spark, as_if_large
):
    rng, alphabet = random.Random(11), "abcdeé😀 "

    def add_typos(text):
        for _ in range(rng.randint(0, 3)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", *alphabet[:3]])
                + text[position + rng.randint(0, 1) :]
            )
        return text

    originals = [
        "".join(rng.choices(alphabet, k=length))
        for length in [0, 1, 2, 3, 5, *range(8, 18), 60]
    ]
    texts = [add_typos(text) for text in originals for _ in range(16)]
    records = [
        (record_id, rng.choice("xxxy"), text) for record_id, text in enumerate(texts)
    ]
    distances = [
        (a[0], b[0], edit_distance(a[2], b[2]))
        for a, b in combinations(records, 2)
        if a[1] == b[1]
    ]
    pairs_df = find_similar_records(
        create_local_dataframe(spark, records, "id INT, block STRING, text STRING")
    )
    assert collect_rows(pairs_df) == [pair for pair in distances if pair[2] <= 2]
