import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from gatewright.llm import jobs
from gatewright.llm.sharding import assign_shards
from gatewright.operators.frames import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import write_data_folder, sorted_rows


def reference_shard_loads(rows, shard_count):
    sizes, loads = Counter(), [0] * shard_count
    for group, size in rows:
        sizes[group] += size
    for size in sorted(sizes.values(), reverse=True):
        loads[loads.index(min(loads))] += size
    return sorted(loads)


def validate_and_get_loads(assignments, group_col, size_col):
    """Assert that slots have no gaps and each group is contiguous in one shard, then return the sorted shard loads."""
    shard_slots = defaultdict(list)
    loads = Counter()
    group_positions = defaultdict(list)
    for row in assignments:
        shard_slots[row.shard].append(row.slot)
        loads[row.shard] += max(row[size_col] or 0, 0)
        group_positions[row[group_col]].append((row.shard, row.slot))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in shard_slots.values()
    )
    assert all(
        max(positions) == (min(positions)[0], min(positions)[1] + len(positions) - 1)
        for positions in group_positions.values()
    )
    return sorted(loads.values())


def collect_shard_assignments(spark, rows, **options):
    df = with_conflicting_columns(
        create_local_dataframe(spark, rows, "grp INT, weight INT")
    ).withColumn("shard", F.lit("old"))
    sharded_df = assign_shards(
        df.repartition(3), group=F.col("grp"), size=F.col("weight"), **options
    )
    assert sharded_df.columns == [*df.columns, "slot"]
    return sharded_df.collect()


def test_balances_shards_and_colocates_duplicate_texts(spark, sample_dir, tmp_path):
    rows = [
        *read_parquet_rows(sample_dir, "documents", "doc_id", "text"),
        *EDGE_CASE_ROWS,
    ]
    assignments = jobs.balanced_shards(
        spark, write_data_folder(tmp_path, documents=documents(spark, rows))
    ).collect()
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts
    ]
    assert sorted_rows(
        (*row[:4], row.grown_shard) for row in assignments
    ) == sorted_rows(expected)
    assert validate_and_get_loads(
        assignments, "text_crc32", "size"
    ) == reference_shard_loads([(t, len(t) + 1) for _, t in texts], 16)


@pytest.mark.parametrize("hot_rows", [0, 3000])
@pytest.mark.parametrize("sizes", [range(1, 400), [100]])
def test_parallel_assignment_approximates_sequential_greedy_loads(
    spark, either_size, hot_rows, sizes
):
    rng = random.Random(4)
    rows = [(n, rng.choice(sizes)) for n in range(6000)] + [
        (None, rng.choice(sizes)) for _ in range(hot_rows)
    ]
    loads = validate_and_get_loads(
        collect_shard_assignments(spark, rows, shard_count=5, groups_per_shard=32),
        "grp",
        "weight",
    )
    assert loads == pytest.approx(reference_shard_loads(rows, 5), rel=0.01)


def test_handles_null_sizes_few_groups_and_empty_input(spark):
    assignments = collect_shard_assignments(
        spark, [(1, None), (1, None), (2, -3), (None, None)], shard_count=8
    )
    assert len(assignments) == 4 and set(
        validate_and_get_loads(assignments, "grp", "weight")
    ) == {0}
    assert collect_shard_assignments(spark, [], shard_count=8) == []
