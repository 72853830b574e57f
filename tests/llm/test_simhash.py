import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from gatewright.llm import anchors, jobs
from gatewright.llm.components import find_connected_components
from gatewright.llm.simhash import keep_one_per_group, find_near_duplicate_groups
from gatewright.operators.frames import create_local_dataframe
from gatewright.session import ROWS_PER_SLICE
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_parquet_rows,
)
from tests.support import write_data_folder, collect_rows, settings, sorted_rows


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1) if words else 0)
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def reference_components(edges):
    components = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = frozenset({a, b, *components.get(a, ()), *components.get(b, ())})
            components.update(dict.fromkeys(merged, merged))
    return components


def pairs_within_hamming_distance(values, distance):
    return [(a, b) for a in values for b in values if (a ^ b).bit_count() <= distance]


def test_groups_match_all_pairs_comparison(spark, sample_dir, tmp_path):
    revisions = [(2000 + n, generate_text(400 + n, 5).upper()) for n in range(60)]
    rows = [
        *read_parquet_rows(sample_dir, "documents", "doc_id", "text"),
        *EDGE_CASE_ROWS,
        *revisions,
    ]
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    components = reference_components(
        pairs_within_hamming_distance({value for _, value in fingerprints}, 2)
    )
    doc_ids = defaultdict(set)
    for doc_id, value in fingerprints:
        doc_ids[components[value]] |= {doc_id} - {None}
    assert max(map(len, components.values())) > 10
    expected = [
        (doc_id, f"{value:016x}", min(doc_ids[components[value]], default=None))
        for doc_id, value in fingerprints
    ]
    data_dir = write_data_folder(tmp_path, documents=documents(spark, rows))
    assert collect_rows(jobs.simhash_groups(spark, data_dir)) == sorted_rows(expected)


@pytest.mark.parametrize("crowded_share", [0, 0.5, 1])
def test_routes_fingerprint_once_to_each_anchor_within_radius(crowded_share):
    rng = np.random.default_rng(5)
    router = anchors.AnchorRouter(
        anchors.flip_masks_by_syndrome(3), rng.random(256) < crowded_share
    )
    bits = [0, *(1 << bit for bit in range(64))]
    hamming_ball = np.array(
        list({a | b | c for a in bits for b in bits for c in bits}), np.uint64
    )
    for value in rng.integers(0, 2**64, (20, 1), np.uint64):
        (nearest_anchor,) = anchors.nearest_anchors(value)
        anchors_in_radius = (value ^ hamming_ball)[
            anchors.compute_syndromes(value ^ hamming_ball) == 0
        ]
        assert (
            nearest_anchor in anchors_in_radius
            and np.bitwise_count(nearest_anchor ^ value) <= anchors.COVERING_RADIUS
        )
        (addresses,) = router.addresses(value)
        assert router.is_home(*addresses).sum() == 1
        assert sorted(
            np.concatenate([visited for visited, _ in router.visits(*addresses)])
        ) == sorted(anchors_in_radius)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_edges_yield_exact_components_in_dense_clusters(spark, either_size, distance):
    rng = random.Random(6)
    values = [0, 2**64 - 1, 2**63]
    while len(values) < 600:
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    signed = [(value - (value >> 63 << 64),) for value in set(values)]
    edges = anchors.find_near_duplicate_edges(
        create_local_dataframe(spark, signed, "fingerprint BIGINT"), distance
    ).collect()
    expected = reference_components(
        (a, b)
        for a, b in pairs_within_hamming_distance(set(values), distance)
        if a != b
    )
    assert reference_components((a % 2**64, b % 2**64) for a, b in edges) == expected


def test_connected_components_merge_chains_and_hubs_across_partitions(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(999, n) for n in range(500, 700)]
        + [(-1, -2), (-2, -1), (-7, -7)]
    )
    random.Random(7).shuffle(edges)
    with settings(spark, {ROWS_PER_SLICE: "10"}):
        node_roots = find_connected_components(
            create_local_dataframe(spark, edges, "a BIGINT, b BIGINT").repartition(8)
        ).collect()
    assert reference_components(node_roots) == reference_components(edges)
    assert (
        len(node_roots) == len(reference_components(edges))
        and len({root for _, root in node_roots}) == 4
    )


def test_keeps_one_row_per_near_duplicate_group(spark, either_size):
    texts = [generate_text(50, seed) for seed in range(4)]
    rows = [
        (3, texts[0]),
        (3, texts[0]),
        (4, texts[0].upper()),
        (None, texts[0]),
        (3, texts[1]),
        (9, texts[2]),
    ]
    docs_df = documents(
        spark, [*rows, (None, texts[3]), (None, texts[3]), (7, None), (8, "")]
    )
    deduplicated_df = keep_one_per_group(docs_df, find_near_duplicate_groups(docs_df))
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (3, texts[0]),
        (3, texts[1]),
        (9, texts[2]),
        (None, texts[3]),
        (7, None),
    ]
    assert collect_rows(deduplicated_df, "doc_id", "text") == sorted_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
