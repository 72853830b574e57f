"""Self-join 64-bit fingerprints by Hamming distance with the anchor points algorithm (Afrati et al., 2012).

The anchors are the codewords of a Hamming code, which covers all fingerprints with radius 1. Each
fingerprint is indexed under its nearest (home) anchor and probes every anchor within that radius
plus the maximum distance, so by the triangle inequality it probes the home anchor of every match.
An anchor indexes at most 64 fingerprints, however skewed the corpus.

At distance 2 each fingerprint makes about 680 probes. To reduce the shuffle, anchors with the same
leading bits are grouped into a cell, and a fingerprint is sent once per cell and expanded into probes
there. Only probes to skewed cells are shuffled individually, which spreads them across all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewright.llm.arrays import expand_ranges
from gatewright.llm.components import contract_edges
from gatewright.llm.corpus import get_shuffle_partitions
from gatewright.session import get_rows_per_slice

COVERING_RADIUS = 1
MAX_DISTANCE = 3

# There are at most 2**MAX_CELL_BITS cells, which bounds the per-cell statistics that are collected and broadcast.
MAX_CELL_BITS = 20
_SKEW_FACTOR = 4
_PROBES_PER_BATCH = 2**20


def compute_syndromes(fingerprints: np.ndarray) -> np.ndarray:
    """Return the XOR of each fingerprint's set bit positions: 0 for an anchor, else the bit to flip to reach one."""
    parity_masks = (
        np.uint64(sum(1 << bit for bit in range(64) if bit >> index & 1))
        for index in range(6)
    )
    return sum(
        (np.bitwise_count(fingerprints & mask) & 1) << index
        for index, mask in enumerate(parity_masks)
    )


def nearest_anchors(fingerprints: np.ndarray) -> np.ndarray:
    syndromes = compute_syndromes(fingerprints).astype(np.uint64)
    return fingerprints ^ ((syndromes > 0).astype(np.uint64) << syndromes)


def flip_masks_by_syndrome(radius: int) -> list[np.ndarray]:
    """Return, per syndrome, the sorted XOR masks of at most ``radius`` bits that map a fingerprint to an anchor."""
    base_masks = np.array([0, *(1 << bit for bit in range(64))], np.uint64)
    masks = base_masks[:1]
    for _ in range(radius):
        masks = np.unique(masks[:, None] | base_masks)
    syndromes = compute_syndromes(masks)
    return [masks[syndromes == syndrome] for syndrome in range(64)]


class AnchorRouter:
    """Route probes to anchors. An address (the shuffle key) is a cell prefix, or a single anchor in a skewed cell."""

    def __init__(self, flip_masks: list[np.ndarray], is_skewed: np.ndarray):
        self._flips, self._crowded = flip_masks, is_skewed
        self._shift = np.uint64(65 - len(is_skewed).bit_length())
        self._within_cell = np.uint64((1 << int(self._shift)) - 1)

    def addresses(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield parallel arrays of addresses and the fingerprints routed to them."""
        for flip_masks, indices in self._portions(fingerprints):
            prefix_masks = np.unique(flip_masks & ~self._within_cell)
            cells = (
                (fingerprints[indices, None] & ~self._within_cell) ^ prefix_masks
            ).ravel()
            replicated = np.repeat(fingerprints[indices], len(prefix_masks))
            is_skewed = self._crowded[cells >> self._shift]
            anchors, probes = _expand_anchors(
                cells[is_skewed], replicated[is_skewed], self._within_cell, flip_masks
            )
            yield np.concatenate([cells[~is_skewed], anchors]), np.concatenate(
                [replicated[~is_skewed], probes]
            )

    def visits(
        self, addresses: np.ndarray, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield parallel arrays of the anchors to probe at these addresses and the fingerprints probing them."""
        for flip_masks, indices in self._portions(fingerprints):
            yield _expand_anchors(
                addresses[indices],
                fingerprints[indices],
                self._free_bits(addresses[indices]),
                flip_masks,
            )

    def is_home(self, addresses: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return nearest_anchors(fingerprints) & ~self._free_bits(addresses) == addresses

    def _free_bits(self, addresses: np.ndarray) -> np.ndarray:
        return np.where(
            self._crowded[addresses >> self._shift], np.uint64(0), self._within_cell
        )

    def _portions(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        syndromes = compute_syndromes(fingerprints)
        for syndrome, flip_masks in enumerate(self._flips):
            indices = np.flatnonzero(syndromes == syndrome)
            batch_size = _PROBES_PER_BATCH // len(flip_masks)
            for start in range(0, len(indices), batch_size):
                yield flip_masks, indices[start : start + batch_size]


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must be a materialized table of distinct ``fingerprint`` values. Every near-duplicate
    pair is compared, but tasks emit only a spanning forest of the pairs they find.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"Anchor points serve distances of up to {MAX_DISTANCE} bits")
    spark = fingerprints.sparkSession
    flip_masks = flip_masks_by_syndrome(COVERING_RADIUS + max_distance)
    num_partitions = max(
        get_shuffle_partitions(spark),
        math.ceil(fingerprints.count() / get_rows_per_slice(spark)),
    )
    cell_counts = np.zeros(
        2 ** min((4 * num_partitions).bit_length(), MAX_CELL_BITS), np.int64
    )

    def route_to_addresses(is_skewed: np.ndarray):
        broadcast_args = spark.sparkContext.broadcast((flip_masks, is_skewed))
        schema = "address LONG, fingerprint LONG, resident BOOLEAN"
        input_df = fingerprints.select("fingerprint")
        return broadcast_args, input_df.mapInArrow(
            lambda batches: _route_fingerprints(
                batches, AnchorRouter(*broadcast_args.value)
            ),
            schema,
        )

    address_counts = (
        route_to_addresses(cell_counts > 0)[1].groupBy("address").count().toArrow()
    )
    cell_ids = address_counts["address"].to_numpy().view(np.uint64) // np.uint64(
        2**64 // len(cell_counts)
    )
    cell_counts[cell_ids] = address_counts["count"].to_numpy()
    router_args, routed_df = route_to_addresses(
        cell_counts > max(_SKEW_FACTOR * cell_counts.mean(), get_rows_per_slice(spark))
    )

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _compare_candidates(
            iter(batches), AnchorRouter(*router_args.value), max_distance
        )

    partitioned_df = routed_df.repartition(
        num_partitions, "address"
    ).sortWithinPartitions(F.desc("resident"))
    return partitioned_df.mapInArrow(compare_partition, "a LONG, b LONG")


def _expand_anchors(
    addresses: np.ndarray,
    fingerprints: np.ndarray,
    free_bits: np.ndarray,
    flip_masks: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each fingerprint with the anchors in its probe radius that match its address outside ``free_bits``."""
    required_flips = (addresses ^ fingerprints) & ~free_bits
    probe_idx, mask_idx = expand_ranges(
        np.searchsorted(flip_masks, required_flips),
        np.searchsorted(flip_masks, required_flips | free_bits, "right"),
    )
    probes = fingerprints[probe_idx]
    return probes ^ flip_masks[mask_idx], probes


def _column_as_uint64(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch[name].to_numpy().view(np.uint64)


def _route_fingerprints(
    batches: Iterable[pa.RecordBatch], router: AnchorRouter
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for addresses, fingerprints in router.addresses(
            _column_as_uint64(batch, "fingerprint")
        ):
            columns = [
                addresses.view(np.int64),
                fingerprints.view(np.int64),
                router.is_home(addresses, fingerprints),
            ]
            yield pa.record_batch(columns, ["address", "fingerprint", "resident"])


def _compare_candidates(
    batches: Iterator[pa.RecordBatch], router: AnchorRouter, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Buffer a partition's build side, probe it by anchor with every row, and yield near-duplicate edges.

    The build side is the rows flagged ``resident``, which must be sorted first in the partition.
    """
    buffered_batches = []
    for batch in batches:
        buffered_batches.append(batch)
        if batch["resident"].false_count:
            break
    if not buffered_batches or not buffered_batches[0]["resident"].true_count:
        return
    build_side = np.concatenate(
        [
            _column_as_uint64(batch.filter(batch["resident"]), "fingerprint")
            for batch in buffered_batches
        ]
    )
    build_side = build_side[np.argsort(nearest_anchors(build_side))]
    build_anchors = nearest_anchors(build_side)

    for batch in chain(buffered_batches, batches):
        pairs = []
        for anchors, probes in router.visits(
            _column_as_uint64(batch, "address"), _column_as_uint64(batch, "fingerprint")
        ):
            starts = np.searchsorted(build_anchors, anchors)
            has_match = build_anchors.take(starts, mode="clip") == anchors
            probe_idx, build_idx = expand_ranges(
                starts[has_match],
                np.searchsorted(build_anchors, anchors[has_match], "right"),
            )
            left = build_side[build_idx]
            right = probes[has_match][probe_idx]
            is_near_duplicate = (left < right) & (
                np.bitwise_count(left ^ right) <= max_distance
            )
            pairs.append(np.stack([left[is_near_duplicate], right[is_near_duplicate]]))
        nodes, roots = contract_edges(*np.concatenate(pairs, axis=1).view(np.int64))
        yield pa.record_batch(
            [nodes[nodes != roots], roots[nodes != roots]], ["a", "b"]
        )
