"""NumPy and Arrow helpers shared by the executor-side code of several operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finalizer."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open integer ranges into parallel arrays of range indices and values."""
    sizes = np.maximum(stops - starts, 0)
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - sizes_to_offsets(sizes)[:-1])[range_indices],
    )


def build_struct_lists(
    parent_indices: np.ndarray, list_count: int, **fields: np.ndarray | list
) -> pa.ListArray:
    """Group structs into ``list_count`` lists. ``parent_indices`` gives each struct's list and must be sorted."""
    offsets = np.searchsorted(parent_indices, np.arange(list_count + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )
