"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewright.llm.anchors import find_near_duplicate_edges
from gatewright.llm.arrays import sizes_to_offsets, expand_ranges
from gatewright.llm.components import find_connected_components
from gatewright.llm.corpus import (
    DOCUMENT_KEY,
    select_with_document_key,
    map_texts,
    drop_surplus_rows,
)
from gatewright.llm.words import LOWER_CASE, Words
from gatewright.operators.joins import lookup_join
from gatewright.sources.scratch import materialize

SEED = 42
_SHINGLES_PER_CHUNK = 2**15


def fingerprints_of(texts: list[bytes], shingle: int) -> list[np.ndarray]:
    """Compute each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes."""
    words = Words(texts, LOWER_CASE)
    shingle_counts = np.where(
        words.counts > 0, np.maximum(words.counts - shingle + 1, 1), 0
    )
    text_indices, starts = expand_ranges(
        words.bounds[:-1], words.bounds[:-1] + shingle_counts
    )
    stops = np.minimum(starts + shingle, words.bounds[text_indices + 1])
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for offset in range(0, len(starts), _SHINGLES_PER_CHUNK):
        chunk = slice(offset, offset + _SHINGLES_PER_CHUNK)
        hashes = np.fromiter(
            map(
                xxhash.xxh64_intdigest,
                words.phrases(starts[chunk], stops[chunk]),
                repeat(SEED),
            ),
            "<u8",
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        chunk_text_indices, chunk_shingle_counts = np.unique(
            text_indices[chunk], return_counts=True
        )
        for text_index, text_bits in zip(
            chunk_text_indices,
            np.split(bits, sizes_to_offsets(chunk_shingle_counts)[1:-1]),
        ):
            bit_counts[text_index] += text_bits.sum(axis=0, dtype=np.uint16)
    return [
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    ]


def find_near_duplicate_groups(
    docs: DataFrame, *, shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each input row's document key, ``fingerprint``, ``component_id``, ``group_size`` and ``is_first``.

    Texts are split on ASCII whitespace and A-Z are lower-cased. A text with fewer than ``shingle``
    words forms a single shingle. Fingerprints within Hamming distance ``max_distance`` are linked,
    and each connected component is a group. ``component_id`` is the group's smallest ``doc_id``, and
    ``is_first`` marks the document with that id, breaking ties by smallest ``text_hash``.
    Fingerprints are deduplicated before comparison.

    A text that is null or has no words gets fingerprint 0 and is linked normally. A bit set in
    exactly half of the hashes is 0. Long texts are not truncated. Null ids sort last, so
    ``component_id`` is null only if every id in the group is null. Duplicate rows get the same
    result, other columns are ignored, and empty input produces empty output.
    """
    if shingle < 1:
        raise ValueError("A shingle has at least one word")
    hashed = map_texts(
        select_with_document_key(docs),
        lambda: partial(fingerprints_of, shingle=shingle),
        "fingerprint BIGINT",
    )
    hashed = materialize(hashed, "fingerprints")
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY)
    fingerprints = hashed.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("rows")
    )
    fingerprints = materialize(fingerprints, "distinct-fingerprints")

    components = find_connected_components(
        find_near_duplicate_edges(fingerprints, max_distance)
    ).toDF("fingerprint", "leader")
    duplicates = materialize(
        fingerprints.join(components, "fingerprint", "left")
        .where("leader IS NOT NULL OR rows > 1")
        .withColumn("leader", F.coalesce("leader", "fingerprint")),
        "grouped",
    )
    groups = duplicates.groupBy("leader").agg(
        F.min("first").alias("first"), F.sum("rows").alias("group_size")
    )
    members = lookup_join(
        duplicates.select("fingerprint", "leader"), groups, ["leader"]
    ).drop("leader")
    canonical_key = F.coalesce("first", sort_key)
    return lookup_join(
        hashed,
        members,
        ["fingerprint"],
        "left",
        load=duplicates.select("fingerprint", "rows"),
    ).select(
        *DOCUMENT_KEY,
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (canonical_key == sort_key).alias("is_first"),
    )


def keep_one_per_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one unchanged copy of the first document in each group from ``find_near_duplicate_groups``."""
    duplicates = (
        groups.where("group_size > 1").groupBy(*DOCUMENT_KEY, "is_first").count()
    )
    return drop_surplus_rows(
        docs,
        duplicates.where("NOT is_first OR count > 1").withColumnRenamed(
            "is_first", "keep_one"
        ),
    )
