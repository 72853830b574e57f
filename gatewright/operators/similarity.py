"""An exact edit-distance self-join that avoids all-pairs comparison within large blocks.

Each text is split into segments. Two edits affect at most two segments, so the rest appear unchanged
in the other text: those before the first edited segment as its prefix, those after the second as its
suffix, and those in between shifted by at most one character. Each pair of segments yields a
signature, and only texts that share a signature are compared. This holds for any number of segments,
so each block uses the count that is cheapest for its size.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewright.operators.joins import lookup_join, salted_join
from gatewright.sources.scratch import materialize

MAX_EDITS = 2

# More segments make signatures more selective but also more numerous, and each one shuffles a copy of
# its text. Two segments retain only the length (4 signatures), three retain a third of the text (15),
# and five retain 60% (58). A block uses the minimum unless its text count exceeds a threshold below.
_MIN_PARTS = 2
_PARTS_ABOVE = {256: 3, 20_000: 5}

_Variants = list[tuple[int, int, int, int]]


def find_similar_texts(texts: DataFrame) -> DataFrame:
    """Find all pairs of distinct texts in the same block with an edit distance of at most two.

    ``texts`` must contain distinct (``block``, ``text``) rows. Each pair is returned once, with
    columns ``block``, ``text_a``, ``text_b`` and ``edit_distance``.
    """
    texts_with_parts = _with_part_count(texts)
    shorter = _compute_signatures(texts_with_parts, _unedited_variants).toDF(
        "block", "text_a", "signature"
    )
    longer = _compute_signatures(texts_with_parts, _edited_variants).toDF(
        "other_block", "text_b", "signature"
    )
    estimated_comparisons = shorter.groupBy("signature").agg(
        F.pow(F.count("*"), 2).alias("_load")
    )
    return (
        salted_join(
            longer,
            shorter,
            ["signature"],
            load=estimated_comparisons,
            spread_by=["text_b"],
        )
        .where("block = other_block")
        .where(
            "length(text_a) < length(text_b) OR length(text_a) = length(text_b) AND text_a < text_b"
        )
        .select(
            "block",
            "text_a",
            "text_b",
            F.levenshtein("text_a", "text_b", MAX_EDITS).alias("edit_distance"),
        )
        .where("edit_distance > 0")
        .distinct()
    )


def find_similar_records(records: DataFrame) -> DataFrame:
    """Find all pairs of records in the same block whose texts are equal or at most two edits apart.

    ``records`` must have non-null ``id``, ``block`` and ``text`` columns, with ``id`` unique. Returns
    ``id_a``, ``id_b`` and ``edit_distance``, where ``id_a < id_b``. Texts are deduplicated before
    comparison, and only the matches are expanded back into record pairs.
    """
    records = materialize(records.select("id", "block", "text"), "records")
    text_counts = materialize(
        records.groupBy("block", "text").agg(F.count("*").alias("holders")), "texts"
    )
    exact_matches = text_counts.where("holders > 1").selectExpr(
        "block", "text AS text_a", "text AS text_b", "0 AS edit_distance"
    )
    pairs = find_similar_texts(text_counts.select("block", "text")).unionByName(
        exact_matches
    )
    load = text_counts.selectExpr("block", "text", "pow(holders, 2) AS _load")
    join_keys = ["block", "text"]

    pairs = pairs.withColumnRenamed("text_a", "text")
    pairs_with_first_id = salted_join(
        records, pairs, join_keys, load=load, spread_by=["id"]
    )
    pairs_with_first_id = pairs_with_first_id.selectExpr(
        "block", "text_b AS text", "id AS first_id", "edit_distance"
    )
    return (
        salted_join(
            pairs_with_first_id, records, join_keys, load=load, spread_by=["first_id"]
        )
        .where("edit_distance > 0 OR first_id < id")
        .selectExpr(
            "least(first_id, id) AS id_a",
            "greatest(first_id, id) AS id_b",
            "edit_distance",
        )
    )


def _with_part_count(texts: DataFrame) -> DataFrame:
    """Add ``parts``, the number of segments per text, based on the size of its block."""
    parts = F.array_max(
        F.array(
            *[
                F.when(F.col("count") > threshold, parts)
                for threshold, parts in _PARTS_ABOVE.items()
            ]
        )
    )
    large_blocks = (
        texts.groupBy("block")
        .count()
        .select("block", parts.alias("parts"))
        .dropna(subset=["parts"])
    )
    return lookup_join(
        texts.select("block", "text"), large_blocks, ["block"], "left"
    ).fillna({"parts": _MIN_PARTS})


def _unedited_variants(parts: int) -> _Variants:
    return [(first, second, 0, 0) for first, second in combinations(range(parts), 2)]


def _edited_variants(parts: int) -> _Variants:
    return [
        (first, second, length_diff, shift)
        for first, second in combinations(range(parts), 2)
        for length_diff in range(MAX_EDITS + 1)
        for shift in ([0] if second == first + 1 else range(length_diff - 1, 2))
    ]


def _compute_signatures(
    texts: DataFrame, get_variants: Callable[[int], _Variants]
) -> DataFrame:
    """Hash each text with the segments ``first`` and ``second`` removed.

    Segment boundaries are based on an original text that is ``growth`` characters shorter, and the
    substring between the two segments is offset ``shift`` characters to the right.
    """

    def format_variants(parts: int) -> str:
        return ", ".join(f"struct{variant}" for variant in get_variants(parts))

    cases = " ".join(
        f"WHEN {parts} THEN array({format_variants(parts)})"
        for parts in (_MIN_PARTS, *_PARTS_ABOVE.values())
    )
    exploded = texts.selectExpr(
        "block", "text", "parts", "length(text) AS length"
    ).selectExpr(
        "*", f"inline(CASE parts {cases} END) AS (first, second, growth, shift)"
    )

    def start_offset(segment: str) -> str:
        return f"int(({segment}) * (length - growth) DIV parts)"

    prefix = f"left(text, {start_offset('first')})"
    middle = f"substr(text, {start_offset('first + 1')} + shift + 1, {start_offset('second')} - {start_offset('first + 1')})"
    suffix = f"substr(text, {start_offset('second + 1')} + growth + 1)"
    signature = (
        f"xxhash64(block, length - growth, first, second, {prefix}, {middle}, {suffix})"
    )
    return exploded.where("length >= growth").selectExpr(
        "block", "text", f"{signature} AS signature"
    )
