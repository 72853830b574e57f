"""Tests for the shuffle cost and completeness of the similarity join, using synthetic names."""

import random
import string
from itertools import combinations

import pytest

from gatewright.operators import similarity
from gatewright.operators.frames import create_local_dataframe
from tests.support import collect_rows, settings, count_shuffled_rows
from tests.test_operators import edit_distance

SCHEMA = "block INT, text STRING"


@pytest.mark.parametrize(("block_size", "copies"), [(20, 3), (1000, 12)])
def test_shuffle_volume_is_bounded_for_small_and_medium_blocks(
    spark, block_size, copies
):
    rng = random.Random(3)
    texts = [
        (i // block_size, "".join(rng.choices(string.ascii_lowercase, k=14)))
        for i in range(2000)
    ]
    texts.append((0, texts[0][1][1:]))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pairs_df = similarity.find_similar_texts(
            create_local_dataframe(spark, texts, SCHEMA)
        )
        # The single matching pair adds one more shuffled row.
        assert count_shuffled_rows(pairs_df, "text_b") == copies * len(texts) + 1


def test_finds_all_similar_pairs_for_every_block_size(spark, either_size, monkeypatch):
    monkeypatch.setattr(similarity, "_PARTS_ABOVE", {100: 3, 150: 5})
    rng, alphabet = random.Random(5), "abcé😀 "

    def add_typos(text):
        for _ in range(rng.randint(0, 3)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", *alphabet])
                + text[position + rng.randint(0, 1) :]
            )
        return text

    originals = [
        "".join(rng.choices(alphabet, k=length)) for length in (0, 2, 4, 8, 9, 10, 16)
    ]
    texts = []
    for size in (100, 101, 150, 151):
        variants = sorted({add_typos(text) for text in originals for _ in range(60)})
        texts += [
            (size, text)
            for text in sorted(
                rng.sample(variants, size), key=lambda text: (len(text), text)
            )
        ]
    distances = [
        (*a, b[1], edit_distance(a[1], b[1]))
        for a, b in combinations(texts, 2)
        if a[0] == b[0]
    ]
    pairs_df = similarity.find_similar_texts(
        create_local_dataframe(spark, texts, SCHEMA)
    )
    assert collect_rows(pairs_df) == sorted(pair for pair in distances if pair[3] <= 2)
