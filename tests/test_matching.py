"""Tests for record linkage using synthetic person records."""

import random
import string
from collections import Counter
from itertools import product

from gatewright.matching.jobs import learn_record_matching
from gatewright.matching.linkage import RecordLinker
from gatewright.matching.weights import exact_pattern_counts, fit_model
from gatewright.operators.frames import create_local_dataframe
from tests.support import at, write_data_folder, collect_rows, make_staging_table, table


def test_exact_pattern_counts_are_derived_from_cumulative_counts():
    assert exact_pattern_counts({0b01: 5, 0b10: 7, 0b11: 2}, 2) == {
        0b01: 3,
        0b10: 5,
        0b11: 2,
    }


def test_fit_model_handles_zero_pairs():
    assert fit_model({}, [0, 0], 0).probabilities([0b11]).tolist() == [0.5]


def test_pair_counts_and_best_matches_agree_with_brute_force(spark, as_if_large):
    rng = random.Random(4)
    staged_rows, published_rows = (
        [
            (
                key,
                *[
                    rng.choice([None, *range(cardinality)])
                    for cardinality in (30, 3, 3, 2)
                ],
            )
            for key in keys
        ]
        for keys in (range(60), range(30, 80))
    )
    patterns = {
        (left[0], right[0]): sum(
            1 << bit for bit in range(4) if left[bit + 1] == right[bit + 1] is not None
        )
        for left, right in product(staged_rows, published_rows)
        if left[0] != right[0]
    }
    candidates = {
        pair: pattern
        for pair, pattern in patterns.items()
        if pattern & 1 or pattern & 0b110 == 0b110
    }

    schema = "key INT, a INT, b INT, c INT, d INT"
    input_dfs = [
        create_local_dataframe(spark, rows, schema)
        for rows in (staged_rows, published_rows)
    ]
    linker = RecordLinker(*input_dfs, "key", ["a", "b", "c", "d"], [["a"], ["b", "c"]])
    assert linker.candidate_pairs() == Counter(candidates.values())

    model = linker.fit()
    best_matches = linker.best_matches(model).collect()
    assert sorted(row.key for row in best_matches) == sorted(
        {key for key, _ in candidates}
    )
    for row in best_matches:
        max_weight = model.weights(
            [pattern for (key, _), pattern in candidates.items() if key == row.key]
        ).max()
        assert (
            row.match_weight
            == max_weight
            == model.weights([candidates[row.key, row.published_id]])[0]
        )


def test_unsupervised_matching_finds_injected_duplicates_and_rejects_name_only_matches(
    spark, tmp_path
):
    rng = random.Random(9)

    def make_random_word():
        return "".join(rng.choices(string.ascii_lowercase, k=7))

    given_names = [make_random_word() for _ in range(40)]
    family_names = [make_random_word() for _ in range(120)]

    def make_person(key):
        return {
            "record_id": key,
            "name": f"{rng.choice(given_names)} {rng.choice(family_names)}",
            "email": (
                "none@example.com"
                if rng.random() < 0.1
                else f"{make_random_word()}@example.com"
            ),
            "phone": f"+999 {rng.randrange(10**8, 10**9)}",
            "age": rng.randint(18, 80),
            "country": rng.choice(["US", "DE", "FR", "GB"]),
            "signup_date": f"2023-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}",
        }

    def make_near_duplicate(original):
        new_person = make_person(f"again-{original['record_id']}")
        copied_fields = {
            name: value
            for name, value in original.items()
            if name != "record_id" and rng.random() < 0.85
        }
        return (
            new_person
            | copied_fields
            | {"name": rng.choice([original["name"].upper(), original["name"][:-1]])}
        )

    published_rows = [make_person(f"old-{n}") for n in range(1000)]
    staged_rows = [
        *map(make_near_duplicate, published_rows[:200]),
        *published_rows[200:400],
        *[make_person(f"new-{n}") for n in range(600)],
    ]
    data_dir = write_data_folder(
        tmp_path,
        staging_people=make_staging_table(spark, "staging_people", staged_rows),
        people_master=table(
            spark, "people_master", published_rows, loaded_at=at("2023-12-31")
        ),
    )
    matches_df = learn_record_matching(spark, data_dir, str(tmp_path / "out"))
    flagged_pairs = collect_rows(
        matches_df.where("is_duplicate"), "record_id", "published_id"
    )
    true_positives = sum(
        key == f"again-{published_id}" for key, published_id in flagged_pairs
    )
    assert true_positives >= 0.95 * 200 and true_positives >= 0.95 * len(flagged_pairs)
    assert matches_df.where("NOT is_duplicate").count() > 50

    weights_df = spark.read.parquet(str(tmp_path / "out" / "match_weights"))
    weights = dict(collect_rows(weights_df, "field_name", "agreement_weight"))
    assert weights["email"] > weights["family_name"] > weights["country"] > 0
