import zlib

import pytest

from gatewright.llm import jobs, language
from gatewright.llm.language import identify_languages, train_dictionaries
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    read_parquet_rows,
)
from tests.support import write_data_folder, collect_rows

LABELLED_ROWS = [
    (n, generate_text(80, n, lang), lang)
    for n, lang in enumerate([*SYLLABLES, "aa"] * 30, 1000)
]


@pytest.fixture(scope="module")
def dictionaries(spark):
    return train_dictionaries(
        documents(
            spark,
            [
                *LABELLED_ROWS,
                *EDGE_CASE_ROWS,
                (1, "1 + 2", "digits"),
                (2, None, "nothing"),
            ],
        )
    )


def predict_languages(spark, dictionaries, *texts):
    predictions_df = identify_languages(
        documents(spark, list(enumerate(texts))), dictionaries
    )
    return [
        row[1:]
        for row in collect_rows(predictions_df, "doc_id", "lang_pred", "rejected")
    ]


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    labels = dict(read_parquet_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = jobs.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) > 0.97
    assert sum(row.rejected for row in rows) / len(rows) < 0.02


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, text, "leak" if zlib.crc32(b"%d" % n) % 4 == 2 else lang)
        for n, text, lang in LABELLED_ROWS
    ]
    predictions_df = jobs.document_languages(
        spark, write_data_folder(tmp_path, documents=documents(spark, rows))
    )
    assert collect_rows(predictions_df, "doc_id", "lang_pred") == [
        (n, lang) for n, _, lang in LABELLED_ROWS
    ]


def test_prediction_uses_full_text_and_ignores_case_and_punctuation(
    spark, dictionaries
):
    mixed_text = generate_text(3000, 1, "aa") + " " + generate_text(100_000, 2, "cc")
    uppercase_text = generate_text(40, 3, "bb").upper().replace(" ", "!! ")
    assert predict_languages(spark, dictionaries, mixed_text, uppercase_text) == [
        ("cc", False),
        ("bb", False),
    ]


def test_rejects_text_without_letters_or_in_unknown_language(spark, dictionaries):
    assert list(dictionaries)[0] == "aa" and set(dictionaries) == set(SYLLABLES)
    expected = [("und", True)] * 3 + [("aa", True)]
    assert (
        predict_languages(spark, dictionaries, None, "", "12 ± 3", "漢字仮名交じり文")
        == expected
    )


def test_returns_prediction_for_every_edge_case_row(spark, dictionaries):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    predictions_df = identify_languages(docs_df, dictionaries).where(
        "margin BETWEEN 0 AND 1 AND lang_pred IS NOT NULL"
    )
    assert collect_rows(predictions_df, "doc_id") == collect_rows(docs_df, "doc_id")


def test_training_sample_is_bounded_and_ignores_duplicates_and_order(spark):
    options = {"sample_size": 5, "dictionary_bytes": 2000}
    baseline = train_dictionaries(documents(spark, LABELLED_ROWS), **options)
    assert {len(content) for content in baseline.values()} == {2000}
    assert (
        train_dictionaries(
            documents(spark, LABELLED_ROWS[::-1] + LABELLED_ROWS[:9] * 50), **options
        )
        == baseline
    )


def test_handles_single_language_no_languages_and_empty_input(spark, dictionaries):
    assert predict_languages(spark, {"bb": dictionaries["bb"]}, "word") == [
        ("bb", False)
    ]
    assert predict_languages(
        spark, train_dictionaries(documents(spark, [])), "word", "1"
    ) == [("und", False), ("und", True)]
    assert predict_languages(spark, dictionaries) == []


def test_rejects_too_many_labels(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="labels"):
        train_dictionaries(documents(spark, LABELLED_ROWS))
