"""Small synthetic corpora for the tests."""

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from gatewright.operators.frames import create_local_dataframe

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"

SYLLABLES = {
    "aa": ["ka", "ti", "mo", "ru", "sen", "ya", "ko", "ni", "shi", "to"],
    "bb": ["ber", "ung", "sch", "ei", "lich", "pf", "ö", "keit", "tz", "au"],
    "cc": ["ción", "que", "ll", "ado", "os", "ñ", "ez", "ie", "rr", "mente"],
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    text_hash _text_hash _copies _secrets _salt _salts _block _words _key_0 row_id count size fingerprint leader first
    rows payload unit place draw block bucket piece open removed cuts anchors findings matches owner repository
    n_words spans margin judged perplexity threshold content original digest""".split()


def generate_text(word_count, seed, lang="aa"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(word_count)
    )


EDGE_CASE_ROWS = [
    (-5, None),
    (900, ""),
    (901, " \t\r\n\x0b\x0c "),
    (902, "12 + 34 = 46"),
    (903, "One"),
    (904, "Ärger İ 𝒳\x00y \x1f z "),
    (905, generate_text(70, 905)),
    (905, generate_text(70, 905)),
    (905, generate_text(60, 906)),
    (None, generate_text(70, 905)),
    (None, generate_text(55, 907)),
    (None, None),
    (908, generate_text(120_000, 908)),
    (909, "x" * 50_000),
    (2**62, generate_text(70, 905).replace(" ", "\n  ")),
]


def documents(spark, rows, *, add_conflicting_columns=True):
    """Build a multi-partition DataFrame from (doc_id, text[, lang[, source]]) rows."""
    padded_rows = [
        (*(*row, None, None)[:4], row[1] and len(row[1]) or 0) for row in rows
    ]
    docs_df = create_local_dataframe(spark, padded_rows, SCHEMA).repartition(3)
    return with_conflicting_columns(docs_df) if add_conflicting_columns else docs_df


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]}
    )


def read_parquet_rows(data_dir, table, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
