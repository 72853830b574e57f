"""Compression-based language identification using one Zstandard dictionary per language."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatewright.llm.corpus import (
    DOCUMENT_KEY,
    TextBatchFunction,
    select_with_document_key,
    map_texts,
)
from gatewright.llm.words import LETTERS
from gatewright.operators.frames import create_local_dataframe

UNDETERMINED = "und"

# Dictionaries are broadcast, so a label column with more distinct values than this is rejected.
MAX_LANGUAGES = 512

_SHARE_BYTES = 512
_COMPRESSION_LEVEL = 5

# Compress in chunks, because a long text would otherwise act as its own dictionary.
_PIECE_BYTES = 2048
# Zstandard leaves a block uncompressed unless compression saves several bytes, which would make all
# languages tie on short texts. This padding guarantees sufficient savings.
_PADDING = bytes(64)


def train_dictionaries(
    labelled_docs: DataFrame, *, sample_size: int = 512, dictionary_bytes: int = 2**18
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each ``lang``, ordered by descending language frequency.

    The sample is limited to the ``sample_size`` distinct texts with the smallest hashes per
    language. Excerpts start at a hash-based offset and are interleaved up to ``dictionary_bytes``.
    Rows with no label or no letters are ignored, and duplicate texts count once.
    """
    valid_docs = labelled_docs.where(
        F.col("lang").isNotNull() & _contains_letter()
    ).select(
        F.col("lang").cast("string"),
        "text",
        F.shiftrightunsigned(F.xxhash64("text"), 1).alias("draw"),
    )
    lang_counts = (
        valid_docs.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} different labels")
    lang_counts.sort(key=lambda row: (-row[1], row[0]))

    # Limit the scan output to about twice the sample size, and the sampled excerpts to twice the dictionary size.
    quotas = [
        (lang, 2.0**64 * sample_size / n, 2 * dictionary_bytes // min(n, sample_size))
        for lang, n in lang_counts
    ]
    quotas = create_local_dataframe(
        labelled_docs.sparkSession, quotas, "lang STRING, cutoff DOUBLE, characters INT"
    )
    offset = F.expr("int(pmod(draw, greatest(length(text) - characters, 1))) + 1")
    sample = (
        valid_docs.join(F.broadcast(quotas), "lang")
        .where("draw < cutoff")
        .select(
            "lang",
            "draw",
            F.substring("text", offset, F.col("characters"))
            .cast("binary")
            .alias("excerpt"),
        )
        .distinct()
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .where(F.col("place") <= sample_size)
    )
    excerpts = defaultdict(list)
    for row in sorted(sample.collect(), key=lambda row: row["place"]):
        excerpts[row["lang"]].append(_normalize_text(row["excerpt"]))
    return {
        lang: _interleave_excerpts(excerpts[lang])[:dictionary_bytes]
        for lang, _ in lang_counts
        if excerpts[lang]
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], *, min_margin: float = 0.02
) -> DataFrame:
    """Return one row per input row with its document key, ``lang_pred``, ``margin`` and ``rejected`` flag.

    The full text is lower-cased, stripped of ASCII digits and punctuation, and compressed with each
    dictionary. The language with the smallest output is predicted. The margin, from 0 to 1, is the
    size reduction relative to the second-best language, or 1 if there is only one language. Texts
    below ``min_margin``, typically mixed-language or very short, keep their prediction but are rejected.

    Ties go to the earlier dictionary. A text that is null or has no letters is labelled ``und`` with
    margin 0 and rejected. With no dictionaries, all other texts are also ``und`` but not rejected.
    Predictions depend only on ``text``, so duplicate rows get the same result and other columns are
    ignored. Empty input produces empty output.
    """
    languages = list(dictionaries) or [UNDETERMINED]
    broadcast_dictionaries = docs.sparkSession.sparkContext.broadcast(
        list(dictionaries.values())
    )

    def make_predictor() -> TextBatchFunction:
        compressors = [
            _build_compressor(content) for content in broadcast_dictionaries.value
        ]
        return lambda texts: _predict_with_margin(texts, compressors)

    is_classifiable = F.col("has_letter") & F.lit(bool(dictionaries))
    return map_texts(
        select_with_document_key(docs, _contains_letter().alias("has_letter")),
        make_predictor,
        "best INT, margin DOUBLE",
    ).select(
        *DOCUMENT_KEY,
        F.when(is_classifiable, F.lit(languages)[F.col("best")])
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        F.when(is_classifiable, F.col("margin")).otherwise(0.0).alias("margin"),
        (~F.col("has_letter") | (F.col("margin") < min_margin)).alias("rejected"),
    )


def _contains_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _normalize_text(text: bytes) -> bytes:
    return b" ".join(
        [
            b"",
            *text.decode(errors="replace").lower().encode().translate(LETTERS).split(),
            b"",
        ]
    )


def _interleave_excerpts(excerpts: Sequence[bytes]) -> bytes:
    starts = range(0, max(map(len, excerpts)), _SHARE_BYTES)
    return b"".join(
        excerpt[start : start + _SHARE_BYTES]
        for start in starts
        for excerpt in excerpts
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=_COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False, write_dict_id=False
    )


def _predict_with_margin(
    texts: list[bytes], compressors: Sequence[zstandard.ZstdCompressor]
) -> list[np.ndarray]:
    if len(compressors) < 2:
        return [np.zeros(len(texts), np.int32), np.ones(len(texts))]
    overhead = min(len(compressor.compress(_PADDING)) for compressor in compressors)
    sizes = np.empty((len(texts), len(compressors)), np.int64)
    for i, text in enumerate(map(_normalize_text, texts)):
        chunks = [
            text[start : start + _PIECE_BYTES] + _PADDING
            for start in range(0, len(text), _PIECE_BYTES)
        ]
        sizes[i] = [
            sum(len(compressor.compress(chunk)) - overhead for chunk in chunks)
            for compressor in compressors
        ]
    best_size, second_best_size = np.sort(np.maximum(sizes, 1), axis=1).T[:2]
    return [sizes.argmin(axis=1), 1 - best_size / second_best_size]
