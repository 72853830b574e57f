"""Tokenize text with a pretrained byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from pathlib import Path

import tiktoken
from pyspark.sql import SparkSession

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern that these vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# BPE merging is quadratic in word length, so texts are encoded in segments. Splitting before a word's
# leading space preserves the tokens; a hard split occurs only after 8192 characters with no such space.
_SEGMENT = re.compile(r"(?s).{1,8192}(?= \S|\Z)|.{1,8192}")


class Tokenizer:
    """BPE tokenizer. The rank file is read only on the driver and defaults to the multilingual one in ``$TOKENIZER_DIR``."""

    def __init__(self, spark: SparkSession, rank_file: str | None = None):
        if rank_file is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"Name a rank file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_VOCABULARY}"
            )
        path = Path(rank_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, path.read_bytes().splitlines())
        }
        self.end_of_text = max(ranks.values()) + 1
        self.padding = self.end_of_text + 1
        encoding = tiktoken.Encoding(
            "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        # Each worker deserializes a broadcast once, so all its tasks share one encoder.
        self._encoding = spark.sparkContext.broadcast(encoding)

    @property
    def encoding(self) -> tiktoken.Encoding:
        return self._encoding.value

    def encode(self, text: bytes) -> list[int]:
        """Encode UTF-8 text as token IDs and append ``end_of_text``."""
        tokens = []
        for segment in _SEGMENT.findall(text.decode(errors="replace")):
            tokens += self.encoding.encode_ordinary(segment)
        tokens.append(self.end_of_text)
        return tokens
