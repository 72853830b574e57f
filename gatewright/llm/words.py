"""Split batches of text into words for vectorized n-gram hashing and slicing."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gatewright.llm.arrays import sizes_to_offsets, expand_ranges, splitmix64

_SPACE = ord(" ")
_HASH_BASE = 0x9E3779B97F4A7C15


def _build_translation_table(separators: str, *, fold_case: bool) -> bytes:
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if fold_case else table


# Translation tables that map word separators to spaces. Non-ASCII bytes are never separators.
CASE_SENSITIVE = _build_translation_table(string.whitespace, fold_case=False)
LOWER_CASE = _build_translation_table(string.whitespace, fold_case=True)
LETTERS_AND_DIGITS = _build_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum()), fold_case=True
)
LETTERS = _build_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalpha()), fold_case=True
)


class Words:
    """The words in a batch of UTF-8 ``texts``, indexed consecutively across the batch.

    Text ``t`` has ``counts[t]`` words, starting at index ``bounds[t]``. In ``data``, every word is
    followed by one space, and word ``w`` starts at byte ``offsets[w]``.
    """

    def __init__(self, texts: Sequence[bytes], translation_table: bytes):
        translated = np.frombuffer(
            b" ".join([*texts, b""]).translate(translation_table), np.uint8
        )
        in_word = translated != _SPACE
        is_word_end = np.roll(in_word, 1) & ~in_word
        normalized = translated[in_word | is_word_end]
        self.data = normalized.tobytes()
        self.offsets = np.concatenate([[0], np.flatnonzero(normalized == _SPACE) + 1])
        self.bounds = np.searchsorted(
            np.flatnonzero(is_word_end),
            sizes_to_offsets([len(text) + 1 for text in texts]),
        )
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """Return the words in each range, joined with single spaces. Ranges must be non-empty."""
        data = self.data
        return [
            data[start:end]
            for start, end in zip(
                self.offsets[starts].tolist(), (self.offsets[stops] - 1).tolist()
            )
        ]

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start word index of every n-gram of ``length`` words within a single text."""
        return expand_ranges(self.bounds[:-1], self.bounds[1:] - length + 1)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def covered_by(self, spans: pa.ListArray, *, shortened_by: int = 0) -> np.ndarray:
        """Return a mask of the words within their text's ``spans`` (structs of ``start`` and ``end`` word indices)."""
        text_starts = self.bounds[pc.list_parent_indices(spans).to_numpy()]
        starts, ends = (
            text_starts + spans.flatten().field(name).to_numpy()
            for name in ("start", "end")
        )
        start_counts, end_counts = (
            np.bincount(positions, minlength=len(self) + 1)
            for positions in (starts, ends - shortened_by)
        )
        return np.cumsum(start_counts - end_counts)[:-1] > 0


class RollingHashes:
    """Compute the 64-bit polynomial hash of any word range in constant time."""

    def __init__(self, words: Words):
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(
            _hash_words(words) * _powers(_HASH_BASE, len(words)), out=self._sums[1:]
        )
        self._inverse_powers = _powers(pow(_HASH_BASE, -1, 2**64), len(words))

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return splitmix64(
            (self._sums[stops] - self._sums[starts]) * self._inverse_powers[starts]
        ).view(np.int64)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _hash_words(words: Words) -> np.ndarray:
    """Hash each word in full, processing it in 8-byte chunks."""
    uint64_view = np.ndarray(
        len(words.data) + 1, "<u8", words.data + bytes(8), strides=1
    )

    def hash_chunk(start: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
        return splitmix64(
            (uint64_view[start] << excess_bits)
            + remaining_bytes.view(np.uint64) * np.uint64(_HASH_BASE)
        )

    starts = words.offsets[:-1]
    sizes = np.diff(words.offsets) - 1
    hashes = hash_chunk(starts, sizes)
    long_words = np.flatnonzero(sizes > 8)
    word_indices, chunk_indices = expand_ranges(
        np.ones_like(long_words), (sizes[long_words] + 7) // 8
    )
    word_indices = long_words[word_indices]
    np.add.at(
        hashes,
        word_indices,
        hash_chunk(
            starts[word_indices] + 8 * chunk_indices,
            sizes[word_indices] - 8 * chunk_indices,
        ),
    )
    return hashes
