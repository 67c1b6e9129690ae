"""Vectorized word tokenization and shingling for batches of texts, using UTF-8 byte offsets."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from repoledger.llm.batches import flatten, counts_to_offsets, concat_ranges
from repoledger.llm.hashing import hash_shingles, hash_spans

# (UTF-8 prefix, encoded byte length) for Latin-1 symbols, general punctuation and CJK punctuation.
_PUNCTUATION_BLOCKS = ((b"\xc2", 2), (b"\xe2\x80", 3), (b"\xe3\x80", 3))


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. The words of text ``t`` start at index ``offsets[t]``.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def where(
        cls, word_mask: np.ndarray, data: np.ndarray, text_offsets: np.ndarray
    ) -> Words:
        """Build words from contiguous bytes selected by ``word_mask``, splitting at text boundaries."""
        is_continuation = np.zeros(len(data) + 1, bool)
        is_continuation[1:-1] = word_mask[:-1] & word_mask[1:]
        is_continuation[text_offsets] = False
        starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
        ends = np.flatnonzero(word_mask & ~is_continuation[1:]) + 1
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each sliding window of ``width`` words, and per-text offsets."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], window_counts), counts_to_offsets(
            window_counts
        )

    def shingles(
        self, word_hashes: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each window from :meth:`windows`, and per-text offsets."""
        window_starts, offsets = self.windows(width)
        return hash_shingles(word_hashes, width)[window_starts], offsets

    def phrase(self, word_idx: int, width: int) -> str:
        """Join ``width`` consecutive words with single spaces, starting at ``word_idx``."""
        spans = zip(
            self.starts[word_idx : word_idx + width],
            self.ends[word_idx : word_idx + width],
            strict=True,
        )
        return b" ".join(
            self.data[start:end].tobytes() for start, end in spans
        ).decode()

    def character_spans(self, text_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of a text's words, in code points relative to that text."""
        byte_start, byte_end = self.text_offsets[text_idx : text_idx + 2]
        char_offsets = byte_start + np.flatnonzero(
            is_code_point_start(self.data[byte_start:byte_end])
        )
        word_slice = slice(*self.offsets[text_idx : text_idx + 2])
        return char_offsets.searchsorted(
            self.starts[word_slice]
        ), char_offsets.searchsorted(self.ends[word_slice])


def split_on_whitespace(texts: pa.Array) -> Words:
    """Tokenize texts on ASCII whitespace, without normalization."""
    data, offsets = flatten(texts)
    return Words.where(~is_space(data), data, offsets)


def extract_normalized_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase alphanumeric words.

    All non-ASCII characters except common punctuation are treated as letters.
    """
    data, offsets = flatten(pc.utf8_lower(texts))
    word_mask = is_letter(data) | in_range(data, "0", "9") | (data >= 0x80)
    for prefix, length in _PUNCTUATION_BLOCKS:
        matches = np.flatnonzero(data == prefix[0])
        matches = matches[data[matches + len(prefix) - 1] == prefix[-1]]
        word_mask[matches[:, None] + np.arange(length)] = False
    return Words.where(word_mask, data, offsets)


def in_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes between ``first`` and ``last``, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == ord(" ")) | in_range(data, "\t", "\r")


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII letters."""
    return in_range(data | 0x20, "a", "z")


def is_code_point_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 encoded code point."""
    return data & 0xC0 != 0x80
