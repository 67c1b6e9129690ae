"""Cache token ids by text piece to avoid re-tokenizing repeated pieces.

Byte-level tokenizers pre-tokenize with :data:`SPLIT_PATTERN` and never merge across its matches.
Texts are split only at guaranteed match boundaries, so concatenating the tokens of the pieces gives
exactly the same result as tokenizing the whole text.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa

from repoledger.llm.batches import to_list_array, split_bytes, flatten
from repoledger.llm.words import in_range, is_letter, is_space

# Pre-tokenization pattern used by common byte-level tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_KEY_WORDS = 3
_MAX_CACHED_PIECE_BYTES = 8 * _KEY_WORDS
# Key padding masks, indexed by piece length. 0xFF is safe because it never occurs in UTF-8.
_PADDING = np.triu(
    np.full((_MAX_CACHED_PIECE_BYTES + 1, _MAX_CACHED_PIECE_BYTES), 0xFF, np.uint8)
).view(np.uint64)
_KEY_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PieceCache:
    """Encodes texts as token ids, caching the ids of short pieces.

    ``encode_pieces`` maps UTF-8 pieces to their ids as packed 32-bit integers. Pieces are keyed by
    their exact bytes in an array-backed hash table, which is reset after ``capacity`` entries.
    """

    def __init__(
        self,
        encode_pieces: Callable[[list[bytes]], list[bytes]],
        capacity: int = 1_500_000,
    ) -> None:
        self._encode_pieces = encode_pieces
        self._capacity = capacity
        self._table: _PieceTable | None = None

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the list of token ids for each text."""
        data, text_offsets = flatten(texts)
        splits = _find_safe_split_offsets(data, text_offsets)
        if self._table is None or not self._table.has_room(len(splits), len(data)):
            self._table = _PieceTable(
                self._capacity + len(splits), 8 * self._capacity + len(data)
            )
        keys = _keys(data, splits)
        is_cacheable = np.diff(splits) <= _MAX_CACHED_PIECE_BYTES
        entries = self._table.find(keys)

        cache_misses = np.flatnonzero((entries == 0) | ~is_cacheable)
        new_pieces = split_bytes(data, splits).take(cache_misses).dictionary_encode()
        first_entry = self._table.append(
            self._encode_pieces(new_pieces.dictionary.to_numpy(False).tolist())
        )
        entries[cache_misses] = first_entry + new_pieces.indices.to_numpy()
        unique_misses = np.empty(len(new_pieces.dictionary), np.int64)
        unique_misses[new_pieces.indices.to_numpy()] = cache_misses
        unique_misses = unique_misses[is_cacheable[unique_misses]]
        self._table.index(keys[unique_misses], entries[unique_misses])

        packed, offsets = flatten(self._table.packed_ids().take(entries))
        return to_list_array(
            packed.view(np.int32), offsets[splits.searchsorted(text_offsets)] // 4
        )


class _PieceTable:
    """Linear-probing hash table of packed token ids. Entry 0 is the not-found sentinel."""

    def __init__(self, max_entries: int, max_ids: int) -> None:
        self._slots = np.zeros(2 << max_entries.bit_length(), np.int32)
        self._keys = np.zeros((max_entries + 1, _KEY_WORDS), np.uint64)
        self._offsets = np.zeros(max_entries + 2, np.int64)
        self._packed = np.empty(4 * max_ids, np.uint8)
        self._n_entries = 1

    def has_room(self, n_entries: int, n_ids: int) -> bool:
        free_bytes = len(self._packed) - self._offsets[self._n_entries]
        return (
            self._n_entries + n_entries <= len(self._keys) and 4 * n_ids <= free_bytes
        )

    def packed_ids(self) -> pa.Array:
        return split_bytes(self._packed, self._offsets[: self._n_entries + 1])

    def append(self, packed_ids: list[bytes]) -> int:
        """Append entries without indexing them, and return the first new entry number."""
        data, offsets = flatten(pa.array(packed_ids, pa.large_binary()))
        first_entry = self._n_entries
        start = self._offsets[self._n_entries]
        self._n_entries += len(packed_ids)
        self._packed[start : start + len(data)] = data
        self._offsets[first_entry : self._n_entries + 1] = start + offsets
        return first_entry

    def index(self, keys: np.ndarray, entries: np.ndarray) -> None:
        """Index entries by key. The keys must be distinct and not already in the table."""
        self._keys[entries] = keys
        slots = self._first_slots(keys)
        while len(entries):
            is_free = self._slots[slots] == 0
            self._slots[slots[is_free]] = entries[is_free]
            collided = self._slots[slots] != entries
            entries = entries[collided]
            slots = (slots[collided] + 1) % len(self._slots)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the entry number for each key, or 0 if it is not found."""
        slots = self._first_slots(keys)
        positions = np.arange(len(keys))
        entries = candidates = self._slots.take(slots)
        while len(positions):
            differences = reduce(
                np.bitwise_or, (self._keys.take(candidates, axis=0) ^ keys).T
            )
            collisions = np.flatnonzero((differences != 0) & (candidates != 0))
            keys = keys[collisions]
            positions = positions[collisions]
            slots = slots[collisions] + 1
            entries[positions] = candidates = self._slots.take(slots, mode="wrap")
        return entries

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = np.uint64(0)
        for words in keys.T:
            hashes = (hashes ^ hashes >> 32 ^ words) * _KEY_MULTIPLIER
        return (hashes >> 65 - len(self._slots).bit_length()).view(np.int64)


def _keys(data: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Build a key from each piece's leading bytes, padded to a fixed number of 64-bit words."""
    padded = data.tobytes() + bytes(_MAX_CACHED_PIECE_BYTES)
    windows = np.ndarray(
        len(data) + 1, f"V{_MAX_CACHED_PIECE_BYTES}", padded, strides=(1,)
    )
    keys = windows[splits[:-1]].view(np.uint64).reshape(-1, _KEY_WORDS)
    return keys | _PADDING.take(np.diff(splits), axis=0, mode="clip")


def _find_safe_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets at text boundaries, after word-final ASCII letters and before whitespace."""
    letter_mask = is_letter(data)
    # All non-ASCII whitespace starts with one of the lead bytes C2, E1, E2 and E3.
    ends_non_space = in_range(data, "!", "~")
    ends_non_space[1:] |= in_range(data[:-1], "\xc3", "\xdf")
    ends_non_space[2:] |= in_range(data[:-2], "\xe4", "\xef") | (data[:-2] == 0xE0)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = letter_mask[:-1] & ~letter_mask[1:] & (data[1:] < 0x80)
    is_split[1:-1] |= ends_non_space[:-1] & is_space(data[1:])
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)
