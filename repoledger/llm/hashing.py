"""Vectorized 64-bit hashing of short byte strings."""

from __future__ import annotations

import numpy as np
import xxhash

SEED = 42
"""The seed used by Spark's ``xxhash64``, so that both produce the same hash for the same bytes."""

# The five XXH64 primes, and the input length at which it switches to four lanes.
_PRIME_1 = np.uint64(0x9E3779B185EBCA87)
_PRIME_2 = np.uint64(0xC2B2AE3D27D4EB4F)
_PRIME_3 = np.uint64(0x165667B19E3779F9)
_PRIME_4 = np.uint64(0x85EBCA77C2B2AE63)
_PRIME_5 = np.uint64(0x27D4EB2F165667C5)
_STRIPE_BYTES = 32


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute XXH64 of each ``data[start:end]``. Only spans of 32+ bytes need a Python call."""
    padded = data.tobytes() + bytes(8)
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    long_rows = np.flatnonzero(lengths >= _STRIPE_BYTES)
    hashes = lengths.astype(np.uint64) + (_PRIME_5 + np.uint64(SEED))
    lengths = lengths.astype(np.uint8)
    lengths[long_rows] = 0

    for offset in range(0, _STRIPE_BYTES - 8, 8):
        rows = np.flatnonzero(lengths >= offset + 8)
        lane = (
            _rotate_left(uint64_windows[starts[rows] + offset] * _PRIME_2, 31)
            * _PRIME_1
        )
        hashes[rows] = _rotate_left(hashes[rows] ^ lane, 27) * _PRIME_1 + _PRIME_4
    rows = np.flatnonzero(lengths & 4 != 0)
    lane = (uint64_windows[starts[rows] + (lengths[rows] & 24)] & 0xFFFFFFFF) * _PRIME_1
    hashes[rows] = _rotate_left(hashes[rows] ^ lane, 23) * _PRIME_2 + _PRIME_3
    for remaining in (3, 2, 1):
        rows = np.flatnonzero(lengths & 3 >= remaining)
        hashes[rows] = (
            _rotate_left(hashes[rows] ^ data[ends[rows] - remaining] * _PRIME_5, 11)
            * _PRIME_1
        )

    hashes = avalanche_mix(hashes)
    spans = zip(starts[long_rows].tolist(), ends[long_rows].tolist(), strict=True)
    digests = [xxhash.xxh64_intdigest(padded[start:end], SEED) for start, end in spans]
    hashes[long_rows] = np.array(digests, np.uint64)
    return hashes


def hash_shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``width`` hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, width):
        combined *= _PRIME_1
        combined += hashes[offset : offset + n_windows]
    return avalanche_mix(combined)


def avalanche_mix(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix in which every input bit affects every output bit."""
    values = (values ^ values >> 33) * _PRIME_2
    values = (values ^ values >> 29) * _PRIME_3
    return values ^ values >> 32


class HashIndex:
    """Looks up hashes in a fixed set, using a prefix filter to quickly reject most non-members."""

    def __init__(self, sorted_hashes: np.ndarray) -> None:
        self._hashes = sorted_hashes
        self._shift = 64 - min(len(sorted_hashes).bit_length() + 7, 24)
        self._is_used = np.zeros(1 << 64 - self._shift, bool)
        self._is_used[sorted_hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of matching hashes in the input and in the indexed set."""
        candidates = np.flatnonzero(
            self._is_used[(hashes >> self._shift).view(np.int64)]
        )
        entries = np.minimum(
            self._hashes.searchsorted(hashes[candidates]), len(self._hashes) - 1
        )
        is_found = self._hashes[entries] == hashes[candidates]
        return candidates[is_found], entries[is_found]


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
