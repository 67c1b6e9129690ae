"""A size-bounded Bloom filter, built with a Spark aggregation and probed with NumPy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS_PER_KEY = 256
_MAX_BITS = 1 << 28
_N_PROBES = 4


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set with no false negatives.

    Its size is capped at 32 MB, so the false positive rate rises beyond a million keys.
    """

    words: np.ndarray

    @classmethod
    def of(cls, keys_df: DataFrame, n_keys: int) -> BloomFilter:
        """Build a filter from the ``key`` column, which holds about ``n_keys`` well-mixed 64-bit hashes."""
        n_bits = min(1 << (n_keys * _BITS_PER_KEY + 63).bit_length(), _MAX_BITS)
        probes_sql = ", ".join(
            f"((key & {n_bits - 1}) + {probe} * shiftrightunsigned(key, 32)) & {n_bits - 1}"
            for probe in range(_N_PROBES)
        )
        nonzero_words = (
            keys_df.selectExpr(f"explode(array({probes_sql})) AS bit")
            .groupBy(F.expr("int(bit >> 6)").alias("place"))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("word"))
            .toArrow()
        )
        words = np.zeros(n_bits // 64, np.int64)
        words[nonzero_words["place"].to_numpy()] = nonzero_words["word"].to_numpy()
        return cls(words)

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that may be in the filter."""
        keys = keys.view(np.int64)
        candidates = np.flatnonzero(self._is_set(keys))
        for probe in range(1, _N_PROBES):
            candidates = candidates[
                self._is_set(keys[candidates] + probe * (keys[candidates] >> 32))
            ]
        return candidates

    def _is_set(self, bits: np.ndarray) -> np.ndarray:
        return self.words.take(bits >> 6 & len(self.words) - 1) >> (bits & 63) & 1 != 0
