"""Byte-level BPE encoding and decoding from a file of merge ranks.

The symbols of a pre-token form a linked list, and candidate merges are stored in a priority queue
with one bucket per rank. Merges never rescan the pre-token, so a megabyte without spaces costs
about as much per byte as a single word. Neither encoding nor decoding requires a shuffle.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator, Mapping
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repoledger.llm.batches import (
    SLICE_BYTES,
    bounded_slices,
    split_bytes,
    flatten,
    apply_arrow_udf,
    map_texts,
    counts_to_offsets,
    broadcast_model,
)
from repoledger.llm.pieces import SPLIT_PATTERN, PieceCache

_PRE_TOKEN = regex.compile(SPLIT_PATTERN)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary file where each line holds a base64-encoded token, a space and its rank."""
    with open(path, "rb") as lines:
        entries = (line.split() for line in lines if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Return ``doc_id, token_ids`` for every row, including duplicate rows and null ids.

    Null or empty text produces no tokens. Special tokens are not recognized and are encoded as
    ordinary text. Ties between merges of equal rank are resolved left to right.
    """
    cache = broadcast_model(
        docs.sparkSession, PieceCache(BpeMerger(ranks).encode_pieces)
    )
    token_ids = map_texts(
        docs.sparkSession, lambda texts: cache.value.encode(texts), "array<int>"
    )
    return docs.select("doc_id", token_ids.alias("token_ids"))


def decoded(
    spark: SparkSession, ranks: Mapping[bytes, int], column: str = "token_ids"
) -> Column:
    """Decode a column of token id arrays to bytes.

    The result is binary because an arbitrary token sequence may not be valid UTF-8. A null array
    decodes to empty bytes. A null or out-of-vocabulary id fails the job.
    """
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    vocab = broadcast_model(
        spark,
        pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.large_binary()
        ),
    )

    def decode_slice(id_lists: pa.Array, lengths: np.ndarray) -> pa.Array:
        token_bytes = vocab.value.take(id_lists.flatten())
        if token_bytes.null_count:
            raise ValueError("a token id is null or not in the vocabulary")
        data, offsets = flatten(token_bytes)
        return split_bytes(data, offsets[counts_to_offsets(lengths)]).cast(pa.binary())

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        slices = bounded_slices(lengths, SLICE_BYTES)
        return pa.concat_arrays(
            [decode_slice(id_lists[rows], lengths[rows]) for rows in slices]
        )

    return apply_arrow_udf(spark, decode_batch, "binary", F.col(column))


class RankQueue:
    """Priority queue of positions by merge rank, with a three-level bitmap of non-empty buckets."""

    def __init__(self, n_ranks: int) -> None:
        self._buckets: dict[int, list[int]] = {}
        self._leaves = [0] * ((n_ranks >> 6) + 1)
        self._branches = [0] * ((n_ranks >> 12) + 1)
        self._root = 0

    def push(self, rank: int, position: int) -> None:
        """Add a position to the bucket for ``rank``."""
        if bucket := self._buckets.get(rank):
            heappush(bucket, position)
            return
        self._buckets[rank] = [position]
        leaf = rank >> 6
        if not self._leaves[leaf]:
            self._branches[leaf >> 6] |= 1 << (leaf & 63)
            self._root |= 1 << (leaf >> 6)
        self._leaves[leaf] |= 1 << (rank & 63)

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop the lowest ``rank, position`` until empty. Pushing during iteration is allowed."""
        buckets = self._buckets
        leaves = self._leaves
        branches = self._branches
        while root := self._root:
            # ``bits & -bits`` isolates the lowest set bit, and ``bits & bits - 1`` clears it.
            branch = (root & -root).bit_length() - 1
            branch_bits = branches[branch]
            leaf = (branch << 6) + (branch_bits & -branch_bits).bit_length() - 1
            leaf_bits = leaves[leaf]
            rank = (leaf << 6) + (leaf_bits & -leaf_bits).bit_length() - 1
            bucket = buckets[rank]
            position = heappop(bucket)
            if not bucket:
                del buckets[rank]
                leaves[leaf] = leaf_bits = leaf_bits & leaf_bits - 1
                if not leaf_bits:
                    branches[branch] = branch_bits = branch_bits & branch_bits - 1
                    if not branch_bits:
                        self._root = root & root - 1
            yield rank, position


class BpeMerger:
    """Merges the bytes of pre-tokens into tokens, lowest rank first."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._queue = RankQueue(max(ranks.values()) + 1)

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Encode each piece of text as packed token ids."""
        encoded = []
        for piece in pieces:
            ids = array("i")
            for pre_token in _PRE_TOKEN.findall(piece.decode()):
                ids.fromlist(self.merge(pre_token.encode()))
            encoded.append(ids.tobytes())
        return encoded

    def merge(self, word: bytes) -> list[int]:
        """Return the token ids of one pre-token. Symbols are indexed by their start offset."""
        get_rank = self._ranks.get
        push = self._queue.push
        size = len(word)
        if (word_rank := get_rank(word)) is not None:
            return [word_rank]
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size))
        pair_ranks: list[int | None] = [None] * size
        for position in range(size - 1):
            pair_ranks[position] = rank = get_rank(word[position : position + 2])
            if rank is not None:
                push(rank, position)

        for queued_rank, position in self._queue.drain():
            if pair_ranks[position] != queued_rank:
                continue  # Stale entry: another merge has already consumed one of the two symbols.
            right = next_pos[position]
            next_pos[position] = end = next_pos[right]
            prev_pos[end] = position
            pair_ranks[position] = pair_ranks[right] = None
            if end < size:
                pair_ranks[position] = rank = get_rank(word[position : next_pos[end]])
                if rank is not None:
                    push(rank, position)
            if position:
                left = prev_pos[position]
                pair_ranks[left] = rank = get_rank(word[left:end])
                if rank is not None:
                    push(rank, left)

        ids, position = [], 0
        while position < size:
            ids.append(get_rank(word[position : next_pos[position]]))
            position = next_pos[position]
        return ids
