"""Find all pairs of 64-bit fingerprints within a Hamming distance using a binary trie self-join.

Pairs of trie nodes are traversed together. A pair is pruned as soon as the Hamming distance between
its prefixes exceeds the distance budget.

Pruning is not possible near the root. However, fingerprints that differ in at most ``k`` bits agree
on one of ``k + 1`` blocks, so there is one trie per block, with that block rotated into the high
bits and required to match exactly. Below the block, Spark joins expand the pairs that hold many
fingerprints. Once both nodes of a pair are small, a task receives their keys and finishes the
traversal locally. Each task's input batches stay bounded, however many fingerprints share a prefix.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repoledger.llm.batches import bounded_slices, counts_to_offsets, distribute_library
from repoledger.operators.joins import join_dimension
from repoledger.scratch import save_and_measure

_NODE_SIZE_LIMITS = (1 << 10, 1 << 18)
_BITS_PER_JOIN = 4
_KEYS_PER_BATCH = 1 << 17
_PAIRS_PER_BATCH = 1 << 16
_NODE_KEY = ["trie", "prefix"]


def find_pairs_within_distance(
    fingerprints: DataFrame, max_distance: int, node_size: int | None = None
) -> DataFrame:
    """Return all pairs ``node < other`` within ``max_distance``, with their Hamming ``distance``.

    Expects distinct ``fingerprint`` values. ``node_size`` is the maximum number of fingerprints in
    a node that is traversed within one task; it affects only performance.
    """
    pairs = _self_join(fingerprints, max_distance, node_size, spanning=False)
    distance = F.bit_count(F.col("node").bitwiseXOR(F.col("other")))
    return pairs.distinct().withColumn("distance", distance)


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, node_size: int | None = None
) -> DataFrame:
    """Return ``node, other`` edges spanning the components of :func:`find_pairs_within_distance`.

    Each task reduces its pairs to one edge per fingerprint, so dense clusters produce few edges.
    """
    return _self_join(fingerprints, max_distance, node_size, spanning=True)


def _self_join(
    fingerprints: DataFrame, max_distance: int, node_size: int | None, spanning: bool
) -> DataFrame:
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    spark = fingerprints.sparkSession
    n_tries = max_distance + 1
    distribute_library(spark)
    block_bits = 64 // n_tries
    if node_size is None:
        rows_per_partition = fingerprints.count() // int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        node_size = int(np.clip(n_tries * rows_per_partition, *_NODE_SIZE_LIMITS))
    rotation = F.col("trie") * block_bits
    keys = fingerprints.select(
        "fingerprint", F.explode(F.lit(list(range(n_tries)))).alias("trie")
    )
    keys = keys.select("trie", _rotate_left("fingerprint", rotation).alias("key"))
    node_pairs = reduce(
        DataFrame.union,
        _generate_small_node_pairs(keys, block_bits, max_distance, node_size),
    )
    traverse = partial(
        _traverse_batches, budget=max_distance, spanning=spanning, block=block_bits
    )
    return node_pairs.mapInArrow(traverse, "node BIGINT, other BIGINT")


def _generate_small_node_pairs(
    keys: DataFrame, depth: int, budget: int, node_size: int
) -> Iterator[DataFrame]:
    """Descend from ``depth`` and yield small node pairs as ``trie, keys, other_keys``.

    An empty ``other_keys`` indicates a self-join.
    """
    nodes = _count_keys_per_node(keys, depth)
    large_nodes, metrics = save_and_measure(
        nodes.where(F.col("size") > node_size), n=F.count("*")
    )
    small_node_keys = _with_prefix(keys, depth)
    if metrics["n"]:
        small_node_keys = join_dimension(
            small_node_keys, large_nodes, _NODE_KEY, "left_anti"
        )
    empty_keys = F.array().cast("array<bigint>")
    yield (
        _collect_node_keys(small_node_keys)
        .where(F.size("keys") > 1)
        .select("trie", "keys", empty_keys.alias("other_keys"))
    )

    large_pairs = large_nodes.select(*_NODE_KEY, F.col("prefix").alias("other"))
    n_large = metrics["n"]
    while n_large:
        keys = _filter_keys_by_nodes(keys, large_pairs, depth).select("trie", "key")
        keys, _ = save_and_measure(keys)
        step = min(_BITS_PER_JOIN, 64 - depth)
        depth += step
        pairs = _expand_child_pairs(
            large_pairs, _count_keys_per_node(keys, depth), step, budget
        )
        is_large = F.col("size") > node_size
        pairs, metrics = save_and_measure(pairs, n=F.count_if(is_large))
        large_pairs = pairs.where(is_large)
        n_large = metrics["n"]
        small_pairs = pairs.where(~is_large)
        left_nodes = _collect_node_keys(_filter_keys_by_nodes(keys, small_pairs, depth))
        right_nodes = left_nodes.toDF("trie", "other", "other_keys")
        pairs_with_keys = join_dimension(
            join_dimension(small_pairs, left_nodes, _NODE_KEY),
            right_nodes,
            ["trie", "other"],
        )
        other_keys = F.when(F.col("prefix") == F.col("other"), empty_keys).otherwise(
            F.col("other_keys")
        )
        yield pairs_with_keys.repartition(*_NODE_KEY, "other").select(
            "trie", "keys", other_keys
        )


def _expand_child_pairs(
    pairs: DataFrame, nodes: DataFrame, step: int, budget: int
) -> DataFrame:
    """Descend ``step`` bits on both sides and return unique pairs within the distance budget."""
    parent = F.shiftrightunsigned("prefix", step)
    children = nodes.groupBy("trie", parent.alias("parent")).agg(
        F.collect_list(F.struct("prefix", "size"))
    )
    pairs = join_dimension(pairs, children.toDF("trie", "prefix", "lefts"), _NODE_KEY)
    pairs = join_dimension(
        pairs, children.toDF("trie", "other", "rights"), ["trie", "other"]
    )
    return (
        pairs.withColumn("a", F.explode("lefts"))
        .withColumn("b", F.explode("rights"))
        .where(F.expr("bit_count(a.prefix ^ b.prefix)") <= budget)
        .where("prefix != other OR a.prefix <= b.prefix")
        .selectExpr(
            "trie",
            "a.prefix AS prefix",
            "b.prefix AS other",
            "greatest(a.size, b.size) AS size",
        )
    )


def _with_prefix(keys: DataFrame, depth: int) -> DataFrame:
    return keys.withColumn("prefix", F.shiftrightunsigned("key", 64 - depth))


def _count_keys_per_node(keys: DataFrame, depth: int) -> DataFrame:
    return _with_prefix(keys, depth).groupBy(*_NODE_KEY).agg(F.count("*").alias("size"))


def _filter_keys_by_nodes(keys: DataFrame, pairs: DataFrame, depth: int) -> DataFrame:
    nodes = pairs.select(
        "trie", F.explode(F.array("prefix", "other")).alias("prefix")
    ).distinct()
    return join_dimension(_with_prefix(keys, depth), nodes, _NODE_KEY, "left_semi")


def _collect_node_keys(keys: DataFrame) -> DataFrame:
    return keys.groupBy(*_NODE_KEY).agg(
        F.sort_array(F.collect_list("key")).alias("keys")
    )


def _rotate_left(column: str, bits: Column) -> Column:
    high = F.call_function("shiftleft", F.col(column), bits)
    return high.bitwiseOR(
        F.call_function("shiftrightunsigned", F.col(column), 64 - bits)
    )


def _traverse_batches(
    batches: Iterator[pa.RecordBatch], budget: int, spanning: bool, block: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [
            batch[side].value_lengths().to_numpy() for side in ("keys", "other_keys")
        ]
        for rows in bounded_slices(sizes[0] + sizes[1], _KEYS_PER_BATCH):
            flat_keys = pa.concat_arrays(
                [batch["keys"][rows].flatten(), batch["other_keys"][rows].flatten()]
            )
            keys = flat_keys.to_numpy().view(np.uint64)
            lengths = np.append(sizes[0][rows], sizes[1][rows])
            rotations = (
                np.tile(batch["trie"][rows], 2).repeat(lengths).astype(np.uint64)
                * block
            )
            unrotated = (keys >> rotations | keys << (64 - rotations) % 64).view(
                np.int64
            )
            fingerprints, vertex_ids = np.unique(unrotated, return_inverse=True)
            edges = (
                (vertex_ids[a], vertex_ids[b])
                for a, b in _Tries(keys, lengths).matches(budget)
            )
            for a, b in (
                [_build_spanning_forest(edges, len(fingerprints))]
                if spanning
                else edges
            ):
                endpoints = {
                    "node": fingerprints[np.minimum(a, b)],
                    "other": fingerprints[np.maximum(a, b)],
                }
                yield pa.record_batch(endpoints)


class _Tries:
    """Path-compressed binary tries over runs of sorted keys: the left sides, then the right sides.

    Each node stores its first key, the number of suffix bits below its prefix, and its first child.
    """

    def __init__(self, keys: np.ndarray, lengths: np.ndarray) -> None:
        offsets = counts_to_offsets(lengths)
        n_pairs = len(lengths) // 2
        has_other = lengths[n_pairs:] > 0
        first = offsets[:-1][lengths > 0]
        last = offsets[1:][lengths > 0] - 1
        is_self_join = np.append(~has_other, np.zeros(has_other.sum(), bool))
        initial_pairs = [
            np.stack([np.flatnonzero(has_other), np.arange(n_pairs, len(first))])
        ]
        levels, n_nodes = [], 0
        while len(first):
            suffix_bits = _bit_length(keys[first] ^ keys[last])
            is_internal = suffix_bits > 0
            n_nodes += len(first)
            child = n_nodes + 2 * (np.cumsum(is_internal) - 1)
            levels.append((first, suffix_bits, child))
            # Self-joining a node requires pairing its two children with each other.
            initial_pairs.append(
                child[is_internal & is_self_join] + np.array([[0], [1]])
            )
            first = first[is_internal]
            last = last[is_internal]
            split = _find_first_with_bit(
                keys, first, last, suffix_bits[is_internal] - 1
            )
            first = np.column_stack([first, split]).ravel()
            last = np.column_stack([split - 1, last]).ravel()
            is_self_join = is_self_join[is_internal].repeat(2)
        self._first, self._open_bits, self._child = map(
            np.concatenate, zip(*levels, strict=True)
        )
        self._paths = keys[self._first]
        self._starts = np.concatenate(initial_pairs, axis=1)

    def matches(self, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield index pairs of keys within ``budget`` bits. Depth-first order bounds the stack."""
        stack = [self._starts]
        while stack:
            pairs = stack.pop()
            if pairs.shape[1] > _PAIRS_PER_BATCH:
                stack += np.array_split(pairs, 2, axis=1)
                continue
            a, b = pairs
            suffix_bits_a = self._open_bits[a]
            suffix_bits_b = self._open_bits[b]
            suffix_bits = np.maximum(suffix_bits_a, suffix_bits_b)
            within_budget = (
                np.bitwise_count((self._paths[a] ^ self._paths[b]) >> suffix_bits)
                <= budget
            )
            if len(leaves := np.flatnonzero(within_budget & (suffix_bits == 0))):
                yield self._first[a[leaves]], self._first[b[leaves]]
            if len(internal := np.flatnonzero(within_budget & (suffix_bits > 0))):
                a, b = a[internal], b[internal]
                shallower = np.where(
                    suffix_bits_a[internal] >= suffix_bits_b[internal], a, b
                )
                deeper = a + b - shallower
                child = self._child[shallower]
                stack.append(np.block([[child, child + 1], [deeper, deeper]]))


def _bit_length(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | values >> shift
    return np.bitwise_count(values)


def _find_first_with_bit(
    keys: np.ndarray, low: np.ndarray, high: np.ndarray, bit: np.ndarray
) -> np.ndarray:
    """Binary search for the first key with ``bit`` set, from ``low`` (unset) to ``high`` (set)."""
    while np.any(high - low > 1):
        middle = (low + high) // 2
        has_bit = keys[middle] >> bit & 1 == 1
        low = np.where(has_bit, low, middle)
        high = np.where(has_bit, middle, high)
    return high


def _build_spanning_forest(
    edges: Iterator[tuple[np.ndarray, np.ndarray]], n_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Use union-find to return one edge from each non-root node to its component's lowest node."""
    roots = np.arange(n_nodes)
    for a, b in edges:
        while np.any(roots_differ := roots[a] != roots[b]):
            a = roots[a[roots_differ]]
            b = roots[b[roots_differ]]
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(next_roots := roots[roots], roots):
                roots = next_roots
    non_roots = np.flatnonzero(roots != np.arange(n_nodes))
    return non_roots, roots[non_roots]
