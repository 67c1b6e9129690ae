"""Find short benchmark items inside long documents by size-partitioned MinHash containment search.

The containment of an item in a document is the fraction of the item's distinct word shingles that
occur anywhere in the document. One MinHash signature per document cannot detect it, because the
Jaccard similarity of ten shingles to ten thousand is tiny even at full containment. Items are
therefore partitioned by size, in powers of two, and each partition is searched with signatures of
document blocks no larger than its smallest item. For each hash function, an item's minimum hash
occurs in the document with probability equal to the containment, and is then the minimum of its
block at least half of the time, regardless of document length or how scattered the item is. This
determines how many hash functions a partition needs for a given false negative rate.

The corpus is read once and never shuffled. A Bloom filter drops block minima that cannot match
before the join with the index, and candidates are verified against the shingle text. No step
requires the benchmark to be small.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repoledger.llm.batches import (
    map_texts,
    counts_to_offsets,
    concat_ranges,
    broadcast_model,
)
from repoledger.llm.bloom import BloomFilter
from repoledger.llm.hashing import avalanche_mix
from repoledger.llm.words import extract_normalized_words
from repoledger.operators.joins import broadcast_if_small, join_dimension
from repoledger.scratch import save_and_measure

_KEYS = ("keys", pa.list_(pa.int64()))
_SHINGLES = ("shingles", pa.list_(pa.string()))
_ITEM = pa.struct(
    [("block_size", pa.int32()), _KEYS, ("hashes", pa.list_(pa.int64())), _SHINGLES]
)
_ITEM_TYPE = "struct<block_size: int, keys: array<bigint>, hashes: array<bigint>, shingles: array<string>>"
_PROBE = pa.struct([_KEYS, _SHINGLES])
_PROBE_TYPE = "struct<keys: array<bigint>, shingles: array<string>>"
_MAX_BROADCAST_BYTES = 64 << 20


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Return ``doc_id, item_id, shared_shingles, item_shingles, containment`` for every match.

    ``items`` has columns ``item_id, text``. Case and punctuation are ignored. Reported containments
    are exact and at least ``min_containment``; the false negative rate is at most ``miss_rate``.
    Texts that are null or have fewer than ``shingle_words`` words have no shingles and never match.
    Duplicate rows produce duplicate matches, and null ids are preserved.
    """
    if not 0 < min_containment <= 1 or not 0 < miss_rate < 1:
        raise ValueError("min_containment and miss_rate must lie between 0 and 1")
    spark = docs.sparkSession
    plan = {
        1 << level: _required_hash_count(1 << level, min_containment, miss_rate)
        for level in range(31)
    }
    sketch = map_texts(
        spark, partial(_sketch_items, width=shingle_words, plan=plan), _ITEM_TYPE
    )
    sketches, metrics = save_and_measure(
        items.select("item_id", sketch.alias("item"))
        .where("item IS NOT NULL")
        .select("item_id", "item.*"),
        block_sizes=F.collect_set("block_size"),
        n_keys=F.zeroifnull(F.sum(F.size("keys") + F.size("hashes"))),
        n_text_bytes=F.zeroifnull(F.sum(F.octet_length(F.array_join("shingles", "")))),
    )
    sketches = _with_row_key(sketches, "item_row")
    all_keys = sketches.select(F.explode(F.concat("keys", "hashes")).alias("key"))
    bloom = broadcast_model(spark, BloomFilter.of(all_keys, metrics["n_keys"]))
    hash_counts = {size: plan[size] for size in sorted(metrics["block_sizes"])}

    probe = map_texts(
        spark,
        lambda texts: _build_probes(texts, shingle_words, hash_counts, bloom.value),
        _PROBE_TYPE,
    )
    candidate_docs, _ = save_and_measure(
        docs.select("doc_id", probe.alias("found"))
        .where("found IS NOT NULL")
        .select("doc_id", "found.*")
    )
    candidate_docs = _with_row_key(candidate_docs, "doc_row")

    index = sketches.select("item_row", F.explode("keys").alias("key"))
    item_shingles = sketches.select(
        "item_row", "item_id", F.col("shingles").alias("wanted")
    )
    if 64 * metrics["n_keys"] + metrics["n_text_bytes"] <= _MAX_BROADCAST_BYTES:
        index = F.broadcast(index)
        item_shingles = F.broadcast(item_shingles)
    hits = join_dimension(
        candidate_docs.select("doc_row", F.explode("keys").alias("key")),
        index,
        ["key"],
        "inner",
    )
    candidate_pairs = hits.select("doc_row", "item_row").distinct()
    pairs_with_docs = join_dimension(
        candidate_pairs, candidate_docs.drop("keys"), ["doc_row"], "inner"
    )
    return (
        join_dimension(pairs_with_docs, item_shingles, ["item_row"], "inner")
        .select(
            "doc_id",
            "item_id",
            F.size(F.array_intersect("wanted", "shingles"))
            .cast("bigint")
            .alias("shared_shingles"),
            F.size("wanted").cast("bigint").alias("item_shingles"),
        )
        .withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))
        .where(F.col("containment") >= min_containment)
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all input columns.

    Rows that share an id, including null, count as one document and are kept or dropped together.
    """
    matches = find_contamination(docs, items, shingle_words, min_containment)
    contaminated_ids = broadcast_if_small(matches.select("doc_id").distinct())
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


def _with_row_key(stored: DataFrame, name: str) -> DataFrame:
    """Add a surrogate key from each row's file and row index, as ids may be null or duplicated."""
    return stored.withColumn(
        name, F.struct(F.xxhash64("_metadata.file_name"), "_metadata.row_index")
    )


def _required_hash_count(
    block_size: int, min_containment: float, miss_rate: float
) -> int:
    hit_prob = min_containment * block_size / (2 * block_size - 1)
    return (
        1 if hit_prob == 1 else math.ceil(math.log(miss_rate) / math.log1p(-hit_prob))
    )


def _generate_hash_multipliers(count: int) -> np.ndarray:
    """Generate odd multipliers, each defining a different permutation of the 64-bit hashes."""
    return avalanche_mix(np.arange(1, count + 1, dtype=np.uint64)) | 1


def _build_index_keys(min_hashes: np.ndarray, block_size: int) -> np.ndarray:
    """Tag MinHash values with their size partition. They already differ across hash functions."""
    return (min_hashes + block_size).view(np.int64)


def _sketch_items(texts: pa.Array, width: int, plan: Mapping[int, int]) -> pa.Array:
    words = extract_normalized_words(texts)
    hashes, offsets = words.shingles(words.hashes(), width)
    sketches: list[tuple | None] = [None] * len(texts)
    for row in np.flatnonzero(np.diff(offsets)):
        item_hashes = hashes[offsets[row] : offsets[row + 1]]
        shingles = sorted(
            {
                words.phrase(words.offsets[row] + i, width)
                for i in range(len(item_hashes))
            }
        )
        block_size = 1 << len(shingles).bit_length() - 1
        min_hashes = (
            item_hashes[:, None] * _generate_hash_multipliers(plan[block_size])
        ).min(axis=0)
        sketches[row] = (
            block_size,
            _build_index_keys(min_hashes, block_size),
            item_hashes.view(np.int64),
            shingles,
        )
    return pa.array(sketches, _ITEM)


def _build_probes(
    texts: pa.Array, width: int, hash_counts: Mapping[int, int], bloom: BloomFilter
) -> pa.Array:
    """Return the block MinHash keys and shingles that pass the Bloom filter for each text."""
    words = extract_normalized_words(texts)
    hashes, offsets = words.shingles(words.hashes(), width)
    # Compute the minima of larger blocks from those of the next smaller block size.
    levels = []
    level_offsets = offsets
    prev_block_size = 1
    for block_size, n_functions in hash_counts.items():
        block_starts, level_offsets = _split_into_blocks(
            level_offsets, block_size // prev_block_size
        )
        levels.append((block_size, n_functions, block_starts, level_offsets))
        prev_block_size = block_size

    keys_by_row: dict[int, set[int]] = {}
    for function_idx, multiplier in enumerate(
        _generate_hash_multipliers(max(hash_counts.values(), default=0))
    ):
        min_hashes = hashes * multiplier
        for block_size, n_functions, block_starts, block_offsets in levels:
            min_hashes = np.minimum.reduceat(min_hashes, block_starts)
            keys = _build_index_keys(min_hashes, block_size)
            if function_idx < n_functions and len(hit_blocks := bloom.passing(keys)):
                hit_rows = block_offsets.searchsorted(hit_blocks, "right") - 1
                for row, key in zip(
                    hit_rows.tolist(), keys[hit_blocks].tolist(), strict=True
                ):
                    keys_by_row.setdefault(row, set()).add(key)

    probes: list[tuple | None] = [None] * len(texts)
    for row, keys in keys_by_row.items():
        shingle_starts = words.offsets[row] + bloom.passing(
            hashes[offsets[row] : offsets[row + 1]]
        )
        probes[row] = (
            sorted(keys),
            sorted({words.phrase(start, width) for start in shingle_starts}),
        )
    return pa.array(probes, _PROBE)


def _split_into_blocks(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Split each range into blocks of ``size``. Return block starts and per-range block offsets."""
    counts = -(-np.diff(offsets) // size)
    return (
        offsets[:-1].repeat(counts)
        + size * concat_ranges(np.zeros_like(counts), counts),
        counts_to_offsets(counts),
    )
