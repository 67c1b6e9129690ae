"""Group near-duplicate documents by SimHash and keep one document per group.

The texts are scanned once. After that, only ids and 64-bit fingerprints are shuffled, and identical
fingerprints are deduplicated before the similarity search.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repoledger.llm.batches import (
    map_texts,
    counts_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from repoledger.llm.hamming_trie import find_spanning_edges
from repoledger.llm.hashing import hash_spans
from repoledger.llm.words import is_space, split_on_whitespace
from repoledger.operators.graphs import connected_components
from repoledger.operators.joins import broadcast_if_small, join_dimension
from repoledger.scratch import save_and_measure

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.int64)


def fingerprint(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id, fingerprint`` for each row, with the SimHash as a signed 64-bit integer.

    Text is ASCII-lowercased and split on ASCII whitespace. Each shingle of ``shingle_words`` words
    is joined with spaces and hashed with XXH64. A fingerprint bit is set if it is set in more than
    half of the hashes. A shorter text forms a single shingle. A text with no words has fingerprint 0.
    """
    compute_fingerprints = partial(_fingerprints, width=shingle_words)
    return docs.select(
        "doc_id",
        map_texts(docs.sparkSession, compute_fingerprints, "bigint").alias(
            "fingerprint"
        ),
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for each row, including duplicate rows.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. Null and blank texts are linked
    like any other. A row with a null id can connect other rows, but never supplies the component id.
    """
    fingerprints, _ = save_and_measure(fingerprint(docs, shingle_words))
    distinct_fingerprints, _ = save_and_measure(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance)
    )
    with_component = distinct_fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_component, _ = save_and_measure(
        with_component.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    component_ids = with_component.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    lookup = join_dimension(with_component, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return join_dimension(fingerprints, lookup, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with a null id cannot be identified as
    duplicates and are kept. Texts are shuffled only if the ids to drop are too many to broadcast.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance).where(
        "doc_id IS NOT NULL"
    )
    dedup_status = groups.groupBy("doc_id").agg(
        F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays"),
        F.count("*").alias("n_rows"),
    )
    duplicate_ids, metrics = save_and_measure(
        dedup_status.where("NOT stays OR n_rows > 1"), n_repeated=F.count_if("stays")
    )

    def join_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select("doc_id"))
        return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)

    unique_docs = join_ids(duplicate_ids, "left_anti")
    if not metrics["n_repeated"]:
        return unique_docs
    repeated_docs = join_ids(duplicate_ids.where("stays"), "left_semi")
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def _fingerprints(texts: pa.Array, width: int) -> pa.Array:
    words = split_on_whitespace(pc.ascii_lower(texts))
    # Collapse whitespace to single spaces so that each shingle is a contiguous byte span.
    space_mask = is_space(words.data)
    keep_mask = ~space_mask
    keep_mask[1:] |= ~space_mask[:-1]
    normalized = np.maximum(words.data, space_mask * np.uint8(ord(" ")))[keep_mask]
    lengths = words.ends - words.starts
    ends = np.cumsum(lengths)
    ends[1:] += np.cumsum(words.starts[1:] > words.ends[:-1])

    n_shingles = np.maximum(words.counts - width + 1, words.counts > 0)
    first_words = concat_ranges(words.offsets[:-1], n_shingles)
    last_words = first_words + (np.minimum(words.counts, width) - 1).repeat(n_shingles)
    hashes = hash_spans(normalized, (ends - lengths)[first_words], ends[last_words])

    bin_offsets = offsets_to_parent_indices(counts_to_offsets(n_shingles)) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bits = np.packbits(
        2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1, bitorder="little"
    )
    return pa.array(bits.view("<i8").ravel())
