"""Tests for SimHash fingerprints, pairs and groups against brute-force references."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from repoledger.llm import jobs
from repoledger.llm.hamming_trie import find_pairs_within_distance, find_spanning_edges
from repoledger.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    make_documents_df,
    documents_from_texts,
    prose,
    read_column,
)

ALL_BITS = 2**64 - 1


def signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def reference_fingerprint(text: str | None, width: int = 3) -> int:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    starts = range(max(len(words) - width + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + width]).encode(), 42)
        for i in starts
    ]
    columns = zip(*(f"{value:064b}" for value in hashes), strict=True)
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(hashes)] for column in columns),
        2,
    )


def brute_force_close_pairs(values, max_distance: int) -> list[tuple[int, int, int]]:
    distances = (
        (a, b, ((a ^ b) & ALL_BITS).bit_count())
        for a, b in combinations(sorted(values), 2)
    )
    return [pair for pair in distances if pair[2] <= max_distance]


def reference_components(nodes, edges) -> dict:
    groups = {node: {node} for node in nodes}
    for a, b, *_ in edges:
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            groups.update(dict.fromkeys(groups[b], groups[a]))
    return groups


def clustered_values(n_values: int, n_loose_bits: int = 64) -> set[int]:
    rng, values = random.Random(n_values), set()
    centres = [0, ALL_BITS, 2**63, *(rng.getrandbits(64) for _ in range(3))]
    flippable_bits = rng.sample(range(64), n_loose_bits)
    while len(values) < n_values:
        flip_mask = sum(
            1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 5))
        )
        values |= {rng.choice(centres) ^ flip_mask, rng.getrandbits(64)}
    return set(map(signed, values))


def make_fingerprints_df(spark, values):
    return spark.createDataFrame(
        [(value,) for value in values], "fingerprint BIGINT"
    ).coalesce(2)


@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprints_match_reference_on_edge_cases(spark, width):
    texts = [
        *EDGE_CASE_TEXTS,
        "a tie between two shingles",
        "Four words tie too",
        prose(1),
    ]
    actual = [
        row.fingerprint
        for row in fingerprint(documents_from_texts(spark, texts), width).collect()
    ]
    assert actual == [signed(reference_fingerprint(text, width)) for text in texts]


@pytest.mark.parametrize("max_distance", [0, 1, 3, 6])
def test_trie_join_finds_all_pairs_within_distance(spark, max_distance):
    values = clustered_values(1200)
    actual = find_pairs_within_distance(
        make_fingerprints_df(spark, values), max_distance
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_close_pairs(values, max_distance)


def test_splitting_skewed_prefixes_preserves_all_pairs(spark):
    values = clustered_values(900, n_loose_bits=14)
    actual = find_pairs_within_distance(
        make_fingerprints_df(spark, values), 3, node_size=25
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_close_pairs(values, 3)


def test_spanning_edges_of_dense_cluster_are_sparse_and_preserve_components(spark):
    values = {
        sum((n >> bit & 1) << 7 * bit for bit in range(9)) for n in range(512)
    } | clustered_values(300)
    edges = find_spanning_edges(make_fingerprints_df(spark, values), 3).collect()
    pairs = brute_force_close_pairs(values, 3)
    assert len(edges) <= 4 * len(values) < len(pairs) / 5
    assert reference_components(values, edges) == reference_components(values, pairs)


def test_grouping_handles_blank_texts_duplicate_rows_and_null_ids(spark):
    rows = [
        (5, None),
        (4, ""),
        (6, " \n"),
        (7, "A b c d"),
        (7, "A b c d"),
        (None, "a  B c\nd"),
        (None, "x"),
    ]
    actual = (
        find_near_duplicate_groups(make_documents_df(spark, rows))
        .select("doc_id", "component_id")
        .collect()
    )
    expected = [(5, 4), (4, 4), (6, 4), (7, 7), (7, 7), (None, 7), (None, None)]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    long_text = prose(1, 5000)
    rows = [
        (9, long_text),
        (3, long_text + " more"),
        (4, prose(2)),
        (4, prose(2)),
        (None, "no id"),
        (8, None),
    ]
    docs = make_documents_df(
        spark, [*rows, *((doc_id, prose(3)) for doc_id in range(100, 600))]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted((row.doc_id for row in deduplicated.collect()), key=str) == [
        100,
        3,
        4,
        8,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents_from_texts(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample_data(spark, small_dir):
    texts = read_column(small_dir, "documents", "doc_id", "text")
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(group))
        for doc_id, group in reference_components(fingerprints, edges).items()
    ]
    assert sorted(
        map(tuple, jobs.simhash_groups(spark, small_dir).collect())
    ) == sorted(expected)
