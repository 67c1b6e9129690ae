"""Tests that the containment search matches a brute-force comparison of all item-document pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from repoledger.llm import decontamination, jobs
from repoledger.llm.bloom import BloomFilter
from repoledger.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    make_documents_df,
    documents_from_texts,
    prose,
    read_column,
)


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def brute_force_matches(
    docs: list[tuple], items: list[tuple], threshold: float = 0.8
) -> list[tuple]:
    shingled_items = [
        (item_id, item_shingles)
        for item_id, text in items
        if (item_shingles := shingles(text))
    ]
    scored_pairs = (
        (
            doc_id,
            item_id,
            len(item_shingles & doc_shingles),
            len(item_shingles),
            len(item_shingles & doc_shingles) / len(item_shingles),
        )
        for doc_id, doc_shingles in ((doc_id, shingles(text)) for doc_id, text in docs)
        for item_id, item_shingles in shingled_items
    )
    return sorted((row for row in scored_pairs if row[-1] >= threshold), key=str)


def make_items_df(spark, rows: list[tuple]):
    return (
        make_documents_df(spark, rows)
        .drop("item_id")
        .withColumnRenamed("doc_id", "item_id")
    )


def collect_matches(
    spark, docs: list[tuple], items: list[tuple], **options
) -> list[tuple]:
    matches_df = find_contamination(
        make_documents_df(spark, docs), make_items_df(spark, items), **options
    )
    return sorted(map(tuple, matches_df.collect()), key=str)


@pytest.mark.parametrize("threshold, broadcast_bytes", [(0.8, 1 << 20), (0.4, 0)])
def test_finds_intact_truncated_and_split_items_of_varying_length(
    spark, monkeypatch, threshold, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "_MAX_BROADCAST_BYTES", broadcast_bytes)
    items = [(size, prose(size, size)) for size in (5, 6, 7, 12, 19, 20, 60, 300)]
    rng, texts = random.Random(1), []
    for seed in range(120):
        words = rng.choice(items)[1].split()
        split_index = rng.randrange(len(words))
        head = " ".join(words[:split_index]) * (seed % 3 > 0)
        tail = " ".join(words[split_index:])
        gap = prose(2000 + seed, 200 * (seed % 2))
        texts.append(
            f"{prose(1000 + seed, 20_000 if seed < 4 else seed)} {head} {gap} {tail.upper()}"
        )
    expected = brute_force_matches(list(enumerate(texts)), items, threshold)
    assert (
        collect_matches(spark, list(enumerate(texts)), items, min_containment=threshold)
        == expected
    )
    assert 40 < len(expected) < 120


def test_containment_threshold_is_inclusive(spark):
    item = "a b c d e f g h i j k l m n"
    assert collect_matches(spark, [(1, item[:-4]), (2, item[:-6])], [(7, item)]) == [
        (1, 7, 8, 10, 0.8)
    ]


def test_handles_edge_case_rows(spark):
    leaked_text = prose(1, 9)
    docs = [
        (1, None),
        (2, ""),
        (3, "too few words"),
        (4, leaked_text),
        (4, leaked_text),
        (None, leaked_text),
        (5, "x " * 9999),
    ]
    items = [
        (1, None),
        (2, "too few words"),
        (None, leaked_text),
        (3, leaked_text),
        (4, "x x x x x x x"),
    ]
    assert collect_matches(spark, docs, items) == brute_force_matches(docs, items)
    docs_df = make_documents_df(spark, docs)
    clean_df = drop_contaminated(docs_df, make_items_df(spark, items))
    assert clean_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [1, 2, 3]


def test_handles_empty_tables(spark):
    assert collect_matches(spark, [], [(1, prose(1))]) == []
    assert (
        drop_contaminated(
            documents_from_texts(spark, [prose(1)]), make_items_df(spark, [])
        ).count()
        == 1
    )


def test_bloom_filter_matches_inserted_keys_with_few_false_positives(spark):
    keys = np.random.default_rng(1).integers(-(2**63), 2**63, 100_000)
    keys_df = spark.createDataFrame(
        [(key,) for key in keys[:500].tolist()], "key BIGINT"
    ).coalesce(2)
    assert BloomFilter.of(keys_df, 500).passing(keys).tolist() == list(range(500))


def test_job_matches_brute_force_on_sample_data(spark, small_dir):
    docs = list(read_column(small_dir, "documents", "doc_id", "text").items())
    items = list(read_column(small_dir, "benchmark", "item_id", "text").items())
    matches = sorted(
        map(tuple, jobs.benchmark_contamination(spark, small_dir).collect()), key=str
    )
    assert matches == brute_force_matches(docs, items) != []
