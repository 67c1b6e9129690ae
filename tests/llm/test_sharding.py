"""Tests for balanced shards, contiguous slots, and a far smaller edge cut than random assignment."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from repoledger.llm import jobs
from repoledger.llm.sharding import (
    assign_shards,
    find_cross_shard_links,
    link_exact_duplicates,
)
from tests.llm.corpora import make_documents_df, read_column


def tables(spark, sizes: list[tuple], links: list[tuple]):
    return (
        spark.createDataFrame(sizes, "doc_id BIGINT, size BIGINT")
        .selectExpr("*", "0 AS shard")
        .coalesce(2),
        spark.createDataFrame(links, "doc_id BIGINT, other_id BIGINT")
        .selectExpr("*", "0 AS rank")
        .coalesce(2),
    )


def validated_shard_loads(rows) -> list[int]:
    slots_by_shard = defaultdict(list)
    loads = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        loads[row.shard] += row["size"] or 0
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sorted(loads.values())


def test_colocates_communities_when_shards_are_at_capacity(spark):
    rng = random.Random(1)
    links = [
        (node, node // 20 * 20 + rng.randrange(20))
        for node in range(2000)
        for _ in range(4)
    ]
    sizes_df, links_df = tables(
        spark, [(node, rng.randint(1, 99)) for node in range(2000)], links
    )
    assignments_df = assign_shards(sizes_df, links_df, 4, max_iterations=6)
    loads = validated_shard_loads(assignments_df.collect())
    assert 0.98 * sum(loads) / 4 <= loads[0] and loads[-1] <= 1.02 * sum(loads) / 4
    assert find_cross_shard_links(assignments_df, links_df).count() < 0.3 * len(links)


def test_oversized_component_fills_one_shard_without_skew(spark):
    sizes_df, links_df = tables(
        spark,
        [(node, 10) for node in range(3000)],
        [(node, 0) for node in range(1, 1000)],
    )
    rows = assign_shards(sizes_df, links_df, 10).collect()
    loads = validated_shard_loads(rows)
    assert len(loads) == 10 and 2940 <= loads[0] and loads[-1] <= 3060
    shard_by_doc_id = {row.doc_id: row.shard for row in rows}
    assert (
        sum(shard_by_doc_id[node] == shard_by_doc_id[0] for node in range(1000)) >= 295
    )


def test_edge_case_assignments_are_independent_of_partitioning(spark):
    sizes = [(1, 5), (1, 5), (2, None), (3, 0), (None, 7), (4, 10**12), (5, 1), (6, 1)]
    sizes, links = tables(spark, sizes, [(5, 6), (5, 6), (1, 1), (1, None), (2, 99)])
    rows = assign_shards(sizes, links, 40).collect()
    validated_shard_loads(rows)
    assert {row.doc_id: row["size"] for row in rows} == {
        1: 10,
        2: None,
        3: 0,
        None: 7,
        4: 10**12,
        5: 1,
        6: 1,
    }
    assert len({row.shard for row in rows if row.doc_id in (5, 6)}) == 1
    assert set(
        assign_shards(sizes.repartition(5), links.repartition(4), 40).collect()
    ) == set(rows)


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert assign_shards(*tables(spark, [], []), 3).collect() == []
    with pytest.raises(ValueError, match="n_shards"):
        assign_shards(*tables(spark, [], []), 0)


def test_links_exact_duplicates_to_smallest_doc_id(spark):
    docs_df = make_documents_df(
        spark,
        [
            (3, "a"),
            (1, "a"),
            (2, "a"),
            (1, "a"),
            (4, "A"),
            (5, None),
            (6, ""),
            (None, "a"),
        ],
    )
    assert sorted(map(tuple, link_exact_duplicates(docs_df).collect())) == [
        (2, 1),
        (3, 1),
        (6, 5),
    ]


def test_job_colocates_duplicates_in_sample_data(spark, large_dir):
    texts = read_column(large_dir, "documents", "doc_id", "text")
    rows = jobs.balanced_shards(spark, large_dir).collect()
    assert {row.doc_id: row["size"] for row in rows} == {
        doc_id: len(text.encode()) + 16 for doc_id, text in texts.items()
    }
    loads = validated_shard_loads(rows)
    assert len(loads) == 40 and loads[-1] < 1.1 * loads[0]
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
