"""Tests for sharding, the indexed commits table, and the SQL database."""

from __future__ import annotations

from datetime import UTC, date, datetime

from repoledger.operators.commits import extract_commits, merge_shard_counts
from repoledger.plans import warehousing
from repoledger.warehouse.lookups import IndexedCommits
from repoledger.warehouse.shards import shard_id
from tests.building import get_executed_plan, make_df, push, make_events_df
from tests.comparing import assert_same_rows, query_with_shared_sql, collect_rows


def test_events_and_their_commits_are_colocated_in_one_shard(spark, data_dir):
    expected = query_with_shared_sql(
        "SELECT event_id, event_store.repo_id, strlen(data), count(pos)"
        " FROM event_store LEFT JOIN pushed_commits USING (event_id) GROUP BY ALL",
        data_dir,
    )
    assert_same_rows(warehousing.sharded_write(spark, data_dir).drop("shard"), expected)


def test_shards_are_balanced_when_ids_are_multiples_of_shard_count(spark):
    shard_sizes = dict(
        collect_rows(spark.range(0, 9000, 3).groupBy(shard_id("id", 3)).count())
    )
    assert sorted(shard_sizes) == [0, 1, 2]
    assert all(900 < size < 1100 for size in shard_sizes.values())


def test_merge_shard_counts_accepts_any_number_of_shards(spark):
    day = date(2019, 6, 1)
    shard_dfs = [
        make_df(spark, [(1, name, day, 2, shard)], "shard_counts")
        for shard, name in enumerate([None, "a", "b"])
    ]
    assert collect_rows(merge_shard_counts(*shard_dfs)) == [(1, day, None, 6, 3, True)]


def test_lookups_use_partition_pruning_and_predicate_pushdown(
    spark, tmp_path, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    commits = IndexedCommits(spark, str(tmp_path / "commits"))
    commits.write(
        extract_commits(
            make_events_df(
                spark,
                push(1),
                push(2, created_at="2019-08-01T00:00:00Z"),
                push(3, created_at=None),
            )
        )
    )
    recent_df = commits.find(since=datetime(2019, 8, 1, tzinfo=UTC)).select("sha")
    assert collect_rows(recent_df) == [("2-0",)]
    assert ">= 201908" in get_executed_plan(recent_df).partition("PartitionFilters")[2]
    by_sha_df = commits.find(sha="3-0").select("event_id")
    assert collect_rows(by_sha_df) == [(3,)]
    assert "EqualTo(sha,3-0)" in get_executed_plan(by_sha_df)
