"""Tests for joins on skewed keys and inserts that skip existing keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from repoledger.operators.inserts import deduplicate_new_rows
from repoledger.operators.joins import broadcast_if_small, join_dimension, salted_join
from tests.building import CLUSTER_SCALE_SETTINGS, get_executed_plan, make_df
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture(autouse=True)
def at_cluster_scale(configure):
    configure(CLUSTER_SCALE_SETTINGS)


def test_join_to_aggregated_dimension_uses_aqe_skew_join(spark, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    facts_df = spark.range(50_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 > 0, 0, id) AS key"
    )
    assert "skew=true" in get_executed_plan(
        join_dimension(facts_df, facts_df.groupBy("key").count(), ["key"])
    )


def test_salted_join_matches_plain_join_and_reduces_skew(spark):
    left_df = spark.range(2000).selectExpr(
        "if(id < 1900, 0, nullif(id, 1950)) AS key", "id AS a"
    )
    right_df = spark.range(30).selectExpr(
        "if(id < 10, 0, id * 100 - 1) AS key", "id AS b"
    )
    joined_df = salted_join(left_df, right_df, ["key"], rows_per_block=20)
    assert_same_rows(joined_df, collect_rows(left_df.join(right_df, "key")))
    assert (
        max(
            n_rows
            for _, n_rows in collect_rows(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 19_000 / 3
    )


@pytest.mark.parametrize(("n_rows", "is_broadcast"), [(5, True), (6, False)])
def test_broadcast_if_small_respects_max_rows(spark, n_rows, is_broadcast):
    joined_df = spark.range(100).join(
        broadcast_if_small(spark.range(n_rows), max_rows=5), "id"
    )
    assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == is_broadcast


@pytest.mark.parametrize(("limit", "is_broadcast"), [(1000, True), (10, False)])
def test_deduplication_skips_existing_keys_and_keeps_first_row_per_key(
    spark, limit, is_broadcast
):
    incoming_df = make_df(
        spark,
        [(1, "new"), (2, "b"), (2, "a"), (2, "a"), (5, None)],
        "id BIGINT, value STRING",
    )
    existing_df = make_df(
        spark, [(1, "old"), (3, "old"), (9, "old")], "id BIGINT, value STRING"
    )
    new_rows_df = deduplicate_new_rows(
        incoming_df, lambda _: existing_df, "id", ["value"], broadcast_bytes=limit
    )
    assert_same_rows(new_rows_df, [(2, "a"), (5, None)])
    assert ("BroadcastHashJoin" in get_executed_plan(new_rows_df)) == is_broadcast
