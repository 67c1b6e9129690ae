"""Tests comparing row numbering, running sums, top-N and pagination with plain Python."""

from __future__ import annotations

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from repoledger.operators.paging import get_page_by_cursor, get_page_by_offset
from repoledger.operators.ranking import (
    with_running_sums_and_lags,
    top_n_per_group,
    with_position,
    with_positions,
)
from repoledger.operators.snapshots import earliest_per_key, latest_per_key
from tests.building import CLUSTER_SCALE_SETTINGS, make_df
from tests.comparing import assert_same_rows, collect_rows

_chance = random.Random(1)
ROWS = [
    (
        _chance.choice(["hot", "hot", "hot", None, f"small{id_ % 20}"]),
        _chance.choice([None, 1, 2, 3]),
        id_,
    )
    for id_ in range(2000)
]
GROUPS = [
    sorted(
        (row for row in ROWS if row[0] == key), key=lambda row: (row[1] or 0, row[2])
    )
    for key in {row[0] for row in ROWS}
]
ORDER = ["value", "id"]


@pytest.fixture(params=[{}, CLUSTER_SCALE_SETTINGS], ids=["one slice", "many slices"])
def table(request, spark, configure):
    configure(request.param)
    return make_df(spark, ROWS, "key STRING, value INT, id BIGINT")


def test_running_sums_and_lags(table):
    result_df = with_running_sums_and_lags(
        table, ["key"], ORDER, sums={"sum": F.col("id")}, previous=["value"]
    )
    expected = []
    for group in GROUPS:
        sums = list(accumulate(row[2] for row in group))
        lags = [None, *(row[1] for row in group[:-1])]
        expected += [
            (row[2], *window_values, sums[-1])
            for row, *window_values in zip(group, lags, sums, strict=True)
        ]
    assert_same_rows(
        result_df.select("id", "previous_value", "sum", "sum_total"), expected
    )


def test_with_position_numbers_rows_globally_without_partition_keys(table):
    ranked_df = with_position(table, [], [F.desc("id")], total="n")
    assert_same_rows(
        ranked_df.select("id", "position", "n"),
        [(id_, 2000 - id_, 2000) for id_ in range(2000)],
    )


def test_with_positions_supports_multiple_sort_orders(table):
    ranked_df = with_positions(
        table, ["key"], "id", up=F.col("value"), down=-F.col("id")
    )
    expected = []
    for group in GROUPS:
        by_value_asc, by_id_desc = (
            sorted(group, key=lambda row: (row[1] or 9, row[2])),
            sorted(group, key=lambda row: -row[2]),
        )
        expected += [
            (*row, by_value_asc.index(row) + 1, by_id_desc.index(row) + 1)
            for row in group
        ]
    assert_same_rows(ranked_df, expected)


@pytest.mark.parametrize("limit", [1, 30, 1100])
def test_top_n_per_group_with_and_without_totals(table, limit):
    expected = [
        (*row, position, len(group))
        for group in GROUPS
        for position, row in enumerate(group[:limit], 1)
    ]
    assert_same_rows(top_n_per_group(table, ["key"], ORDER, limit, total="n"), expected)
    assert_same_rows(
        top_n_per_group(table, ["key"], ORDER, limit), [row[:-1] for row in expected]
    )


def test_skewed_group_is_ranked_across_multiple_partitions(spark, configure):
    configure(CLUSTER_SCALE_SETTINGS | {"spark.sql.shuffle.partitions": "32"})
    ranked_df = with_position(
        spark.range(20_000).withColumn("key", F.lit("hot")), ["key"], ["id"]
    )
    partition_counts_df = ranked_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("position") > 0)
    )
    assert max(n_rows for _, n_rows in collect_rows(partition_counts_df)) < 20_000 / 4


def test_earliest_and_latest_per_key_sort_nulls_first(table):
    assert_same_rows(
        earliest_per_key(table, ["key"], ORDER), [group[0] for group in GROUPS]
    )
    assert_same_rows(
        latest_per_key(table, ["key"], ORDER, n=F.count("*")),
        [(*group[-1], len(group)) for group in GROUPS],
    )


def test_offset_and_cursor_pagination(spark):
    ids_df = spark.range(10)
    assert collect_rows(
        get_page_by_offset(ids_df, [F.desc("id")], page=2, page_size=3)
    ) == [(6,), (5,), (4,)]
    assert collect_rows(get_page_by_cursor(ids_df, "id", since_id=7, page_size=3)) == [
        (8,),
        (9,),
    ]
    with pytest.raises(ValueError, match="page must be"):
        get_page_by_offset(ids_df, ["id"], page=0)
