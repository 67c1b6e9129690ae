"""Tests for physical plan properties that determine performance at scale."""

from __future__ import annotations

import re

import pytest

from repoledger.operators.commits import count_daily_from_events
from repoledger.plans import activity, get_all_jobs, collaboration, warehousing
from repoledger.reports.feeds import account_feeds
from repoledger.reports.issues import timelines
from repoledger.reports.repositories import current_refs
from repoledger.sources.tables import load_table
from repoledger.warehouse.loading import import_events
from repoledger.warehouse.store import Warehouse
from tests.building import (
    CLUSTER_SCALE_SETTINGS,
    get_executed_plan,
    push,
    make_events_df,
)
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture(autouse=True)
def full_plans(configure):
    configure(CLUSTER_SCALE_SETTINGS | {"spark.sql.maxMetadataStringLength": "1000"})


@pytest.fixture
def all_plans(spark, monkeypatch):
    """Return a ``get_executed_plan`` wrapper that prepends the plans of the test's earlier checkpoints."""
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", record_plan_and_checkpoint)
    return lambda df: "".join([*plans, get_executed_plan(df)])


def test_daily_counts_parse_once_and_shuffle_once(spark, small_dir):
    plan = get_executed_plan(warehousing.daily_master_commits(spark, small_dir))
    assert (
        plan.count("from_json"),
        plan.count("Exchange"),
        plan.count("FileScan"),
    ) == (1, 1, 1)
    assert "partial_sum" in plan


@pytest.mark.parametrize(
    "job",
    [
        "event_decode",
        "webhook_payload",
        "webhook_verify",
        "received_feed",
        "co_starred_repos",
        "trending_repos",
    ],
)
def test_jobs_avoid_python_udfs_non_equi_joins_and_single_partition_shuffles(
    spark, small_dir, all_plans, job
):
    plan = all_plans(get_all_jobs()[job](spark, small_dir))
    assert not any(
        operator in plan
        for operator in (
            "Python",
            "Pandas",
            "NestedLoop",
            "Cartesian",
            "SinglePartition",
        )
    )


@pytest.mark.parametrize("job", ["account_event_feed", "network_feed"])
def test_first_page_limit_is_applied_before_shuffle(spark, small_dir, job):
    plan = get_executed_plan(get_all_jobs()[job](spark, small_dir))
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*100, Partial", plan
    )


def test_filters_are_pushed_down_to_scan(spark, small_dir):
    assert "EqualTo(event_name,status)" in get_executed_plan(
        collaboration.combined_status(spark, small_dir)
    )
    assert "GreaterThanOrEqual(ts," in get_executed_plan(
        activity.traffic_series(spark, small_dir)
    )


def test_late_event_detection_does_not_shuffle_events(spark, small_dir):
    assert "hashpartitioning" not in get_executed_plan(
        warehousing.late_events(spark, small_dir)
    )


@pytest.mark.parametrize(
    "report", [account_feeds, current_refs, timelines, count_daily_from_events]
)
def test_reports_match_on_warehouse_and_raw_events(spark, odd_dir, tmp_path, report):
    events_df = load_table(spark, odd_dir, "event_store")
    warehouse = Warehouse(spark, str(tmp_path))
    import_events(warehouse, events_df)
    assert_same_rows(report(warehouse.events.read()), collect_rows(report(events_df)))


def test_warehouse_feeds_prune_raw_json_column(spark, tmp_path, all_plans):
    warehouse = Warehouse(spark, str(tmp_path))
    import_events(warehouse, make_events_df(spark, push(1)))
    assert "data:string" not in all_plans(account_feeds(warehouse.events.read()))
