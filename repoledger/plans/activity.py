"""Jobs for feeds, accounts, traffic and site-wide metrics."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from repoledger.reports import accounts, estimates, feeds, traffic
from repoledger.scratch import new_scratch_path
from repoledger.sources.tables import load_table

TRAFFIC_AS_OF = datetime(2020, 1, 1, tzinfo=UTC)


def site_event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent public events across the site."""
    return feeds.get_feed_page(load_table(spark, data_dir, "event_store"))


def repo_event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's complete event feed, newest first, in pages of 100."""
    return feeds.build_repository_feeds(load_table(spark, data_dir, "event_store"))


def account_event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of public activity for each organization and user."""
    return feeds.account_feeds(load_table(spark, data_dir, "event_store"))


def received_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of other users' events in the repositories each user follows."""
    followed_repos = feeds.get_followed_repositories(
        load_table(spark, data_dir, "repo_subscriptions")
    )
    return feeds.build_received_feeds(
        load_table(spark, data_dir, "event_store"), followed_repos
    )


def network_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of public events for each fork network."""
    return feeds.build_network_feeds(load_table(spark, data_dir, "event_store"))


def account_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all users and organizations with their current login, using keyset pagination on id."""
    return accounts.paginate_accounts(load_table(spark, data_dir, "event_store"))


def site_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repositories, pushes, accounts, issues, pull requests, milestones and comments site-wide."""
    return accounts.compute_site_metrics(
        load_table(spark, data_dir, "event_store"),
        load_table(spark, data_dir, "hook_store"),
    )


def traffic_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, clones and unique visitors over the last 14 days, by day, by week and overall."""
    return traffic.hits_over_time(
        load_table(spark, data_dir, "traffic_hits"), TRAFFIC_AS_OF
    )


def traffic_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's top 10 referrers and paths over the last 14 days."""
    return traffic.top_referrers_and_paths(
        load_table(spark, data_dir, "traffic_hits"), TRAFFIC_AS_OF
    )


def approx_traffic_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily visitor sketches and use them to estimate unique visitors per rolling 14-day window."""
    daily_sketches = traffic.daily_visitor_summaries(
        load_table(spark, data_dir, "traffic_hits")
    )
    sketch_path = new_scratch_path(spark, "visitor-summaries")
    daily_sketches.write.parquet(sketch_path)
    return traffic.rolling_unique_visitors(
        spark.read.schema(daily_sketches.schema).parquet(sketch_path)
    )


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate site-wide counts of active users, repositories and commits, per month and overall."""
    return estimates.estimate_active_counts(load_table(spark, data_dir, "event_store"))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the repositories and users, such as bots, that account for at least 0.5% of all events."""
    return estimates.find_heavy_hitters(load_table(spark, data_dir, "event_store"))
