"""Discovery jobs: search, trends, and similar and recommended repositories."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from repoledger.models import recommendations
from repoledger.reports import networks, search, stars
from repoledger.reports.saved_searches import run_saved_searches
from repoledger.reports.search_strings import run_searches, build_search_items
from repoledger.scratch import new_scratch_path
from repoledger.sources.tables import load_table

STAR_TRAINING_CUTOFF = datetime(2019, 10, 1, tzinfo=UTC)

SAVED_SEARCHES = (
    "cache timeout",
    "cache is:repository stars:>=1 -fork:true",
    "fix cache -revert is:commit created:>=2019-07-01",
    "timeout is:issue state:open label:bug",
    '"cache timeout" is:issue comments:1..20',
    "cache is:open pushed:>=2019-01-01",
    "dev is:user",
    "cache is:label",
)


def search_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits whose message contains the words "cache" and "timeout", best match first."""
    return search.find_commits(
        load_table(spark, data_dir, "event_store"), ["cache", "timeout"]
    )


def search_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find open issues whose title or body contains the words "cache" and "timeout", best match first."""
    return search.find_issues(
        load_table(spark, data_dir, "event_store"), ["cache", "timeout"], state="open"
    )


def search_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find starred non-fork repositories with the word "cache" in their name or description, most starred first."""
    return search.find_repositories(
        load_table(spark, data_dir, "hook_store"), ["cache"], min_stars=1, sort="stars"
    )


def search_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose current login contains the substring "mi", best match first."""
    return search.find_users(load_table(spark, data_dir, "event_store"), "mi")


def search_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each repository's labels whose name or description contains the word "cache"."""
    return search.find_labels(load_table(spark, data_dir, "hook_store"), ["cache"])


def search_query_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run saved query strings that mix keywords and qualifiers, and rank the results by relevance."""
    items = build_search_items(
        load_table(spark, data_dir, "event_store"),
        load_table(spark, data_dir, "hook_store"),
    )
    return run_searches(items, SAVED_SEARCHES)


def saved_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of results and the total hit count for each search saved by a user."""
    events, deliveries, searches = (
        load_table(spark, data_dir, name)
        for name in ("event_store", "hook_store", "saved_searches")
    )
    return run_saved_searches(build_search_items(events, deliveries), searches)


def trending_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten repositories by stars gained over a trailing seven-day window."""
    return stars.rank_trending_repositories(load_table(spark, data_dir, "event_store"))


def co_starred_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each repository's ten most similar repositories by stargazer overlap."""
    return stars.find_co_starred_repositories(
        stars.get_stars(load_table(spark, data_dir, "event_store"))
    )


def repo_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repository's PageRank in the graph of user pushes, stars, forks and pull requests."""
    return networks.compute_repository_pagerank(
        load_table(spark, data_dir, "event_store")
    )


def star_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on stars before the cutoff and recommend ten repositories to each user."""
    events = load_table(spark, data_dir, "event_store")
    return recommendations.backtest(
        events, STAR_TRAINING_CUTOFF, new_scratch_path(spark, "star-model")
    ).predictions
