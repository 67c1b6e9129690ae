"""Jobs on the state, history and statistics of repositories."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from repoledger.reports import history, networks, repositories, statistics
from repoledger.sources.tables import load_table

STATISTICS_AS_OF = datetime(2019, 12, 29, tzinfo=UTC)


def repository_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current record for each repository."""
    return repositories.current_repositories(
        load_table(spark, data_dir, "hook_store"),
        "full_name",
        "owner_login",
        "description",
        "language",
        "default_branch",
        "is_fork",
        "stargazers_count",
        "created_at",
    )


def entity_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current record for each label, team, project, column, card, installation, deploy key and page build."""
    return repositories.current_entities(load_table(spark, data_dir, "hook_store"))


def repo_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users who starred, forked or collaborate on each repository, with each relation's start time."""
    return repositories.get_user_relations(load_table(spark, data_dir, "event_store"))


def repo_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each repository's name history with validity intervals."""
    return repositories.build_name_history(load_table(spark, data_dir, "event_store"))


def ref_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each repository's current branches and tags."""
    return repositories.current_refs(load_table(spark, data_dir, "event_store"))


def release_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each repository's current releases with their assets, and identify its latest full release."""
    return repositories.list_releases_with_assets(
        load_table(spark, data_dir, "event_store")
    )


def fork_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each repository's direct forks by age and by watcher count."""
    return repositories.list_direct_forks(load_table(spark, data_dir, "event_store"))


def fork_network_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the root repository of each fork's network, at any depth."""
    return networks.build_fork_networks(load_table(spark, data_dir, "event_store"))


def shared_commit_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repositories by shared commits to detect forks and mirrors that have no fork event."""
    return networks.group_by_shared_commits(load_table(spark, data_dir, "event_store"))


def branch_commit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each repository's commits on master, most recently pushed first."""
    return history.get_branch_history(load_table(spark, data_dir, "event_store"))


def push_head_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the SHA and message of each push's head commit."""
    return history.extract_head_commits(load_table(spark, data_dir, "event_store"))


def commit_path_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the commits on master that changed each file."""
    return history.get_path_history(load_table(spark, data_dir, "hook_store"))


def contributor_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each repository's commit authors by contribution count."""
    return statistics.rank_contributors(load_table(spark, data_dir, "event_store"))


def contributor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly commits, added lines and deleted lines per contributor and repository."""
    return statistics.weekly_contributor_stats(
        load_table(spark, data_dir, "event_store")
    )


def commit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each repository's commits over the last year by week and weekday."""
    return statistics.commits_by_weekday(
        load_table(spark, data_dir, "event_store"), STATISTICS_AS_OF
    )


def code_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count added and deleted lines per repository and week."""
    return statistics.weekly_line_changes(load_table(spark, data_dir, "event_store"))


def participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's 52 weekly commit counts, for all contributors and for its owner."""
    return statistics.owner_participation(
        load_table(spark, data_dir, "event_store"), STATISTICS_AS_OF
    )


def punch_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each repository's commits by weekday and hour."""
    return statistics.commits_by_hour_of_week(
        load_table(spark, data_dir, "event_store")
    )


def repo_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count commits, users, stars, issues, merges and views per repository and month."""
    events = load_table(spark, data_dir, "event_store")
    return statistics.monthly_report(
        events, load_table(spark, data_dir, "traffic_hits")
    )
