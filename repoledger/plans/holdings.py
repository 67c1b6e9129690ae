"""Jobs that list account and team resources and report on repository access."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from repoledger.reports import access, listings
from repoledger.reports.listings import (
    OrganizationIssueFilter,
    RepositoryFilter,
    RepositoryOrder,
)
from repoledger.sources.tables import load_table


def owner_repo_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each account's repositories by type: owner, sources, forks and member."""
    filters = {
        "owner": RepositoryFilter(type="owner"),
        "sources": RepositoryFilter(type="sources", sort="pushed"),
        "forks": RepositoryFilter(type="forks", sort="created"),
        "member": RepositoryFilter(type="member"),
    }
    return listings.list_account_repositories(
        *_load_deliveries_and_events(spark, data_dir), filters
    )


def starred_repo_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user's starred repositories by name, by time starred and by latest push."""
    sort_orders = {
        "name_position": RepositoryOrder("full_name"),
        "created_position": RepositoryOrder("created"),
        "pushed_position": RepositoryOrder("pushed"),
    }
    deliveries, events = _load_deliveries_and_events(spark, data_dir)
    return listings.list_starred_repositories(events, deliveries, sort_orders)


def org_issue_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each organization's open issues, per assignee and overall, and its recently updated bugs."""
    since = datetime(2019, 7, 1, tzinfo=UTC)
    filters = {
        "assigned": OrganizationIssueFilter(),
        "open": OrganizationIssueFilter(filter="all", sort="updated"),
        "bugs": OrganizationIssueFilter(
            filter="all", state="all", labels=("bug",), since=since, sort="comments"
        ),
    }
    return listings.list_organization_issues(
        load_table(spark, data_dir, "event_store"), filters
    )


def relation_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each repository visitor is a stargazer and whether they are a collaborator."""
    visits = load_table(spark, data_dir, "traffic_hits").withColumnRenamed(
        "visitor_id", "user_id"
    )
    return access.check_relations(visits, load_table(spark, data_dir, "event_store"))


def team_repo_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each team's repositories, including those inherited from ancestor teams."""
    return access.list_team_repositories(load_table(spark, data_dir, "hook_store"))


def repo_access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users with access to each repository, how it was granted, and their highest permission."""
    return access.resolve_repository_access(
        *_load_deliveries_and_events(spark, data_dir)
    )


def _load_deliveries_and_events(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "hook_store"), load_table(
        spark, data_dir, "event_store"
    )
