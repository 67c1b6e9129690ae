"""Cross-repository listings: account repositories, starred repositories and organization issues."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repoledger.functions.text import ascii_lower
from repoledger.operators.filters import choice, is_distinct_from
from repoledger.operators.joins import join_dimension, salted_join
from repoledger.operators.paging import explode_by_request, sort_key
from repoledger.operators.ranking import with_position
from repoledger.reports.accounts import current_users
from repoledger.reports.issues import (
    ISSUE_KEY,
    IssueFilter,
    current_issues,
    extract_mentions,
)
from repoledger.reports.repositories import current_repositories, get_user_relations
from repoledger.scratch import checkpoint
from repoledger.sources.events import filter_repository_events, read_events

_SORT_COLUMNS = {
    "created": "created_at",
    "updated": "updated_at",
    "pushed": "pushed_at",
    "full_name": "full_name",
}


@dataclass(frozen=True)
class RepositoryOrder:
    """Sort options for listing repositories.

    ``sort`` is ``created``, ``updated``, ``pushed`` or ``full_name``. By default, names sort
    ascending and timestamps descending. Nulls sort last, and ties are broken by ascending id.
    """

    sort: str = "full_name"
    direction: str | None = None

    def sort_key(self) -> Column:
        """Return a struct sort key with one populated field.

        Strings cannot be negated, so ascending and descending name sorts use separate fields.
        """
        column = choice("sort", self.sort, _SORT_COLUMNS)
        if column == "full_name":
            field_by_direction = {"asc": "rising_name", "desc": "falling_name"}
            field_values = {
                choice("direction", self.direction or "asc", field_by_direction): F.col(
                    column
                )
            }
        else:
            field_values = {
                "time": sort_key(F.unix_micros(column), self.direction or "desc")
            }
        field_types = {
            "time": "bigint",
            "rising_name": "string",
            "falling_name": "string",
        }
        return F.struct(
            *(
                field_values.get(name, F.lit(None)).cast(field_types[name]).alias(name)
                for name in field_types
            )
        )


@dataclass(frozen=True)
class RepositoryFilter(RepositoryOrder):
    """Filter and sort options for listing an account's repositories.

    ``type`` is ``all``, ``owner``, ``member`` (collaborator on another account's repository), or
    a subset of the owned repositories: ``public``, ``private``, ``forks`` or ``sources``.
    """

    type: str = "owner"

    def condition(self) -> Column:
        """Return the predicate that selects matching repositories."""
        is_owner = F.col("is_own")
        conditions = {
            "all": F.lit(True),
            "owner": is_owner,
            "member": ~is_owner,
            "public": is_owner & is_distinct_from("is_private", True),
            "private": is_owner & F.col("is_private"),
            "forks": is_owner & F.col("is_fork"),
            "sources": is_owner & is_distinct_from("is_fork", True),
        }
        return choice("type", self.type, conditions)


@dataclass(frozen=True)
class OrganizationIssueFilter(IssueFilter):
    """An :class:`IssueFilter` that also filters by the user's role in the issue.

    ``filter`` is ``assigned``, ``created``, ``mentioned``, ``subscribed``, or ``all`` for one list
    per organization with ``user_id`` 0.
    """

    filter: str = "assigned"


def list_account_repositories(
    deliveries: DataFrame, events: DataFrame, requests: Mapping[str, RepositoryFilter]
) -> DataFrame:
    """Filter and rank current repositories per named request and account (user or organization)."""
    output_columns = ("full_name", "owner_type", "created_at", "pushed_at")
    repositories = checkpoint(
        current_repositories(
            deliveries,
            *output_columns,
            "updated_at",
            "owner_id",
            "is_fork",
            "is_private",
        )
    )
    collaborators = get_user_relations(events, ["collaborator"]).selectExpr(
        "repo_id", "user_id AS account_id"
    )
    is_owner = F.col("account_id").eqNullSafe(F.col("owner_id"))
    account_repositories = (
        join_dimension(collaborators, repositories, ["repo_id"], "inner")
        .where(~is_owner)
        .unionByName(repositories.withColumn("account_id", F.col("owner_id")))
        .dropna(subset="account_id")
        .withColumn("is_own", is_owner)
    )
    request_specs = {
        name: (request.condition(), request.sort_key())
        for name, request in requests.items()
    }
    ranked = _rank_per_request(
        explode_by_request(account_repositories, request_specs), "account_id"
    )
    return ranked.select(
        "request", "account_id", "repo_id", "position", "total_count", *output_columns
    )


def list_starred_repositories(
    events: DataFrame,
    deliveries: DataFrame,
    orders: Mapping[str, RepositoryOrder] | None = None,
) -> DataFrame:
    """Return each user's starred repositories, with one position column per named sort order.

    Here ``created`` sorts by when the repository was starred. Deleted repositories are excluded.
    Repositories missing from ``deliveries`` fall back to the name in the star's latest event.
    """
    orders = orders or {"position": RepositoryOrder()}
    star_events = read_events(
        filter_repository_events(events),
        "actor_id",
        "created_at",
        "repo_name",
        types=["WatchEvent"],
    )
    stars = (
        star_events.dropna(subset="actor_id")
        .groupBy(F.col("actor_id").alias("user_id"), "repo_id")
        .agg(
            F.min("created_at").alias("created_at"),
            F.max_by("repo_name", "event_id").alias("seen_as"),
        )
    )
    repositories = current_repositories(
        deliveries, "full_name", "pushed_at", "updated_at", with_gone=True
    )
    full_name = F.when(F.col("is_gone").isNull(), F.col("seen_as")).otherwise(
        F.col("full_name")
    )
    starred_repositories = (
        join_dimension(stars, repositories, ["repo_id"])
        .where(is_distinct_from("is_gone", True))
        .withColumn("full_name", full_name)
    )
    request_specs = {
        column: (F.lit(True), order.sort_key()) for column, order in orders.items()
    }
    position_columns = (
        F.max(F.when(F.col("request") == column, F.col("position"))).alias(column)
        for column in orders
    )
    return (
        _rank_per_request(
            explode_by_request(starred_repositories, request_specs), "user_id"
        )
        .groupBy(
            "user_id",
            "repo_id",
            "full_name",
            F.col("created_at").alias("starred_at"),
            "pushed_at",
        )
        .agg(*position_columns)
    )


def list_organization_issues(
    events: DataFrame,
    requests: Mapping[str, OrganizationIssueFilter],
    subscriptions: DataFrame | None = None,
) -> DataFrame:
    """Filter and rank current issues across repositories, per named request, organization and user.

    ``subscriptions`` holds the ``user_id, repo_id`` pairs required by the ``subscribed`` filter.
    Nulls sort last, and ties are broken by ascending repository id, then descending issue number.
    """
    fields = {"org_id", "title", "creator_id", "assignee_id", "assignee_ids"}
    for request in requests.values():
        fields |= request.fields() | (
            {"body"} if request.filter == "mentioned" else set()
        )
    issues = current_issues(events, *sorted(fields)).dropna(subset="org_id")
    request_specs = {
        name: (request.condition(), request.sort_key())
        for name, request in requests.items()
    }
    matched = checkpoint(explode_by_request(issues, request_specs))
    partition_keys = ("request", "org_id", "user_id")
    request_dfs = (
        _expand_by_user_role(
            matched.where(F.col("request") == name),
            request.filter,
            events,
            subscriptions,
        )
        .select(*partition_keys, *ISSUE_KEY, "sort_key", "title", "state")
        .dropna(subset="user_id")
        for name, request in requests.items()
    )
    order_by = [F.asc_nulls_last("sort_key"), "repo_id", F.desc("number")]
    ranked = with_position(
        reduce(DataFrame.union, request_dfs), partition_keys, order_by
    )
    return ranked.select(*partition_keys, *ISSUE_KEY, "position", "title", "state")


def _expand_by_user_role(
    issues: DataFrame, role: str, events: DataFrame, subscriptions: DataFrame | None
) -> DataFrame:
    """Expand each issue to one row per ``user_id`` with the given role."""
    if role == "subscribed":
        if subscriptions is None:
            raise ValueError("the filter subscribed needs a table of subscriptions")
        return salted_join(
            issues, subscriptions.select("user_id", "repo_id").distinct(), ["repo_id"]
        )
    if role == "mentioned":
        mentions = issues.withColumn(
            "login", F.explode(F.array_distinct(extract_mentions("body")))
        )
        return join_dimension(
            mentions,
            current_users(events).withColumn("login", ascii_lower("login")),
            ["login"],
            "inner",
        )
    assignee_ids = F.concat(
        F.array("assignee_id"), F.coalesce("assignee_ids.id", F.array())
    )
    user_id_by_role = {
        "assigned": F.explode(F.array_distinct(assignee_ids)),
        "created": F.col("creator_id"),
        "all": F.lit(0).cast("bigint"),
    }
    return issues.withColumn(
        "user_id",
        choice(
            "filter", role, user_id_by_role | dict.fromkeys(["mentioned", "subscribed"])
        ),
    )


def _rank_per_request(repositories: DataFrame, partition_key: str) -> DataFrame:
    order_by = [
        F.asc_nulls_last("sort_key.time"),
        F.asc_nulls_last("sort_key.rising_name"),
        F.desc_nulls_last("sort_key.falling_name"),
        "repo_id",
    ]
    return with_position(
        repositories, ["request", partition_key], order_by, total="total_count"
    )
