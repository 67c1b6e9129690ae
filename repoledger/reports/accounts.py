"""User and organization accounts derived from the event log, and site-wide totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repoledger.functions.json_fields import boolean, integer, text
from repoledger.operators.commits import PUSH_EVENT
from repoledger.operators.filters import is_distinct_from
from repoledger.operators.paging import PAGE_SIZE, get_page_by_cursor, page_number
from repoledger.operators.ranking import with_position
from repoledger.operators.snapshots import latest_per_key
from repoledger.scratch import checkpoint
from repoledger.sources.events import (
    DELIVERY_ORDER,
    EVENT_ORDER,
    filter_repository_events,
    read_deliveries,
    read_events,
)


def current_users(events: DataFrame) -> DataFrame:
    """Return ``user_id, login`` as of each user's latest event."""
    user_events = read_events(events, "actor_id", "actor_login", "created_at").dropna(
        subset="actor_id"
    )
    latest_login = F.max_by("actor_login", F.struct(*EVENT_ORDER))
    return user_events.groupBy(F.col("actor_id").alias("user_id")).agg(
        latest_login.alias("login")
    )


def summarize_accounts(events: DataFrame) -> DataFrame:
    """Return ``kind, account_id, login, n_logins, n_events`` per account, using its latest login."""
    parsed = read_events(
        events, "created_at", "actor_id", "actor_login", "org_id", "org_login"
    )
    stacked_accounts = F.stack(
        F.lit(2),
        F.lit("user"),
        "actor_id",
        "actor_login",
        F.lit("org"),
        "org_id",
        "org_login",
    )
    account_events = parsed.select(
        stacked_accounts.alias("kind", "account_id", "login"), *EVENT_ORDER
    ).dropna(subset="account_id")
    login_stats = account_events.groupBy("kind", "account_id", "login").agg(
        F.max(F.struct(*EVENT_ORDER)).alias("last_seen"), F.count("*").alias("n_events")
    )
    return login_stats.groupBy("kind", "account_id").agg(
        F.max_by("login", "last_seen").alias("login"),
        F.count("login").alias("n_logins"),
        F.sum("n_events").alias("n_events"),
    )


def paginate_accounts(events: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate :func:`summarize_accounts` by id within each account kind.

    ``since_id`` is the exclusive cursor that fetches the row's ``page``.
    """
    ranked = with_position(summarize_accounts(events), ["kind"], ["account_id"])
    paged = ranked.withColumn("page", page_number("position", page_size))
    last_on_page = paged.where(F.col("position") % page_size == 0)
    cursors = last_on_page.select(
        "kind", (F.col("page") + 1).alias("page"), F.col("account_id").alias("since_id")
    )
    return paged.join(cursors, ["kind", "page"], "left").select(
        "kind",
        "account_id",
        "login",
        "n_logins",
        "n_events",
        "page",
        F.zeroifnull("since_id").alias("since_id"),
    )


def list_accounts_after(
    events: DataFrame, kind: str, since_id: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the page of :func:`summarize_accounts` after ``since_id`` for one kind (``user`` or ``org``)."""
    return get_page_by_cursor(
        summarize_accounts(events).where(F.col("kind") == kind),
        "account_id",
        since_id,
        page_size,
    )


def compute_site_metrics(events: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute sixteen site-wide totals as ``metric, value`` rows.

    Each entity is counted once, in its latest state. Deleted entities are excluded.
    """
    parsed = read_events(
        filter_repository_events(events),
        "type",
        "created_at",
        "actor_id",
        "org_id",
        action=text("action"),
        fork_id=integer("forkee.id"),
        issue_number=integer("issue.number"),
        state=text("issue.state"),
        pull_number=integer("number"),
        merged=boolean("pull_request.merged"),
        comment_id=integer("comment.id"),
    )
    parsed = checkpoint(parsed)
    push_totals = _count_by_condition(parsed, total_pushes=F.col("type") == PUSH_EVENT)
    return (
        _id_totals(parsed)
        .union(push_totals)
        .union(_entity_totals(parsed))
        .union(_milestone_totals(deliveries))
    )


def _id_totals(parsed_events: DataFrame) -> DataFrame:
    id_columns = {
        "total_repos": F.col("repo_id"),
        "org_repos": F.when(F.col("org_id").isNotNull(), F.col("repo_id")),
        "fork_repos": F.when(F.col("type") == "ForkEvent", F.col("fork_id")),
        "total_users": F.col("actor_id"),
        "total_orgs": F.col("org_id"),
    }
    distinct_ids = (
        parsed_events.withColumns(id_columns)
        .unpivot([], list(id_columns), "counted_in", "id")
        .dropna()
        .distinct()
    )
    return _count_by_condition(
        distinct_ids, **{name: F.col("counted_in") == name for name in id_columns}
    )


def _entity_totals(parsed_events: DataFrame) -> DataFrame:
    event_type, state = F.col("type"), F.col("state")
    comment_types = {
        "total_issue_comments": "IssueCommentEvent",
        "total_pull_request_comments": "PullRequestReviewCommentEvent",
        "total_commit_comments": "CommitCommentEvent",
    }
    is_issue = event_type == "IssuesEvent"
    is_pull = event_type == "PullRequestEvent"
    is_comment = event_type.isin(*comment_types.values())
    snapshots = parsed_events.select(
        F.when(~is_comment, F.col("repo_id")).alias("numbered_in"),
        F.when(is_issue, F.col("issue_number"))
        .when(is_pull, F.col("pull_number"))
        .when(is_comment, F.col("comment_id"))
        .alias("id"),
        "type",
        "action",
        "state",
        "merged",
        *EVENT_ORDER,
    )
    latest = latest_per_key(
        snapshots.dropna(subset="id"), ["type", "numbered_in", "id"], EVENT_ORDER
    )
    return _count_by_condition(
        latest.where(is_distinct_from("action", "deleted")),
        total_issues=is_issue,
        open_issues=is_issue & (state == "open"),
        closed_issues=is_issue & (state == "closed"),
        total_pulls=is_pull,
        merged_pulls=is_pull & F.col("merged"),
        **{
            name: event_type == comment_type
            for name, comment_type in comment_types.items()
        },
    )


def _milestone_totals(deliveries: DataFrame) -> DataFrame:
    snapshots = read_deliveries(
        deliveries,
        "milestone",
        id=integer("milestone.id"),
        state=text("milestone.state"),
        action=text("action"),
    )
    latest = latest_per_key(
        snapshots.dropna(subset="id"), ["id"], DELIVERY_ORDER
    ).where(is_distinct_from("action", "deleted"))
    return _count_by_condition(
        latest, total_milestones=F.lit(True), open_milestones=F.col("state") == "open"
    )


def _count_by_condition(rows: DataFrame, **conditions: Column) -> DataFrame:
    """Return one ``metric, value`` row per condition with the number of matching rows."""
    counts = rows.agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    return counts.unpivot([], list(conditions), "metric", "value")
