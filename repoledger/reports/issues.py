"""Reports on issues, issue comments, timelines and milestones."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repoledger.functions.json_fields import (
    boolean,
    integer,
    object_array,
    has_object,
    text,
    timestamp,
)
from repoledger.functions.text import ascii_lower, normalize_keyword
from repoledger.operators.commits import MAX_COMMITS_PER_PUSH, explode_commits
from repoledger.operators.filters import (
    all_of,
    choice,
    columns_equal,
    is_distinct_from,
    in_range,
)
from repoledger.operators.joins import join_dimension
from repoledger.operators.paging import explode_by_request, sort_key
from repoledger.operators.ranking import with_position, with_positions
from repoledger.operators.snapshots import latest_per_key
from repoledger.sources.events import (
    DELIVERY_ORDER,
    ENVELOPE_FIELDS,
    EVENT_ORDER,
    filter_repository_events,
    read_deliveries,
    read_events,
)

ISSUE_KEY = ("repo_id", "number")

COMMENT_TYPES = {
    "issue": "IssueCommentEvent",
    "pull_request": "PullRequestReviewCommentEvent",
    "commit": "CommitCommentEvent",
}

_ISSUE_FIELDS = {
    "title": text("title"),
    "body": text("body"),
    "state": text("state"),
    "comments": integer("comments"),
    "creator": text("user.login"),
    "creator_id": integer("user.id"),
    "opened_at": timestamp("created_at"),
    "updated_at": timestamp("updated_at"),
    "labels": object_array("labels", name=text("name")),
    "has_assignee": has_object("assignee"),
    "assignee": text("assignee.login"),
    "assignees": object_array("assignees", login=text("login")),
    "assignee_id": integer("assignee.id"),
    "assignee_ids": object_array("assignees", id=integer("id")),
    "has_milestone": has_object("milestone"),
    "milestone": integer("milestone.number"),
}

_MENTION_PATTERN = r"(?<![A-Za-z0-9])@([A-Za-z0-9-]+)"
_REFERENCE_PATTERN = r"#([0-9]{1,18})(?![0-9])"
_CLOSING_REFERENCE_PATTERN = (
    rf"(?i)(?<![A-Za-z0-9])(?:fixes|closes) {_REFERENCE_PATTERN}"
)


@dataclass(frozen=True)
class IssueFilter:
    """Filter and sort options for listing issues.

    ``state`` may be ``all``. An issue must have every label in ``labels``. ``milestone`` (a number)
    and ``assignee`` also accept ``none`` and ``*``. ``since`` filters on ``updated_at``.
    ``sort`` is ``created``, ``updated`` or ``comments``.
    """

    state: str = "open"
    labels: tuple[str, ...] = ()
    milestone: int | str | None = None
    assignee: str | None = None
    creator: str | None = None
    mentioned: str | None = None
    since: datetime | None = None
    sort: str = "created"
    direction: str = "desc"

    def fields(self) -> set[str]:
        """Return the issue fields that the filter condition and sort key may reference."""
        relation_fields = {"assignee", "has_assignee", "milestone", "has_milestone"}
        base_fields = {
            "state",
            "labels",
            "creator",
            "comments",
            "opened_at",
            "updated_at",
            *relation_fields,
        }
        return base_fields if self.mentioned is None else base_fields | {"body"}

    def condition(self) -> Column:
        """Return the predicate that selects matching issues."""
        conditions = [
            columns_equal(
                state=None if self.state == "all" else self.state, creator=self.creator
            ),
            in_range("updated_at", self.since),
            _match_optional_field("milestone", self.milestone),
            _match_optional_field("assignee", self.assignee),
            *(F.array_contains("labels.name", label) for label in self.labels),
        ]
        if self.mentioned is not None:
            conditions.append(
                F.array_contains(
                    extract_mentions("body"), normalize_keyword(self.mentioned)
                )
            )
        return all_of(conditions)

    def sort_key(self) -> Column:
        """Return an integer key that gives the requested order when sorted ascending."""
        sort_columns = {
            "created": F.unix_micros("opened_at"),
            "updated": F.unix_micros("updated_at"),
            "comments": F.col("comments"),
        }
        return sort_key(choice("sort", self.sort, sort_columns), self.direction)


def get_latest_issue_snapshots(events: DataFrame, *fields: str) -> DataFrame:
    """Return the given fields from each issue's latest event, with that event's timestamp and id.

    ``is_listed`` is false if that event deleted the issue or the issue is a pull request. ``fields``
    may include the underlying flags, ``is_deleted`` and ``is_pull``, and the event's ``org_id``.
    """
    snapshots = read_events(
        filter_repository_events(events),
        *(name for name in ("created_at", *fields) if name in ENVELOPE_FIELDS),
        types=["IssuesEvent", "IssueCommentEvent"],
        action=text("action"),
        number=integer("issue.number"),
        is_pull=has_object("issue.pull_request"),
        **{
            name: _ISSUE_FIELDS[name].under("issue")
            for name in fields
            if name in _ISSUE_FIELDS
        },
    ).withColumn("is_deleted", F.expr("type = 'IssuesEvent' AND action <=> 'deleted'"))
    is_listed = ~F.col("is_pull") & ~F.col("is_deleted")
    valid_snapshots = snapshots.dropna(subset="number").select(
        *ISSUE_KEY, *fields, *EVENT_ORDER, is_listed.alias("is_listed")
    )
    return latest_per_key(valid_snapshots, ISSUE_KEY, EVENT_ORDER)


def current_issues(events: DataFrame, *fields: str) -> DataFrame:
    """Return ``repo_id, number`` and the given fields for every non-deleted issue."""
    return (
        get_latest_issue_snapshots(events, *fields)
        .where("is_listed")
        .select(*ISSUE_KEY, *fields)
    )


def list_issues(events: DataFrame, requests: Mapping[str, IssueFilter]) -> DataFrame:
    """Filter and rank issues per named request and repository.

    Nulls sort last, and ties are broken by descending issue number.
    """
    fields = {"title"}.union(*(request.fields() for request in requests.values()))
    issues = current_issues(events, *sorted(fields))
    output_columns = ("title", "state", "comments", "creator")
    request_specs = {
        name: (request.condition(), request.sort_key())
        for name, request in requests.items()
    }
    matched = explode_by_request(issues, request_specs).select(
        "request", *ISSUE_KEY, "sort_key", *output_columns
    )
    ranked = with_position(
        matched,
        ["request", "repo_id"],
        [F.asc_nulls_last("sort_key"), F.desc("number")],
    )
    return ranked.select("request", *ISSUE_KEY, "position", *output_columns)


def build_issue_inboxes(events: DataFrame) -> DataFrame:
    """Return the open issues each user created, is assigned to or is mentioned in, by lowercase ``login``."""
    issues = current_issues(
        events, "state", "title", "body", "creator", "assignee", "assignees"
    )
    assignees = F.concat(F.array("assignee"), F.coalesce("assignees.login", F.array()))
    logins_by_role = {
        "created": F.array(ascii_lower("creator")),
        "assigned": F.transform(assignees, lambda login: ascii_lower(login)),
        "mentioned": F.coalesce(extract_mentions("body"), F.array()),
    }
    issue_roles = (
        issues.where(F.col("state") == "open")
        .withColumns(logins_by_role)
        .unpivot([*ISSUE_KEY, "title"], list(logins_by_role), "role", "logins")
    )
    participants = issue_roles.withColumn("login", F.explode("logins")).dropna(
        subset="login"
    )
    role_flags = [
        F.bool_or(F.col("role") == role).alias(role) for role in logins_by_role
    ]
    return (
        participants.groupBy("login", *ISSUE_KEY, "title")
        .agg(*role_flags)
        .select("login", *ISSUE_KEY, *logins_by_role, "title")
    )


def timelines(events: DataFrame) -> DataFrame:
    """Return the events of each issue and pull request, numbered chronologically by ``seq``."""
    comment_types = (COMMENT_TYPES["issue"], COMMENT_TYPES["pull_request"])
    parsed_events = read_events(
        filter_repository_events(events),
        "created_at",
        "actor_login",
        types=["IssuesEvent", "PullRequestEvent", *comment_types],
        action=text("action"),
        issue_number=integer("issue.number"),
        pull_number=integer("number"),
        reviewed_number=integer("pull_request.number"),
        merged=boolean("pull_request.merged"),
        label=text("label.name"),
        assignee=text("assignee.login"),
    )
    event_type = F.col("type")
    action = F.col("action")
    number = (
        F.when(event_type == "PullRequestEvent", F.col("pull_number"))
        .when(event_type == COMMENT_TYPES["pull_request"], F.col("reviewed_number"))
        .otherwise(F.col("issue_number"))
    )
    event_name = (
        F.when(event_type.isin(*comment_types) & (action == "created"), "commented")
        .when(event_type.isin(*comment_types), F.concat(F.lit("comment_"), action))
        .when(
            (event_type == "PullRequestEvent") & (action == "closed") & F.col("merged"),
            "merged",
        )
        .otherwise(action)
    )
    output_columns = ("event_name", "actor_login", "created_at", "label", "assignee")
    normalized_events = parsed_events.withColumns(
        {"number": number, "event_name": event_name}
    )
    entries = normalized_events.dropna(subset="number").select(
        "event_id", *ISSUE_KEY, *output_columns
    )
    ordered = with_position(entries, ISSUE_KEY, EVENT_ORDER, "seq")
    return ordered.select("event_id", *ISSUE_KEY, "seq", *output_columns)


def list_comments(
    events: DataFrame,
    kind: str | None = None,
    since: datetime | None = None,
    sort: str = "created",
    direction: str = "asc",
) -> DataFrame:
    """Return non-deleted comments with their reaction counts, ranked per repository and kind.

    ``kind`` is a key of :data:`COMMENT_TYPES`, ``since`` filters on ``updated_at``, and ``sort``
    is ``created`` or ``updated``.
    """
    sort_column = choice(
        "sort", sort, {"created": "created_at", "updated": "updated_at"}
    )
    sort_fn = choice("direction", direction, {"asc": F.asc, "desc": F.desc})
    snapshots = read_events(
        filter_repository_events(events),
        "created_at",
        types=(
            [choice("kind", kind, COMMENT_TYPES)]
            if kind
            else list(COMMENT_TYPES.values())
        ),
        action=text("action"),
        comment_id=integer("comment.id"),
        issue=integer("issue.number"),
        pull_request=integer("pull_request.number"),
        commit=text("comment.commit_id"),
        user_login=text("comment.user.login"),
        body=text("comment.body"),
        written_at=timestamp("comment.created_at"),
        updated_at=timestamp("comment.updated_at"),
        reactions=integer("comment.reactions.total_count"),
        plus_one=integer("comment.reactions.+1"),
    )
    latest = latest_per_key(
        snapshots.dropna(subset="comment_id"), ["comment_id", "type"], EVENT_ORDER
    )
    kind_conditions = {
        name: F.col("type") == event_type for name, event_type in COMMENT_TYPES.items()
    }
    kind_exprs = (
        F.when(condition, name) for name, condition in kind_conditions.items()
    )
    subject_exprs = (
        F.when(condition, F.col(name).cast("string"))
        for name, condition in kind_conditions.items()
    )
    comments = latest.where(
        is_distinct_from("action", "deleted") & in_range("updated_at", since)
    ).select(
        F.coalesce(*kind_exprs).alias("kind"),
        "comment_id",
        "repo_id",
        F.coalesce(*subject_exprs).alias("subject"),
        "user_login",
        "body",
        F.col("written_at").alias("created_at"),
        "updated_at",
        *(F.zeroifnull(name).alias(name) for name in ("reactions", "plus_one")),
    )
    return with_position(
        comments, ["repo_id", "kind"], [sort_fn(sort_column), sort_fn("comment_id")]
    )


def list_milestones(deliveries: DataFrame, state: str = "open") -> DataFrame:
    """Return milestones in ``state`` (or ``all``), ranked per repository by due date and by completeness."""
    snapshots = read_deliveries(
        deliveries,
        "milestone",
        action=text("action"),
        milestone_id=integer("milestone.id"),
        state=text("milestone.state"),
        title=text("milestone.title"),
        due_on=timestamp("milestone.due_on"),
        open_issues=integer("milestone.open_issues"),
        closed_issues=integer("milestone.closed_issues"),
    )
    latest = latest_per_key(
        snapshots.dropna(subset=["repo_id", "milestone_id"]),
        ["milestone_id"],
        DELIVERY_ORDER,
    )
    closed_count = F.col("closed_issues").cast("double")
    matches_state = columns_equal(state=None if state == "all" else state)
    output_columns = (
        "milestone_id",
        "repo_id",
        "title",
        "due_on",
        "open_issues",
        "closed_issues",
    )
    completeness = F.try_divide(
        closed_count, closed_count + F.col("open_issues")
    ).alias("completeness")
    milestones = latest.where(
        is_distinct_from("action", "deleted") & matches_state
    ).select(*output_columns, completeness)
    return with_positions(
        milestones,
        ["repo_id"],
        "milestone_id",
        due_position=F.col("due_on"),
        completeness_position=F.col("completeness"),
    )


def extract_issue_references(
    events: DataFrame, max_commits: int | None = MAX_COMMITS_PER_PUSH
) -> DataFrame:
    """Extract ``#number`` references from commit messages, with a ``closes`` flag and the target type."""
    commits = explode_commits(
        filter_repository_events(events),
        "sha",
        "message",
        "created_at",
        max_commits=max_commits,
    )
    candidate_commits = commits.where(
        F.col("sha").isNotNull() & F.col("message").contains("#")
    )
    patterns = {"refers": _REFERENCE_PATTERN, "closes": _CLOSING_REFERENCE_PATTERN}
    matches = candidate_commits.withColumns(
        {
            ref_type: F.regexp_extract_all("message", F.lit(pattern))
            for ref_type, pattern in patterns.items()
        }
    )
    references = (
        matches.unpivot(
            ["repo_id", "sha", "created_at"], list(patterns), "how", "numbers"
        )
        .withColumn("number", F.explode(F.col("numbers").cast("array<bigint>")))
        .groupBy("repo_id", "sha", "number")
        .agg(
            F.bool_or(F.col("how") == "closes").alias("closes"),
            F.min("created_at").alias("first_pushed_at"),
        )
    )

    target_events = read_events(
        filter_repository_events(events),
        types=["PullRequestEvent", "IssuesEvent"],
        pull=integer("number"),
        issue=integer("issue.number"),
    )
    is_pull = F.col("type") == "PullRequestEvent"
    number = F.when(is_pull, F.col("pull")).otherwise(F.col("issue"))
    targets = target_events.groupBy("repo_id", number.alias("number")).agg(
        F.bool_or(is_pull).alias("is_pull")
    )
    target_type = (
        F.when(F.col("is_pull"), "pull")
        .when(~F.col("is_pull"), "issue")
        .otherwise("unknown")
    )
    return join_dimension(references, targets, ISSUE_KEY).select(
        *references.columns, target_type.alias("target")
    )


def extract_mentions(body: str) -> Column:
    return F.regexp_extract_all(ascii_lower(body), F.lit(_MENTION_PATTERN))


def _match_optional_field(name: str, filter_value: int | str | None) -> Column:
    if filter_value == "none":
        return ~F.col(f"has_{name}")
    if filter_value == "*":
        return F.col(f"has_{name}")
    return columns_equal(**{name: filter_value})
