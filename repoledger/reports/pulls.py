"""Reports on pull requests, reviews and merge readiness."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repoledger.functions.json_fields import (
    boolean,
    integer,
    array_length,
    text,
    timestamp,
)
from repoledger.functions.text import ascii_lower
from repoledger.operators.filters import choice, columns_equal, is_distinct_from
from repoledger.operators.joins import join_dimension
from repoledger.operators.paging import explode_by_request, sort_key
from repoledger.operators.ranking import descending_sort_key, with_position
from repoledger.operators.snapshots import latest_per_key
from repoledger.reports.builds import combine_commit_statuses
from repoledger.sources.events import (
    DELIVERY_ORDER,
    EVENT_ORDER,
    filter_repository_events,
    read_deliveries,
    read_events,
)

PULL_KEY = ("repo_id", "number")

APPROVED = "approved"
CHANGES_REQUESTED = "changes_requested"

_PULL_FIELDS = {
    "pull_id": integer("id"),
    "state": text("state"),
    "title": text("title"),
    "body": text("body"),
    "user_id": integer("user.id"),
    "user_login": text("user.login"),
    "author_association": text("author_association"),
    "draft": boolean("draft"),
    "merged": boolean("merged"),
    "mergeable": boolean("mergeable"),
    "comments": integer("comments"),
    "n_commits": integer("commits"),
    "additions": integer("additions"),
    "deletions": integer("deletions"),
    "changed_files": integer("changed_files"),
    "head_label": text("head.label"),
    "head_sha": text("head.sha"),
    "base_ref": text("base.ref"),
    "base_repo_id": integer("base.repo.id"),
    "opened_at": timestamp("created_at"),
    "updated_at": timestamp("updated_at"),
    "merged_at": timestamp("merged_at"),
    "n_labels": array_length("labels"),
}


@dataclass(frozen=True)
class PullFilter:
    """Filter and sort options for listing pull requests.

    ``state`` may be ``all``, and ``head`` is ``user:ref``. ``sort`` is ``created``, ``updated``,
    ``popularity`` (comment count) or ``long-running`` (age). ``direction`` defaults to descending
    for ``created`` and to ascending otherwise.
    """

    state: str = "open"
    head: str | None = None
    base: str | None = None
    sort: str = "created"
    direction: str | None = None

    def condition(self) -> Column:
        """Return the predicate that selects matching pull requests."""
        return columns_equal(
            state=None if self.state == "all" else self.state,
            head_label=self.head,
            base_ref=self.base,
        )

    def sort_key(self) -> Column:
        """Return an integer key that gives the requested order when sorted ascending."""
        sort_columns = {
            "created": F.unix_micros("opened_at"),
            "updated": F.unix_micros("updated_at"),
            "popularity": F.col("comments"),
            "long-running": descending_sort_key(F.unix_micros("opened_at")),
        }
        direction = self.direction or ("desc" if self.sort == "created" else "asc")
        return sort_key(choice("sort", self.sort, sort_columns), direction)


def parse_pull_events(events: DataFrame, *fields: str) -> DataFrame:
    """Parse the event timestamp, ``action``, ``number`` and the given fields from pull request events."""
    pull_fields = {name: _PULL_FIELDS[name].under("pull_request") for name in fields}
    return read_events(
        events,
        "created_at",
        types=["PullRequestEvent"],
        action=text("action"),
        number=integer("number"),
        **pull_fields,
    )


def flatten_pull_events(events: DataFrame) -> DataFrame:
    """Flatten pull request event payloads into typed columns.

    ``created_at`` is the pull request's creation time, not the event's.
    """
    fields = """
        pull_id state title user_login draft merged additions deletions changed_files
        head_label head_sha base_ref base_repo_id opened_at merged_at n_labels
    """.split()
    flattened = parse_pull_events(events, *fields).select(
        "event_id", "repo_id", "action", "number", *fields
    )
    return flattened.withColumnRenamed("opened_at", "created_at")


def current_pulls(events: DataFrame, *fields: str) -> DataFrame:
    """Return ``repo_id, number`` and the given fields from each pull request's latest event."""
    snapshots = parse_pull_events(filter_repository_events(events), *fields).dropna(
        subset="number"
    )
    return latest_per_key(
        snapshots.select(*PULL_KEY, *fields, *EVENT_ORDER), PULL_KEY, EVENT_ORDER
    ).drop(*EVENT_ORDER)


def merged_pulls(events: DataFrame, *fields: str) -> DataFrame:
    """Return the merged :func:`current_pulls` with ``merged_at``, excluding rows where it is null."""
    return current_pulls(events, "merged", "merged_at", *fields).where(
        F.col("merged") & F.col("merged_at").isNotNull()
    )


def list_pulls(events: DataFrame, requests: Mapping[str, PullFilter]) -> DataFrame:
    """Filter and rank pull requests per named request and repository.

    Nulls sort last, and ties are broken by descending pull request number.
    """
    output_columns = ("title", "state", "head_label", "base_ref", "comments")
    pulls = current_pulls(events, *output_columns, "merged", "opened_at", "updated_at")
    request_specs = {
        name: (request.condition(), request.sort_key())
        for name, request in requests.items()
    }
    is_merged = F.col("merged").eqNullSafe(True).alias("is_merged")
    matched = explode_by_request(pulls, request_specs).select(
        "request", *PULL_KEY, "sort_key", *output_columns, is_merged
    )
    ranked = with_position(
        matched,
        ["request", "repo_id"],
        [F.asc_nulls_last("sort_key"), F.desc("number")],
    )
    return ranked.select("request", *PULL_KEY, "position", *output_columns, "is_merged")


def get_latest_reviewer_verdicts(deliveries: DataFrame) -> DataFrame:
    """Return each reviewer's latest verdict (approved or changes requested) per pull request."""
    snapshots = _read_review_snapshots(deliveries).dropna(subset="review_id")
    reviews = latest_per_key(snapshots, ["review_id"], DELIVERY_ORDER)
    verdict_order = F.when(
        F.col("verdict").isNotNull(), F.struct("submitted_at", "review_id")
    )
    return reviews.groupBy(*PULL_KEY, "reviewer_id").agg(
        F.count("*").alias("n_reviews"),
        F.max("submitted_at").alias("last_submitted_at"),
        F.max_by("verdict", verdict_order).alias("verdict"),
        F.max_by("commit_id", verdict_order).alias("verdict_sha"),
    )


def check_merge_readiness(deliveries: DataFrame) -> DataFrame:
    """Return open pull requests with a ``ready`` flag.

    A pull request is ready if it is not a draft, its head commit status is ``success``, and the
    reviewers' latest verdicts include at least one approval and no change requests.
    """
    snapshots = read_deliveries(
        deliveries,
        "pull_request",
        number=integer("number"),
        **{
            name: _PULL_FIELDS[name].under("pull_request")
            for name in ("state", "draft", "head_sha")
        },
    )
    open_pulls = latest_per_key(
        snapshots.dropna(subset=PULL_KEY), PULL_KEY, DELIVERY_ORDER
    ).where(F.col("state") == "open")
    statuses = combine_commit_statuses(deliveries).select(
        "repo_id", F.col("sha").alias("head_sha"), F.col("state").alias("status")
    )

    reviews_with_verdict = _read_review_snapshots(deliveries).dropna(subset="verdict")
    latest_verdicts = latest_per_key(
        reviews_with_verdict,
        [*PULL_KEY, "reviewer_id"],
        ["submitted_at", "review_id", "delivery_id"],
    )
    verdict_counts = latest_verdicts.groupBy(*PULL_KEY).agg(
        F.count_if(F.col("verdict") == APPROVED).alias("n_approved"),
        F.count_if(F.col("verdict") == CHANGES_REQUESTED).alias("n_blocking"),
    )

    joined = join_dimension(
        open_pulls.join(verdict_counts, list(PULL_KEY), "left"),
        statuses,
        ["repo_id", "head_sha"],
    )
    is_approved = (F.col("n_approved") > 0) & (F.col("n_blocking") == 0)
    is_ready = (
        is_distinct_from("draft", True) & (F.col("status") == "success") & is_approved
    )
    return joined.fillna({"status": "none", "n_approved": 0, "n_blocking": 0}).select(
        *PULL_KEY,
        "head_sha",
        "status",
        "n_approved",
        "n_blocking",
        is_ready.alias("ready"),
    )


def _read_review_snapshots(deliveries: DataFrame) -> DataFrame:
    snapshots = read_deliveries(
        deliveries,
        "pull_request_review",
        number=integer("pull_request.number"),
        review_id=integer("review.id"),
        reviewer_id=integer("review.user.id"),
        state=text("review.state"),
        submitted_at=timestamp("review.submitted_at"),
        commit_id=text("review.commit_id"),
    )
    state = ascii_lower("state")
    verdict = F.when(state.isin(APPROVED, CHANGES_REQUESTED), state)
    return (
        snapshots.dropna(subset=[*PULL_KEY, "reviewer_id"])
        .withColumn("verdict", verdict)
        .drop("state")
    )
