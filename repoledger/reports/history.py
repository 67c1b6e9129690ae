"""Commit history by branch and by file."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repoledger.functions.json_fields import object_array, text, text_array, timestamp
from repoledger.functions.json_text import (
    json_extract,
    json_length,
    json_extract_raw,
    with_parsed_column,
)
from repoledger.operators.commits import MASTER_REF, PUSH_EVENT, explode_commits
from repoledger.operators.filters import columns_equal, in_range
from repoledger.operators.ranking import with_position
from repoledger.operators.snapshots import earliest_per_key
from repoledger.sources.events import (
    DELIVERY_ORDER,
    filter_repository_events,
    read_deliveries,
    filter_by_type,
)

_COMMIT_KEY = ("repo_id", "sha")


def get_branch_history(
    events: DataFrame,
    ref: str = MASTER_REF,
    author: str | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Return each repository's commits on a ref, most recently pushed first. ``author`` is a name or email."""
    fields = ("sha", "author_name", "author_email", "message", "created_at")
    pushed_commits = explode_commits(
        filter_repository_events(events), "branch", *fields, max_commits=None
    ).where(F.col("branch") == ref)
    commits = earliest_per_key(
        pushed_commits.dropna(subset="sha"), _COMMIT_KEY, ["event_id", "pos"]
    )
    matches_author = columns_equal(author_name=author) | columns_equal(
        author_email=author
    )
    filtered = commits.where(matches_author & in_range("created_at", since, until))
    ranked = with_position(
        filtered, ["repo_id"], [F.desc("created_at"), F.desc("event_id"), F.desc("pos")]
    )
    return ranked.select("repo_id", *fields, "position").withColumnRenamed(
        "created_at", "pushed_at"
    )


def extract_head_commits(events: DataFrame) -> DataFrame:
    """Extract the last commit listed in each push, using a per-row JSON path to handle any array length."""
    pushes = with_parsed_column(
        filter_by_type(events, PUSH_EVENT),
        "commits",
        json_extract_raw("data", "payload.commits"),
    )
    non_empty_pushes = pushes.withColumn("n_listed", json_length("commits")).where(
        F.col("n_listed") > 0
    )
    path_prefix = F.format_string("$[%d].", F.col("n_listed") - 1)
    sha, message = (
        json_extract("commits", F.concat(path_prefix, F.lit(key)))
        for key in ("sha", "message")
    )
    return non_empty_pushes.select(
        "event_id", "repo_id", "n_listed", sha.alias("sha"), message.alias("message")
    )


def get_path_history(
    deliveries: DataFrame,
    ref: str = MASTER_REF,
    path: str | None = None,
    author: str | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Return the commits on a ref that added, removed or modified each file, ranked newest first."""
    commits_field = object_array(
        "commits",
        sha=text("id"),
        author_name=text("author.name"),
        committed_at=timestamp("timestamp"),
        **{change: text_array(change) for change in ("added", "removed", "modified")},
    )
    pushes = read_deliveries(
        deliveries, "push", ref=text("ref"), commits=commits_field
    ).where(F.col("ref") == ref)
    pushed_commits = (
        pushes.select("repo_id", *DELIVERY_ORDER, F.posexplode("commits"))
        .select("*", "col.*")
        .drop("col")
    )
    commits = earliest_per_key(
        pushed_commits.dropna(subset=_COMMIT_KEY), _COMMIT_KEY, [*DELIVERY_ORDER, "pos"]
    )
    filtered = commits.where(
        columns_equal(author_name=author) & in_range("committed_at", since, until)
    )

    added, removed, modified = (
        F.coalesce(change, F.array()) for change in ("added", "removed", "modified")
    )
    deduplicated_paths = {
        "added": F.array_distinct(added),
        "removed": F.array_except(removed, added),
        "modified": F.array_except(modified, F.concat(added, removed)),
    }
    changes = (
        filtered.withColumns(deduplicated_paths)
        .unpivot(
            [*_COMMIT_KEY, "author_name", "committed_at"],
            list(deduplicated_paths),
            "change",
            "paths",
        )
        .select(
            "repo_id",
            F.explode("paths").alias("path"),
            "sha",
            "change",
            "author_name",
            "committed_at",
        )
        .where(F.col("path").isNotNull() & columns_equal(path=path))
    )
    return with_position(changes, ["repo_id", "path"], [F.desc("committed_at"), "sha"])
