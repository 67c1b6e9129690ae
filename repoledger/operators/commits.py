"""Extract commit rows from push events and aggregate them into daily counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repoledger.functions.json_fields import array_length, object_array, text
from repoledger.functions.times import utc_day
from repoledger.operators.snapshots import earliest_per_key
from repoledger.sources.events import (
    ENVELOPE_FIELDS,
    filter_repository_events,
    read_events,
)

PUSH_EVENT = "PushEvent"
MASTER_REF = "refs/heads/master"

MAX_COMMITS_PER_PUSH = 51
"""Default limit on the commits extracted per push. Pass ``max_commits=None`` to extract all."""

STORED_NAME_LENGTH = 100
"""Repository names and SHAs are truncated to this length, unless ``name_length=None`` is passed."""

DAILY_KEY = ("repo_id", "day")

_COMMIT_FIELDS = {
    "sha": text("sha"),
    "message": text("message"),
    "author_name": text("author.name"),
    "author_email": text("author.email"),
}


def explode_commits(
    events: DataFrame, *fields: str, max_commits: int | None = MAX_COMMITS_PER_PUSH
) -> DataFrame:
    """Explode pushes into one row per commit, with its index ``pos``, the event's ids and ``fields``.

    A field is ``branch``, an envelope field, or the commit's ``sha``, ``message``,
    ``author_name`` or ``author_email``.
    """
    commit_fields = {
        name: _COMMIT_FIELDS[name]
        for name in fields
        if name not in ENVELOPE_FIELDS and name != "branch"
    }
    push_fields = {"branch": text("ref")} if "branch" in fields else {}
    envelope_fields = [name for name in fields if name in ENVELOPE_FIELDS]
    pushes = read_events(
        events,
        *envelope_fields,
        types=[PUSH_EVENT],
        commits=object_array("commits", **commit_fields),
        **push_fields,
    )
    commit_array = (
        F.col("commits") if max_commits is None else F.slice("commits", 1, max_commits)
    )
    exploded = pushes.select("*", F.posexplode(commit_array).alias("pos", "commit"))
    return exploded.select("*", "commit.*").drop("commits", "commit", "type")


def extract_commits(
    events: DataFrame,
    max_commits: int | None = MAX_COMMITS_PER_PUSH,
    name_length: int | None = STORED_NAME_LENGTH,
) -> DataFrame:
    """Build the commits table rows for ``events``. ``created_at`` is the time of the push."""
    fields = (
        "repo_name",
        "actor_login",
        "branch",
        "created_at",
        "author_name",
        "sha",
        "message",
    )
    commits = explode_commits(events, *fields, max_commits=max_commits)
    stored_columns = {
        "repo_name": _truncate_column("repo_name", name_length),
        "sha": _truncate_column("sha", name_length),
        "commit": F.lit(None).cast("string"),
    }
    return commits.withColumns(stored_columns).withColumnRenamed(
        "actor_login", "pusher_login"
    )


def extract_distinct_commits(
    events: DataFrame, *fields: str, max_commits: int | None = MAX_COMMITS_PER_PUSH
) -> DataFrame:
    """Extract commits deduplicated by repository and ``sha``, keeping the fields of the earliest push."""
    commits = explode_commits(
        filter_repository_events(events), "sha", *fields, max_commits=max_commits
    )
    return earliest_per_key(
        commits.dropna(subset="sha").select(
            "repo_id", "sha", "event_id", "pos", *fields
        ),
        ["repo_id", "sha"],
        ["event_id", "pos"],
    )


def commit_row_count(
    n_listed: Column | str, max_commits: int | None = MAX_COMMITS_PER_PUSH
) -> Column:
    """Return the number of commit rows an event produces, given its ``type`` and commit array length."""
    n_commits = F.zeroifnull(
        F.when(F.col("type") == PUSH_EVENT, F.zeroifnull(n_listed))
    )
    return n_commits if max_commits is None else F.least(n_commits, F.lit(max_commits))


def count_daily_from_events(
    events: DataFrame,
    ref: Column | str = MASTER_REF,
    max_commits: int | None = MAX_COMMITS_PER_PUSH,
    name_length: int | None = STORED_NAME_LENGTH,
) -> DataFrame:
    """Count the commits pushed to ``ref`` per repository and UTC day.

    Equivalent to counting the extracted commit rows, but sums array lengths instead of exploding.
    ``repo_name`` comes from the event with the lowest id. The ref must match exactly, unless it
    is passed as a column with another collation.
    """
    pushes = read_events(
        events,
        "repo_name",
        "created_at",
        types=[PUSH_EVENT],
        branch=text("ref"),
        n_listed=array_length("commits"),
    )
    pushes_with_counts = pushes.withColumns(
        {
            "repo_name": _truncate_column("repo_name", name_length),
            "n_taken": commit_row_count("n_listed", max_commits),
        }
    )
    return _count_daily(
        pushes_with_counts.where(F.col("n_taken") > 0),
        ref,
        F.sum("n_taken"),
        F.col("event_id"),
    )


def count_daily(commits: DataFrame, ref: Column | str = MASTER_REF) -> DataFrame:
    """Aggregate commits table rows into daily counts, keeping the earliest ingested ``repo_name``."""
    return _count_daily(
        commits, ref, F.count("*"), F.struct("ingest_batch", "event_id")
    )


def upsert_daily(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Upsert daily counts by adding ``delta`` to ``stored``. A stored ``repo_name`` is kept, even if null.

    ``outcome`` records whether a key was ``inserted``, ``updated`` or left ``unchanged``.
    """
    old_count = F.col("old.num_commits")
    new_count = F.col("new.num_commits")
    outcome = (
        F.when(old_count.isNull(), "inserted")
        .when(new_count.isNull(), "unchanged")
        .otherwise("updated")
    )
    return (
        stored.alias("old")
        .join(delta.alias("new"), list(DAILY_KEY), "full")
        .select(
            *DAILY_KEY,
            F.when(old_count.isNull(), F.col("new.repo_name"))
            .otherwise(F.col("old.repo_name"))
            .alias("repo_name"),
            (F.zeroifnull(old_count) + F.zeroifnull(new_count)).alias("num_commits"),
            outcome.alias("outcome"),
        )
    )


def merge_shard_counts(*shards: DataFrame) -> DataFrame:
    """Sum the partial daily counts of any number of DataFrames, each with a ``shard`` column.

    ``repo_name`` comes from the lowest shard; ``names_differ`` flags conflicts between shards.
    """
    names_differ = ~F.min("repo_name").eqNullSafe(F.max("repo_name"))
    return (
        reduce(DataFrame.unionByName, shards)
        .groupBy(*DAILY_KEY)
        .agg(
            F.min_by("repo_name", "shard").alias("repo_name"),
            F.sum("num_commits").alias("num_commits"),
            F.count("*").alias("n_shards"),
            names_differ.alias("names_differ"),
        )
    )


def _count_daily(
    df: DataFrame, ref: Column | str, num_commits: Column, name_order: Column
) -> DataFrame:
    return (
        df.where((F.col("branch") == ref) & F.col("created_at").isNotNull())
        .groupBy("repo_id", utc_day("created_at").alias("day"))
        .agg(
            F.min_by("repo_name", name_order).alias("repo_name"),
            num_commits.alias("num_commits"),
        )
    )


def _truncate_column(name: str, max_length: int | None) -> Column:
    return F.col(name) if max_length is None else F.substring(name, 1, max_length)
