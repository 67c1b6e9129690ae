"""Data quality audits of the event log: ingestion coverage, late-arriving events and missing data."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repoledger.functions.json_fields import integer, array_length, object_array, text
from repoledger.operators.commits import (
    MAX_COMMITS_PER_PUSH,
    PUSH_EVENT,
    commit_row_count,
)
from repoledger.operators.joins import broadcast_if_small
from repoledger.operators.ranking import with_running_sums_and_lags
from repoledger.scratch import checkpoint_and_measure
from repoledger.sources.archives import BYTES_PER_GIB, archive_day
from repoledger.sources.events import EVENT_ORDER, filter_repository_events, read_events
from repoledger.sources.lines import decode_lines
from repoledger.sources.pages import decode_incoming_events

logger = logging.getLogger(__name__)

# The ``before`` SHA reported by a push that creates a new ref.
_ZERO_SHA = "0" * 40


def check_archive_coverage(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``n_lines`` and an ``is_missing`` flag to each archive in the manifest."""
    line_counts = lines.groupBy("file_name").agg(F.count("*").alias("n_lines"))
    return manifest.join(line_counts, "file_name", "left").select(
        *manifest.columns,
        F.zeroifnull("n_lines").alias("n_lines"),
        F.col("n_lines").isNull().alias("is_missing"),
    )


def compute_archive_metrics(lines: DataFrame) -> DataFrame:
    """Count files, lines, bytes, rejected lines and distinct events per archive day.

    Logs the read throughput in GiB per minute.
    """
    start_time = time.monotonic()
    total_bytes = F.sum(F.octet_length("line") + 1)
    daily_metrics = (
        decode_lines(lines)
        .groupBy(archive_day("file_name").alias("day"))
        .agg(
            F.size(F.collect_set("file_name")).cast("bigint").alias("n_files"),
            F.count("*").alias("n_lines"),
            total_bytes.alias("n_bytes"),
            (total_bytes / BYTES_PER_GIB).alias("gib"),
            F.count_if(F.col("event_id").isNull()).alias("n_rejected"),
            F.count_distinct("event_id").alias("n_events"),
        )
    )
    daily_metrics, totals = checkpoint_and_measure(
        daily_metrics, gib=F.zeroifnull(F.sum("gib"))
    )
    logger.info(
        "read archives at %.3f GiB per minute",
        totals["gib"] * 60 / (time.monotonic() - start_time),
    )
    return daily_metrics


def compute_id_cursors(events: DataFrame) -> DataFrame:
    """Return ``ingest_batch, cursor_id``: the highest event id stored before each batch, floored at 0."""
    batch_max_ids = events.groupBy("ingest_batch").agg(
        F.max("event_id").alias("highest")
    )
    # One row per batch, so this unpartitioned window stays small regardless of event volume.
    previous_batches = Window.orderBy("ingest_batch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return batch_max_ids.select(
        "ingest_batch",
        F.greatest(F.max("highest").over(previous_batches), F.lit(0)).alias(
            "cursor_id"
        ),
    )


def find_events_skipped_by_cursor(
    events: DataFrame, max_commits: int | None = MAX_COMMITS_PER_PUSH
) -> DataFrame:
    """Find late-arriving events that an id cursor permanently skips, with the number of commit rows lost.

    Only the skipped events are parsed.
    """
    cursors = broadcast_if_small(compute_id_cursors(events))
    late_events = events.join(cursors, "ingest_batch").where(
        F.col("event_id") <= F.col("cursor_id")
    )
    return read_events(late_events, "type", n_listed=array_length("commits")).select(
        "event_id",
        "repo_id",
        "ingest_batch",
        "cursor_id",
        "type",
        commit_row_count("n_listed", max_commits).alias("lost_commits"),
    )


def audit_push_sizes(
    events: DataFrame, max_commits: int | None = MAX_COMMITS_PER_PUSH
) -> DataFrame:
    """Compare each push's declared size and head SHA with its listed and extracted commits."""
    pushes = read_events(
        events,
        types=[PUSH_EVENT],
        declared_size=integer("size"),
        head=text("head"),
        commits=object_array("commits", sha=text("sha")),
    )
    declared_size = F.col("declared_size")
    n_listed = F.array_size("commits").cast("bigint")
    n_extracted = commit_row_count(n_listed, max_commits)
    last_sha = F.try_element_at("commits", F.lit(-1))["sha"]
    return pushes.select(
        "event_id",
        "repo_id",
        "declared_size",
        n_listed.alias("n_listed"),
        n_extracted.alias("n_extracted"),
        F.when(
            declared_size.isNotNull(),
            F.greatest(declared_size, n_extracted) - n_extracted,
        ).alias("n_missed"),
        last_sha.alias("last_sha"),
        (last_sha == F.col("head")).alias("head_matches"),
    )


def find_push_chain_gaps(events: DataFrame) -> DataFrame:
    """Find pushes whose ``before`` SHA differs from the head of the previous push to the same ref."""
    parsed = read_events(
        filter_repository_events(events),
        "created_at",
        types=[PUSH_EVENT],
        ref=text("ref"),
        head=text("head"),
        before_sha=text("before"),
    )
    pushes = parsed.dropna(subset=["ref", "created_at"]).select(
        "repo_id", "ref", "head", "before_sha", *EVENT_ORDER
    )
    pushes_with_previous = with_running_sums_and_lags(
        pushes, ["repo_id", "ref"], EVENT_ORDER, previous=["event_id", "head"]
    )
    before_sha = F.col("before_sha")
    return pushes_with_previous.where(
        (before_sha != F.col("previous_head")) & (before_sha != _ZERO_SHA)
    ).select(
        "event_id",
        "repo_id",
        "ref",
        "created_at",
        "previous_event_id",
        F.col("previous_head").alias("expected_sha"),
        "before_sha",
    )


def reconcile_sources(lines: DataFrame, pages: DataFrame) -> DataFrame:
    """Count each event's occurrences in archives and feed pages, and flag repository name mismatches."""
    incoming_events = decode_incoming_events(lines, pages)
    n_archived = F.count_if(F.col("poll_id").isNull())
    n_polled = F.count("poll_id")
    return incoming_events.groupBy("event_id").agg(
        F.when(n_polled == 0, "archive")
        .when(n_archived == 0, "poll")
        .otherwise("both")
        .alias("found_in"),
        n_archived.alias("n_archived"),
        n_polled.alias("n_polled"),
        F.min("fetched_at").alias("first_polled_at"),
        (~F.min("repo_name").eqNullSafe(F.max("repo_name"))).alias("names_differ"),
    )
