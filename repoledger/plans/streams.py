"""Jobs that replay a table through a streaming query in batches, restarting the query after each."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from repoledger.scratch import new_scratch_path
from repoledger.sources.archives import archive_day, archive_hour, write_archives
from repoledger.sources.lines import filter_loadable
from repoledger.sources.pages import decode_incoming_events, decode_pages
from repoledger.sources.tables import load_table
from repoledger.streaming import dedup
from repoledger.streaming.build_results import match_pushes_with_results
from repoledger.streaming.ingest import (
    start_archive_ingest,
    start_live_feed_ingest,
    start_daily_commits_stream,
)
from repoledger.streaming.live_tables import (
    ActorSessions,
    HourlyActivity,
    IssueState,
    LiveTable,
)
from repoledger.streaming.replay import Replay, run_replays
from repoledger.streaming.running import AVAILABLE_NOW, append_to_files
from repoledger.warehouse.loading import import_events
from repoledger.warehouse.store import Warehouse
from repoledger.warehouse.tables import AppendTable

logger = logging.getLogger(__name__)


def poll_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed pages into the events table, and return the inserted events."""
    warehouse = _create_warehouse_with_events(spark, data_dir)
    pages = _create_page_replay(spark, data_dir)
    run_replays(
        lambda: start_live_feed_ingest(
            pages.landing_dir, warehouse, AVAILABLE_NOW, transform=False
        ),
        pages,
    )
    new_events = warehouse.events.read().where(F.col("poll_id").isNotNull())
    return new_events.select(
        "event_id", "poll_id", "repo_id", "type", "repo_name", "created_at"
    )


def live_feed_to_daily_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live pipeline from feed pages to daily counts, with a restart between load and transform."""
    warehouse = _create_warehouse_with_events(spark, data_dir)
    pages = _create_page_replay(spark, data_dir)
    pages.land_next()
    start_live_feed_ingest(
        pages.landing_dir, warehouse, AVAILABLE_NOW, transform=False
    ).awaitTermination()
    run_replays(
        lambda: start_live_feed_ingest(pages.landing_dir, warehouse, AVAILABLE_NOW),
        pages,
    )
    return warehouse.daily_commits.read()


def archive_stream_to_daily_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archives into an empty warehouse one day at a time, incrementally updating daily counts."""
    lines = load_table(spark, data_dir, "archive_lines").withColumn(
        "day", archive_day("file_name")
    )
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    archive_dir = new_scratch_path(spark, "archives")
    for day in sorted(lines.agg(F.collect_set("day")).first()[0]):
        write_archives(
            lines.where(F.col("file_name").startswith(str(day))), f"{archive_dir}/{day}"
        )
        start_archive_ingest(archive_dir, warehouse, AVAILABLE_NOW).awaitTermination()
    return warehouse.daily_commits.read()


def stream_daily_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the commits table and daily master commit counts from an event stream."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    events = _create_event_replay(spark, data_dir)
    run_replays(
        lambda: start_daily_commits_stream(events.stream, warehouse, AVAILABLE_NOW),
        events,
    )
    return warehouse.daily_commits.read()


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the streams of archive lines and feed pages into one deduplicated events table."""
    lines = Replay(
        load_table(spark, data_dir, "archive_lines"),
        F.unix_seconds(archive_hour("file_name")),
    )
    pages = _create_page_replay(spark, data_dir)
    events = decode_incoming_events(lines.stream, pages.stream)
    root = new_scratch_path(spark, "distinct-events")
    output = AppendTable(
        spark, f"{root}/table", dedup.DISTINCT_EVENTS_SCHEMA, "event_id"
    )
    run_replays(
        lambda: dedup.start_dedup_stream(
            events, output, f"{root}/progress", AVAILABLE_NOW
        ),
        lines,
        pages,
    )
    return output.read()


def stream_dedup_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the live feed, bounding state with a one-hour event-time watermark."""
    pages = _create_page_replay(spark, data_dir)
    events = filter_loadable(decode_pages(pages.stream)).select(
        "event_id", "created_at"
    )
    with dedup.counting_late_rows(spark) as late_row_counter:
        output, queries = _replay_to_files(
            dedup.deduplicate_within_watermark(events, "1 hour"), pages
        )
    logger.info("%d rows were dropped as late", late_row_counter.total(queries))
    return output


def stream_push_status_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join pushes with the build results for their head commits from a stream of webhook deliveries."""
    deliveries = Replay(
        load_table(spark, data_dir, "hook_store"), F.unix_micros("received_at")
    )
    joined, _ = _replay_to_files(
        match_pushes_with_results(deliveries.stream), deliveries
    )
    return joined


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain streaming counts of events and pushed commits per hour and event type."""
    return _replay_into_table(
        HourlyActivity(spark, new_scratch_path(spark, "hourly-activity")),
        _create_event_replay(spark, data_dir),
    )


def stream_issue_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of current issue state from events that arrive out of order."""
    return _replay_into_table(
        IssueState(spark, new_scratch_path(spark, "issue-state")),
        _create_event_replay(spark, data_dir),
    )


def stream_actor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the event stream by user."""
    return _replay_into_table(
        ActorSessions(spark, new_scratch_path(spark, "actor-sessions")),
        _create_event_replay(spark, data_dir),
    )


def _create_warehouse_with_events(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    import_events(warehouse, load_table(spark, data_dir, "event_store"))
    return warehouse


def _create_page_replay(spark: SparkSession, data_dir: str) -> Replay:
    return Replay(load_table(spark, data_dir, "poll_pages"), F.col("poll_id"))


def _create_event_replay(spark: SparkSession, data_dir: str) -> Replay:
    return Replay(load_table(spark, data_dir, "event_store"), F.col("ingest_batch"))


def _replay_into_table(table: LiveTable, events: Replay) -> DataFrame:
    run_replays(lambda: table.follow(events.stream, AVAILABLE_NOW), events)
    return table.read()


def _replay_to_files(
    stream: DataFrame, replay: Replay
) -> tuple[DataFrame, list[StreamingQuery]]:
    spark = stream.sparkSession
    root = new_scratch_path(spark, "stream-output")
    queries = run_replays(
        lambda: append_to_files(
            stream, f"{root}/rows", f"{root}/progress", AVAILABLE_NOW
        ),
        replay,
    )
    return spark.read.schema(stream.schema).parquet(f"{root}/rows"), queries
