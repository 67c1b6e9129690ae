"""Streaming warehouse ingestion: load events from feed pages and archives, then derive commits and counts."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from repoledger.operators.commits import count_daily, extract_commits
from repoledger.scratch import checkpoint_and_measure
from repoledger.sources.archives import stream_archives
from repoledger.sources.lines import filter_faulty
from repoledger.sources.pages import PAGE_ORDER, decode_pages
from repoledger.sources.tables import SCHEMAS
from repoledger.streaming.running import (
    DEFAULT_TRIGGER_INTERVAL,
    for_each_batch,
    read_landing_stream,
)
from repoledger.warehouse.compaction import compact_if_due
from repoledger.warehouse.loading import (
    ingest_archives,
    ingest_events,
    get_unreadable_archives,
)
from repoledger.warehouse.store import Warehouse
from repoledger.warehouse.transform import run_pass

logger = logging.getLogger(__name__)


def store_pages(warehouse: Warehouse, pages: DataFrame, batch_id: int) -> None:
    """Insert new events from a batch of feed pages and quarantine invalid pages and elements.

    Ids are deduplicated against the events table, so duplicates are caught with no time limit
    and retrying a batch is idempotent.
    """
    decoded, metrics = checkpoint_and_measure(
        decode_pages(pages), n_faulty=F.count("reason")
    )
    if metrics["n_faulty"]:
        warehouse.page_rejects.write(batch_id, filter_faulty(decoded))
    logger.info(
        "page batch %d added %d events",
        batch_id,
        ingest_events(warehouse, decoded.drop("line"), PAGE_ORDER),
    )


def start_live_feed_ingest(
    landing_dir: str,
    warehouse: Warehouse,
    pause: str | None = DEFAULT_TRIGGER_INTERVAL,
    transform: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Stream feed pages from a landing directory into the warehouse.

    With ``transform``, commits and daily counts are updated at startup to cover events stored
    by earlier runs, and again after every batch. ``pause`` is the trigger interval.
    """
    pages = read_landing_stream(
        warehouse.spark, landing_dir, SCHEMAS["poll_pages"], files_per_batch
    )
    return _start_ingest(
        "pages", pages, partial(store_pages, warehouse), warehouse, pause, transform
    )


def start_archive_ingest(
    archive_dir: str,
    warehouse: Warehouse,
    pause: str | None = DEFAULT_TRIGGER_INTERVAL,
    transform: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Stream hourly archives from a directory into the warehouse, like :func:`start_live_feed_ingest`.

    A corrupt archive adds no rows. It is logged and retried on every batch and at every
    startup until it has been repaired.
    """

    def store_archives(files: DataFrame, _: int | None = None) -> None:
        pending_files = files.unionByName(
            get_unreadable_archives(warehouse)
        ).dropDuplicates(["location"])
        if unreadable := ingest_archives(warehouse, pending_files)[1]:
            logger.warning(
                "skipped %d unreadable archives, starting with %s",
                len(unreadable),
                unreadable[0],
            )

    if not (retry_files := get_unreadable_archives(warehouse)).isEmpty():
        store_archives(retry_files)
    files = stream_archives(warehouse.spark, archive_dir, files_per_batch)
    return _start_ingest("archives", files, store_archives, warehouse, pause, transform)


def roll_up_batch(warehouse: Warehouse, events: DataFrame, batch_id: int) -> int:
    """Append a batch's commit rows and add them to the daily counts. Idempotent per ``batch_id``.

    Returns the number of commit rows written, which is 0 for an already processed batch.
    """
    n_written = warehouse.commits.write(
        batch_id, extract_commits(events, **warehouse.limits)
    )
    commits = warehouse.commits.read_added(
        warehouse.daily_commits.last_version(), batch_id
    )
    warehouse.daily_commits.write(batch_id, count_daily(commits))
    warehouse.publish()
    compact_if_due(warehouse, batch_id)
    return n_written


def start_daily_commits_stream(
    events: DataFrame,
    warehouse: Warehouse,
    pause: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Update the commits and daily tables from a stream of deduplicated events stored elsewhere.

    Daily counts are kept in the table rather than in streaming state, so late events always count.
    """
    if warehouse.events.versions():
        raise ValueError(
            "this warehouse stores events of its own; update its counts with run_pass"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        logger.info(
            "event batch %d gave %d commit rows",
            batch_id,
            roll_up_batch(warehouse, batch, batch_id),
        )

    return for_each_batch(
        events, process_batch, warehouse.stream_progress("events"), pause
    )


def _start_ingest(
    name: str,
    stream: DataFrame,
    store_batch: Callable[[DataFrame, int], object],
    warehouse: Warehouse,
    pause: str | None,
    transform: bool,
) -> StreamingQuery:
    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store_batch(batch, batch_id)
        if transform:
            run_pass(warehouse)
        else:
            warehouse.publish()
        compact_if_due(warehouse, batch_id)

    if transform:
        run_pass(warehouse)
    return for_each_batch(stream, process_batch, warehouse.stream_progress(name), pause)
