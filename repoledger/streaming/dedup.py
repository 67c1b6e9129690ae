"""Deduplicate event streams, either across their full history or within a watermark."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from uuid import UUID

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress

from repoledger.functions.times import SECONDS_PER_DAY
from repoledger.operators.inserts import deduplicate_new_rows
from repoledger.scratch import checkpoint
from repoledger.streaming.running import DEFAULT_TRIGGER_INTERVAL, for_each_batch
from repoledger.warehouse.compaction import compact_table_if_due
from repoledger.warehouse.tables import AppendTable

DISTINCT_EVENTS_SCHEMA = (
    "event_id BIGINT, repo_id BIGINT, type STRING, created_at TIMESTAMP"
)

_EPOCH_OFFSET_MICROS = 719_528 * SECONDS_PER_DAY * 1_000_000


def start_dedup_stream(
    events: DataFrame,
    output: AppendTable,
    checkpoint_dir: str,
    trigger_interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Append one row per ``event_id`` from a stream to a table, however far apart duplicates arrive.

    Seen ids are looked up in the output table. Streaming state would grow without bound, and
    would shuffle all duplicates of an id to one task without partial aggregation.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_events = deduplicate_new_rows(
            checkpoint(batch), output.read_reaching, "event_id", output.schema.names
        )
        output.write(batch_id, new_events)
        compact_table_if_due(output, batch_id)

    return for_each_batch(
        events.select(*output.schema.names),
        process_batch,
        checkpoint_dir,
        trigger_interval,
    )


def deduplicate_within_watermark(
    events: DataFrame, watermark_delay: str = "1 hour"
) -> DataFrame:
    """Deduplicate on ``event_id`` and ``created_at``, keeping state for ``watermark_delay`` of event time.

    Events with a null timestamp and events that arrive behind the watermark are dropped.
    """
    # The initial watermark is 1970. Shift event time forward so earlier events do not start out late.
    shifted_time = F.timestamp_micros(
        F.unix_micros("created_at") + _EPOCH_OFFSET_MICROS
    )
    timestamped = events.where(F.col("created_at").isNotNull()).withColumn(
        "_clock", shifted_time
    )
    return (
        timestamped.withWatermark("_clock", watermark_delay)
        .dropDuplicates(["event_id", "_clock"])
        .drop("_clock")
    )


class LateRowCounter(StreamingQueryListener):
    """Listener that counts the rows dropped by the watermark as each micro-batch completes."""

    def __init__(self) -> None:
        self._totals: dict[UUID, tuple[int, int]] = {}

    def total(self, queries: Iterable[StreamingQuery]) -> int:
        """Return the late row count for these queries, including batches not yet reported to the listener."""
        total = 0
        for query in queries:
            last_batch_id, n_rows = self._totals.get(UUID(query.runId), (-1, 0))
            total += n_rows + sum(
                _count_late_rows(progress)
                for progress in query.recentProgress
                if progress.batchId > last_batch_id
            )
        return total

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if n_late := _count_late_rows(progress):
            _, n_rows = self._totals.get(progress.runId, (-1, 0))
            self._totals[progress.runId] = (progress.batchId, n_rows + n_late)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


@contextmanager
def counting_late_rows(spark: SparkSession) -> Iterator[LateRowCounter]:
    """Count late rows while the context is active. Spark itself retains progress for only 100 batches."""
    counter = LateRowCounter()
    spark.streams.addListener(counter)
    try:
        yield counter
    finally:
        spark.streams.removeListener(counter)


def _count_late_rows(progress: StreamingQueryProgress) -> int:
    return sum(
        operator.numRowsDroppedByWatermark for operator in progress.stateOperators
    )
