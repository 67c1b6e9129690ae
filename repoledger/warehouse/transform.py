"""Incremental transform of newly ingested events into commit rows and daily counts.

A pass has three steps: append the commits, update the daily counts, and checkpoint progress.
All three tables are versioned by the last ``ingest_batch`` they include, and each step reads
only the batches missing from its own table. After a failure at any point, the next pass resumes
without double counting, even if more events have been ingested in the meantime.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repoledger.operators.commits import (
    DAILY_KEY,
    MASTER_REF,
    MAX_COMMITS_PER_PUSH,
    STORED_NAME_LENGTH,
    count_daily,
    extract_commits,
)
from repoledger.operators.inserts import exclude_existing_keys
from repoledger.operators.joins import MAX_BROADCAST_ROWS
from repoledger.scratch import observe
from repoledger.warehouse.store import Warehouse
from repoledger.warehouse.tables import BEFORE_FIRST_VERSION, AppendTable, ChangeTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PassReport:
    """Metrics for one pass. The cursor is the highest event id seen so far, with a minimum of 0."""

    cursor_before: int
    cursor_after: int
    n_events: int = 0
    highest_new_id: int | None = None
    num_commits: int = 0
    keys_inserted: int = 0
    keys_updated: int = 0


class TransformPass:
    """One pass over the events ingested since the last checkpoint. :func:`run_pass` runs all steps.

    By default every new event is processed. With ``id_cursor``, only ids above the cursor are,
    so a late event that arrives after a higher id has been processed is permanently skipped.
    """

    def __init__(
        self, warehouse: Warehouse, ref: str = MASTER_REF, id_cursor: bool = False
    ) -> None:
        self._warehouse = warehouse
        self._ref = ref
        self._id_cursor = id_cursor
        self._handled_batch = warehouse.progress.last_version()
        self._last_batch = warehouse.events.last_version()
        progress = warehouse.progress.read().first()
        self.cursor: int = progress.last_aggregated_id if progress else 0

    @property
    def has_work(self) -> bool:
        """Whether the checkpoint or the daily counts lag behind the latest ingested batch."""
        last_aggregated_batch = self._warehouse.daily_commits.last_version()
        return self._last_batch > min(self._handled_batch, last_aggregated_batch)

    def write_commits(self) -> None:
        """Append commit rows for the event batches not yet in the commits table."""
        commits_table = self._warehouse.commits
        events_df = self._warehouse.events.read_added(
            commits_table.last_version(), self._last_batch
        )
        if self._id_cursor:
            events_df = events_df.where(F.col("event_id") > self.cursor)
        commits_table.write(
            self._last_batch, extract_commits(events_df, **self._warehouse.limits)
        )

    def write_daily_counts(self) -> dict[str, int]:
        """Aggregate the commit rows not yet counted into the daily table."""
        daily_table = self._warehouse.daily_commits
        commits_df = self._warehouse.commits.read_added(
            daily_table.last_version(), self._last_batch
        )
        return add_daily_counts(
            daily_table, self._last_batch, count_daily(commits_df, self._ref)
        )

    def record_progress(self, **key_counts: int) -> PassReport:
        """Checkpoint the pass and return metrics for all the batches it covered."""
        batch_range = (self._handled_batch, self._last_batch)
        loads = [
            load for load in self._warehouse.events.writes(*batch_range) if load.n_rows
        ]
        n_events = sum(load.n_rows for load in loads)
        highest_id = max((load.highest_id for load in loads), default=None)
        num_commits = sum(
            write.n_rows for write in self._warehouse.commits.writes(*batch_range)
        )
        cursor = max(self.cursor, highest_id or 0)
        progress = {
            "last_batch": F.lit(self._last_batch),
            "last_aggregated_id": F.lit(cursor),
        }
        single_row_df = self._warehouse.spark.range(1, numPartitions=1)
        self._warehouse.progress.write(
            self._last_batch, single_row_df.withColumns(progress)
        )
        return PassReport(
            self.cursor, cursor, n_events, highest_id, num_commits, **key_counts
        )


def run_pass(
    warehouse: Warehouse, ref: str = MASTER_REF, id_cursor: bool = False
) -> PassReport:
    """Incrementally update the commits and daily tables. No-op if they are already up to date."""
    transform_pass = TransformPass(warehouse, ref, id_cursor)
    if not transform_pass.has_work:
        return PassReport(transform_pass.cursor, transform_pass.cursor)
    transform_pass.write_commits()
    key_counts = transform_pass.write_daily_counts()
    report = transform_pass.record_progress(**key_counts)
    warehouse.publish()
    logger.info("%s", report)
    return report


def append_commits(
    commits_table: AppendTable,
    events_df: DataFrame,
    max_commits: int | None = MAX_COMMITS_PER_PUSH,
    name_length: int | None = STORED_NAME_LENGTH,
) -> None:
    """Append commit rows to a table not managed by a transform pass, skipping events already in it.

    The lookup of existing events is limited to the incoming id range, and they are never parsed.
    """
    new_events_df = (
        exclude_existing_keys(events_df, commits_table.read_reaching, "event_id")
        if commits_table.versions()
        else events_df
    )
    commits_table.append(extract_commits(new_events_df, max_commits, name_length))


def add_daily_counts(
    daily_table: ChangeTable, version: int, delta_df: DataFrame
) -> dict[str, int]:
    """Add daily counts unless this version already exists, and return inserted and updated key counts.

    ``delta_df`` has one row per key. Its keys are broadcast if small enough, because the stored
    side of the join grows with every pass.
    """
    is_first_write = not daily_table.versions()
    observed_df, get_day_range = observe(
        delta_df, first=F.min("day"), last=F.max("day")
    )
    n_keys = daily_table.write(version, observed_df)
    n_updated = 0
    if n_keys and not is_first_write:
        existing_df = daily_table.read_added(BEFORE_FIRST_VERSION, version - 1)
        in_range_df = existing_df.where(
            F.col("day").between(get_day_range()["first"], get_day_range()["last"])
        )
        delta_keys_df = daily_table.read_added(version - 1, version).select(*DAILY_KEY)
        if n_keys <= MAX_BROADCAST_ROWS:
            delta_keys_df = F.broadcast(delta_keys_df)
        matched_keys_df = in_range_df.select(*DAILY_KEY).join(
            delta_keys_df, list(DAILY_KEY), "left_semi"
        )
        n_updated = matched_keys_df.distinct().count()
    return {"keys_inserted": n_keys - n_updated, "keys_updated": n_updated}
