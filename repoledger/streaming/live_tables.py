"""Tables maintained incrementally from a stream of stored events, regardless of arrival order.

Each batch is aggregated independently and appended without reading the table. Batches are merged
on read and compacted periodically. The table itself holds the state, so no watermark is needed
and late events are never dropped.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from repoledger.functions.json_fields import array_length
from repoledger.functions.times import hour_start
from repoledger.operators.commits import (
    MAX_COMMITS_PER_PUSH,
    PUSH_EVENT,
    commit_row_count,
)
from repoledger.operators.snapshots import latest_per_key
from repoledger.reports.issues import ISSUE_KEY, get_latest_issue_snapshots
from repoledger.sources.events import EVENT_ORDER, read_events
from repoledger.streaming.running import DEFAULT_TRIGGER_INTERVAL, for_each_batch
from repoledger.warehouse.compaction import compact_table_if_due
from repoledger.warehouse.tables import ChangeTable


class LiveTable(ABC):
    """Base class for a stream-maintained table, with its data and checkpoint stored under ``root``."""

    def __init__(
        self, spark: SparkSession, root: str, schema: str, sorted_by: Sequence[str]
    ) -> None:
        self.table = ChangeTable(
            spark, f"{root}/changes", schema, self.combine, sorted_by
        )
        self._progress_dir = f"{root}/changes-progress"

    @abstractmethod
    def reduce(self, events: DataFrame) -> DataFrame:
        """Aggregate one batch of events into a partial result with the table's schema."""

    @abstractmethod
    def combine(self, df: DataFrame) -> DataFrame:
        """Merge the partial results of several batches into the result for all their events."""

    def apply(self, events: DataFrame, batch_id: int) -> None:
        """Apply one batch of events to the table. Idempotent per ``batch_id``."""
        self.table.write(batch_id, self.reduce(events))
        compact_table_if_due(self.table, batch_id)

    def follow(
        self, events: DataFrame, trigger_interval: str | None = DEFAULT_TRIGGER_INTERVAL
    ) -> StreamingQuery:
        """Start or resume the streaming query that applies events to the table."""
        return for_each_batch(events, self.apply, self._progress_dir, trigger_interval)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.table.read()


class HourlyActivity(LiveTable):
    """Counts of events and pushed commits per UTC hour and event type."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        max_commits: int | None = MAX_COMMITS_PER_PUSH,
    ) -> None:
        schema = "hour_start TIMESTAMP, type STRING, n_events BIGINT, n_commits BIGINT"
        super().__init__(spark, root, schema, ["hour_start"])
        self._max_commits = max_commits

    def reduce(self, events: DataFrame) -> DataFrame:
        timestamped = read_events(
            events, "type", "created_at", n_listed=array_length("commits")
        ).dropna(subset="created_at")
        per_event_counts = timestamped.select(
            hour_start("created_at").alias("hour_start"),
            F.coalesce("type", F.lit("unknown")).alias("type"),
            F.lit(1).alias("n_events"),
            commit_row_count("n_listed", self._max_commits).alias("n_commits"),
        )
        return self.combine(per_event_counts)

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("hour_start", "type").agg(
            *(F.sum(name).alias(name) for name in ("n_events", "n_commits"))
        )


class IssueState(LiveTable):
    """The current state of every issue.

    A deleted issue is kept as a tombstone, hidden from reads, so that an older event arriving
    out of order cannot restore it.
    """

    _FIELDS = ("state", "title", "comments", "assignee")

    def __init__(self, spark: SparkSession, root: str) -> None:
        schema = """
            repo_id BIGINT, number BIGINT, state STRING, title STRING, comments BIGINT, assignee STRING,
            created_at TIMESTAMP, event_id BIGINT, is_listed BOOLEAN
        """
        super().__init__(spark, root, schema, ISSUE_KEY)

    def reduce(self, events: DataFrame) -> DataFrame:
        return get_latest_issue_snapshots(events, *self._FIELDS)

    def combine(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, ISSUE_KEY, EVENT_ORDER)

    def read(self) -> DataFrame:
        visible_issues = super().read().where("is_listed")
        return visible_issues.select(
            *ISSUE_KEY, *self._FIELDS, F.col("event_id").alias("last_event_id")
        )


class ActorSessions(LiveTable):
    """Per-user activity sessions, in which consecutive events are at most ``gap_minutes`` apart."""

    def __init__(self, spark: SparkSession, root: str, gap_minutes: int = 30) -> None:
        schema = "user_id BIGINT, session_start TIMESTAMP, session_end TIMESTAMP, n_events BIGINT, n_pushes BIGINT"
        super().__init__(spark, root, schema, ["user_id", "session_start"])
        self._gap_micros = gap_minutes * 60 * 1_000_000

    def reduce(self, events: DataFrame) -> DataFrame:
        return self.combine(self._bursts(events))

    def _bursts(self, events: DataFrame) -> DataFrame:
        """Pre-aggregate each user's events into gap-sized time buckets, whose events always share a session.

        This bounds the rows per user by the time range covered, however many events a bot sends.
        """
        timestamped = read_events(events, "type", "created_at", "actor_id").dropna(
            subset=["actor_id", "created_at"]
        )
        per_event_sessions = timestamped.select(
            F.col("actor_id").alias("user_id"),
            F.col("created_at").alias("session_start"),
            F.col("created_at").alias("session_end"),
            F.lit(1).alias("n_events"),
            F.col("type").eqNullSafe(PUSH_EVENT).cast("int").alias("n_pushes"),
        )
        return self._merged(
            per_event_sessions,
            F.floor(F.unix_seconds("session_start") / (self._gap_micros // 1_000_000)),
        )

    def combine(self, df: DataFrame) -> DataFrame:
        user_window = Window.partitionBy("user_id").orderBy("session_start")
        max_previous_end = F.max("session_end").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        exceeds_gap = (
            F.unix_micros("session_start") - F.unix_micros(max_previous_end)
            > self._gap_micros
        )
        flagged = df.withColumn("after_a_break", exceeds_gap)
        return self._merged(flagged, F.count_if("after_a_break").over(user_window))

    @staticmethod
    def _merged(sessions: DataFrame, group_key: Column) -> DataFrame:
        return (
            sessions.withColumn("group", group_key)
            .groupBy("user_id", "group")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                F.sum("n_events").alias("n_events"),
                F.sum("n_pushes").alias("n_pushes"),
            )
            .drop("group")
        )
