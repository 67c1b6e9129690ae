"""Tests for streaming restarts, batch replays, and late or out-of-order events."""

from __future__ import annotations

from datetime import datetime
from types import SimpleNamespace

import pytest

from repoledger.plans import streams
from repoledger.sources.lines import filter_loadable
from repoledger.sources.pages import decode_pages
from repoledger.sources.tables import SCHEMAS
from repoledger.streaming.build_results import match_pushes_with_results
from repoledger.streaming.dedup import counting_late_rows, deduplicate_within_watermark
from repoledger.streaming.ingest import (
    start_archive_ingest,
    start_live_feed_ingest,
    start_daily_commits_stream,
    roll_up_batch,
    store_pages,
)
from repoledger.streaming.live_tables import ActorSessions, HourlyActivity, IssueState
from repoledger.streaming.running import (
    AVAILABLE_NOW,
    append_to_files,
    read_landing_stream,
)
from repoledger.warehouse.loading import import_events, get_unreadable_archives
from repoledger.warehouse.store import Warehouse
from tests.building import (
    make_delivery_row,
    make_event,
    make_df,
    write_landing_file,
    make_page_row,
    push,
    make_events_df,
    write_archive,
)
from tests.comparing import assert_same_rows, query_with_shared_sql, collect_rows


def run_in_waves(spark, tmp_path, table, transform, *batches):
    """Write each batch to the landing directory and restart the stream to process it.

    Return the output DataFrame and the completed streaming queries.
    """
    queries = []
    for index, batch in enumerate(batches):
        write_landing_file(tmp_path / "landing", str(index), batch, table)
        stream_df = transform(
            read_landing_stream(spark, str(tmp_path / "landing"), SCHEMAS[table])
        )
        queries.append(
            append_to_files(
                stream_df,
                str(tmp_path / "out"),
                str(tmp_path / "progress"),
                AVAILABLE_NOW,
            )
        )
        queries[-1].awaitTermination()
    return spark.read.parquet(str(tmp_path / "out")), queries


def test_live_ingest_updates_counts_while_running(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "live_mode")
    landing_dir = tmp_path / "landing"
    write_landing_file(landing_dir, "first", [make_page_row(1, push(1))], "poll_pages")
    query = start_live_feed_ingest(
        str(landing_dir), warehouse, pause="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert collect_rows(
            spark.sql("SELECT num_commits FROM live_mode.daily_commits")
        ) == [(1,)]
        write_landing_file(
            landing_dir, "second", [make_page_row(2, push(2, 2), push(1))], "poll_pages"
        )
        query.processAllAvailable()
        assert collect_rows(
            spark.sql("SELECT num_commits FROM live_mode.daily_commits")
        ) == [(3,)]
    finally:
        query.stop()


def test_live_ingest_deduplicates_stored_and_polled_events(spark, data_dir):
    expected = query_with_shared_sql(
        """
        WITH first_copies AS (
            SELECT * FROM (
                SELECT event_id, repo_id, data, NULL AS poll_id, NULL AS pos FROM event_store
                UNION ALL
                SELECT event_id, coalesce(integer_at(data, 'repo.id'), 0), data, poll_id, pos
                FROM polled_objects WHERE event_id IS NOT NULL
            )
            QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY poll_id NULLS FIRST, pos) = 1
        )
        SELECT repo_id, CAST(text_time_at(data, 'created_at') AS DATE) AS day,
               CAST(sum(len(list_at(data, 'payload.commits')[1:51])) AS BIGINT) AS n
        FROM first_copies
        WHERE text_at(data, 'type') = 'PushEvent' AND day IS NOT NULL
          AND text_at(data, 'payload.ref') = 'refs/heads/master'
        GROUP BY ALL HAVING n > 0
        """,
        data_dir,
    )
    assert_same_rows(
        streams.live_feed_to_daily_commits(spark, data_dir).drop("repo_name"), expected
    )


def test_truncated_archive_is_skipped_reported_and_loaded_after_repair(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), max_commits=None)
    archive_dir = tmp_path / "in box"
    write_archive(archive_dir, "2019-06-01-0.json.gz", push(0, 60))
    write_archive(archive_dir, "2019-06-01-1.json.gz", *map(push, range(1, 2001)))
    archive_path = archive_dir / "2019-06-01-1.json.gz"
    full_content = archive_path.read_bytes()
    # Simulate a truncated download, then restore the complete file.
    for content, n_commits, n_unreadable in (
        (full_content[: len(full_content) // 2], 60, 1),
        (full_content, 2060, 0),
    ):
        archive_path.write_bytes(content)
        start_archive_ingest(
            str(archive_dir), warehouse, AVAILABLE_NOW
        ).awaitTermination()
        assert collect_rows(warehouse.daily_commits.read().select("num_commits")) == [
            (n_commits,)
        ]
        assert get_unreadable_archives(warehouse).count() == n_unreadable


@pytest.mark.parametrize("live_table", [IssueState, ActorSessions, HourlyActivity])
def test_small_late_batch_writes_only_affected_rows(spark, tmp_path, live_table):
    def make_issue_event(event_id, hour):
        payload = {"issue": {"number": hour}}
        timestamp = f"2019-06-01T{hour:02}:00:00Z"
        return make_event(
            event_id, "IssuesEvent", payload, actor={"id": hour}, created_at=timestamp
        )

    sink = live_table(spark, str(tmp_path))
    sink.apply(
        make_events_df(spark, *(make_issue_event(hour, hour) for hour in range(20))), 0
    )
    sink.apply(make_events_df(spark, make_issue_event(99, 0)), 1)
    assert [write.n_rows for write in sink.table.writes()] == [20, 1]
    assert sink.read().count() == 20


def test_store_pages_is_idempotent_on_batch_replay(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    pages_df = make_df(
        spark,
        [
            make_page_row(2, push(1, repo=2)),
            make_page_row(1, None, push(1), push(1, repo=3)),
        ],
        "poll_pages",
    )
    for _ in range(2):
        store_pages(warehouse, pages_df, batch_id=0)
    assert collect_rows(
        warehouse.events.read().select("event_id", "repo_id", "poll_id")
    ) == [(1, 1, 1)]
    assert collect_rows(warehouse.page_rejects.read().select("poll_id", "pos")) == [
        (1, 0)
    ]


def test_replayed_event_batch_is_not_double_counted(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    hourly_activity = HourlyActivity(spark, str(tmp_path / "hourly"))
    for batch_id, event_id in ((0, 1), (0, 1), (1, 2), (1, 2)):
        roll_up_batch(warehouse, make_events_df(spark, push(event_id, 2)), batch_id)
        hourly_activity.apply(make_events_df(spark, push(event_id, 2)), batch_id)
    assert collect_rows(warehouse.daily_commits.read().select("num_commits")) == [(4,)]
    assert collect_rows(hourly_activity.read()) == [
        (datetime(2019, 6, 1, 12), "PushEvent", 2, 4)
    ]


def test_daily_commits_stream_rejects_warehouse_with_stored_events(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    import_events(warehouse, make_events_df(spark, push(1)))
    with pytest.raises(ValueError, match="run_pass"):
        start_daily_commits_stream(
            read_landing_stream(spark, str(tmp_path), SCHEMAS["event_store"]), warehouse
        )


def test_stale_event_does_not_overwrite_or_undelete_issue(spark, tmp_path):
    def make_issue_event(event_id, number, action, title):
        return make_event(
            event_id,
            "IssuesEvent",
            {"action": action, "issue": {"number": number, "title": title}},
        )

    issues = IssueState(spark, str(tmp_path))
    issues.apply(
        make_events_df(
            spark,
            make_issue_event(5, 1, "edited", "new"),
            make_issue_event(6, 2, "deleted", "gone"),
        ),
        0,
    )
    issues.apply(
        make_events_df(
            spark,
            make_issue_event(1, 1, "opened", "old"),
            make_issue_event(2, 2, "opened", "old"),
        ),
        1,
    )
    assert collect_rows(issues.read().select("number", "title", "last_event_id")) == [
        (1, "new", 5)
    ]


def test_late_event_merges_sessions_across_month_boundary(spark, tmp_path):
    sessions = ActorSessions(spark, str(tmp_path))
    sessions.apply(
        make_events_df(
            spark,
            push(1, created_at="2019-06-30T23:30:00Z"),
            push(2, created_at="2019-07-01T00:30:00Z"),
        ),
        0,
    )
    assert sessions.read().count() == 2
    for _ in range(2):
        sessions.apply(
            make_events_df(
                spark, make_event(3, "WatchEvent", created_at="2019-07-01T00:00:00Z")
            ),
            1,
        )
    assert collect_rows(sessions.read()) == [
        (1, datetime(2019, 6, 30, 23, 30), datetime(2019, 7, 1, 0, 30), 3, 2)
    ]


def test_stream_dedup_keeps_one_source_row_per_event(spark, data_dir):
    source_rows = query_with_shared_sql(
        """
        SELECT event_id, coalesce(integer_at(data, 'repo.id'), 0), text_at(data, 'type'),
               text_time_at(data, 'created_at')
        FROM (SELECT event_id, data FROM archived_lines UNION ALL SELECT event_id, data FROM polled_objects)
        WHERE event_id IS NOT NULL
        """,
        data_dir,
    )
    deduplicated_rows = collect_rows(streams.stream_dedup(spark, data_dir))
    assert set(deduplicated_rows) <= set(source_rows)
    assert sorted(row[0] for row in deduplicated_rows) == sorted(
        {row[0] for row in source_rows}
    )


def test_watermark_dedup_keeps_all_on_time_events(spark, data_dir):
    source_rows = query_with_shared_sql(
        """
        SELECT event_id, text_time_at(data, 'created_at') AS created_at,
               coalesce(created_at > max(created_at) OVER earlier_pages - INTERVAL 1 HOUR, true)
        FROM polled_objects WHERE event_id IS NOT NULL AND created_at IS NOT NULL
        WINDOW earlier_pages AS (ORDER BY poll_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        """,
        data_dir,
    )
    deduplicated_rows = collect_rows(streams.stream_dedup_horizon(spark, data_dir))
    assert len(deduplicated_rows) == len(set(deduplicated_rows))
    assert (
        {row[:2] for row in source_rows if row[2]}
        <= set(deduplicated_rows)
        <= {row[:2] for row in source_rows}
    )


def test_watermark_dedup_drops_and_counts_late_events(spark, tmp_path):
    def make_push_at(event_id, time):
        return push(event_id, created_at=f"2019-06-01T{time}:00Z")

    with counting_late_rows(spark) as late_row_counter:
        output_df, queries = run_in_waves(
            spark,
            tmp_path,
            "poll_pages",
            lambda pages_df: deduplicate_within_watermark(
                filter_loadable(decode_pages(pages_df)).select("event_id", "created_at")
            ),
            [make_page_row(1, make_push_at(1, "01:00"), make_push_at(2, "12:00"))],
            [make_page_row(2, make_push_at(2, "12:00"), make_push_at(3, "11:01"))],
            [make_page_row(3, make_push_at(1, "01:00"), make_push_at(4, "02:00"))],
        )
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    assert_same_rows(output_df.select("event_id"), [(1,), (2,), (3,)])
    queries_without_progress = [
        SimpleNamespace(runId=query.runId, recentProgress=[]) for query in queries
    ]
    assert (
        late_row_counter.total(queries)
        == late_row_counter.total(queries_without_progress)
        == 2
    )
    assert queries[-1].lastProgress.stateOperators[0].numRowsTotal == 2


def test_push_result_join_matches_across_restarts_and_evicts_state(spark, tmp_path):
    def make_status_delivery(minute, state="success"):
        return make_delivery_row(minute, "status", {"sha": "a", "state": state})

    def make_push_delivery(minute, head_sha="a"):
        return make_delivery_row(minute, "push", {"after": head_sha})

    output_df, queries = run_in_waves(
        spark,
        tmp_path,
        "hook_store",
        match_pushes_with_results,
        [make_status_delivery(39.99), make_status_delivery(40)],
        [make_push_delivery(100), make_status_delivery(101, "pending")],
        [
            make_status_delivery(160),
            make_status_delivery(160.01),
            make_status_delivery(1000),
            make_push_delivery(1000, "b"),
        ],
        [make_status_delivery(1001, "pending")],
    )
    assert_same_rows(
        output_df.select("status_delivery_id"), [("status@40",), ("status@160",)]
    )
    state_row_counts = [
        query.lastProgress.stateOperators[0].numRowsTotal for query in queries
    ]
    assert state_row_counts[-1] < state_row_counts[-2]
