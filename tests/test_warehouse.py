"""Tests for warehouse loading, transformation, crash recovery and reset."""

from __future__ import annotations

import json
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from repoledger.operators.commits import count_daily_from_events, extract_commits
from repoledger.operators.inserts import deduplicate_new_rows
from repoledger.warehouse.loading import import_events, load_archives
from repoledger.warehouse.program import load_and_transform
from repoledger.warehouse.sql import register_warehouse_sql_objects
from repoledger.warehouse.store import Warehouse
from repoledger.warehouse.tables import AppendTable, MergeTable
from repoledger.warehouse.transform import append_commits, run_pass
from tests.building import (
    CLUSTER_SCALE_SETTINGS,
    SimulatedCrash,
    make_event,
    get_executed_plan,
    push,
    make_events_df,
    write_archive,
)
from tests.comparing import assert_same_rows, collect_rows

JUNE_1 = date(2019, 6, 1)


def daily_counts(warehouse):
    return warehouse.daily_commits.read().select("repo_id", "day", "num_commits")


def test_commits_are_capped_at_51_per_push_unless_limit_is_disabled(spark):
    events_df = make_events_df(
        spark, make_event(1, "PushEvent"), *(push(100 + n, n) for n in (0, 1, 51, 52))
    )
    assert_same_rows(
        extract_commits(events_df).groupBy("event_id").count(),
        [(101, 1), (151, 51), (152, 51)],
    )
    assert extract_commits(events_df, max_commits=None).count() == 104
    assert collect_rows(
        count_daily_from_events(events_df, max_commits=None).select("num_commits")
    ) == [(104,)]


def test_daily_counts_include_only_master_and_use_utc_dates(spark):
    timestamps = ("2019-06-01T23:59:59Z", "2019-06-01T23:04:05-07:00", "yesterday")
    pushes = [
        push(event_id, created_at=timestamp)
        for event_id, timestamp in enumerate(timestamps)
    ]
    events_df = make_events_df(
        spark, *pushes, push(7, ref="refs/heads/Master"), push(8, ref="refs/heads/main")
    )
    assert_same_rows(
        count_daily_from_events(events_df).select("day", "num_commits"),
        [(JUNE_1, 1), (date(2019, 6, 2), 1)],
    )
    case_insensitive_ref = F.collate(F.lit("refs/heads/master"), "UTF8_LCASE")
    assert collect_rows(
        count_daily_from_events(events_df, case_insensitive_ref).agg(
            F.sum("num_commits")
        )
    ) == [(3,)]


def test_append_commits_skips_already_processed_events(spark, warehouse):
    append_commits(warehouse.commits, make_events_df(spark, push(1, 2)))
    append_commits(warehouse.commits, make_events_df(spark, push(1, 2), push(2)))
    assert_same_rows(
        warehouse.commits.read().select("sha", "commit"),
        [("1-0", None), ("1-1", None), ("2-0", None)],
    )


def test_load_archives_batches_by_day_and_reports_skipped_input(
    spark, warehouse, tmp_path
):
    archive_dir = tmp_path / "archive cache"
    import_events(warehouse, make_events_df(spark, push(1, repo=1), batch=4))
    write_archive(
        archive_dir,
        "2019-06-01-10.json.gz",
        push(2, repo=1),
        push(3) | {"trace": "x" * 70_000},
    )
    write_archive(
        archive_dir,
        "2019-06-01-9.json.gz",
        push(1, repo=9),
        push(2, repo=9),
        push(2, repo=8),
        "cut {",
    )
    write_archive(archive_dir, "2019-06-02-0.json.gz", push(2, repo=0), push(4))
    write_archive(archive_dir, "2019-06-02-1.json.gz.tmp", push(5))
    # Simulate a truncated download.
    (archive_dir / "2019-06-02-2.json.gz").write_bytes(
        (archive_dir / "2019-06-02-1.json.gz.tmp").read_bytes()[:-4]
    )

    report = load_archives(warehouse, str(archive_dir), last_day=date(2019, 6, 3))
    counts = [
        (batch.n_lines, batch.n_rejected, batch.n_added) for batch in report.batches
    ]
    assert counts == [(6, 1, 2), (2, 0, 1)]
    assert len(report.missing) == 3 * 24 - 4
    assert report.unreadable == [f"file:{archive_dir}/2019-06-02-2.json.gz"]
    assert load_archives(warehouse, str(archive_dir)).batches == []
    events_df = warehouse.events.read()
    assert_same_rows(
        events_df.select("event_id", "repo_id", "ingest_batch"),
        [(1, 1, 4), (2, 8, 5), (3, 1, 5), (4, 1, 6)],
    )
    assert json.loads(events_df.where("event_id = 3").first().data) == push(3)

    write_archive(archive_dir, "2019-06-02-2.json.gz", push(5))
    retry_report = load_archives(warehouse, str(archive_dir))
    assert [batch.n_lines for batch in retry_report.batches] == [1]
    assert (len(retry_report.missing), retry_report.unreadable) == (2 * 24 - 4, [])
    assert collect_rows(warehouse.rejects.read()) == [
        ("2019-06-01-9.json.gz", "cut {", "not_object", False)
    ]


@pytest.mark.parametrize(
    "table",
    ["rejects", "events", "archive_log", "commits", "daily_commits", "progress"],
)
def test_next_run_recovers_from_crash_at_any_write(
    spark, tmp_path, stop_before_committing, table
):
    archive_dir = tmp_path / "archives"
    warehouse_dir = str(tmp_path / "warehouse")
    write_archive(archive_dir, "2019-06-01-0.json.gz", push(5, 2), push(5, 2), "")
    stop_before_committing(table)
    with pytest.raises(SimulatedCrash):
        load_and_transform(spark, str(archive_dir), warehouse_dir)

    write_archive(archive_dir, "2019-06-02-0.json.gz", push(4, 3))
    run = load_and_transform(spark, str(archive_dir), warehouse_dir)
    assert (run.transform.n_events, run.transform.num_commits) == (2, 5)
    assert collect_rows(daily_counts(run.warehouse)) == [(1, JUNE_1, 5)]
    assert (
        run.warehouse.commits.read().count(),
        run.warehouse.rejects.read().count(),
    ) == (5, 1)


@pytest.mark.parametrize(("id_cursor", "total"), [(False, 3), (True, 2)])
def test_late_events_are_skipped_only_with_id_cursor(
    spark, warehouse, id_cursor, total
):
    import_events(warehouse, make_events_df(spark, push(9)))
    run_pass(warehouse, id_cursor=id_cursor)
    import_events(warehouse, make_events_df(spark, push(5), push(10), batch=2))
    assert run_pass(warehouse, id_cursor=id_cursor).keys_updated == 1
    assert collect_rows(daily_counts(warehouse)) == [(1, JUNE_1, total)]
    assert collect_rows(warehouse.progress.read()) == [(2, 10)]


def test_run_pass_writes_only_changed_counts_and_is_noop_without_new_events(
    spark, warehouse, tmp_path
):
    import_events(
        warehouse,
        make_events_df(
            spark, *(push(repo_id, repo=repo_id) for repo_id in range(1, 9))
        ),
    )
    run_pass(warehouse)
    import_events(warehouse, make_events_df(spark, push(9), batch=2))
    run_pass(warehouse)
    assert [write.n_rows for write in warehouse.daily_commits.writes()] == [8, 1]

    files_before = set(tmp_path.rglob("*"))
    assert run_pass(warehouse).num_commits == 0
    assert set(tmp_path.rglob("*")) == files_before


@pytest.mark.parametrize("are_few", [True, False])
def test_run_pass_broadcasts_small_key_sets_and_counts_each_key_once(
    spark, warehouse, configure, monkeypatch, are_few
):
    configure(CLUSTER_SCALE_SETTINGS)
    if not are_few:
        monkeypatch.setattr("repoledger.warehouse.transform.MAX_BROADCAST_ROWS", 1)
    for batch in (1, 2):
        import_events(
            warehouse,
            make_events_df(spark, push(batch), push(batch + 10, repo=3), batch=batch),
        )
        run_pass(warehouse)
    import_events(warehouse, make_events_df(spark, push(3), push(4, repo=2), batch=3))

    plans, dataframe_cls = [], type(spark.range(0))
    original_count = dataframe_cls.count

    def count_spy(df):
        plans.append(get_executed_plan(df))
        return original_count(df)

    monkeypatch.setattr(dataframe_cls, "count", count_spy)
    report = run_pass(warehouse)
    assert (report.keys_inserted, report.keys_updated) == (1, 1)
    assert ["BroadcastHashJoin" in plan for plan in plans] == [are_few]


def test_import_events_allows_last_batch_replay_but_rejects_batch_id_reuse(
    spark, warehouse
):
    for _ in range(2):
        import_events(warehouse, make_events_df(spark, push(1)))
    with pytest.raises(ValueError, match="stored already"):
        import_events(warehouse, make_events_df(spark, push(1), push(2)))


def test_deduplication_shuffles_only_rows_with_duplicate_keys(spark):
    incoming_df = spark.range(5).selectExpr("least(id, 3) AS id", "string(id) AS text")
    new_rows_df = deduplicate_new_rows(
        incoming_df, lambda _: spark.range(1), "id", ["text"]
    )
    assert_same_rows(new_rows_df, [(1, "1"), (2, "2"), (3, "3")])
    assert get_executed_plan(new_rows_df).count("hashpartitioning") == 1
    distinct_df = deduplicate_new_rows(
        incoming_df.where("text != '4'"), lambda _: spark.range(1), "id", ["text"]
    )
    assert "hashpartitioning" not in get_executed_plan(distinct_df)


def test_import_events_rejects_older_batch(spark, warehouse):
    import_events(warehouse, make_events_df(spark, push(1), batch=2))
    with pytest.raises(ValueError, match="older"):
        import_events(warehouse, make_events_df(spark, push(2), batch=1))


def test_reset_empties_only_target_warehouse_without_deleting_files(spark, tmp_path):
    for name in ("reset_me", "keep_me"):
        warehouse = Warehouse(spark, str(tmp_path / name), name)
        import_events(warehouse, make_events_df(spark, push(1, 2)))
        run_pass(warehouse)
    files_before = set(tmp_path.rglob("*"))
    Warehouse(spark, str(tmp_path / "reset_me"), "reset_me", reset=True)
    assert [
        spark.table(f"{name}.commits").count() for name in ("reset_me", "keep_me")
    ] == [0, 2]
    assert Warehouse(spark, str(tmp_path / "reset_me")).events.read().isEmpty()
    assert files_before <= set(tmp_path.rglob("*"))
    with pytest.raises(ValueError, match="belongs to"):
        Warehouse(spark, str(tmp_path / "elsewhere"), "keep_me", reset=True)


def test_sql_extract_commits_filters_id_range_with_predicate_pushdown(
    spark, warehouse, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    register_warehouse_sql_objects(warehouse)
    import_events(warehouse, make_events_df(spark, push(1), push(2), push(3)))
    run_pass(warehouse)
    register_warehouse_sql_objects(warehouse)
    commits_df = spark.sql("SELECT sha FROM extract_commits(2, 3)")
    assert_same_rows(commits_df, [("2-0",), ("3-0",)])
    assert "GreaterThanOrEqual(event_id,2)" in get_executed_plan(commits_df)
    assert "EqualTo(type,PushEvent)" in get_executed_plan(commits_df)
    assert spark.sql("SELECT * FROM extract_commits(3, 2)").isEmpty()
    assert collect_rows(spark.sql("SELECT num_commits FROM daily_commits")) == [(3,)]


def test_writes_are_atomic_and_committed_versions_are_immutable(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id BIGINT")
    with pytest.raises(PySparkException):
        table.write(
            1, spark.range(8).selectExpr("if(id = 7, raise_error('lost'), id) AS id")
        )
    assert table.read().isEmpty()
    table.write(1, spark.range(2))
    table.write(1, spark.range(5))
    assert_same_rows(table.read(), [(0,), (1,)])


def test_table_detects_external_writes_and_skips_rescan_after_own_writes(
    spark, tmp_path, monkeypatch
):
    table, other_writer = (
        AppendTable(spark, str(tmp_path), "id BIGINT") for _ in range(2)
    )
    for uncommitted_dir in ("version=1/attempt=1", "version=2/attempt=1"):
        (tmp_path / uncommitted_dir).mkdir(parents=True)
    assert table.versions() == []
    other_writer.write(2, spark.range(1))
    assert table.versions() == [2]

    monkeypatch.setattr(table, "_scan", pytest.fail)
    table.append(spark.range(1))
    assert table.versions() == other_writer.versions() == [2, 3]


def test_read_skips_versions_with_max_id_below_lower_bound(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id BIGINT", id_column="id")
    for start, end in ((-9, -5), (0, 0), (3, 6), (1, 3)):
        table.append(spark.range(start, end))
    assert [write.highest_id for write in table.writes()] == [-6, None, 5, 2]
    assert_same_rows(table.read_reaching(5), [(3,), (4,), (5,)])


def test_writer_expires_only_its_own_superseded_versions(spark, tmp_path):
    def open_table():
        return MergeTable(
            spark, str(tmp_path), "id BIGINT", F.col("id") % 2, grace_versions=1
        )

    open_table().write(1, spark.range(1))
    table = open_table()
    table.write(2, spark.range(2))
    for version in range(3, 7):
        table.write(version, spark.range(version * 2, version * 2 + 1))
    assert table.versions() == [1, 2, 5, 6]
    assert_same_rows(table.read(), [(1,), (12,)])
