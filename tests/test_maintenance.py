"""Tests for warehouse compaction and repair."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from repoledger.operators.commits import count_daily_from_events, extract_commits
from repoledger.streaming.ingest import roll_up_batch
from repoledger.streaming.live_tables import ActorSessions
from repoledger.warehouse.compaction import (
    COMPACTION_INTERVAL_SETTING,
    compact_table,
    compact_warehouse,
)
from repoledger.warehouse.loading import ingest_lines, import_events
from repoledger.warehouse.repair import repair_warehouse
from repoledger.warehouse.store import Warehouse
from repoledger.warehouse.tables import AppendTable
from repoledger.warehouse.transform import run_pass
from tests.building import SimulatedCrash, make_df, push, make_events_df
from tests.comparing import assert_same_rows, collect_rows


def collect_table_rows(warehouse):
    tables = (
        warehouse.events,
        warehouse.commits,
        warehouse.daily_commits,
        warehouse.progress,
    )
    return [sorted(collect_rows(table.read())) for table in tables]


def list_data_files(folder: Path) -> set[Path]:
    return {path for path in folder.rglob("*.parquet") if "findings" not in path.parts}


def test_compaction_preserves_rows_and_progress_after_a_crash(
    spark, tmp_path, stop_before_committing
):
    warehouse = Warehouse(spark, str(tmp_path), "compacted")
    reader = Warehouse(spark, str(tmp_path))
    for batch in range(1, 6):
        import_events(
            warehouse, make_events_df(spark, push(10 - batch, 2), batch=batch)
        )
        if batch <= 3:
            run_pass(warehouse)
    rows_before = collect_table_rows(reader)

    stop_before_committing("commits")
    with pytest.raises(SimulatedCrash):
        compact_warehouse(warehouse)
    assert collect_table_rows(reader) == rows_before
    assert compact_warehouse(warehouse) == []
    assert collect_table_rows(reader) == rows_before
    assert (reader.events.versions(), reader.commits.versions()) == ([3, 5], [3])
    assert not list(tmp_path.rglob("version=[124]"))

    files = list_data_files(tmp_path)
    compact_warehouse(warehouse)
    assert list_data_files(tmp_path) == files
    assert run_pass(warehouse).n_events == 2
    assert collect_rows(
        spark.sql("SELECT num_commits FROM compacted.daily_commits")
    ) == [(10,)]
    duplicate_df = make_events_df(spark, push(9)).selectExpr(
        "'2019-06-01-0.json.gz' AS file_name", "data AS line"
    )
    assert ingest_lines(warehouse, duplicate_df)["n_added"] == 0


def test_compaction_replaces_files_from_another_run_without_deleting_them(
    spark, tmp_path
):
    original_table = AppendTable(spark, str(tmp_path / "original"), "id BIGINT", "id")
    for start in (5, 0):
        original_table.append(spark.range(start, start + 2, numPartitions=2))
    copy_dir = shutil.copytree(tmp_path / "original", tmp_path / "copy")
    table = AppendTable(spark, str(copy_dir), "id BIGINT", "id")
    files = list_data_files(copy_dir)
    compact_table(table)
    assert len(table.remove_replaced()) == 2 and files < list_data_files(copy_dir)
    assert collect_rows(table.read()) == [(0,), (1,), (5,), (6,)]


def test_compaction_skips_large_files(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id BIGINT")
    for n_rows in (1, 1, 50_000, 1, 1):
        table.append(spark.range(n_rows, numPartitions=1))
    compact_table(table, target_bytes=100_000)
    assert [(write.first_version, write.version) for write in table.writes()] == [
        (1, 2),
        (3, 3),
        (4, 5),
    ]


def test_compaction_reads_text_column_once_and_writes_balanced_files_sorted_by_id(
    spark, tmp_path, monkeypatch
):
    table = AppendTable(spark, str(tmp_path), "id BIGINT, text STRING", "id")
    for start in range(3):
        ids_df = spark.range(start, 600, 3, numPartitions=4)
        table.append(
            ids_df.selectExpr("id * id * id - 1000 AS id", "md5(string(id)) AS text")
        )
    rows_before = collect_rows(table.read())
    n_reads = spark.sparkContext.accumulator(0)
    n_bytes = sum(size for write in table.writes() for size in table.file_sizes(write))

    @F.udf("string")
    def count_reads(text):
        n_reads.add(1)
        return text

    read_writes = table.read_writes
    monkeypatch.setattr(
        table,
        "read_writes",
        lambda writes: read_writes(writes).withColumn("text", count_reads("text")),
    )
    compact_table(table, target_bytes=n_bytes // 4 + 1)
    table.remove_replaced()
    assert n_reads.value == 600
    assert_same_rows(table.read(), rows_before)
    ids_by_file = sorted(
        pq.read_table(path)["id"].to_pylist() for path in list_data_files(tmp_path)
    )
    assert [id_ for ids in ids_by_file for id_ in ids] == sorted(
        id_ for id_, _ in rows_before
    )
    assert [len(ids) for ids in ids_by_file] == pytest.approx([150] * 4, abs=5)


@pytest.mark.parametrize(
    "ids", [[], [None] * 3, [7] * 3, [None, -(2**63), 0, 0, 2**63 - 1]]
)
def test_compaction_into_multiple_files_preserves_null_duplicate_and_extreme_ids(
    spark, tmp_path, ids
):
    table = AppendTable(spark, str(tmp_path), "id BIGINT", "id")
    rows = [(id_,) for id_ in ids]
    for _ in range(5):
        table.append(make_df(spark, rows, "id BIGINT").coalesce(1))
    compact_table(table, target_bytes=2 * sum(table.file_sizes(table.writes()[0])))
    assert table.versions() == [5]
    assert_same_rows(table.read(), rows * 5)


def test_streams_compact_micro_batches_and_still_ignore_replays(
    spark, tmp_path, configure
):
    configure({COMPACTION_INTERVAL_SETTING: "2"})
    warehouse = Warehouse(spark, str(tmp_path))
    sessions = ActorSessions(spark, str(tmp_path / "sessions"))
    for batch_id in (0, 1, 2, 3, 3, 1):
        roll_up_batch(warehouse, make_events_df(spark, push(batch_id)), batch_id)
        sessions.apply(make_events_df(spark, push(batch_id)), batch_id)
    assert collect_rows(warehouse.daily_commits.read().select("num_commits")) == [(4,)]
    assert collect_rows(sessions.read().select("n_events")) == [(4,)]
    assert len(list_data_files(tmp_path)) == 3


def test_repair_fixes_missing_duplicate_corrupted_and_orphaned_rows_idempotently(
    spark, warehouse, tmp_path
):
    import_events(
        warehouse, make_events_df(spark, push(6), push(7), push(8), push(9, 2))
    )
    run_pass(warehouse)
    import_events(warehouse, make_events_df(spark, push(5, 3, repo=2), batch=2))
    run_pass(warehouse, id_cursor=True)
    # The ID cursor skips late event 5; the remaining faults are injected for the test.
    commits = warehouse.commits
    daily_commits = warehouse.daily_commits
    corrupted_df = commits.read().withColumn(
        "sha", F.replace("sha", F.lit("7-"), F.lit("?"))
    )
    commits.rewrite(
        commits.writes()[:1], corrupted_df.union(corrupted_df.where("event_id = 9"))
    )
    daily_commits.rewrite(
        daily_commits.writes()[-1:],
        daily_commits.read().withColumn("repo_id", F.lit(3)),
    )

    findings = repair_warehouse(warehouse)
    assert_same_rows(
        findings.events.select("event_id", "n_missing", "n_surplus"),
        [(5, 3, 0), (7, 1, 1), (9, 0, 2)],
    )
    assert_same_rows(
        findings.days.select("repo_id", "n_missing", "n_surplus"),
        [(2, 3, 0), (3, 0, 5)],
    )
    events_df = warehouse.events.read()
    assert_same_rows(
        commits.read(),
        collect_rows(extract_commits(events_df).select(commits.schema.names)),
    )
    assert_same_rows(
        daily_commits.read(), collect_rows(count_daily_from_events(events_df))
    )

    files = list_data_files(tmp_path)
    rerun_findings = repair_warehouse(warehouse)
    assert (
        rerun_findings.events.isEmpty()
        and rerun_findings.days.isEmpty()
        and list_data_files(tmp_path) == files
    )
