"""Jobs that load, transform, partition and query the warehouse tables."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from repoledger.functions.times import SECONDS_PER_DAY
from repoledger.operators.commits import (
    DAILY_KEY,
    count_daily,
    count_daily_from_events,
    extract_commits,
    merge_shard_counts,
    upsert_daily,
)
from repoledger.reports import audits
from repoledger.scratch import new_scratch_path
from repoledger.sources.archives import archive_day, write_archives
from repoledger.sources.database import EventsInDatabase, embedded_database
from repoledger.sources.tables import load_table
from repoledger.warehouse.loading import import_events, load_archives
from repoledger.warehouse.lookups import IndexedCommits
from repoledger.warehouse.program import load_and_transform
from repoledger.warehouse.shards import ShardedTables
from repoledger.warehouse.sql import register_sql_objects
from repoledger.warehouse.store import DAILY_SCHEMA, Warehouse
from repoledger.warehouse.tables import MergeTable, month_partition_key
from repoledger.warehouse.transform import TransformPass, append_commits, run_pass

_EXTRACT_IN_TWO_CALLS = """
    SELECT event_id, pos, call_no, repo_id, branch, pusher_login, created_at, sha
    FROM (
        SELECT 1 AS call_no, * FROM extract_commits(:lowest_id, :middle_id)
        UNION ALL
        SELECT 2 AS call_no, * FROM extract_commits(try_add(CAST(:middle_id AS BIGINT), 1), :highest_id)
    )
"""


def daily_master_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the commits pushed to master per repository and day."""
    return count_daily_from_events(load_table(spark, data_dir, "event_store"))


def archive_to_daily_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the archive pipeline end to end, from an empty warehouse to stored daily counts."""
    root = new_scratch_path(spark, "warehouse")
    run = load_and_transform(
        spark,
        _prepare_archive_folder(spark, data_dir),
        root,
        database=_database_name(root),
    )
    return run.warehouse.daily_commits.read()


def archive_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archives day by day into a prepopulated events table, and return the resulting table."""
    warehouse = _create_warehouse(spark)
    import_events(warehouse, load_table(spark, data_dir, "event_store"))
    load_archives(warehouse, _prepare_archive_folder(spark, data_dir))
    return warehouse.events.read().select(
        "event_id",
        "repo_id",
        "type",
        "repo_name",
        "actor_login",
        "created_at",
        archive_day("file_name").alias("load_day"),
    )


def commit_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the commits table, with one row per pushed commit, and read it back."""
    commits = _create_warehouse(spark).commits
    append_commits(commits, load_table(spark, data_dir, "event_store"))
    return commits.read().drop("commit", "ingest_batch")


def incremental_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a transform pass after each ingest batch, and report per-pass metrics."""
    warehouse = _create_warehouse(spark)
    pass_metrics = []
    for batch in _import_events_by_batch(warehouse, data_dir):
        result = run_pass(warehouse)
        daily_total = (
            warehouse.daily_commits.read()
            .agg(F.zeroifnull(F.sum("num_commits")))
            .first()[0]
        )
        pass_metrics.append(
            (
                batch,
                result.n_events,
                result.num_commits,
                result.keys_inserted,
                result.keys_updated,
                daily_total,
            )
        )
    count_columns = (
        "n_events",
        "num_commits",
        "keys_inserted",
        "keys_updated",
        "daily_total",
    )
    return _create_summary_df(
        spark,
        pass_metrics,
        "ingest_batch INT, " + ", ".join(f"{name} BIGINT" for name in count_columns),
    )


def incremental_extract_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt two transform passes, restart, and compare the daily counts with the stored commits."""
    warehouse = _create_warehouse(spark)
    for index, _ in enumerate(_import_events_by_batch(warehouse, data_dir)):
        if index < 2:
            interrupted_pass = TransformPass(warehouse)
            interrupted_pass.write_commits()
            if index == 1:
                interrupted_pass.write_daily_counts()
            run_pass(Warehouse(spark, warehouse.root))
        else:
            run_pass(warehouse)
    recomputed_counts = count_daily(warehouse.commits.read()).select(
        *DAILY_KEY, F.col("num_commits").alias("stored_rows")
    )
    return warehouse.daily_commits.read().join(
        recomputed_counts, list(DAILY_KEY), "full"
    )


def id_cursor_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an id-cursor transform pass after each ingest batch, and report its id range and commit count."""
    warehouse = _create_warehouse(spark)
    pass_metrics, batch_max_ids = [], []
    for batch in _import_events_by_batch(warehouse, data_dir):
        result = run_pass(warehouse, id_cursor=True)
        batch_max_ids.append(result.highest_new_id)
        start_id = result.cursor_before + 1
        end_id = max(batch_max_ids)
        pass_metrics.append(
            (
                batch,
                start_id,
                end_id,
                start_id <= end_id,
                result.num_commits,
                result.cursor_after,
            )
        )
    schema = "ingest_batch INT, start_id BIGINT, end_id BIGINT, has_work BOOLEAN, num_commits BIGINT, cursor_after BIGINT"
    return _create_summary_df(spark, pass_metrics, schema)


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the late-arriving events that an id cursor skips, and the commits lost as a result."""
    return audits.find_events_skipped_by_cursor(
        load_table(spark, data_dir, "event_store")
    )


def warehouse_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, load, reopen and reset a named warehouse, and collect table metrics through SQL at each stage."""
    root = new_scratch_path(spark, "warehouse")
    database = _database_name(root)

    def collect_metrics(stage: str) -> tuple:
        metrics = spark.sql(f"""
            SELECT count_if(kind = 'event'), count_if(kind = 'commit'), count_if(kind = 'day'), coalesce(max(id), 0)
            FROM (
                SELECT 'event' AS kind, NULL AS id FROM {database}.events
                UNION ALL SELECT 'commit', NULL FROM {database}.commits
                UNION ALL SELECT 'day', NULL FROM {database}.daily_commits
                UNION ALL SELECT 'progress', last_aggregated_id FROM {database}.progress
            )
            """)
        return (stage, *metrics.first())

    warehouse = Warehouse(spark, root, database)
    stage_metrics = [collect_metrics("created")]
    import_events(warehouse, load_table(spark, data_dir, "event_store"))
    run_pass(warehouse)
    stage_metrics.append(collect_metrics("loaded"))
    Warehouse(spark, root, database)
    stage_metrics.append(collect_metrics("reopened"))
    Warehouse(spark, root, database, reset=True)
    stage_metrics.append(collect_metrics("reset"))
    return _create_summary_df(
        spark,
        stage_metrics,
        "stage STRING, n_events BIGINT, n_commits BIGINT, n_daily BIGINT, last_aggregated_id BIGINT",
    )


def daily_commits_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily counts of a legacy sharded warehouse, then upsert the counts from the stored events."""
    daily_table = MergeTable(
        spark,
        new_scratch_path(spark, "daily-commits"),
        f"{DAILY_SCHEMA}, outcome STRING",
        month_partition_key("day"),
    )
    daily_table.write(
        1, shard_counts_merge(spark, data_dir).withColumn("outcome", F.lit("unchanged"))
    )
    daily_table.merge(2, daily_master_commits(spark, data_dir), upsert_daily)
    return daily_table.read()


def shard_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the partial daily counts of all shards into global totals."""
    return merge_shard_counts(load_table(spark, data_dir, "shard_counts"))


def sharded_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events and commits to three shards, and count each event's commits in the same shard."""
    tables = ShardedTables(spark, new_scratch_path(spark, "shards"))
    tables.write(load_table(spark, data_dir, "event_store"))
    counts = (
        tables.commits()
        .groupBy("event_id", "shard")
        .agg(F.count("*").alias("n_commits"))
    )
    events = tables.events().select(
        "event_id",
        "repo_id",
        F.octet_length("data").cast("bigint").alias("data_bytes"),
        "shard",
    )
    return events.join(counts, ["event_id", "shard"], "left").select(
        *events.columns, F.zeroifnull("n_commits").alias("n_commits")
    )


def database_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first ingest batch and then all events to an embedded SQL database, and read the table back."""
    events = load_table(spark, data_dir, "event_store")
    first_batch = events.agg(F.min("ingest_batch")).first()[0]
    table = EventsInDatabase(spark, embedded_database(spark))
    table.insert_new(events.where(F.col("ingest_batch") == first_batch))
    table.insert_new(events)
    return table.read()


def commit_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index commits for selective reads, and run five lookups using the latest commit with no null output columns."""
    commits = IndexedCommits(spark, new_scratch_path(spark, "indexed-commits"))
    commits.write(extract_commits(load_table(spark, data_dir, "event_store")))
    output_columns = ("event_id", "pos", "repo_id", "repo_name", "sha", "created_at")
    non_null_commits = (
        commits.find()
        .select(*output_columns)
        .dropna()
        .withColumn("created_at", F.unix_micros("created_at"))
    )
    latest_commit = non_null_commits.orderBy(F.desc("event_id"), "pos").first()
    if latest_commit is None:
        return (
            commits.find().select(F.lit("").alias("lookup"), *output_columns).limit(0)
        )

    results = {
        name: commits.find(**{name: latest_commit[name]})
        for name in ("event_id", "repo_id", "repo_name", "sha")
    }
    since, until = (
        F.timestamp_micros(
            F.lit(latest_commit.created_at - days * SECONDS_PER_DAY * 10**6)
        )
        for days in (7, 0)
    )
    results["created_at"] = commits.find(since=since, until=until)
    return reduce(
        DataFrame.union,
        (
            rows.select(F.lit(name).alias("lookup"), *output_columns)
            for name, rows in results.items()
        ),
    )


def sql_extract_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call the commit transform from SQL, up to the first ingest batch's maximum id and then for the remaining ids."""
    register_sql_objects(load_table(spark, data_dir, "event_store"))
    bounds = spark.sql("""
        SELECT min(lowest) AS lowest_id, min_by(highest, ingest_batch) AS middle_id, max(highest) AS highest_id
        FROM (SELECT ingest_batch, min(event_id) AS lowest, max(event_id) AS highest FROM events GROUP BY ingest_batch)
        """)
    return spark.sql(_EXTRACT_IN_TWO_CALLS, args=bounds.first().asDict())


def push_size_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each push's declared size with the commits extracted from it."""
    return audits.audit_push_sizes(load_table(spark, data_dir, "event_store"))


def push_chain_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the event log: pushes that do not continue from the previous push to their ref."""
    return audits.find_push_chain_gaps(load_table(spark, data_dir, "event_store"))


def _create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def _database_name(root: str) -> str:
    return root.rpartition("/")[2].replace("-", "_")


def _prepare_archive_folder(spark: SparkSession, data_dir: str) -> str:
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(load_table(spark, data_dir, "archive_lines"), archive_dir)
    return archive_dir


def _import_events_by_batch(warehouse: Warehouse, data_dir: str) -> Iterator[int]:
    """Import the stored events one ``ingest_batch`` at a time, yielding the batch number after each."""
    events = load_table(warehouse.spark, data_dir, "event_store")
    for batch in sorted(events.agg(F.collect_set("ingest_batch")).first()[0]):
        import_events(warehouse, events.where(F.col("ingest_batch") == batch), batch)
        yield batch


def _create_summary_df(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """Create a small DataFrame of report rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
