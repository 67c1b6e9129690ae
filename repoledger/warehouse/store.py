"""Warehouse tables, their schemas, and their registration in the Spark catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repoledger.functions.text import sql_literal
from repoledger.operators.commits import MAX_COMMITS_PER_PUSH, STORED_NAME_LENGTH
from repoledger.sources.folders import Folder
from repoledger.warehouse.tables import AppendTable, ChangeTable, SnapshotTable

EVENTS_SCHEMA = """
    event_id BIGINT, repo_id BIGINT, data STRING, ingest_batch INT,
    type STRING, is_public BOOLEAN, created_at TIMESTAMP, repo_name STRING,
    actor_id BIGINT, actor_login STRING, org_id BIGINT, org_login STRING,
    file_name STRING, poll_id BIGINT
"""
COMMITS_SCHEMA = """
    event_id BIGINT, pos INT, repo_id BIGINT, repo_name STRING, pusher_login STRING, branch STRING,
    created_at TIMESTAMP, author_name STRING, sha STRING, message STRING, commit STRING, ingest_batch INT
"""
DAILY_SCHEMA = "repo_id BIGINT, day DATE, repo_name STRING, num_commits BIGINT"
PROGRESS_SCHEMA = "last_batch INT, last_aggregated_id BIGINT"
REJECTS_SCHEMA = "file_name STRING, line STRING, reason STRING, kept BOOLEAN"
PAGE_REJECTS_SCHEMA = (
    "poll_id BIGINT, pos INT, line STRING, reason STRING, kept BOOLEAN"
)
ARCHIVE_LOG_SCHEMA = (
    "location STRING, file_name STRING, file_bytes BIGINT, n_bytes BIGINT"
)

_CATALOG_TABLES = ("events", "commits", "daily_changes", "progress", "rejects")

# Sum the counts for each repository and day, keeping the repo_name from the earliest version.
_DAILY_AGGREGATIONS = (
    "min_by(repo_name, version) AS repo_name",
    "sum(num_commits) AS num_commits",
)


class Warehouse:
    """The tables under one root folder. Opening it creates anything missing and preserves existing data.

    If ``name`` is given, the tables are also registered in a catalog database of that name.

    With ``reset``, all tables start out empty in a new ``generation=N`` folder. Files from
    earlier generations are no longer read and must be removed manually.

    ``max_commits`` limits the commits stored per push, and ``name_length`` limits the length of
    repository names and SHAs. ``None`` disables either limit. The limits apply to future
    writes; run a repair to apply them to existing data.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str | None = None,
        reset: bool = False,
        max_commits: int | None = MAX_COMMITS_PER_PUSH,
        name_length: int | None = STORED_NAME_LENGTH,
    ) -> None:
        self.spark = spark
        self.root = root
        self.name = name
        self.limits = {"max_commits": max_commits, "name_length": name_length}
        self._published: dict[str, list[str]] = {}
        folder = Folder(spark, root)
        if name is not None:
            _create_database(spark, name, folder)
        generations = [
            int(entry.removeprefix("generation="))
            for entry in folder.glob("generation=*")
        ]
        generation = f"generation={max(generations, default=1) + int(reset)}"
        folder.make_folder(generation)
        self.path = f"{folder.path}/{generation}"

        self.events = AppendTable(
            spark, f"{self.path}/events", EVENTS_SCHEMA, "event_id"
        )
        self.commits = AppendTable(
            spark, f"{self.path}/commits", COMMITS_SCHEMA, "event_id"
        )
        self.daily_commits = ChangeTable(
            spark,
            f"{self.path}/daily_commits",
            DAILY_SCHEMA,
            _aggregate_daily_changes,
            ["day", "repo_id"],
        )
        self.progress = SnapshotTable(spark, f"{self.path}/progress", PROGRESS_SCHEMA)
        self.rejects = AppendTable(spark, f"{self.path}/rejects", REJECTS_SCHEMA)
        self.page_rejects = AppendTable(
            spark, f"{self.path}/page_rejects", PAGE_REJECTS_SCHEMA
        )
        self.archive_log = AppendTable(
            spark, f"{self.path}/archive_log", ARCHIVE_LOG_SCHEMA
        )

        self.tables: dict[str, AppendTable] = {
            "events": self.events,
            "commits": self.commits,
            "daily_changes": self.daily_commits,
            "progress": self.progress,
            "rejects": self.rejects,
            "page_rejects": self.page_rejects,
            "archive_log": self.archive_log,
        }

        if name is not None:
            for table_name in _CATALOG_TABLES:
                _create_table(f"{name}.{table_name}", self.tables[table_name])
            spark.sql(
                f"CREATE OR REPLACE VIEW {name}.daily_commits AS"
                f" SELECT repo_id, day, {', '.join(_DAILY_AGGREGATIONS)} FROM {name}.daily_changes"
                " GROUP BY repo_id, day HAVING sum(num_commits) != 0"
            )
            self.publish()

    def publish(self) -> None:
        """Sync committed writes to the catalog. This is a no-op if the warehouse has no name.

        The catalog cannot swap partitions atomically, so rewritten rows are briefly missing.
        """
        if self.name is not None:
            for table_name in _CATALOG_TABLES:
                table = self.tables[table_name]
                if (folders := table.current_folders()) != self._published.get(
                    table_name
                ):
                    _sync_partitions(f"{self.name}.{table_name}", table)
                    self._published[table_name] = folders

    def stream_progress(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, scoped to the generation so a reset restarts the stream."""
        return f"{self.path}/streams/{stream_name}"


def _aggregate_daily_changes(changes: DataFrame) -> DataFrame:
    return (
        changes.groupBy("repo_id", "day")
        .agg(*map(F.expr, _DAILY_AGGREGATIONS))
        .where("num_commits != 0")
    )


def _create_database(spark: SparkSession, name: str, folder: Folder) -> None:
    if not name.isidentifier():
        raise ValueError(f"{name!r} is not a plain database name")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {sql_literal(folder.path)}"
    )
    location = _describe(spark, f"DATABASE {name}")["Location"]
    if Folder(spark, location).path != folder.path:
        raise ValueError(
            f"the database {name} belongs to {location}, not to {folder.path}"
        )


def _create_table(name: str, table: AppendTable) -> None:
    """Register an external table, so that recreating it after a reset deletes no data files."""
    spark = table.spark
    if spark.catalog.tableExists(name):
        metadata = _describe(spark, f"TABLE EXTENDED {name}")
        if metadata["Type"] != "EXTERNAL":
            raise ValueError(f"{name} exists and is not a table of this warehouse")
        if Folder(spark, metadata["Location"]).path == table.folder.path:
            return
        spark.sql(f"DROP TABLE {name}")
    table.folder.make_folder(".")
    partition_ddl = ", ".join(f"{column} BIGINT" for column in table.partition_columns)
    spark.sql(
        f"CREATE TABLE {name} ({table.schema.toDDL()}) USING parquet"
        f" PARTITIONED BY ({partition_ddl}) LOCATION {sql_literal(table.folder.path)}"
    )


def _describe(spark: SparkSession, target: str) -> dict[str, str]:
    return {row[0]: row[1] for row in spark.sql(f"DESCRIBE {target}").collect()}


def _sync_partitions(name: str, table: AppendTable) -> None:
    registered = {
        row[0] for row in table.spark.sql(f"SHOW PARTITIONS {name}").collect()
    }
    current = set(table.current_folders())
    for action, separator, folders in (
        ("DROP", ", ", registered - current),
        ("ADD", " ", current - registered),
    ):
        if folders:
            partition_specs = separator.join(
                f"PARTITION ({folder.replace('/', ', ')})" for folder in folders
            )
            table.spark.sql(f"ALTER TABLE {name} {action} {partition_specs}")
