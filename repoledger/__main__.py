"""The command line: ``python -m repoledger <command>``, or ``spark-submit`` of this file."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from repoledger.operators.commits import MAX_COMMITS_PER_PUSH, STORED_NAME_LENGTH
from repoledger.plans import get_all_jobs
from repoledger.session import build_session
from repoledger.sources.archives import build_archive_manifest
from repoledger.sources.database import Database, EventsInDatabase
from repoledger.sources.downloads import fetch_missing, http_transport
from repoledger.sources.tables import load_table
from repoledger.streaming.ingest import start_live_feed_ingest
from repoledger.streaming.running import DEFAULT_TRIGGER_INTERVAL, AVAILABLE_NOW
from repoledger.warehouse.compaction import TARGET_FILE_BYTES, compact_warehouse
from repoledger.warehouse.deliveries import DeliveryStore
from repoledger.warehouse.program import load_and_transform
from repoledger.warehouse.repair import repair_warehouse
from repoledger.warehouse.store import Warehouse


def fetch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Download the hourly archives that a folder lacks."""
    manifest = build_archive_manifest(
        spark,
        options.first_hour,
        options.last_hour,
        options.base_url,
        datetime.now(UTC),
    )
    wanted = manifest.selectExpr("file_name AS path", "url")
    fetch_missing(wanted, options.archive_dir, http_transport(options.connections))


def load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load new archives into a warehouse, and update its commits and daily counts."""
    load_and_transform(
        spark,
        options.archive_dir,
        options.warehouse_dir,
        options.reset,
        options.database,
        **_get_limit_kwargs(options),
    )


def live(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream landed feed pages into a warehouse, keeping its commits and daily counts current."""
    warehouse = Warehouse(
        spark,
        options.warehouse_dir,
        options.database,
        options.reset,
        **_get_limit_kwargs(options),
    )
    pause = AVAILABLE_NOW if options.once else options.pause
    start_live_feed_ingest(options.landing_dir, warehouse, pause).awaitTermination()


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the small files of a warehouse into large ones."""
    warehouse = Warehouse(spark, options.warehouse_dir, options.database)
    for folder in compact_warehouse(warehouse, options.file_megabytes << 20):
        print(f"no longer needed: {folder}")


def repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check a warehouse's commits and daily counts against its events, and mend them."""
    repair_warehouse(
        Warehouse(
            spark, options.warehouse_dir, options.database, **_get_limit_kwargs(options)
        )
    )


def export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy a warehouse's events to a SQL database, skipping those that it has."""
    password = options.password_file and options.password_file.read_text().rstrip("\n")
    database = Database(options.jdbc_url, options.user, password, options.tls)
    events = Warehouse(spark, options.warehouse_dir).events.read()
    EventsInDatabase(spark, database).insert_new(events, options.writers)


def webhooks(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check received webhook requests, and store or quarantine them."""
    requests, secrets = (
        load_table(spark, options.data_dir, name)
        for name in ("hook_requests", "hook_secrets")
    )
    DeliveryStore(spark, options.store_dir).ingest(requests, secrets)


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made job over a folder of input tables."""
    result = get_all_jobs()[options.job](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("repoledger").setLevel(logging.INFO)
    options.command(build_session(options.master), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="repoledger")
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    commands = parser.add_subparsers(required=True)

    def add(command: Callable, *positional: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in positional:
            subparser.add_argument(
                name, type=_utc_time if name.endswith("_hour") else str
            )
        return subparser

    fetching = add(fetch, "base_url", "first_hour", "last_hour", "archive_dir")
    fetching.add_argument(
        "--connections", type=int, default=16, help="downloads at a time"
    )

    loading = add(load, "archive_dir", "warehouse_dir")
    following = add(live, "landing_dir", "warehouse_dir")
    compacting = add(compact, "warehouse_dir")
    repairing = add(repair, "warehouse_dir")
    for subparser in (loading, following, compacting, repairing):
        subparser.add_argument(
            "--database", help="also register the tables for SQL under this name"
        )
    for subparser in (loading, following, repairing):
        subparser.add_argument(
            "--max-commits",
            type=_limit,
            default=MAX_COMMITS_PER_PUSH,
            help="per push, or all",
        )
        subparser.add_argument(
            "--name-length",
            type=_limit,
            default=STORED_NAME_LENGTH,
            help="in characters, or all",
        )
    for subparser in (loading, following):
        subparser.add_argument(
            "--reset", action="store_true", help="start with empty tables"
        )
    compacting.add_argument(
        "--file-megabytes", type=int, default=TARGET_FILE_BYTES >> 20
    )
    following.add_argument(
        "--pause", default=DEFAULT_TRIGGER_INTERVAL, help="time between batches"
    )
    following.add_argument("--once", action="store_true", help="stop when caught up")

    exporting = add(export, "warehouse_dir", "jdbc_url")
    exporting.add_argument("--user")
    exporting.add_argument(
        "--password-file", type=Path, help="a file that holds the password"
    )
    exporting.add_argument(
        "--tls", action="store_true", help="demand a verified TLS connection"
    )
    exporting.add_argument(
        "--writers", type=int, default=8, help="connections at a time"
    )

    add(webhooks, "data_dir", "store_dir")

    running = add(run)
    running.add_argument(
        "job", choices=get_all_jobs(), metavar="job", help="one of: %(choices)s"
    )
    running.add_argument("data_dir")
    running.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    return parser


def _limit(text: str) -> int | None:
    return None if text == "all" else int(text)


def _get_limit_kwargs(options: argparse.Namespace) -> dict[str, int | None]:
    return {"max_commits": options.max_commits, "name_length": options.name_length}


def _utc_time(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=UTC)


if __name__ == "__main__":
    main()
