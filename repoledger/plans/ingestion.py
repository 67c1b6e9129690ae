"""Ingestion jobs for archives, feed pages, webhook requests and their payloads."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repoledger.payloads.typed import TypedTables, get_payload_records
from repoledger.payloads.untyped import explode_unknown_payloads
from repoledger.reports import audits
from repoledger.reports.feeds import build_activity_log, normalize_deliveries
from repoledger.reports.pulls import flatten_pull_events
from repoledger.reports.repositories import read_repository_snapshots
from repoledger.scratch import new_scratch_path
from repoledger.sources import archives, webhooks
from repoledger.sources.downloads import (
    fetch_missing,
    recorded_transport,
    build_site_manifest,
)
from repoledger.sources.lines import decode_lines, filter_faulty, filter_loadable
from repoledger.sources.pages import extract_page_events
from repoledger.sources.tables import load_table
from repoledger.warehouse.deliveries import DeliveryStore
from repoledger.warehouse.store import Warehouse


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every hourly archive of 2019 and flag those with no data yet."""
    manifest = archives.build_archive_manifest(
        spark,
        first=datetime(2019, 1, 1, tzinfo=UTC),
        last=datetime(2019, 12, 31, 23, tzinfo=UTC),
        base_url="https://archive.forge.example/",
        now=datetime(2020, 1, 1, tzinfo=UTC),
    )
    return audits.check_archive_coverage(
        manifest, load_table(spark, data_dir, "archive_lines")
    )


def archive_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache one day of every site's archives, then three days, and report on the second run."""
    responses = load_table(spark, data_dir, "archive_files")
    cache_dir = new_scratch_path(spark, "archive-cache")

    def fetch_until(last_hour: datetime) -> DataFrame:
        manifest = build_site_manifest(
            responses, datetime(2019, 12, 29, tzinfo=UTC), last_hour
        )
        return fetch_missing(manifest, cache_dir, recorded_transport(responses))

    fetch_until(datetime(2019, 12, 29, 23, tzinfo=UTC))
    return fetch_until(datetime(2019, 12, 31, 23, tzinfo=UTC))


def archive_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompress gzip archives into a table of lines, and report file sizes and unreadable files."""
    files = load_table(spark, data_dir, "archive_files").where(
        F.col("content").isNotNull()
    )
    return archives.unpack_archives(files, new_scratch_path(spark, "archive-lines"))


def event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archive lines into typed events, including their stored JSON representation."""
    return filter_loadable(
        decode_lines(load_table(spark, data_dir, "archive_lines"))
    ).select(
        "file_name",
        "event_id",
        "repo_id",
        "type",
        "is_public",
        "created_at",
        "repo_name",
        "actor_id",
        "actor_login",
        "org_login",
        "data",
    )


def event_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write archive lines that cannot be loaded, or have a field dropped in parsing, to a rejects table."""
    rejects = Warehouse(spark, new_scratch_path(spark, "warehouse")).rejects
    rejects.append(
        filter_faulty(decode_lines(load_table(spark, data_dir, "archive_lines")))
    )
    return rejects.read()


def ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, lines, bytes and events per archive day."""
    return audits.compute_archive_metrics(load_table(spark, data_dir, "archive_lines"))


def poll_page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each saved live feed page into one row per event."""
    return extract_page_events(load_table(spark, data_dir, "poll_pages"))


def poll_archive_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the archives with the live feed to find missing, duplicate and mismatched events."""
    return audits.reconcile_sources(
        load_table(spark, data_dir, "archive_lines"),
        load_table(spark, data_dir, "poll_pages"),
    )


def webhook_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON payload of each webhook request, or the extraction error."""
    requests = webhooks.with_payload(load_table(spark, data_dir, "hook_requests"))
    return requests.select("delivery_id", "received_at", "payload", "error")


def webhook_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each webhook request's signature against its endpoint's secret."""
    requests = load_table(spark, data_dir, "hook_requests")
    secrets = load_table(spark, data_dir, "hook_secrets")
    return webhooks.verify_signatures(requests, secrets).select(
        "delivery_id", "received_at", "hook_id", "valid", "reason"
    )


def webhook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate webhook requests, merge the accepted ones into the delivery store, and return the inserted rows."""
    store = DeliveryStore(spark, new_scratch_path(spark, "deliveries"))
    store.deliveries.append(load_table(spark, data_dir, "hook_store"))
    new_deliveries = store.ingest(
        load_table(spark, data_dir, "hook_requests"),
        load_table(spark, data_dir, "hook_secrets"),
    )
    return normalize_deliveries(new_deliveries).drop("org_login")


def timestamp_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize repository times from Unix seconds or RFC 3339 strings to comparable timestamps."""
    snapshots = read_repository_snapshots(
        load_table(spark, data_dir, "hook_store"), "created_at", "pushed_at"
    )
    same_instant = F.col("created_at") == F.col("pushed_at")
    return snapshots.select(
        "delivery_id",
        "repo_id",
        "created_at",
        "pushed_at",
        same_instant.alias("same_instant"),
    )


def unified_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine feed events and webhook deliveries into one activity log."""
    return build_activity_log(
        load_table(spark, data_dir, "event_store"),
        load_table(spark, data_dir, "hook_store"),
    )


def payload_typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one typed table per known event type, and return the subject of each record."""
    tables = TypedTables(spark, new_scratch_path(spark, "typed-payloads"))
    tables.write(
        get_payload_records(
            load_table(spark, data_dir, "event_store"),
            load_table(spark, data_dir, "hook_store"),
        )
    )
    return tables.subjects()


def pull_request_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested payloads of pull request events into typed columns."""
    return flatten_pull_events(load_table(spark, data_dir, "event_store"))


def payload_untyped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the payloads of unknown event types into key-value rows."""
    return explode_unknown_payloads(load_table(spark, data_dir, "event_store"))
