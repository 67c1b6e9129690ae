"""Schemas and loader for the input tables, each stored as a Parquet file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repoledger.session import RUNTIME_DEFAULTS, set_defaults

SCHEMAS = {
    "event_store": "event_id BIGINT, repo_id BIGINT, data STRING, ingest_batch INT",
    "archive_lines": "file_name STRING, line STRING",
    "archive_files": "path STRING, http_status INT, content BINARY",
    "poll_pages": "poll_id BIGINT, fetched_at TIMESTAMP, http_status INT, etag STRING, body STRING",
    "hook_requests": (
        "delivery_id STRING, received_at TIMESTAMP, hook_id BIGINT, event_name STRING,"
        " content_type STRING, signature STRING, body BINARY"
    ),
    "hook_secrets": "hook_id BIGINT, secret STRING",
    "hook_store": "delivery_id STRING, received_at TIMESTAMP, event_name STRING, payload STRING",
    "repo_subscriptions": "user_id BIGINT, repo_id BIGINT, subscribed BOOLEAN, ignored BOOLEAN, created_at TIMESTAMP",
    "saved_searches": (
        "search_id BIGINT, kind STRING, query STRING, repo_id BIGINT, sort_by STRING, sort_order STRING"
    ),
    "shard_counts": "repo_id BIGINT, repo_name STRING, day DATE, num_commits BIGINT, shard INT",
    "traffic_hits": (
        "repo_id BIGINT, ts TIMESTAMP, visitor_id BIGINT, kind STRING, path STRING, title STRING, referrer STRING"
    ),
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with an explicit schema to avoid inferring it from file footers."""
    set_defaults(spark, RUNTIME_DEFAULTS)
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    # Repartition for parallelism: at up to 100 events per page, a row group is too large for one core.
    n_cores = spark.sparkContext.defaultParallelism
    if name == "poll_pages" and len(df.inputFiles()) < n_cores:
        return df.repartition(n_cores, "poll_id")
    return df
