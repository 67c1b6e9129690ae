"""Filling the archive cache. Executors look up, fetch and save the files in parallel."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial
from http import HTTPStatus

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repoledger.scratch import checkpoint, checkpoint_and_measure
from repoledger.sources import file_tasks
from repoledger.sources.archives import archive_name, hours_between
from repoledger.sources.folders import Folder

logger = logging.getLogger(__name__)

Transport = Callable[[DataFrame, str], DataFrame]
"""Saves a manifest's files to a directory and returns ``path, outcome, n_bytes`` for each."""

OUTCOMES = ("cached", "fetched", "failed", "absent")
_REPORT_SCHEMA = "path STRING, outcome STRING, n_bytes BIGINT"


def fetch_missing(
    manifest: DataFrame, cache_dir: str, transport: Transport
) -> DataFrame:
    """Fetch each uncached ``path`` in the manifest, and return ``path, outcome, n_bytes`` for all paths.

    Nothing is cached for ``absent`` or ``failed`` files, so the next run retries them.
    """
    folder = Folder(manifest.sparkSession, cache_dir).path
    schema = f"{manifest.schema.toDDL()}, n_bytes BIGINT"
    cache_status = checkpoint(
        manifest.mapInPandas(partial(file_tasks.find_in_cache, folder=folder), schema)
    )
    is_cached = F.col("n_bytes").isNotNull()
    cached = cache_status.where(is_cached).select(
        "path", F.lit("cached").alias("outcome"), "n_bytes"
    )
    report, counts = checkpoint_and_measure(
        cached.unionByName(
            transport(cache_status.where(~is_cached).drop("n_bytes"), folder)
        ),
        **{outcome: F.count_if(F.col("outcome") == outcome) for outcome in OUTCOMES},
    )
    logger.log(
        logging.WARNING if counts["failed"] else logging.INFO,
        "archive cache: %s",
        counts,
    )
    return report


def build_site_manifest(
    known_paths: DataFrame, first: datetime, last: datetime
) -> DataFrame:
    """Return an archive ``path`` per site and hour, taking sites from known paths of the form ``site/...``."""
    sites = known_paths.where(F.col("path").contains("/")).select(
        F.substring_index("path", "/", 1).alias("site")
    )
    site_hours = sites.distinct().withColumn(
        "hour", F.explode(hours_between(first, last))
    )
    return site_hours.select(
        F.concat("site", F.lit("/"), archive_name("hour")).alias("path")
    )


def http_transport(max_connections: int = 16) -> Transport:
    """Return a transport that downloads each ``url``, with at most ``max_connections`` concurrent requests."""

    def transport(manifest: DataFrame, folder: str) -> DataFrame:
        requests = manifest.select("path", "url").repartition(max_connections, "path")
        return requests.mapInPandas(
            partial(file_tasks.download_files, folder=folder), _REPORT_SCHEMA
        )

    return transport


def recorded_transport(responses: DataFrame) -> Transport:
    """Return an offline transport that replays recorded ``path, http_status, content`` responses."""

    def transport(manifest: DataFrame, folder: str) -> DataFrame:
        succeeded = (
            F.col("http_status").eqNullSafe(HTTPStatus.OK.value)
            & F.col("content").isNotNull()
        )
        files = (
            responses.where(succeeded)
            .join(manifest, "path", "left_semi")
            .select("path", "content")
        )
        saved = files.mapInPandas(
            partial(file_tasks.save_contents, folder=folder), _REPORT_SCHEMA
        )

        statuses = manifest.join(
            responses.select("path", succeeded.alias("succeeded")), "path", "left"
        )
        outcome = F.when(F.col("succeeded").isNull(), "absent").when(
            ~F.col("succeeded"), "failed"
        )
        unsaved = statuses.select("path", outcome.alias("outcome")).where(
            F.col("outcome").isNotNull()
        )
        return saved.unionByName(unsaved, allowMissingColumns=True)

    return transport
