"""Event ingestion. Each load gets the next ``ingest_batch``, and existing ids are never overwritten."""

from __future__ import annotations

import logging
import time
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repoledger.functions.json_fields import with_json_fields
from repoledger.operators.filters import in_range
from repoledger.operators.inserts import deduplicate_new_rows, exclude_existing_keys
from repoledger.operators.snapshots import Order
from repoledger.scratch import checkpoint, checkpoint_and_measure
from repoledger.sources.archives import (
    BYTES_PER_GIB,
    archive_day,
    archive_hour,
    validate_archives,
    list_archives,
    read_archives,
)
from repoledger.sources.events import ENVELOPE_FIELDS
from repoledger.sources.lines import decode_lines, filter_faulty, filter_loadable
from repoledger.warehouse.store import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchReport:
    """Ingestion metrics for one batch of archives."""

    first_day: date
    last_day: date
    n_lines: int
    n_rejected: int
    n_added: int
    gib_per_minute: float


@dataclass(frozen=True)
class LoadReport:
    """Summary of a load: ingested batches, missing archives and unreadable files."""

    batches: list[BatchReport]
    missing: list[str]
    unreadable: list[str]


def import_events(
    warehouse: Warehouse, events: DataFrame, last_batch: int | None = None
) -> None:
    """Import ``event_id, repo_id, data, ingest_batch`` rows unchanged from another events table.

    The ids must be new, and the batches later than all existing ones. ``last_batch`` is the highest
    batch in ``events``; passing it avoids a scan. Repeating the last import is a no-op.
    """
    if last_batch is None:
        last_batch = events.agg(F.zeroifnull(F.max("ingest_batch"))).first()[0]
    if last_batch < warehouse.events.last_version():
        raise ValueError(f"batch {last_batch} is older than the last stored one")
    if warehouse.events.is_complete(last_batch):
        if not exclude_existing_keys(
            events, warehouse.events.read_reaching, "event_id"
        ).isEmpty():
            raise ValueError(f"batch {last_batch} is stored already, with other events")
    warehouse.events.write(
        last_batch,
        _with_source_columns(with_json_fields(events, "data", **ENVELOPE_FIELDS)),
    )


def ingest_events(warehouse: Warehouse, decoded: DataFrame, order: Order) -> int:
    """Insert new events from checkpointed, decoded lines, keeping the first row per id by ``order``.

    Returns the number of events inserted.
    """
    batch_id = warehouse.events.next_version()
    new_events = deduplicate_new_rows(
        filter_loadable(decoded), warehouse.events.read_reaching, "event_id", order
    )
    batch_df = _with_source_columns(new_events).withColumn(
        "ingest_batch", F.lit(batch_id)
    )
    return warehouse.events.write(batch_id, batch_df)


def ingest_lines(warehouse: Warehouse, lines: DataFrame) -> dict[str, int]:
    """Insert new events from ``file_name, line`` rows, and write malformed lines to the rejects table.

    Deduplicates new ids by earliest archive hour, breaking ties by the smallest line. Returns
    ``n_lines``, ``n_rejected`` and ``n_added``. Ingestion is idempotent.
    """
    # ``line`` usually equals ``data``, so null it out to avoid checkpointing the text twice.
    raw_line = F.coalesce("line", "data")
    is_faulty = F.col("reason").isNotNull()
    decoded, metrics = checkpoint_and_measure(
        decode_lines(lines).withColumn("line", F.nullif("line", "data")),
        n_lines=F.count("*"),
        n_rejected=F.count_if(F.col("event_id").isNull()),
        first_faulty=F.min(F.when(is_faulty, F.col("file_name"))),
        last_faulty=F.max(F.when(is_faulty, F.col("file_name"))),
    )
    faulty_file_range = metrics.pop("first_faulty"), metrics.pop("last_faulty")
    if faulty_file_range[0] is not None:
        existing_rejects = warehouse.rejects.read().where(
            F.col("file_name").between(*faulty_file_range)
        )
        rejects = filter_faulty(decoded).withColumn("line", raw_line)
        warehouse.rejects.append(
            rejects.join(existing_rejects, ["file_name", "line"], "left_anti")
        )
    return metrics | {
        "n_added": ingest_events(
            warehouse, decoded, [archive_hour("file_name"), raw_line]
        )
    }


def ingest_archives(
    warehouse: Warehouse, files: DataFrame
) -> tuple[dict[str, int], list[str]]:
    """Ingest the valid archives in ``location, file_name, file_bytes`` rows, and update the archive log.

    Corrupt files are skipped entirely. Returns the metrics from :func:`ingest_lines` plus ``n_bytes``
    (an empty dict if no file is valid), and the locations of the corrupt files.
    """
    files = checkpoint(validate_archives(files))
    sizes = dict(map(tuple, files.select("location", "n_bytes").collect()))
    readable = {location: size for location, size in sizes.items() if size is not None}
    metrics = {}
    if readable:
        metrics = ingest_lines(warehouse, read_archives(warehouse.spark, readable))
        metrics["n_bytes"] = sum(readable.values())
    if sizes:
        warehouse.archive_log.append(files.coalesce(1))
    return metrics, sorted(sizes.keys() - readable.keys())


def get_unreadable_archives(warehouse: Warehouse) -> DataFrame:
    """Return ``location, file_name, file_bytes`` for files that were corrupt on every load attempt."""
    attempts = warehouse.archive_log.read().groupBy("location", "file_name")
    load_stats = attempts.agg(
        F.max("file_bytes").alias("file_bytes"), F.count("n_bytes").alias("n_loads")
    )
    return load_stats.where("n_loads = 0").drop("n_loads")


def load_archives(
    warehouse: Warehouse,
    archive_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
    days_per_batch: int = 1,
) -> LoadReport:
    """Load the hourly archives in a folder in date order, with one load per batch of days.

    Files loaded by an earlier run are not read again. Missing and corrupt files are reported
    and skipped. The date range defaults to the first and last day available in the folder.
    """
    archives = list_archives(warehouse.spark, archive_dir).withColumn(
        "day", archive_day("file_name")
    )
    selected_archives, metrics = checkpoint_and_measure(
        archives.where(in_range("day", first_day, last_day)),
        names=F.collect_set("file_name"),
        days=F.collect_set("day"),
    )
    days = sorted(metrics["days"])
    days_with_bounds = [day for day in (first_day, *days, last_day) if day is not None]
    report = LoadReport(
        [], _find_missing_archives(days_with_bounds, set(metrics["names"])), []
    )

    loaded_archives = warehouse.archive_log.read().dropna(subset="n_bytes")
    pending_archives = selected_archives.join(
        loaded_archives, ["location", "file_bytes"], "left_anti"
    )
    for batch in _batch_days(days, days_per_batch):
        start_time = time.monotonic()
        counts, unreadable = ingest_archives(
            warehouse, pending_archives.where(F.col("day").isin(batch))
        )
        report.unreadable.extend(unreadable)
        if counts:
            throughput = (
                counts.pop("n_bytes")
                / BYTES_PER_GIB
                * 60
                / (time.monotonic() - start_time)
            )
            report.batches.append(
                BatchReport(batch[0], batch[-1], **counts, gib_per_minute=throughput)
            )
            logger.info("%s", report.batches[-1])
    for reason, names in (
        ("missing", report.missing),
        ("unreadable", report.unreadable),
    ):
        if names:
            logger.warning(
                "skipped %d %s archives, starting with %s", len(names), reason, names[0]
            )
    warehouse.publish()
    return report


def _batch_days(days: Sequence[date], days_per_batch: int) -> Iterator[list[date]]:
    for _, batch in groupby(
        days, key=lambda day: (day - days[0]).days // days_per_batch
    ):
        yield list(batch)


def _find_missing_archives(
    days: Sequence[date], existing_names: Collection[str]
) -> list[str]:
    """Return the names of missing hourly archives from the first to the last of ``days``, inclusive."""
    n_days = (days[-1] - days[0]).days + 1 if days else 0
    date_range = (days[0] + timedelta(offset) for offset in range(n_days))
    expected_names = (
        f"{day}-{hour}.json.gz" for day in date_range for hour in range(24)
    )
    return [name for name in expected_names if name not in existing_names]


def _with_source_columns(events: DataFrame) -> DataFrame:
    """Add the lineage columns ``file_name`` and ``poll_id`` as nulls if they are missing."""
    return events.withColumns(
        {
            name: F.lit(None)
            for name in ("file_name", "poll_id")
            if name not in events.columns
        }
    )
