"""End-to-end batch pipeline, from a folder of hourly archives to daily commit counts."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession

from repoledger.operators.commits import MAX_COMMITS_PER_PUSH, STORED_NAME_LENGTH
from repoledger.warehouse.loading import LoadReport, load_archives
from repoledger.warehouse.store import Warehouse
from repoledger.warehouse.transform import PassReport, run_pass

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """Result of a pipeline run: the warehouse and its load and transform reports."""

    warehouse: Warehouse
    load: LoadReport
    transform: PassReport

    @property
    def lines_read(self) -> int:
        """The number of archive lines read, including malformed and duplicate lines."""
        return sum(batch.n_lines for batch in self.load.batches)


def load_and_transform(
    spark: SparkSession,
    archive_dir: str,
    warehouse_dir: str,
    reset: bool = False,
    database: str | None = None,
    days_per_batch: int = 7,
    max_commits: int | None = MAX_COMMITS_PER_PUSH,
    name_length: int | None = STORED_NAME_LENGTH,
) -> RunReport:
    """Open or create the warehouse, load new archives, and update commits and daily counts."""
    warehouse = Warehouse(
        spark, warehouse_dir, database, reset, max_commits, name_length
    )
    load_report = load_archives(warehouse, archive_dir, days_per_batch=days_per_batch)
    report = RunReport(warehouse, load_report, run_pass(warehouse))
    logger.info(
        "read %d lines and wrote %d commit rows",
        report.lines_read,
        report.transform.num_commits,
    )
    return report
