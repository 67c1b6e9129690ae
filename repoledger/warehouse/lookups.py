"""A copy of the commits table optimized for data skipping, as a substitute for database indexes.

Time filters prune month partitions, repository id filters skip files using the sort order, and
event id, repository name and SHA filters skip row groups using Bloom filters.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repoledger.functions.times import utc_day
from repoledger.operators.filters import columns_equal, in_range
from repoledger.scratch import checkpoint
from repoledger.warehouse.store import COMMITS_SCHEMA
from repoledger.warehouse.tables import month_partition_key

_BLOOM_FILTER_COLUMNS = ("event_id", "repo_name", "sha")


class IndexedCommits:
    """A write-once commits table optimized for lookups."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path

    def write(self, commits: DataFrame) -> None:
        """Write commit rows. The table must not exist yet."""
        sort_columns = ("month", "repo_id", "event_id", "pos")
        commits_with_month = checkpoint(
            commits.withColumn("month", _month_partition(F.col("created_at")))
        )
        options = {
            f"parquet.bloom.filter.enabled#{name}": "true"
            for name in _BLOOM_FILTER_COLUMNS
        }
        options["parquet.bloom.filter.adaptive.enabled"] = "true"
        clustered = commits_with_month.repartitionByRange(
            *sort_columns
        ).sortWithinPartitions(*sort_columns)
        clustered.write.options(**options).parquet(self._path, partitionBy="month")

    def find(
        self,
        event_id: int | None = None,
        repo_id: int | None = None,
        repo_name: str | None = None,
        sha: str | None = None,
        since: datetime | Column | None = None,
        until: datetime | Column | None = None,
    ) -> DataFrame:
        """Return commits matching all given values and pushed from ``since`` to ``until``, inclusive."""
        month_bounds = [
            None if bound is None else _month_partition(F.lit(bound))
            for bound in (since, until)
        ]
        return (
            self._spark.read.schema(f"{COMMITS_SCHEMA}, month INT")
            .parquet(self._path)
            .where(
                columns_equal(
                    event_id=event_id, repo_id=repo_id, repo_name=repo_name, sha=sha
                )
            )
            .where(
                in_range("month", *month_bounds) & in_range("created_at", since, until)
            )
            .drop("month")
        )


def _month_partition(timestamp: Column) -> Column:
    return month_partition_key(utc_day(timestamp))
