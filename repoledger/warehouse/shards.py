"""Events and commits sharded by event id, so that each event is co-located with its commits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repoledger.operators.commits import (
    MAX_COMMITS_PER_PUSH,
    STORED_NAME_LENGTH,
    extract_commits,
)
from repoledger.sources.tables import SCHEMAS
from repoledger.warehouse.store import COMMITS_SCHEMA

DEFAULT_SHARDS = 3


def shard_id(event_id: Column | str, n_shards: int) -> Column:
    """Return the zero-based shard for an event id. Hashing avoids skew from patterns in the ids."""
    if n_shards < 1:
        raise ValueError(f"n_shards must be at least 1, not {n_shards}")
    return F.pmod(F.xxhash64(event_id), F.lit(n_shards)).cast("int")


class ShardedTables:
    """Events and commits tables with one ``shard=N`` partition per shard.

    Each shard is a multi-file partition rather than a bucket, so the shard count does not limit
    read or write parallelism, and writes need no shuffle.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark, self._root = spark, root

    def write(
        self,
        events: DataFrame,
        n_shards: int = DEFAULT_SHARDS,
        max_commits: int | None = MAX_COMMITS_PER_PUSH,
        name_length: int | None = STORED_NAME_LENGTH,
    ) -> None:
        """Write stored events and their commit rows. The tables must not exist yet."""
        commits = extract_commits(events, max_commits, name_length)
        for name, df in (("events", events), ("commits", commits)):
            sharded = df.withColumn("shard", shard_id("event_id", n_shards))
            sharded.write.parquet(f"{self._root}/{name}", partitionBy="shard")

    def events(self) -> DataFrame:
        """Read all event shards. Filtering on ``shard`` prunes the other partitions."""
        return self._read("events", SCHEMAS["event_store"])

    def commits(self) -> DataFrame:
        """Read all commit shards."""
        return self._read("commits", COMMITS_SCHEMA)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self._spark.read.schema(f"{schema}, shard INT").parquet(
            f"{self._root}/{name}"
        )
