"""Joins that stay parallel when the join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repoledger.scratch import checkpoint_and_measure

MAX_BROADCAST_ROWS = 1_000_000

_ROWS_PER_BLOCK = 512


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Checkpoint a narrow DataFrame and mark it for broadcast if it has at most ``max_rows`` rows.

    Adaptive query execution (AQE) detects a small side only after it starts shuffling the other.
    """
    checkpointed, metrics = checkpoint_and_measure(df, n_rows=F.count("*"))
    return F.broadcast(checkpointed) if metrics["n_rows"] <= max_rows else checkpointed


def join_dimension(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts``, which may have hot keys, to a ``dimension`` with few rows per key.

    AQE broadcasts the dimension if it is small, and otherwise splits the skewed partitions.
    It can only split them when both sides come directly from a shuffle, which is not the case
    for a side that was just aggregated by the same keys. Adding a hash of the keys to the join
    keys forces a new shuffle on each side.
    """
    key_hash = F.xxhash64(*keys)
    hashed_facts = facts.withColumn("_key_hash", key_hash)
    hashed_dimension = dimension.withColumn("_key_hash", key_hash)
    return hashed_facts.join(hashed_dimension, [*keys, "_key_hash"], how).drop(
        "_key_hash"
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_block: int = _ROWS_PER_BLOCK,
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys to spread their output over many tasks.

    AQE detects skew from input sizes, so it misses skew caused by join fan-out. The ``left``
    rows of each key are hashed into blocks, and the ``right`` rows are replicated to each
    block. Only keys with more than one block are replicated. ``left`` is read twice.
    """
    block_counts = left.groupBy(*keys).agg(
        F.ceil(F.count("*") / rows_per_block).alias("_n_blocks")
    )
    salted = join_dimension(left, block_counts, keys).withColumn(
        "_block", F.pmod(F.xxhash64(*left.columns), F.col("_n_blocks"))
    )
    replicated = join_dimension(right, block_counts, keys).withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.col("_n_blocks") - 1))
    )
    return salted.join(replicated.hint("merge"), [*keys, "_block"]).drop(
        "_n_blocks", "_block"
    )
