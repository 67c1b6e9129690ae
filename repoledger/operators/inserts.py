"""Insert-if-absent semantics for tables without a primary key: existing rows are never replaced."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repoledger.operators.joins import broadcast_if_small
from repoledger.operators.snapshots import Order, earliest_per_key
from repoledger.scratch import checkpoint_and_measure

_BROADCAST_THRESHOLD_BYTES = 32 << 20
_BYTES_PER_KEY = 32


def deduplicate_new_rows(
    incoming: DataFrame,
    read_existing: Callable[[int | str], DataFrame],
    key: str,
    order: Order,
    broadcast_bytes: int = _BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return the first incoming row by ``order`` for each key that is not stored yet.

    ``incoming`` is read more than once, so pass a checkpointed DataFrame. ``read_existing`` takes
    the minimum incoming key and returns at least the stored rows from that key upwards, which
    prunes nearly all of a table whose keys increase over time. If the incoming keys fit within
    ``broadcast_bytes``, the existing keys are filtered by a broadcast join and never shuffled.
    Duplicates are detected from the keys alone. If the duplicate keys also fit within
    ``broadcast_bytes``, only their rows go through the tie-break.
    """
    key_bytes = F.octet_length(F.col(key).cast("string")) + _BYTES_PER_KEY
    is_duplicate = F.col("count") > 1
    key_counts, metrics = checkpoint_and_measure(
        incoming.groupBy(key).count(),
        lowest=F.min(key),
        highest=F.max(key),
        size=F.sum(key_bytes),
        repeated_size=F.sum(F.when(is_duplicate, key_bytes)),
    )
    if metrics["lowest"] is None:
        return incoming
    existing_keys = read_existing(metrics["lowest"]).select(key)
    existing_keys = existing_keys.where(
        F.col(key).between(metrics["lowest"], metrics["highest"])
    )
    if metrics["size"] <= broadcast_bytes:
        existing_keys = F.broadcast(
            existing_keys.join(F.broadcast(key_counts.select(key)), key, "left_semi")
        )
    else:
        existing_keys, existing_metrics = checkpoint_and_measure(
            existing_keys.join(key_counts, key, "left_semi"),
            size=F.zeroifnull(F.sum(key_bytes)),
        )
        if existing_metrics["size"] <= broadcast_bytes:
            existing_keys = F.broadcast(existing_keys)
    new_rows = incoming.join(existing_keys, key, "left_anti")
    if metrics["repeated_size"] is None:
        return new_rows
    duplicate_keys = key_counts.where(is_duplicate).select(key)
    if metrics["repeated_size"] > broadcast_bytes:
        return earliest_per_key(new_rows, [key], order)
    deduplicated = earliest_per_key(
        new_rows.join(F.broadcast(duplicate_keys), key, "left_semi"), [key], order
    )
    return new_rows.join(F.broadcast(duplicate_keys), key, "left_anti").unionByName(
        deduplicated
    )


def exclude_existing_keys(
    incoming: DataFrame, read_existing: Callable[[int | str], DataFrame], key: str
) -> DataFrame:
    """Return all incoming rows whose key is not stored yet. Only the incoming key range is read."""
    min_key, max_key = incoming.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return incoming
    existing_keys = (
        read_existing(min_key).select(key).where(F.col(key).between(min_key, max_key))
    )
    return incoming.join(broadcast_if_small(existing_keys.distinct()), key, "left_anti")
