"""Compact a warehouse's small files into large sorted files using plain Spark rewrites.

Each rewrite atomically replaces a range of versions, so compaction is safe to interrupt and rerun.
No range crosses a downstream table's high-water mark, so pending events are still transformed
exactly once and processed events are never reprocessed.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repoledger.warehouse.store import Warehouse
from repoledger.warehouse.tables import (
    AppendTable,
    ChangeTable,
    SnapshotTable,
    CommittedWrite,
)

TARGET_FILE_BYTES = 128 << 20

COMPACTION_INTERVAL_SETTING = "spark.repoledger.batchesPerCompaction"
"""Config key for the number of micro-batches between compactions."""

_DEFAULT_COMPACTION_INTERVAL = 32


def compact_warehouse(
    warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Rewrite the small files of every table as files of about ``target_bytes``.

    Replaced directories are deleted if this process wrote them. Returns the paths of the others,
    which are no longer read and can be deleted manually.
    """
    for _ in iter_compaction_steps(warehouse, target_bytes):
        pass
    return _remove_replaced(warehouse)


def iter_compaction_steps(
    warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES
) -> Iterator[str]:
    """Compact one table per iteration and yield its name. Replaced directories are not deleted."""
    high_water_marks = [
        table.last_version()
        for table in (warehouse.commits, warehouse.daily_commits, warehouse.progress)
    ]
    for name, table in warehouse.tables.items():
        compact_table(
            table,
            target_bytes,
            high_water_marks if name in ("events", "commits") else (),
        )
        warehouse.publish()
        yield name


def compact_if_due(warehouse: Warehouse, batch_id: int) -> None:
    """Compact between batches when due. In-flight reads keep their files until the next compaction."""
    if _is_compaction_due(warehouse.spark, batch_id):
        _remove_replaced(warehouse)
        for _ in iter_compaction_steps(warehouse):
            pass


def compact_table_if_due(table: AppendTable, batch_id: int) -> None:
    """Like :func:`compact_if_due`, for a stream that writes to a single table."""
    if _is_compaction_due(table.spark, batch_id):
        table.remove_replaced()
        compact_table(table)


def _is_compaction_due(spark: SparkSession, batch_id: int) -> bool:
    n_batches = int(
        spark.conf.get(COMPACTION_INTERVAL_SETTING, str(_DEFAULT_COMPACTION_INTERVAL))
    )
    return (batch_id + 1) % n_batches == 0


def compact_table(
    table: AppendTable,
    target_bytes: int = TARGET_FILE_BYTES,
    high_water_marks: Sequence[int] = (),
) -> None:
    """Merge consecutive small-file writes, keeping versions up to a high-water mark apart from later ones."""
    file_sizes = {write: table.file_sizes(write) for write in table.writes()}
    writes_to_merge = (
        _select_writes_to_merge(list(file_sizes))
        if isinstance(table, ChangeTable)
        else set()
    )

    def get_compaction_group(write: CommittedWrite) -> int | None:
        has_small_files = 2 * sum(file_sizes[write]) <= target_bytes * len(
            file_sizes[write]
        )
        return (
            bisect_left(sorted(high_water_marks), write.version)
            if has_small_files or write in writes_to_merge
            else None
        )

    for group_id, group in groupby(file_sizes, get_compaction_group):
        writes = list(group)
        is_fragmented = (
            len(writes) > 1
            or len(file_sizes[writes[0]]) > 1
            and writes[0].rewritten_from is None
        )
        if group_id is not None and is_fragmented:
            n_files = (
                math.ceil(
                    sum(sum(file_sizes[write]) for write in writes) / target_bytes
                )
                or 1
            )
            df = table.read_writes(
                writes[-1:] if isinstance(table, SnapshotTable) else writes
            )
            table.rewrite(writes, _repartition_for_write(table, df, n_files))


def _repartition_for_write(
    table: AppendTable, df: DataFrame, n_files: int
) -> DataFrame:
    """Create one partition per output file, range-partitioned and sorted if the table has sort keys.

    ``repartitionByRange`` reads full rows a second time just to sample their keys. Stored ids can
    be scanned without the text columns, so their range bounds are computed from the id column alone.
    """
    if not (sort_keys := table.sorted_by):
        return df.coalesce(n_files)
    if n_files == 1 or isinstance(table, ChangeTable):
        return df.repartitionByRange(n_files, *sort_keys).sortWithinPartitions(
            *sort_keys
        )
    id_col = F.col(sort_keys[0])
    quantiles = [index / n_files for index in range(1, n_files)]
    bounds = (
        df.agg(F.percentile_approx(id_col, quantiles, accuracy=100 * n_files)).first()[
            0
        ]
        or []
    )
    return df.repartitionById(
        n_files, _range_partition_id(id_col, bounds)
    ).sortWithinPartitions(*sort_keys)


def _range_partition_id(
    id_col: Column, bounds: Sequence[int], offset: int = 0
) -> Column:
    """Count the ascending ``bounds`` below an id by binary search. Null ids go to the first partition."""
    if not bounds:
        return F.lit(offset)
    middle = len(bounds) // 2
    upper_half = _range_partition_id(id_col, bounds[middle + 1 :], offset + middle + 1)
    return F.when(id_col > bounds[middle], upper_half).otherwise(
        _range_partition_id(id_col, bounds[:middle], offset)
    )


def _select_writes_to_merge(writes: Sequence[CommittedWrite]) -> set[CommittedWrite]:
    """Select the first write with fewer rows than all later writes combined, plus those later writes.

    This limits write amplification, since each row is rewritten only rarely.
    """
    n_later_rows = sum(write.n_rows for write in writes)
    for index, write in enumerate(writes):
        n_later_rows -= write.n_rows
        if write.n_rows < n_later_rows:
            return set(writes[index:])
    return set()


def _remove_replaced(warehouse: Warehouse) -> list[str]:
    return [
        folder
        for table in warehouse.tables.values()
        for folder in table.remove_replaced()
    ]
