"""Row numbers, running sums and top-N rows within groups of any size.

A window partitioned by repository sends all of a repository's rows to one task. The functions
here return the same results without that bottleneck. In all of them ``order`` must have no
ties within a group, and empty ``group_keys`` treat the whole DataFrame as one group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repoledger.operators.snapshots import Order
from repoledger.scratch import checkpoint, checkpoint_and_measure

MIN_SLICE_ROWS_SETTING = "spark.repoledger.minRowsPerSlice"
"""Spark config key for the minimum number of rows per slice."""

_MIN_SLICE_ROWS = 20_000

# Slices and salt buckets are hash-partitioned, so having several per task balances the load.
_PIECES_PER_TASK = 4

# Below this limit Spark applies a filter on row_number before the shuffle as well as after it.
_MAX_PUSHDOWN_LIMIT = 1000

_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def with_running_sums_and_lags(
    df: DataFrame,
    group_keys: Sequence[str],
    order: Order,
    sums: Mapping[str, Column] | None = None,
    previous: Sequence[str] = (),
) -> DataFrame:
    """Add running sums and lagged values within each group, sorted by ``order``.

    Each entry of ``sums`` adds two columns: ``<name>``, the sum up to and including the row,
    and ``<name>_total``, the sum of the whole group. Each column in ``previous`` adds the lag
    ``previous_<column>``, null in a group's first row. Lags require an all-ascending ``order``.

    Groups that are too large for one task are range-partitioned into slices of similar size.
    Windows run within each slice, and cross-slice corrections are joined on afterwards. All
    other groups use a regular window. The input is computed once.
    """
    sums = sums or {}
    sliced, metrics = checkpoint_and_measure(
        df.withColumn("_slice", F.lit(0)), n_rows=F.count("*")
    )
    sliced, large_slices = _slice_large_groups(
        sliced, group_keys, order, metrics["n_rows"]
    )

    slice_window = Window.partitionBy("_slice", *group_keys).orderBy(*order)
    window_columns = {
        f"previous_{name}": F.lag(name).over(slice_window) for name in previous
    }
    for name, value in sums.items():
        window_columns[name] = F.sum(value).over(
            slice_window.rowsBetween(*_CUMULATIVE_FRAME)
        )
        window_columns[f"{name}_total"] = F.sum(value).over(
            slice_window.rowsBetween(*_UNBOUNDED_FRAME)
        )
    windowed = sliced.withColumns(
        {**window_columns, "_opens_slice": F.row_number().over(slice_window) == 1}
    )
    if large_slices is not None:
        windowed = _apply_cross_slice_corrections(
            windowed, large_slices, group_keys, order, sums, previous
        )
    return windowed.select(*df.columns, *window_columns)


def with_position(
    df: DataFrame,
    group_keys: Sequence[str],
    order: Order,
    name: str = "position",
    total: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group and, if ``total`` names a column, the group size."""
    numbered = with_running_sums_and_lags(df, group_keys, order, sums={name: F.lit(1)})
    size_column = f"{name}_total"
    return (
        numbered.withColumnRenamed(size_column, total)
        if total
        else numbered.drop(size_column)
    )


def with_positions(
    df: DataFrame, group_keys: Sequence[str], row_key: str, **sort_keys: Column
) -> DataFrame:
    """Add row numbers within each group for several sort orders in a single pass.

    Each keyword adds a position column ordered by its value, ascending with nulls last. Ties
    are broken by ascending ``row_key``, which must uniquely identify a row.
    """
    key_columns = {
        f"_by_{name}": F.when(F.col("_order") == name, key)
        for name, key in sort_keys.items()
    }
    stacked = df.withColumn("_order", F.explode(F.lit(list(sort_keys)))).withColumns(
        key_columns
    )
    order = [*map(F.asc_nulls_last, key_columns), row_key]
    numbered = with_position(stacked, ["_order", *group_keys], order)
    positions = [
        F.max(F.when(F.col("_order") == name, F.col("position"))).alias(name)
        for name in sort_keys
    ]
    return numbered.groupBy(*df.columns).agg(*positions)


def top_n_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    order: Order,
    limit: int,
    total: str | None = None,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their ``position``.

    If ``total`` names a column, it holds the size of the whole group. The input is computed once,
    and each task applies the limit locally before the final shuffle.
    """
    if total:
        df = checkpoint(df)
    candidates = (
        df
        if limit < _MAX_PUSHDOWN_LIMIT
        else _top_n_per_salt_bucket(df, group_keys, order, limit)
    )
    position = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
    top_rows = candidates.withColumn("position", position).where(
        F.col("position") <= limit
    )
    if total:
        # A struct join key is null-safe and also works when there are no group keys.
        group_struct = F.struct(F.lit(0), *group_keys).alias("_group")
        group_sizes = (
            df.groupBy(*group_keys)
            .agg(F.count("*").alias(total))
            .select(group_struct, total)
        )
        top_rows = (
            top_rows.select("*", group_struct)
            .join(group_sizes, "_group")
            .drop("_group")
        )
    return top_rows.withColumn("position", F.col("position").cast("bigint"))


def descending_sort_key(value: Column | str) -> Column:
    """Return an integer key that reverses the sort order of ``value``. Unlike negation it cannot overflow."""
    return F.bitwise_not(value)


def _get_max_splits(spark: SparkSession) -> int:
    return _PIECES_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))


def _choose_num_slices(spark: SparkSession, n_rows: int) -> int:
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_MIN_SLICE_ROWS)))
    return min(n_rows // min_rows, _get_max_splits(spark))


def _slice_large_groups(
    df: DataFrame, group_keys: Sequence[str], order: Order, n_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Range-partition the groups that are larger than one slice.

    Returns all rows with their ``_slice``, and the rows of the large groups (``None`` if there are none).
    """
    n_slices = _choose_num_slices(df.sparkSession, n_rows)
    group_struct = F.struct(F.lit(0), *group_keys)
    if n_slices < 2:
        return df, None
    group_sizes = df.groupBy(*group_keys).agg(F.count("*").alias("_size"))
    large_groups = group_sizes.where(F.col("_size") > n_rows / n_slices).select(
        group_struct.alias("_large")
    )
    large_groups, metrics = checkpoint_and_measure(large_groups, n=F.count("*"))
    if not metrics["n"]:
        return df, None
    # Safe to broadcast: there are fewer large groups than slices.
    large_group_rows, small_group_rows = (
        df.join(F.broadcast(large_groups), group_struct == F.col("_large"), how)
        for how in ("left_semi", "left_anti")
    )
    # Range boundaries come from a random sample. Checkpoint so that all later reads see the same ones.
    range_partitioned = large_group_rows.repartitionByRange(
        n_slices, *group_keys, *order
    )
    large_slices = checkpoint(
        range_partitioned.withColumn("_slice", F.spark_partition_id())
    )
    return small_group_rows.union(large_slices), large_slices


def _top_n_per_salt_bucket(
    df: DataFrame, group_keys: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Hash each group into salt buckets and keep the first ``limit`` rows of each bucket."""
    salt = F.pmod(F.xxhash64(*df.columns), F.lit(_get_max_splits(df.sparkSession)))
    position = F.row_number().over(
        Window.partitionBy(*group_keys, salt).orderBy(*order)
    )
    return (
        df.withColumn("_place", position).where(F.col("_place") <= limit).drop("_place")
    )


def _apply_cross_slice_corrections(
    windowed: DataFrame,
    large_slices: DataFrame,
    group_keys: Sequence[str],
    order: Order,
    sums: Mapping[str, Column],
    previous: Sequence[str],
) -> DataFrame:
    """Correct the per-slice running sums, totals and lags of groups that span several slices."""
    # A struct join key is null-safe and also works when there are no group keys.
    group_struct = F.struct(F.lit(0), *group_keys)
    group_window = Window.partitionBy("_group").orderBy("_slice")
    slice_aggs = []
    carry_columns = []
    corrected_columns = {}
    for name, value in sums.items():
        total = f"{name}_total"
        slice_aggs.append(F.sum(value).alias(name))
        carry_columns.append(
            F.sum(name)
            .over(group_window.rowsBetween(*_PRECEDING_ROWS_FRAME))
            .alias(name)
        )
        carry_columns.append(
            F.sum(name).over(group_window.rowsBetween(*_UNBOUNDED_FRAME)).alias(total)
        )
        corrected_columns[name] = F.col(name) + F.zeroifnull(f"_carried.{name}")
        corrected_columns[total] = F.coalesce(f"_carried.{total}", total)
    for name in previous:
        slice_aggs.append(F.max_by(name, F.struct(*order)).alias(name))
        carry_columns.append(F.lag(name).over(group_window).alias(name))
        boundary_lag = F.when(F.col("_opens_slice"), F.col(f"_carried.{name}"))
        corrected_columns[f"previous_{name}"] = boundary_lag.otherwise(
            F.col(f"previous_{name}")
        )

    n_slices = F.count("*").over(group_window.rowsBetween(*_UNBOUNDED_FRAME))
    corrections = (
        large_slices.groupBy(group_struct.alias("_group"), "_slice")
        .agg(*slice_aggs)
        .select(
            "_group",
            "_slice",
            F.struct(*carry_columns).alias("_carried"),
            n_slices.alias("_n_slices"),
        )
        .where(F.col("_n_slices") > 1)
    )
    # Only a slice's first and last group can span slices, so the broadcast has at most two rows per slice.
    joined = windowed.withColumn("_group", group_struct).join(
        F.broadcast(corrections), ["_group", "_slice"], "left"
    )
    return joined.withColumns(corrected_columns)
