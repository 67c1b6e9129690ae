"""Deduplicate to the earliest or latest row per key.

These operators use aggregates rather than window functions. Partial aggregation reduces each
task's input to one row per key, so a hot key costs no more to shuffle than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, **aggregates: Column
) -> DataFrame:
    """Return each key's last row by ``order_by`` (nulls first), with aggregates over all its rows."""
    return _select_row_per_key(df, keys, order_by, F.max_by, aggregates)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, **aggregates: Column
) -> DataFrame:
    """Return each key's first row by ``order_by`` (nulls first), with aggregates over all its rows."""
    return _select_row_per_key(df, keys, order_by, F.min_by, aggregates)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    agg_func: Callable[[Column, Column], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    selected_row = agg_func(F.struct(*value_columns), F.struct(*order_by)).alias(
        "_chosen"
    )
    agg_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        df.groupBy(*keys)
        .agg(selected_row, *agg_columns)
        .select(*keys, "_chosen.*", *aggregates)
    )
