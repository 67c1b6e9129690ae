"""Sorting and pagination for list requests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repoledger.operators.filters import choice
from repoledger.operators.ranking import descending_sort_key
from repoledger.operators.snapshots import Order

PAGE_SIZE = 100


def sort_key(value: Column, direction: str) -> Column:
    """Return an integer key whose ascending order sorts ``value`` in ``direction`` (asc or desc)."""
    descending = choice("direction", direction, {"asc": False, "desc": True})
    return descending_sort_key(value) if descending else value


def page_number(position: Column | str, page_size: int = PAGE_SIZE) -> Column:
    """Return the 1-based page number for a 1-based position."""
    _require_positive(page_size=page_size)
    position = F.col(position) if isinstance(position, str) else position
    return F.call_function("div", position - 1, F.lit(page_size)) + 1


def get_page_by_offset(
    df: DataFrame, order: Order, page: int = 1, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return one page using offset pagination. Each task keeps only its top ``page * page_size`` rows."""
    _require_positive(page=page, page_size=page_size)
    return df.orderBy(*order).offset((page - 1) * page_size).limit(page_size)


def get_page_by_cursor(
    df: DataFrame, id_column: str, since_id: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the page after ``since_id`` using keyset pagination, whose cost does not grow with page depth."""
    return get_page_by_offset(
        df.where(F.col(id_column) > since_id), [id_column], page_size=page_size
    )


def explode_by_request(
    df: DataFrame, requests: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Evaluate several list requests, each a condition and a sort key, in one pass over ``df``.

    Each row is emitted once per matching request, with the columns ``request`` and ``sort_key``.
    """
    request_structs = [
        F.when(condition, F.struct(F.lit(name).alias("request"), key.alias("sort_key")))
        for name, (condition, key) in requests.items()
    ]
    return df.select("*", F.inline(F.array(*request_structs))).where(
        F.col("request").isNotNull()
    )


def _require_positive(**values: int) -> None:
    for name, value in values.items():
        if value < 1:
            raise ValueError(f"{name} must be at least 1, not {value}")
