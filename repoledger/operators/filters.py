"""Filter predicates for optional parameters, where ``None`` means no restriction."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_
from typing import Any, TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F

Choice = TypeVar("Choice")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. The result is true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. The result is false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def columns_equal(**values: Any) -> Column:
    """Match rows where every named column equals its given value, ignoring ``None`` values."""
    return all_of(
        F.col(name) == value for name, value in values.items() if value is not None
    )


def in_range(column: str, low: Any = None, high: Any = None) -> Column:
    """Match rows where the column is between the given bounds, inclusive."""
    meets_lower_bound = F.lit(True) if low is None else F.col(column) >= low
    meets_upper_bound = F.lit(True) if high is None else F.col(column) <= high
    return meets_lower_bound & meets_upper_bound


def is_distinct_from(column: str, value: Any) -> Column:
    """Match rows where the column differs from ``value``, using a null-safe comparison."""
    return ~F.col(column).eqNullSafe(value)


def choice(parameter: str, value: str, options: Mapping[str, Choice]) -> Choice:
    """Look up ``value`` in ``options``, or raise a ``ValueError`` that lists the valid options."""
    if value not in options:
        raise ValueError(
            f"{parameter} must be one of {', '.join(options)}, not {value!r}"
        )
    return options[value]
