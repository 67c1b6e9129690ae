"""The commit transform for SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame

from repoledger.operators.commits import (
    MASTER_REF,
    MAX_COMMITS_PER_PUSH,
    STORED_NAME_LENGTH,
    count_daily_from_events,
    extract_commits,
)
from repoledger.warehouse.store import Warehouse

_EXTRACT_COMMITS_SQL = """
    CREATE OR REPLACE TEMPORARY FUNCTION extract_commits(start_id BIGINT, end_id BIGINT)
    RETURNS TABLE
    COMMENT 'The commit rows of the events with ids from start_id to end_id, both included'
    RETURN SELECT * FROM commits_in_events WHERE event_id >= start_id AND event_id <= end_id
"""


def register_sql_objects(
    events: DataFrame,
    commits: DataFrame | None = None,
    daily_commits: DataFrame | None = None,
    max_commits: int | None = MAX_COMMITS_PER_PUSH,
    name_length: int | None = STORED_NAME_LENGTH,
) -> None:
    """Give the session the views ``events``, ``commits`` and ``daily_commits``, replacing earlier ones.

    Tables that are not passed are derived from the events whenever they are queried. Also
    installs the table function ``extract_commits(start_id, end_id)``, whose range reaches the scan.
    """
    extracted = extract_commits(events, max_commits, name_length)
    counted = count_daily_from_events(events, MASTER_REF, max_commits, name_length)
    views = {
        "events": events,
        "commits_in_events": extracted,
        "commits": extracted if commits is None else commits,
        "daily_commits": counted if daily_commits is None else daily_commits,
    }
    for name, rows in views.items():
        rows.createOrReplaceTempView(name)
    events.sparkSession.sql(_EXTRACT_COMMITS_SQL)


def register_warehouse_sql_objects(warehouse: Warehouse) -> None:
    """:func:`install_sql` for the present contents of a warehouse."""
    tables = (warehouse.events, warehouse.commits, warehouse.daily_commits)
    register_sql_objects(*(table.read() for table in tables), **warehouse.limits)
