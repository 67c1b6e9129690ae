"""Builders for small hand-written test inputs."""

from __future__ import annotations

import gzip
import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from repoledger.operators.ranking import MIN_SLICE_ROWS_SETTING
from repoledger.sources.tables import SCHEMAS

NOON = "2019-06-01T12:00:00Z"
START = datetime(2019, 6, 1, tzinfo=UTC)

CLUSTER_SCALE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MIN_SLICE_ROWS_SETTING: "1",
}
"""Settings that force small inputs to use the same query plans as large ones."""


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def make_arrow_table(rows: list[tuple], ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame. ``schema`` is either an input table name or a DDL string."""
    ddl = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(rows, ddl), ddl)


def write_landing_file(
    folder: Path, file_stem: str, rows: list[tuple], table_name: str
) -> None:
    """Write the rows to a Parquet file in a landing folder."""
    folder.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, SCHEMAS[table_name]), folder / f"{file_stem}.parquet"
    )


def make_event(
    number: int, kind: str, payload: object = None, repo: int = 1, **envelope: object
) -> dict:
    defaults = {
        "id": str(number),
        "type": kind,
        "public": True,
        "created_at": NOON,
        "repo": {"id": repo, "name": f"ann/repo{repo}"},
        "actor": {"id": 1, "login": "ann"},
        "payload": payload or {},
    }
    return defaults | envelope


def push(
    number: int, n_commits: int = 1, ref: str = "refs/heads/master", **envelope: object
) -> dict:
    commits = [
        {"sha": f"{number}-{index}", "author": {"name": "Ann"}}
        for index in range(n_commits)
    ]
    return make_event(number, "PushEvent", {"ref": ref, "commits": commits}, **envelope)


def make_event_rows(*events: dict, batch: int = 1) -> list[tuple]:
    return [
        (int(event["id"]), event["repo"]["id"], json.dumps(event), batch)
        for event in events
    ]


def make_events_df(spark: SparkSession, *events: dict, batch: int = 1) -> DataFrame:
    return make_df(spark, make_event_rows(*events, batch=batch), "event_store")


def make_delivery_row(minute: float, event_name: str, payload: dict) -> tuple:
    payload_json = json.dumps({"repository": {"id": 1}} | payload)
    return (
        f"{event_name}@{minute}",
        START + timedelta(minutes=minute),
        event_name,
        payload_json,
    )


def make_deliveries_df(
    spark: SparkSession, event_name: str, *payloads: dict
) -> DataFrame:
    rows = [
        make_delivery_row(minute, event_name, payload)
        for minute, payload in enumerate(payloads)
    ]
    return make_df(spark, rows, "hook_store")


def make_page_row(poll_id: int, *elements: object) -> tuple:
    return poll_id, START, 200, None, json.dumps(elements)


def write_archive(folder: Path, file_name: str, *lines: dict | str) -> None:
    folder.mkdir(exist_ok=True)
    text = "".join(
        f"{line if isinstance(line, str) else json.dumps(line)}\n" for line in lines
    )
    (folder / file_name).write_bytes(gzip.compress(text.encode()))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
