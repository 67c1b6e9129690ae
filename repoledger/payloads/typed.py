"""Parse feed events and webhook deliveries into one typed table per known event type."""

from __future__ import annotations

import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, TimestampType

from repoledger.functions.json_text import (
    CORRUPT_RECORD_COLUMN,
    from_json_sql,
    json_extract_raw,
    evaluate_once_sql,
    parse_array_lenient_sql,
    with_parsed_column,
)
from repoledger.functions.times import json_time_sql
from repoledger.payloads.event_types import KNOWN_TYPES, webhook_to_event_type
from repoledger.payloads.schemas import PAYLOAD_SCHEMAS
from repoledger.scratch import new_scratch_path
from repoledger.sources.events import filter_by_type
from repoledger.sources.folders import Folder

# Entity fields that can be a payload's subject, most specific first.
SUBJECT_FIELDS = tuple("""
    comment review deployment_status deployment check_run check_suite pull_request issue release
    forkee milestone label project_card project_column project member team key
    """.split())

_CONCURRENT_WRITES = 8

# Creating a file with hundreds of columns is expensive, so rare types are coalesced to few tasks.
_MIN_BYTES_PER_TASK = 2 << 20


def get_payload_records(events: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return ``origin, record_id, type, payload`` for events and deliveries of known types."""
    feed_records = filter_by_type(events).select(
        F.lit("feed").alias("origin"),
        F.col("event_id").cast("string").alias("record_id"),
        "type",
        json_extract_raw("data", "payload").alias("payload"),
    )
    webhook_records = deliveries.select(
        F.lit("hook"), "delivery_id", webhook_to_event_type("event_name"), "payload"
    )
    return feed_records.union(webhook_records).where(F.col("type").isin(*KNOWN_TYPES))


def parse_typed_payloads(records: DataFrame, event_type: str) -> DataFrame:
    """Parse the records of one event type into a column per payload field.

    A type mismatch or unparseable timestamp nulls only the affected field and sets ``is_damaged``.
    """
    schema = PAYLOAD_SCHEMAS[event_type]
    parse_sql = from_json_sql(
        "payload", f"{_to_parse_ddl(schema)[:-1]}, {CORRUPT_RECORD_COLUMN}: STRING>"
    )
    parsed_records = with_parsed_column(
        records.where(F.col("type") == event_type), "parsed", F.expr(parse_sql)
    )
    # Spark interprets lambda bodies, which is cheaper than codegen for hundreds of fields per table.
    conversion_sql = evaluate_once_sql(
        "written", "parsed", _build_conversion_sql("written", schema, "")
    )
    n_raw_timestamps, n_valid_timestamps = (
        evaluate_once_sql("root", name, _build_timestamp_count_sql("root", schema))
        for name in ("parsed", "typed")
    )
    return with_parsed_column(
        parsed_records, "typed", F.expr(conversion_sql)
    ).selectExpr(
        "origin",
        "record_id",
        f"parsed.{CORRUPT_RECORD_COLUMN} IS NOT NULL OR {n_valid_timestamps} < {n_raw_timestamps} AS is_damaged",
        "typed.*",
    )


class TypedTables:
    """Typed payload tables, each stored in a ``type=<event type>`` directory under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, root)

    def write(self, records: DataFrame) -> list[str]:
        """Write a new table for each event type in ``records`` and return the types written.

        Records are first staged in a directory partitioned by type, so the input is scanned once
        rather than once per type.
        """
        staging_dir = Folder(
            self._spark, new_scratch_path(self._spark, "payloads-by-type")
        )
        records.write.parquet(staging_dir.path, partitionBy="type")
        bytes_by_type = {
            name.removeprefix("type="): staging_dir.size(name)
            for name in staging_dir.glob("type=*")
        }

        @inheritable_thread_target(self._spark)
        def write_table(event_type: str) -> None:
            reader = self._spark.read.schema(records.schema).option(
                "basePath", staging_dir.path
            )
            staged_records = reader.parquet(f"{staging_dir.path}/type={event_type}")
            n_tasks = math.ceil(bytes_by_type[event_type] / _MIN_BYTES_PER_TASK)
            parse_typed_payloads(
                staged_records.coalesce(n_tasks), event_type
            ).write.parquet(self._path(event_type))

        self._folder.make_folder(".")
        with ThreadPoolExecutor(_CONCURRENT_WRITES) as pool:
            list(
                pool.map(
                    write_table,
                    sorted(bytes_by_type, key=bytes_by_type.get, reverse=True),
                )
            )
        return sorted(bytes_by_type)

    def read(self, event_type: str) -> DataFrame:
        """Read the table for one event type."""
        return self._spark.read.parquet(self._path(event_type))

    def subjects(self) -> DataFrame:
        """Return the ``action`` and subject entity id of every record across all tables."""
        subject_fields_ddl = ", ".join(
            f"`{name}` STRUCT<id: BIGINT>" for name in SUBJECT_FIELDS
        )
        schema = f"origin STRING, record_id STRING, type STRING, action STRING, {subject_fields_ddl}"
        subject_id = F.coalesce(*(f"{name}.id" for name in SUBJECT_FIELDS))
        records = self._spark.read.schema(schema).parquet(self._folder.path)
        return records.select(
            "origin", "record_id", "type", "action", subject_id.alias("subject_id")
        )

    def _path(self, event_type: str) -> str:
        return f"{self._folder.path}/type={event_type}"


def _to_parse_ddl(data_type: DataType) -> str:
    """Return the DDL type for parsing. Timestamps use VARIANT, since they can be strings or numbers."""
    if isinstance(data_type, StructType):
        return f"STRUCT<{', '.join(f'`{field.name}`: {_to_parse_ddl(field.dataType)}' for field in data_type)}>"
    if isinstance(data_type, ArrayType):
        return f"ARRAY<{_to_parse_ddl(data_type.elementType)}>"
    return (
        "VARIANT" if isinstance(data_type, TimestampType) else data_type.simpleString()
    )


def _build_conversion_sql(
    value_sql: str, data_type: DataType, json_path: str | None
) -> str:
    """Build SQL to convert nested timestamps. Arrays with a known path also tolerate malformed elements."""
    if isinstance(data_type, TimestampType):
        return evaluate_once_sql("time", value_sql, json_time_sql("time"))
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StructType
    ):
        if json_path is not None:
            fallback_sql = parse_array_lenient_sql(
                "payload", json_path[1:], _to_parse_ddl(data_type.elementType)
            )
            value_sql = f"coalesce({value_sql}, CASE WHEN written.{CORRUPT_RECORD_COLUMN} IS NOT NULL THEN {fallback_sql} END)"
        return f"transform({value_sql}, item -> {_build_conversion_sql('item', data_type.elementType, None)})"
    if not isinstance(data_type, StructType):
        return value_sql
    field_exprs = {
        field.name: _build_conversion_sql(
            f"entity.`{field.name}`",
            field.dataType,
            None if json_path is None else f"{json_path}.{field.name}",
        )
        for field in data_type
    }
    if all(expr.startswith("entity.") for expr in field_exprs.values()):
        return value_sql
    fields_sql = ", ".join(f"{expr} AS `{name}`" for name, expr in field_exprs.items())
    return evaluate_once_sql(
        "entity",
        value_sql,
        f"CASE WHEN entity IS NOT NULL THEN struct({fields_sql}) END",
    )


def _build_timestamp_count_sql(value_sql: str, data_type: DataType) -> str:
    """Build SQL to count the non-null timestamps nested in a value."""
    return " + ".join(_iter_timestamp_count_exprs(value_sql, data_type)) or "0"


def _iter_timestamp_count_exprs(value_sql: str, data_type: DataType) -> Iterator[str]:
    if isinstance(data_type, TimestampType):
        yield f"int(try_cast({value_sql} AS STRING) IS NOT NULL)"
    elif isinstance(data_type, ArrayType) and "timestamp" in data_type.simpleString():
        count_per_element_sql = _build_timestamp_count_sql(
            "item", data_type.elementType
        )
        yield f"coalesce(aggregate({value_sql}, 0, (n, item) -> n + {count_per_element_sql}), 0)"
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_timestamp_count_exprs(
                f"{value_sql}.`{field.name}`", field.dataType
            )
