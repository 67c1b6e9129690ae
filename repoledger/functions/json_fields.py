"""Extract typed columns from JSON documents, parsing each row once.

A job declares the fields it needs, and they are merged into a minimal schema::

    with_json_fields(rows, "data", login=text("actor.login"), size=integer("payload.size"))

Keys must match exactly. A value that is missing, JSON null or not parseable as its type becomes
null without affecting other fields. Quoted numbers and booleans are not coerced and count as
unparseable.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repoledger.functions.json_text import (
    CORRUPT_RECORD_COLUMN,
    from_json_sql,
    is_valid_wrapper_sql,
    parse_array_lenient_sql,
    starts_with_object_sql,
    unwrap_sql,
    with_parsed_column,
    parse_wrapped_sql,
)
from repoledger.functions.times import json_time_sql, rfc3339_sql


@dataclass(frozen=True)
class Field:
    """A JSON field definition: its path, the type to parse it as, and an optional SQL conversion."""

    path: str
    data_type: str | None
    convert: Callable[[str], str] | None = None
    element_type: str | None = None

    def under(self, parent: str) -> Field:
        """Return a copy of this field with its path prefixed by ``parent``."""
        return replace(self, path=f"{parent}.{self.path}")


def text(path: str) -> Field:
    """Define a string field. Non-string values are read as JSON text."""
    return Field(path, "STRING")


def text_array(path: str) -> Field:
    """Define a string array field."""
    return Field(path, "ARRAY<STRING>")


def integer(path: str) -> Field:
    """Define a 64-bit integer field."""
    return Field(path, "BIGINT")


def boolean(path: str) -> Field:
    """Define a boolean field."""
    return Field(path, "BOOLEAN")


def rfc3339_timestamp(path: str) -> Field:
    """Define a timestamp field parsed from an RFC 3339 string."""
    return Field(path, "STRING", rfc3339_sql)


def timestamp(path: str) -> Field:
    """Define a timestamp field parsed from an RFC 3339 string or integer epoch seconds."""
    return Field(path, "VARIANT", json_time_sql)


def has_object(path: str) -> Field:
    """Define a non-null flag that is true when the path holds an object."""
    return Field(path, None, lambda value: f"{value} IS NOT NULL")


def array_length(path: str) -> Field:
    """Define a field holding the length of the array at the path."""
    return Field(
        path,
        "ARRAY<STRING>",
        lambda elements: f"CAST(array_size({elements}) AS BIGINT)",
    )


def object_array(path: str, **fields: Field) -> Field:
    """Define an array of structs with the given fields. Non-object elements become all-null structs."""
    element_type = _build_struct_ddl(fields.values())
    fields_sql = ", ".join(
        f"{_read('element', field)} AS `{name}`" for name, field in fields.items()
    )
    return Field(
        path,
        f"ARRAY<{element_type}>",
        lambda elements: f"transform({elements}, element -> struct({fields_sql}))",
        element_type,
    )


def with_json_fields(rows: DataFrame, source: str, /, **fields: Field) -> DataFrame:
    """Add one column per field, extracted from the JSON objects in the ``source`` column."""
    if not fields:
        return rows
    parse_sql = from_json_sql(
        source, _build_struct_ddl([*fields.values(), text(CORRUPT_RECORD_COLUMN)])
    )
    parsed_df = with_parsed_column(rows, "_parsed", F.expr(parse_sql))
    return _select_with_fields(
        parsed_df,
        {name: _read("_parsed", field, source) for name, field in fields.items()},
    )


def with_validated_json_fields(
    rows: DataFrame, source: str, flag_col: str, /, **fields: Field
) -> DataFrame:
    """Like :func:`with_json_fields`, but for input that may not be valid JSON.

    ``flag_col`` indicates whether the input is exactly one JSON object; if not, the field values
    are undefined. Only input that does not match the schema is parsed again, to determine the cause.
    """
    data_type = _build_struct_ddl(fields.values())
    value_sql = unwrap_sql("_parsed")
    parse_sql = parse_wrapped_sql(source, data_type)
    is_well_formed = (
        f"_parsed.{CORRUPT_RECORD_COLUMN} IS NULL OR {starts_with_object_sql(source)}"
    )
    is_single_value = is_valid_wrapper_sql("_parsed", data_type)
    field_exprs = {
        name: _read(value_sql, field, source) for name, field in fields.items()
    }
    field_exprs[flag_col] = (
        f"{value_sql} IS NOT NULL AND {is_single_value} AND ({is_well_formed})"
    )
    return _select_with_fields(
        with_parsed_column(rows, "_parsed", F.expr(parse_sql)), field_exprs
    )


def _select_with_fields(parsed_df: DataFrame, field_exprs: dict[str, str]) -> DataFrame:
    passthrough_cols = [
        f"`{name}`"
        for name in parsed_df.columns
        if name != "_parsed" and name not in field_exprs
    ]
    return parsed_df.selectExpr(
        *passthrough_cols,
        *(f"{expr} AS `{name}`" for name, expr in field_exprs.items()),
    )


def _read(parent: str, field: Field, document: str | None = None) -> str:
    value = ".".join([parent, *(f"`{key}`" for key in field.path.split("."))])
    if field.element_type is not None and document is not None:
        fallback = parse_array_lenient_sql(document, field.path, field.element_type)
        value = f"coalesce({value}, CASE WHEN _parsed.{CORRUPT_RECORD_COLUMN} IS NOT NULL THEN {fallback} END)"
    return field.convert(value) if field.convert else value


def _build_struct_ddl(fields: Iterable[Field]) -> str:
    schema_tree: dict = {}
    for field in fields:
        *parents, key = field.path.split(".")
        node = reduce(
            lambda parent, name: parent.setdefault(name, {}), parents, schema_tree
        )
        node.setdefault(key, field.data_type or {})
    return _render_ddl(schema_tree)


def _render_ddl(node: dict | str) -> str:
    if isinstance(node, str):
        return node
    return (
        "STRUCT<"
        + ", ".join(f"`{key}`: {_render_ddl(child)}" for key, child in node.items())
        + ">"
    )
