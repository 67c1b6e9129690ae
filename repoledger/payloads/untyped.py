"""A generic key-value view of payloads whose event type has no known schema."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repoledger.functions.json_text import with_parsed_column
from repoledger.payloads.event_types import KNOWN_TYPES
from repoledger.sources.events import filter_by_type

# Maps the first character of a JSON value to its type. Any other character starts a number.
_JSON_TYPE_BY_FIRST_CHARACTER = {
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
    "[": "array",
    "{": "object",
}

# VARIANT rounds integers longer than 38 digits and sorts keys beyond U+FFFF by UTF-16 code unit.
_VARIANT_UNSUPPORTED_PATTERN = r"""\d{39}|(?:[\x{10000}-\x{10FFFF}]|\\u[dD])(?:[^"\\\x{10000}-\x{10FFFF}]|\\(?!u[dD]).)*+"\s*:"""


def explode_unknown_payloads(events: DataFrame) -> DataFrame:
    """Explode unknown-type payloads into one ``event_id, field, type, json_type, value`` row per top-level key.

    Strings are unquoted, JSON null becomes null, and other values are compact JSON with sorted
    keys. Only the rare payloads that VARIANT would alter or reject are parsed in Python.
    """
    unknown_events = filter_by_type(events).where(~F.col("type").isin(*KNOWN_TYPES))
    parsed_events = with_parsed_column(
        unknown_events, "variant", F.from_json("data", "payload VARIANT")["payload"]
    )
    needs_fallback = F.col("variant").isNull() | F.col("data").rlike(
        _VARIANT_UNSUPPORTED_PATTERN
    )
    variant_map = F.col("variant").try_cast("map<string, variant>")
    members = F.coalesce(
        _parse_raw_json_members(F.when(needs_fallback, F.col("data").cast("binary"))),
        F.transform_values(variant_map, lambda _, member: F.to_json(member)),
    )
    fields = parsed_events.select(
        "event_id", "type", F.explode(members).alias("field", "member")
    )

    json_type_cases = (
        F.when(F.col("member").startswith(first_char), json_type)
        for first_char, json_type in _JSON_TYPE_BY_FIRST_CHARACTER.items()
    )
    unquoted = F.expr("get(from_json('[' || member || ']', 'ARRAY<STRING>'), 0)")
    value = F.when(F.col("json_type").isin("string", "null"), unquoted).otherwise(
        F.col("member")
    )
    typed_fields = fields.withColumn(
        "json_type", F.coalesce(*json_type_cases, F.lit("number"))
    )
    return typed_fields.select(
        "event_id", "field", "type", "json_type", value.alias("value")
    )


def _parse_raw_json_members(event_json: Column) -> Column:
    """Parse each payload into a map of JSON strings. Helpers are nested so they are pickled with the UDF."""

    def parse_payload(event: bytes | None) -> list[tuple[bytes, bytes]] | None:
        try:
            members = json.loads(event.decode(errors="replace"))["payload"].items()
        except (AttributeError, KeyError, ValueError):
            return None
        to_compact_json = json.JSONEncoder(
            ensure_ascii=False, sort_keys=True, separators=(",", ":")
        ).encode
        return [
            (
                key.encode(errors="replace"),
                to_compact_json(value).encode(errors="replace"),
            )
            for key, value in members
        ]

    def parse_batch(batch: pa.Array) -> pa.Array:
        members = [event and parse_payload(event) for event in batch.to_pylist()]
        return pa.array(members, pa.map_(pa.string(), pa.string()))

    return F.arrow_udf(parse_batch, "map<string, string>")(event_json)
