"""Parse raw JSON lines, one event each, into the stored event schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repoledger.functions.json_fields import (
    integer,
    has_object,
    text,
    with_validated_json_fields,
)
from repoledger.functions.json_text import json_extract_raw, filter_object_members
from repoledger.sources.events import ENVELOPE_FIELDS, NO_REPOSITORY_ID

# Top-level event keys to store, each mapped to a SQL predicate that validates its value.
STORED_KEYS = {
    "id": "_id IS NOT NULL",
    "type": "type IS NOT NULL",
    "public": "is_public IS NOT NULL",
    "created_at": "_created_at IS NOT NULL",
    "repo": "_has_repo",
    "actor": "_has_actor",
    "org": "_has_org",
    "payload": "_has_payload",
}

_WORKING_FIELDS = {
    "_id": text("id"),
    "_created_at": text("created_at"),
    "_repo_id": integer("repo.id"),
    **{f"_has_{key}": has_object(key) for key in ("repo", "actor", "org", "payload")},
}


def parse_event_id(raw_id: Column) -> Column:
    """Parse an event ID as a bigint. Return null unless it is all ASCII digits and fits in 64 bits."""
    return F.when(raw_id.rlike(r"^[0-9]+\z"), raw_id.try_cast("bigint"))


def decode_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line``, adding the stored event columns, envelope fields and any validation error.

    A line gets an ``event_id`` only if it is a single JSON object with a numeric ID.
    ``reason`` holds the first error: ``blank``, ``not_object``, ``missing_id`` or ``bad_id`` for
    rejected lines, and ``bad_repo_id`` or ``bad_time`` for events that are loaded without that
    field.
    """
    parsed = with_validated_json_fields(
        lines, "line", "_is_object", **ENVELOPE_FIELDS, **_WORKING_FIELDS
    )
    is_object = F.col("_is_object")
    raw_id = F.col("_id")
    event_id = F.when(is_object, parse_event_id(raw_id))
    reason = (
        F.when(F.col("line").rlike(r"^[ \t]*\z"), "blank")
        .when(~is_object, "not_object")
        .when(raw_id.isNull(), "missing_id")
        .when(event_id.isNull(), "bad_id")
        .when(
            F.col("_repo_id").isNull()
            & json_extract_raw("line", "repo.id").isNotNull(),
            "bad_repo_id",
        )
        .when(
            F.col("created_at").isNull() & F.col("_created_at").isNotNull(), "bad_time"
        )
    )
    decoded_columns = {
        "event_id": event_id,
        "repo_id": F.coalesce("_repo_id", F.lit(NO_REPOSITORY_ID)),
        "data": _normalized_event_json(),
        "reason": reason,
    }
    return parsed.withColumns(decoded_columns).drop("_is_object", *_WORKING_FIELDS)


def filter_loadable(decoded: DataFrame) -> DataFrame:
    """Return the decoded lines that have a valid ``event_id``."""
    return decoded.where(F.col("event_id").isNotNull())


def filter_faulty(decoded: DataFrame) -> DataFrame:
    """Return the decoded lines with a validation error; ``kept`` flags those that are still loaded."""
    invalid_lines = decoded.where(F.col("reason").isNotNull())
    return invalid_lines.withColumn("kept", F.col("event_id").isNotNull())


def _normalized_event_json() -> Column:
    """Drop unknown and null-valued keys from the event JSON. Most lines have neither and are stored unchanged."""
    n_valid_keys_sql = " + ".join(
        f"int({predicate})" for predicate in STORED_KEYS.values()
    )
    skip_normalization = F.expr(
        f"NOT _is_object OR array_size(json_object_keys(line)) = {n_valid_keys_sql}"
    )
    return F.when(skip_normalization, F.col("line")).otherwise(
        filter_object_members("line", STORED_KEYS)
    )
