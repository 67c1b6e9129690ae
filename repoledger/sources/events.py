"""Typed views of stored events and stored webhook deliveries.

Stored events have the schema ``event_id, repo_id, data``, where ``data`` is the event JSON and
``repo_id`` is 0 if the event has no repository. Stored deliveries have the schema ``delivery_id,
received_at, event_name, payload``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repoledger.functions.json_fields import (
    Field,
    boolean,
    integer,
    text,
    rfc3339_timestamp,
    with_json_fields,
)
from repoledger.operators.filters import any_of

NO_REPOSITORY_ID = 0

ENVELOPE_FIELDS = {
    "type": text("type"),
    "is_public": boolean("public"),
    "created_at": rfc3339_timestamp("created_at"),
    "repo_name": text("repo.name"),
    "actor_id": integer("actor.id"),
    "actor_login": text("actor.login"),
    "org_id": integer("org.id"),
    "org_login": text("org.login"),
}
"""Fields common to all event types."""

EVENT_ORDER = ("created_at", "event_id")
DELIVERY_ORDER = ("received_at", "delivery_id")


def read_events(
    events: DataFrame, /, *envelope: str, types: Sequence[str] = (), **payload: Field
) -> DataFrame:
    """Replace the ``data`` column with the requested fields, optionally filtering by event ``types``.

    Positional names select from :data:`ENVELOPE_FIELDS`, and keyword arguments define payload fields.
    Envelope fields that are already columns of ``events``, as in the warehouse table, are not
    parsed again, so filters on them are pushed down to the Parquet scan.
    """
    if types and "type" not in events.columns:
        events = events.where(_type_prefilter(types))
        envelope = (*envelope, "type")
    fields = {
        name: ENVELOPE_FIELDS[name] for name in envelope if name not in events.columns
    }
    fields |= {name: field.under("payload") for name, field in payload.items()}
    parsed = with_json_fields(events, "data", **fields)
    if types:
        parsed = parsed.where(F.col("type").isin(*types))
    passthrough_columns = [
        name
        for name in events.columns
        if name != "data" and name not in ENVELOPE_FIELDS
    ]
    return parsed.select(
        *dict.fromkeys(
            [*passthrough_columns, *envelope, *(["type"] if types else []), *payload]
        )
    )


def filter_by_type(events: DataFrame, *types: str) -> DataFrame:
    """Filter events by ``types``, if given, keeping ``data`` and adding a ``type`` column if missing."""
    if "type" not in events.columns:
        candidates = events.where(_type_prefilter(types)) if types else events
        events = with_json_fields(candidates, "data", type=ENVELOPE_FIELDS["type"])
    return events.where(F.col("type").isin(*types)) if types else events


def filter_repository_events(events: DataFrame) -> DataFrame:
    """Keep only events that reference a repository."""
    return events.where(F.col("repo_id") != NO_REPOSITORY_ID)


def read_deliveries(
    deliveries: DataFrame, /, *event_names: str, **payload: Field
) -> DataFrame:
    """Parse ``repo_id`` and the requested payload fields from deliveries, optionally filtering by event name."""
    if event_names:
        deliveries = deliveries.where(F.col("event_name").isin(*event_names))
    return with_json_fields(
        deliveries, "payload", repo_id=integer("repository.id"), **payload
    ).drop("payload")


def _type_prefilter(types: Sequence[str]) -> Column:
    """Build a substring predicate that excludes most events of other types far more cheaply than parsing.

    A substring match misses Unicode-escaped type names, so events with any escaped letter also pass.
    """
    substrings = [*(f'"{name}"' for name in types), "\\u00"]
    return any_of(F.col("data").contains(substring) for substring in substrings)
