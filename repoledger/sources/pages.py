"""Parse saved live event feed responses, each a JSON array of events. Supports batch and streaming."""

from __future__ import annotations

from http import HTTPStatus

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repoledger.functions.json_fields import integer, text, with_json_fields
from repoledger.functions.json_text import parse_array_elements, with_parsed_column
from repoledger.operators.filters import is_distinct_from
from repoledger.sources.events import ENVELOPE_FIELDS
from repoledger.sources.lines import decode_lines, filter_loadable, parse_event_id

PAGE_ORDER = ("poll_id", "pos")


def extract_page_events(pages: DataFrame) -> DataFrame:
    """Extract the main fields and index ``pos`` of each object on a valid page, even if its id is invalid."""
    fields = {
        name: ENVELOPE_FIELDS[name] for name in ("type", "actor_login", "created_at")
    }
    json_objects = _explode_pages(pages).where(F.col("line").startswith("{"))
    return with_json_fields(
        json_objects, "line", id=text("id"), repo_id=integer("repo.id"), **fields
    ).select(
        *PAGE_ORDER,
        "fetched_at",
        parse_event_id(F.col("id")).alias("event_id"),
        "type",
        "repo_id",
        "actor_login",
        "created_at",
    )


def decode_pages(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per element, indexed by ``pos`` and decoded like an archive line.

    304 Not Modified responses produce no rows. Any other unusable page produces one row with
    a null ``pos``, the response body as ``line``, and a ``reason`` of ``bad_status`` or
    ``not_array``.
    """
    error_overrides = {
        "line": F.coalesce("_fault.body", "line"),
        "reason": F.coalesce("_fault.reason", "reason"),
    }
    return (
        decode_lines(_explode_pages(pages)).withColumns(error_overrides).drop("_fault")
    )


def decode_incoming_events(lines: DataFrame, pages: DataFrame) -> DataFrame:
    """Decode and union the loadable events from archive lines and feed pages, keeping duplicates."""
    return filter_loadable(
        decode_lines(lines).unionByName(decode_pages(pages), allowMissingColumns=True)
    )


def _explode_pages(pages: DataFrame) -> DataFrame:
    is_ok = F.col("http_status") == HTTPStatus.OK.value
    responses = pages.where(
        is_distinct_from("http_status", HTTPStatus.NOT_MODIFIED.value)
    )
    reason = F.when(is_ok, "not_array").otherwise("bad_status")
    return (
        with_parsed_column(
            responses, "_elements", F.when(is_ok, parse_array_elements("body"))
        )
        .withColumn(
            "_fault",
            F.when(
                F.col("_elements").isNull(), F.struct("body", reason.alias("reason"))
            ),
        )
        .select(
            "poll_id",
            "fetched_at",
            "_fault",
            F.posexplode_outer("_elements").alias("pos", "line"),
        )
        .where(F.col("pos").isNotNull() | F.col("_fault").isNotNull())
    )
