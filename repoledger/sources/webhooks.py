"""Validate raw webhook requests: content, signature, event name and JSON payload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repoledger.functions.forms import extract_form_field, is_malformed_form
from repoledger.functions.json_text import parse_object_members, with_parsed_column
from repoledger.functions.signatures import BLOCK_BYTES, hmac, prepare_hmac_key
from repoledger.payloads.event_types import WEBHOOK_NAMES

JSON_CONTENT = "application/json"
FORM_CONTENT = "application/x-www-form-urlencoded"


def with_payload(requests: DataFrame) -> DataFrame:
    """Add each request's decoded ``payload``, or an ``error`` if it cannot be decoded.

    The payload is a JSON request's body or a form's first ``payload`` field. The errors are
    ``content_type``, ``bad_form`` and ``bad_utf8``.
    """
    body, content = F.col("body"), F.col("_content")
    is_json = F.col("content_type") == JSON_CONTENT
    is_form = F.col("content_type") == FORM_CONTENT
    payload_bytes = F.when(is_json, body).when(
        is_form & ~is_malformed_form(body), extract_form_field(body, "payload")
    )
    error = (
        F.when(content.isNull() & is_form, "bad_form")
        .when(content.isNull(), "content_type")
        .when(~F.is_valid_utf8(content), "bad_utf8")
    )
    return (
        with_parsed_column(requests, "_content", payload_bytes.cast("string"))
        .withColumns({"payload": F.try_validate_utf8(content), "error": error})
        .drop("_content")
    )


def verify_signatures(requests: DataFrame, secrets: DataFrame) -> DataFrame:
    """Verify each request's HMAC signature against its raw body, adding ``valid`` and ``reason``.

    A request is valid if its reason is ``ok`` or ``no_secret``. The failure reasons are
    ``unknown_hook``, ``missing``, ``no_prefix``, ``unknown_algorithm``, ``bad_hex`` and
    ``mismatch``. The result contains no secrets or derived key material.
    """
    secret = F.col("secret").cast("binary")
    hmac_keys = F.struct(
        *(prepare_hmac_key(secret, name).alias(name) for name in BLOCK_BYTES)
    )
    hook_keys = secrets.select(
        "hook_id",
        F.lit(True).alias("_known"),
        F.when(F.length(secret) > 0, hmac_keys).alias("_keys"),
    )

    signature = F.col("signature")
    algorithm, digest = (F.get(F.split(signature, "=", 2), index) for index in (0, 1))
    expected_digest = F.coalesce(
        *(
            F.when(algorithm == name, hmac(F.col("body"), F.col("_keys")[name], name))
            for name in BLOCK_BYTES
        )
    )
    reason = (
        F.when(F.col("_known").isNull(), "unknown_hook")
        .when(F.col("_keys").isNull(), "no_secret")
        .when(signature.isNull() | (signature == ""), "missing")
        .when(digest.isNull(), "no_prefix")
        .when(~algorithm.isin(*BLOCK_BYTES), "unknown_algorithm")
        .when(digest.rlike("[^0-9A-Fa-f]") | (F.length(digest) % 2 == 1), "bad_hex")
        .when(F.unhex(digest) == expected_digest, "ok")
        .otherwise("mismatch")
    )
    checked = with_parsed_column(
        requests.join(hook_keys, "hook_id", "left"), "reason", reason
    )
    return checked.select(
        *requests.columns,
        F.col("reason").isin("ok", "no_secret").alias("valid"),
        "reason",
    )


def validate_requests(requests: DataFrame, secrets: DataFrame) -> DataFrame:
    """Add each request's ``payload`` and first rejection ``reason`` (null for a valid request).

    The content is checked first, then the signature, and only then the sender-supplied values:
    ``unknown_event``, ``not_object`` and ``missing_delivery_id``.
    """
    reason = (
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(~F.col("valid"), F.concat(F.lit("signature_"), "reason"))
        .when(
            F.col("event_name").isNull() | ~F.col("event_name").isin(*WEBHOOK_NAMES),
            "unknown_event",
        )
        .when(parse_object_members("payload").isNull(), "not_object")
        .when(
            F.col("delivery_id").isNull() | (F.col("delivery_id") == ""),
            "missing_delivery_id",
        )
    )
    return verify_signatures(with_payload(requests), secrets).select(
        *requests.columns, "payload", reason.alias("reason")
    )
