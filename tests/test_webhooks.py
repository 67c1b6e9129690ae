"""Test webhook decoding, signature checks and ingestion against Python's urllib, hmac and json."""

from __future__ import annotations

import hmac
import json
import random
import re
from datetime import timedelta
from urllib.parse import unquote_to_bytes

import pyarrow.parquet as pq

from repoledger.payloads.event_types import EVENT_TYPE_BY_WEBHOOK
from repoledger.plans import ingestion
from repoledger.sources.tables import load_table
from repoledger.sources.webhooks import (
    FORM_CONTENT,
    JSON_CONTENT,
    with_payload,
    verify_signatures,
)
from repoledger.warehouse.deliveries import DeliveryStore
from tests.building import START, get_executed_plan, make_df
from tests.comparing import assert_same_rows, collect_rows

# Dummy secrets with lengths around the hash block sizes (64 and 128 bytes).
SECRETS = {
    1: "short",
    2: "k" * 64,
    3: "k" * 65,
    4: "é" * 64,
    5: "k" * 129,
    6: "",
    7: None,
}
ALGORITHMS = ("sha1", "sha256", "sha512")


def sign(body, hook_id=1, algorithm="sha256"):
    return f"{algorithm}={hmac.new((SECRETS[hook_id] or '').encode(), body, algorithm).hexdigest()}"


def make_request(
    body,
    delivery_id="d",
    minute=0,
    hook_id=1,
    name="push",
    content_type=JSON_CONTENT,
    signature=None,
):
    return (
        delivery_id,
        START + timedelta(minutes=minute),
        hook_id,
        name,
        content_type,
        signature,
        body,
    )


def expected_payload(content_type, body):
    if content_type == FORM_CONTENT:
        if re.search(rb"%(?![0-9a-fA-F]{2})", body):
            return None, "bad_form"
        fields = (
            field.replace(b"+", b" ").partition(b"=") for field in body.split(b"&")
        )
        body = next(
            (
                unquote_to_bytes(value)
                for name, _, value in fields
                if unquote_to_bytes(name) == b"payload"
            ),
            b"",
        )
    elif content_type != JSON_CONTENT:
        return None, "content_type"
    try:
        return body.decode(), None
    except UnicodeDecodeError:
        return None, "bad_utf8"


def expected_signature_result(secrets, hook_id, signature, body):
    algorithm, separator, digest = (signature or "").partition("=")
    failure_conditions = {
        "unknown_hook": hook_id not in secrets,
        "no_secret": not secrets.get(hook_id),
        "missing": not signature,
        "no_prefix": not separator,
        "unknown_algorithm": algorithm not in ALGORITHMS,
        "bad_hex": not re.fullmatch("([0-9a-fA-F]{2})*", digest),
    }
    reason = next(
        (name for name, applies in failure_conditions.items() if applies), None
    )
    if reason is None:
        reason = (
            "ok"
            if hmac.digest(secrets[hook_id].encode(), body, algorithm)
            == bytes.fromhex(digest)
            else "mismatch"
        )
    return reason in ("ok", "no_secret"), reason


def table(data_dir, name):
    return collect_rows(pq.read_table(f"{data_dir}/{name}.parquet"))


def test_random_form_bodies_match_reference_decoder(spark):
    rng = random.Random(6)
    name_fragments = [
        b"payload=",
        b"&payload=",
        b"&p%61y%6Coad=",
        b"&payload",
        b"&x=",
        b"=",
        b"&",
    ]
    value_fragments = [
        b"+",
        b"a",
        b"\n",
        b"%2B",
        b"%26",
        b"%c3",
        b"%A9",
        b"\xc3",
        b"\xa9",
        b"%EF%BF%BD",
        b"%C3%A9",
        b"%2",
    ]
    bodies = {
        b"".join(
            rng.choices(name_fragments, k=2)
            + rng.choices(value_fragments + name_fragments, k=4)
        )
        for _ in range(3000)
    }
    requests_df = make_df(
        spark,
        [make_request(body, content_type=FORM_CONTENT) for body in bodies],
        "hook_requests",
    )
    expected = [(body, *expected_payload(FORM_CONTENT, body)) for body in bodies]
    assert_same_rows(
        with_payload(requests_df).select("body", "payload", "error"), expected
    )


def test_verify_signatures_handles_valid_and_invalid_signatures(spark):
    cases = [
        (hook_id, sign(body, hook_id, algorithm), body)
        for hook_id in SECRETS
        for algorithm in ALGORITHMS
        for body in (b"", b"\xff{}")
    ]
    invalid_signatures = [
        None,
        "",
        "abc",
        "md5=00",
        "SHA1=00",
        "sha1=",
        "sha1=0",
        "sha1=zz",
        "sha1=00=",
        "sha1=00",
        sign(b"other"),
    ]
    cases += [
        (1, signature, b"{}")
        for signature in (*invalid_signatures, "sha256=" + sign(b"{}")[7:].upper())
    ]
    cases += [(hook_id, sign(b"{}"), b"{}") for hook_id in (None, 99)]
    requests_df = make_df(
        spark,
        [
            make_request(body, hook_id=hook_id, signature=signature)
            for hook_id, signature, body in cases
        ],
        "hook_requests",
    )
    result_df = verify_signatures(
        requests_df, make_df(spark, list(SECRETS.items()), "hook_secrets")
    )
    expected = [(*case, *expected_signature_result(SECRETS, *case)) for case in cases]
    assert_same_rows(
        result_df.select("hook_id", "signature", "body", "valid", "reason"), expected
    )


def test_webhook_jobs_match_python_reference_on_sample_requests(spark, small_dir):
    secrets = dict(table(small_dir, "hook_secrets"))
    stored_ids = {row[0] for row in table(small_dir, "hook_store")}
    expected_payloads = []
    expected_verifications = []
    accepted_rows = []
    for (
        delivery_id,
        received_at,
        hook_id,
        event_name,
        content_type,
        signature,
        body,
    ) in table(small_dir, "hook_requests"):
        payload, error = expected_payload(content_type, body)
        is_valid, reason = expected_signature_result(secrets, hook_id, signature, body)
        expected_payloads.append((delivery_id, received_at, payload, error))
        expected_verifications.append(
            (delivery_id, received_at, hook_id, is_valid, reason)
        )
        try:
            is_object = isinstance(json.loads(payload or ""), dict)
        except ValueError:
            is_object = False
        if (
            is_valid
            and is_object
            and event_name in EVENT_TYPE_BY_WEBHOOK
            and delivery_id
            and delivery_id not in stored_ids
        ):
            accepted_rows.append((delivery_id, received_at, event_name, payload))
    earliest_by_delivery_id = {
        delivery_id: (
            delivery_id,
            EVENT_TYPE_BY_WEBHOOK[event_name],
            received_at,
            json.loads(payload).get("action"),
        )
        for delivery_id, received_at, event_name, payload in sorted(
            accepted_rows, reverse=True
        )
    }
    assert_same_rows(ingestion.webhook_payload(spark, small_dir), expected_payloads)
    assert_same_rows(ingestion.webhook_verify(spark, small_dir), expected_verifications)
    ingested_df = ingestion.webhook_ingest(spark, small_dir)
    assert_same_rows(
        ingested_df.select("delivery_id", "type", "created_at", "action"),
        list(earliest_by_delivery_id.values()),
    )


def test_secrets_are_not_exposed_in_query_plan_or_output(spark, small_dir):
    requests_df = load_table(spark, small_dir, "hook_requests")
    result_df = verify_signatures(
        requests_df, load_table(spark, small_dir, "hook_secrets")
    )
    plan = get_executed_plan(result_df)
    assert result_df.columns == [*requests_df.columns, "valid", "reason"]
    assert not any(
        secret and secret in plan for _, secret in table(small_dir, "hook_secrets")
    )


def test_ingest_validates_before_deduplicating_and_is_idempotent(spark, tmp_path):
    requests = [
        make_request(b'{"forged": 1}', minute=0, signature=sign(b"{}")),
        make_request(b"{}", minute=1, signature=sign(b"{}")),
        make_request(b'{"again": 1}', minute=2, signature=sign(b'{"again": 1}')),
        make_request(b"[]", "array", signature=sign(b"[]")),
        make_request(b"{}", "renamed", name="Push", signature=sign(b"{}")),
        make_request(b"{}", "", signature=sign(b"{}")),
    ]
    store = DeliveryStore(spark, str(tmp_path))
    inputs = (
        make_df(spark, requests, "hook_requests"),
        make_df(spark, list(SECRETS.items()), "hook_secrets"),
    )
    assert collect_rows(store.ingest(*inputs).select("delivery_id", "payload")) == [
        ("d", "{}")
    ]
    assert store.ingest(*inputs).isEmpty()
    assert store.deliveries.read().count() == 1
    reasons = [
        "signature_mismatch",
        "not_object",
        "unknown_event",
        "missing_delivery_id",
    ]
    assert_same_rows(
        store.quarantine.read().select("reason"), [(reason,) for reason in reasons]
    )
