"""Tests for parsing known event types into typed tables and unknown types into key-value rows."""

from __future__ import annotations

import json
from datetime import datetime

from repoledger.payloads.event_types import KNOWN_TYPES
from repoledger.payloads.schemas import PAYLOAD_SCHEMAS
from repoledger.payloads.typed import SUBJECT_FIELDS, TypedTables, get_payload_records
from repoledger.payloads.untyped import explode_unknown_payloads
from repoledger.plans import ingestion
from tests.building import NOON, make_deliveries_df, make_event, make_df, make_events_df
from tests.comparing import assert_same_rows, query_with_shared_sql, collect_rows


def test_every_known_type_has_a_schema():
    assert len(KNOWN_TYPES) == 41
    assert set(PAYLOAD_SCHEMAS) == set(KNOWN_TYPES)


def test_records_are_routed_to_typed_tables_with_subject_id(spark, data_dir):
    records = query_with_shared_sql(
        "SELECT 'feed', CAST(event_id AS VARCHAR), type, CAST(payload AS VARCHAR) FROM stored_events"
        " UNION ALL SELECT 'hook', delivery_id, type, payload FROM deliveries",
        data_dir,
    )
    expected = []
    for origin, record_id, event_type, payload_json in records:
        if event_type not in KNOWN_TYPES:
            continue
        payload = json.loads(payload_json or "null")
        schema_fields = {
            name: payload.get(name)
            for name in PAYLOAD_SCHEMAS[event_type].names
            if isinstance(payload, dict)
        }
        candidate_ids = (
            schema_fields[name].get("id")
            for name in SUBJECT_FIELDS
            if isinstance(schema_fields.get(name), dict)
        )
        subject_id = next(
            (id_ for id_ in candidate_ids if type(id_) is int and id_ < 2**63), None
        )
        action = schema_fields.get("action")
        if action is not None and not isinstance(action, str):
            action = json.dumps(action, separators=(",", ":"))
        expected.append((origin, record_id, event_type, action, subject_id))
    assert_same_rows(ingestion.payload_typed_tables(spark, data_dir), expected)


def test_type_mismatches_are_flagged_without_affecting_other_fields(spark, tmp_path):
    valid_issue = {"id": 1, "created_at": NOON, "labels": [{"name": "bug"}]}
    invalid_issue = {
        "id": "one",
        "created_at": 1559390400,
        "closed_at": "2019-06-01",
        "labels": [7, {"name": "bug"}],
    }
    events_df = make_events_df(
        spark,
        make_event(1, "IssuesEvent", {"issue": valid_issue}),
        make_event(2, "BadgeEvent"),
        make_event(3, "WatchEvent"),
    )
    tables = TypedTables(spark, str(tmp_path))
    written_types = tables.write(
        get_payload_records(
            events_df, make_deliveries_df(spark, "issues", {"issue": invalid_issue})
        )
    )
    assert written_types == ["IssuesEvent", "WatchEvent"]

    issues_df = tables.read("IssuesEvent").select(
        "is_damaged",
        "issue.id",
        "issue.created_at",
        "issue.closed_at",
        "issue.labels.name",
    )
    noon = datetime(2019, 6, 1, 12)
    assert_same_rows(
        issues_df,
        [(False, 1, noon, None, ["bug"]), (True, None, noon, None, [None, "bug"])],
    )


def test_unknown_payloads_are_exploded_into_key_value_rows(spark):
    payload = {
        "a.B": "x\n",
        "n": 9007199254740993,
        "quoted": "1",
        "ok": False,
        "no": None,
        "in": {"z": [1, "é"], "a": {}},
    }
    events_df = make_events_df(
        spark,
        make_event(1, "BadgeEvent", payload),
        make_event(2, "BadgeEvent", [1]),
        make_event(3, "PushEvent", payload),
        make_event(4, None, payload),
    )
    expected = [
        ("a.B", "string", "x\n"),
        ("n", "number", "9007199254740993"),
        ("quoted", "string", "1"),
        ("ok", "boolean", "false"),
        ("no", "null", None),
        ("in", "object", '{"a":{},"z":[1,"é"]}'),
    ]
    assert_same_rows(
        explode_unknown_payloads(events_df).select("field", "json_type", "value"),
        expected,
    )


def test_repeated_payload_keys_are_deduplicated(spark):
    events_df = make_df(
        spark,
        [(1, 1, '{"type": "BadgeEvent", "payload": {"a": 1, "a": 1, "b": 2}}', 1)],
        "event_store",
    )
    assert sorted(
        collect_rows(explode_unknown_payloads(events_df).select("field", "value"))
    ) == [
        ("a", "1"),
        ("b", "2"),
    ]


def test_unknown_payloads_match_python_json_parser(spark, data_dir):
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    expected = []
    for event_id, event_type, payload_json in query_with_shared_sql(
        "SELECT event_id, type, CAST(payload AS VARCHAR) FROM stored_events", data_dir
    ):
        payload = json.loads(payload_json or "null")
        if (
            event_type is not None
            and event_type not in KNOWN_TYPES
            and isinstance(payload, dict)
        ):
            for key, value in payload.items():
                value_json = json.dumps(
                    value, separators=(",", ":"), sort_keys=True, ensure_ascii=False
                )
                expected_value = (
                    value if value is None or isinstance(value, str) else value_json
                )
                expected.append(
                    (
                        event_id,
                        key,
                        event_type,
                        json_types.get(type(value), "null"),
                        expected_value,
                    )
                )
    assert_same_rows(ingestion.payload_untyped(spark, data_dir), expected)
