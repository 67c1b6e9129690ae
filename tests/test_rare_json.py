"""Tests for unusual but valid JSON and for adversarial input. All test data is synthetic."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from repoledger.functions.json_text import (
    parse_array_elements,
    json_extract_raw,
    parse_object_members,
    filter_object_members,
)
from repoledger.functions.text import split_words, words
from repoledger.operators.commits import extract_commits
from repoledger.payloads.typed import get_payload_records, parse_typed_payloads
from repoledger.payloads.untyped import explode_unknown_payloads
from repoledger.reports.history import extract_head_commits
from repoledger.sources.lines import decode_lines
from tests.building import make_deliveries_df, make_event, make_df, make_events_df
from tests.comparing import assert_same_rows, collect_rows

LONE_SURROGATE_PUSH = make_event(
    1, "PushEvent", {"commits": [{"sha": "a", "message": "cut \ud83d... 🚀"}]}, org=None
)


def make_lines_df(spark, *values: str):
    return make_df(spark, [(value,) for value in values], "line STRING").coalesce(1)


def test_payload_with_lone_surrogate_is_preserved_by_all_parsers(spark):
    decoded_df = decode_lines(
        make_lines_df(spark, json.dumps(LONE_SURROGATE_PUSH))
    ).select("event_id", "repo_id", "data")
    assert (
        json.loads(decoded_df.first().data)["payload"] == LONE_SURROGATE_PUSH["payload"]
    )
    typed_df = parse_typed_payloads(
        get_payload_records(decoded_df, make_deliveries_df(spark, "push")), "PushEvent"
    )
    for commits_df in (
        extract_commits(decoded_df),
        extract_head_commits(decoded_df),
        typed_df.selectExpr("inline(commits)"),
    ):
        assert collect_rows(commits_df.select("sha", "message")) == [
            ("a", "cut ?... 🚀")
        ]


def test_only_lone_surrogates_are_replaced(spark):
    document = r'{"a": "\\ud83d \uDE80\ud83d🚀"}'
    ((raw_json,),) = collect_rows(
        make_lines_df(spark, document).select(json_extract_raw("line", "a"))
    )
    assert json.loads(raw_json) == "\\ud83d ??🚀"


def test_filter_object_members_preserves_raw_json(spark):
    payload = (
        r'{"x": [0.12345678901234567890123, 1e400, "\"},", {"id": null}], "y": null}'
    )
    lines_df = make_lines_df(
        spark,
        rf' {{"z": [1, 2], "payload":{payload},"id":1,"org":{{}},"org" : null }}',
        "{}",
    )
    filtered_df = lines_df.select(
        filter_object_members("line", ["id", "org", "payload"])
    )
    assert collect_rows(filtered_df) == [(rf'{{"id":1,"payload":{payload}}}',), ("{}",)]


@pytest.mark.parametrize(
    "rest",
    [
        ',null],"closed":true} junk',
        ',null],"other":[null',
        ',{"_seal":"seal_"}]}',
        ",[]",
        "]}",
    ],
)
def test_json_injection_cannot_escape_wrapper(spark, rest):
    line_df = make_lines_df(spark, '{"id":"2"}' + rest)
    assert collect_rows(
        decode_lines(line_df).select("event_id", "reason", parse_object_members("line"))
    ) == [(None, "not_object", None)]
    assert collect_rows(
        make_lines_df(spark, '[{"id":"2"}]' + rest).select(parse_array_elements("line"))
    ) == [(None,)]


def test_typed_tables_parse_timestamps_consistently_with_other_jobs(spark):
    noon = datetime(2019, 6, 1, 12)
    expected_by_input = {
        1559390400: (noon, False),
        1559390400000: (None, True),
        2**63 - 1: (None, True),
        "2019-06-01T12:00:00.1234567891Z": (noon.replace(microsecond=123456), False),
        "1559390400": (None, True),
        None: (None, False),
    }
    releases = [
        {"release": {"assets": [{"created_at": timestamp}]}}
        for timestamp in expected_by_input
    ]
    typed_df = parse_typed_payloads(
        get_payload_records(
            make_events_df(spark), make_deliveries_df(spark, "release", *releases)
        ),
        "ReleaseEvent",
    )
    assert collect_rows(
        typed_df.selectExpr("release.assets[0].created_at", "is_damaged")
    ) == list(expected_by_input.values())


def test_typed_tables_preserve_urls_and_nested_user_fields(spark):
    asset = {
        "browser_download_url": "https://forge.example/a.zip",
        "uploader": {"company": "Acme"},
    }
    release = {"release": {"html_url": "https://forge.example/r", "assets": [asset]}}
    typed_df = parse_typed_payloads(
        get_payload_records(
            make_events_df(spark), make_deliveries_df(spark, "release", release)
        ),
        "ReleaseEvent",
    )
    assets_df = typed_df.selectExpr(
        "release.html_url", "inline(release.assets)", "sender IS NULL AS anonymous"
    )
    assert collect_rows(
        assets_df.select(
            "html_url", "browser_download_url", "uploader.company", "anonymous"
        )
    ) == [("https://forge.example/r", "https://forge.example/a.zip", "Acme", True)]


def test_unknown_payloads_preserve_large_integers_and_sort_keys_by_code_point(spark):
    payloads = [
        {"n": 10**39 + 1, "s": "cut \ud83d", "no": None},
        {"o": {"🚀x": 1, "Ａ": 2}},
    ]
    events_df = make_events_df(
        spark,
        *(
            make_event(event_id, "BadgeEvent", payload)
            for event_id, payload in enumerate(payloads)
        ),
    )
    assert_same_rows(
        explode_unknown_payloads(events_df).select("field", "value"),
        [
            ("n", str(10**39 + 1)),
            ("s", "cut ?"),
            ("no", None),
            ("o", '{"Ａ":2,"🚀x":1}'),
        ],
    )
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_tokenizer_splits_on_non_decimal_numeric_characters(spark):
    expected = ["cache", "x", "٣a"]
    assert (
        split_words("Cache½xⅧ٣a")
        == expected
        == make_lines_df(spark, "Cache½xⅧ٣a").select(words("line")).first()[0]
    )
