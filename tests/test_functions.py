"""Tests for JSON parsing, timestamp and text functions."""

from __future__ import annotations

import json
from datetime import date, datetime

from pyspark.sql import functions as F

from repoledger.functions import json_fields, times
from repoledger.functions.json_fields import (
    boolean,
    integer,
    object_array,
    has_object,
    text,
    with_json_fields,
)
from repoledger.functions.json_text import (
    parse_array_elements,
    json_extract,
    json_length,
    parse_object_members,
)
from repoledger.functions.text import (
    ascii_lower,
    has_phrase,
    first_keyword_offset,
    extract_keywords,
    words,
)
from tests.building import make_df
from tests.comparing import collect_rows


def evaluate(spark, texts, column):
    input_df = make_df(spark, [(doc,) for doc in texts], "doc STRING")
    return dict(collect_rows(input_df.select("doc", column.alias("result"))))


def read(spark, values, field):
    documents_df = make_df(
        spark,
        [(value, f'{{"v": {value}, "after": 1}}') for value in values],
        "v STRING, doc STRING",
    )
    parsed_df = with_json_fields(
        documents_df, "doc", result=field, after=integer("after")
    )
    assert parsed_df.where("after IS NULL").isEmpty()
    return dict(collect_rows(parsed_df.select("v", "result")))


def test_integer_accepts_only_json_integers(spark):
    expected = {"7": 7, "-7": -7, str(2**63 - 1): 2**63 - 1}
    expected |= dict.fromkeys(
        ['"7"', "7.0", "true", "null", "[7]", '{"a": 7}', str(2**63)]
    )
    assert read(spark, expected, integer("v")) == expected


def test_boolean_accepts_only_json_booleans(spark):
    expected = {"true": True, "false": False, '"true"': None, "1": None}
    assert read(spark, expected, boolean("v")) == expected


def test_text_accepts_any_json_value(spark):
    expected = {
        '"a\\n\\u00e9"': "a\né",
        "12": "12",
        "null": None,
        '"null"': "null",
        '{"a": 1}': '{"a":1}',
    }
    assert read(spark, expected, text("v")) == expected


def test_has_object_is_true_only_for_json_objects(spark):
    expected = {
        "{}": True,
        '{"a": [1]}': True,
        "null": False,
        '"x"': False,
        "[]": False,
    }
    assert read(spark, expected, has_object("v")) == expected


def test_invalid_array_elements_keep_their_index_without_affecting_others(spark):
    array_json = json.dumps([{"id": 1}, 5, None, '{"id": 2}', {"id": "x"}, {"id": 3}])
    actual = read(spark, [array_json, '"[{}]"'], object_array("v", id=integer("id")))
    assert [element["id"] for element in actual[array_json]] == [
        1,
        None,
        None,
        None,
        None,
        3,
    ]
    assert actual['"[{}]"'] is None


def test_json_keys_are_case_sensitive(spark):
    assert read(spark, ['{"ID": 1}'], integer("v.id")) == {'{"ID": 1}': None}


def test_parse_object_members_requires_a_single_well_formed_object(spark):
    valid = ["{}", ' {"a": 1} ', '{"a": 1, "a": 2}']
    # Synthetic inputs: malformed JSON and non-object values.
    invalid = [
        "",
        "null",
        "[{}]",
        '"{}"',
        '{"a": 1',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
    ]
    actual = evaluate(spark, valid + invalid, parse_object_members("doc").isNotNull())
    assert actual == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)


def test_parse_array_elements_distinguishes_objects_from_strings(spark):
    array_json = json.dumps([{"a": 1}, '{"a":1}', " {}", 1, None])
    actual = evaluate(
        spark, [array_json, "[1", "[] []", "{}", "[]"], parse_array_elements("doc")
    )
    assert actual.pop(array_json) == ('{"a":1}', '"{\\"a\\":1}"', '" {}"', "1", None)
    assert actual == {"[1": None, "[] []": None, "{}": None, "[]": ()}


def test_json_extract_supports_per_row_paths(spark):
    last_element = json_extract(
        "doc", F.format_string("$.a[%d]", json_length("doc", "a") - 1)
    )
    expected = {
        '{"a": [1, "x"]}': "x",
        '{"a": [{"b": 2}]}': '{"b":2}',
        '{"a": "[1]"}': None,
    }
    assert evaluate(spark, expected, last_element) == expected


def test_timestamp_accepts_only_unix_seconds_or_rfc_3339(spark):
    instant = datetime(2019, 6, 1, 12)
    equivalent_values = [
        "1559390400",
        '"2019-06-01T12:00:00Z"',
        '"2019-06-01T05:00:00.000-07:00"',
        '"2019-06-02T11:00:00+23:00"',
    ]
    unsupported_formats = [
        '"1559390400"',
        "1559390400.0",
        "1559390400000",
        '"2019-06-01"',
        '"2019-06-01T12:00:00"',
    ]
    invalid_values = [
        '"2019-02-29T00:00:00Z"',
        '"0000-12-31T00:00:00Z"',
        '"0001-01-01T00:00:00+01:00"',
        "true",
    ]
    expected = dict.fromkeys(equivalent_values, instant) | dict.fromkeys(
        unsupported_formats + invalid_values
    )
    expected["0"] = datetime(1970, 1, 1)
    expected['"0001-01-01T00:00:00Z"'] = datetime(1, 1, 1)
    expected['"2019-06-01T12:00:00.1234569Z"'] = instant.replace(microsecond=123456)
    assert read(spark, expected, json_fields.timestamp("v")) == expected


def test_date_parts_use_utc_regardless_of_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    instant = F.lit("2019-08-31T23:30:00Z").cast("timestamp")
    date_parts = [
        times.utc_day(instant),
        times.utc_month(instant),
        times.utc_hour(instant),
        times.week_start(times.utc_day(instant)),
    ]
    assert collect_rows(spark.range(1).select(*date_parts)) == [
        (date(2019, 8, 31), date(2019, 8, 1), 23, date(2019, 8, 25))
    ]


def test_only_ascii_characters_are_lowercased(spark):
    assert evaluate(spark, ["ÄB"], ascii_lower("doc")) == {"ÄB": "Äb"}
    assert evaluate(spark, ["Über_Cache 2x"], words("doc")) == {
        "Über_Cache 2x": ("Über", "cache", "2x")
    }


def test_keywords_match_whole_words_literally(spark):
    expected = {
        "Cache cache_key": ("cache", "cache"),
        "caches écache \U0001d400cache axb": (),
    }
    assert (
        evaluate(spark, expected, extract_keywords("doc", ["cache", "a.b"])) == expected
    )


def test_keyword_offsets_count_code_points(spark):
    expected = {"cache": 0, "\U0001f680 CACHE": 2, "caches cache": 7, "none": None}
    assert evaluate(spark, expected, first_keyword_offset("doc", ["cache"])) == expected


def test_has_phrase_requires_consecutive_words_in_order(spark):
    expected = {"Big, cache!": True, "cache big": False, "big old cache": False}
    assert evaluate(spark, expected, has_phrase("doc", ["big", "cache"])) == expected
