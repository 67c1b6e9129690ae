"""Tests for naming, downloading, decompressing and decoding archives and feed pages."""

from __future__ import annotations

import gzip
import json
import random
from datetime import UTC, datetime

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from repoledger.plans import ingestion
from repoledger.sources import archives
from repoledger.sources.downloads import (
    fetch_missing,
    recorded_transport,
    http_transport,
)
from repoledger.sources.lines import STORED_KEYS, decode_lines
from repoledger.sources.pages import decode_pages
from tests.building import START, make_df, make_page_row, push, write_archive
from tests.comparing import assert_same_rows, query_with_shared_sql, collect_rows


def read_file_contents(folder):
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


def test_manifest_uses_unpadded_hours_and_excludes_future_hours(spark):
    first, last, now = (
        datetime(2019, 1, 2, hour, minute, tzinfo=UTC)
        for hour, minute in ((9, 0), (23, 0), (10, 59))
    )
    manifest = archives.build_archive_manifest(
        spark, first, last, "https://host.example/", now
    )
    assert collect_rows(manifest.select("url")) == [
        (f"https://host.example/2019-01-02-{hour}.json.gz",) for hour in (9, 10)
    ]
    assert archives.build_archive_manifest(spark, last, last, now=now).isEmpty()


def test_downloads_only_uncached_files(spark, tmp_path):
    host = tmp_path / "host"
    cache = tmp_path / "the cache"
    host.mkdir()
    (host / "a").write_bytes(b"first")
    (host / "folder").mkdir()
    manifest = make_df(
        spark,
        [(name, (host / name).as_uri()) for name in ("a", "b", "folder")],
        "path STRING, url STRING",
    )
    report = fetch_missing(manifest, str(cache), http_transport(2))
    assert_same_rows(
        report, [("a", "fetched", 5), ("b", "absent", None), ("folder", "failed", None)]
    )

    (host / "a").write_bytes(b"changed")
    (host / "b").write_bytes(b"")
    report = fetch_missing(manifest, str(cache), http_transport(2))
    assert_same_rows(
        report, [("a", "cached", 5), ("b", "fetched", 0), ("folder", "failed", None)]
    )
    assert read_file_contents(cache) == {"a": b"first", "b": b""}


def test_recorded_responses_are_cached_without_path_traversal(spark, tmp_path):
    recorded = [
        ("s/ok", 200, b"x"),
        ("s/error", 500, b"oops"),
        ("s/silent", None, b"x"),
        ("../out", 200, b"y"),
    ]
    responses = make_df(spark, recorded, "archive_files")
    report = fetch_missing(
        responses.select("path"), str(tmp_path / "cache"), recorded_transport(responses)
    )
    assert sorted(collect_rows(report.where("outcome = 'failed'").select("path"))) == [
        ("s/error",),
        ("s/silent",),
    ]
    assert read_file_contents(tmp_path) == {"cache/s/ok": b"x", "cache/%../out": b"y"}


def test_corrupt_archive_yields_no_lines(spark, tmp_path):
    valid_gzip = gzip.compress(b"a\r\n\nb\xffc\r")
    random_line = random.Random(5).randbytes(1_500_000).hex().encode()
    # Simulated corruption: truncation, trailing bytes, a bad checksum and non-gzip content.
    corrupted = {
        "cut": valid_gzip[:-3],
        "tail": valid_gzip + b"\0",
        "sum": valid_gzip[:-8] + bytes(8),
        "page": b"<html>",
        "none": b"",
    }
    intact = {
        "good": valid_gzip,
        "two": gzip.compress(b"a") + gzip.compress(b"b\n"),
        "empty": gzip.compress(b""),
    }
    intact["long"] = gzip.compress(random_line + b"\n" + b"z\n" * 600_000, 1)
    files = make_df(
        spark, list((corrupted | intact).items()), "path STRING, content BINARY"
    )

    report = archives.unpack_archives(files, str(tmp_path / "lines"))
    readable = [
        ("good", True, 3, 8, 4),
        ("two", True, 1, 3, 2),
        ("empty", True, 0, 0, 0),
    ]
    readable.append(("long", True, 600_001, 4_200_001, 3_000_000))
    assert_same_rows(report, readable + [(path, False, 0, 0, 0) for path in corrupted])
    line_counts = spark.read.parquet(str(tmp_path / "lines")).groupBy("path").count()
    assert_same_rows(line_counts, [("good", 3), ("two", 1), ("long", 600_001)])


def test_file_scan_matches_gzip_module(spark, small_dir):
    expected = []
    for file in pq.read_table(f"{small_dir}/archive_files.parquet").to_pylist():
        if file["content"] is None:
            continue
        try:
            text = gzip.decompress(file["content"] or b"empty")
        except (OSError, EOFError):
            expected.append((file["path"], False, 0, 0, 0))
        else:
            lines = text.splitlines()
            expected.append(
                (
                    file["path"],
                    True,
                    len(lines),
                    len(text),
                    max(map(len, lines), default=0),
                )
            )
    assert_same_rows(ingestion.archive_file_scan(spark, small_dir), expected)


def test_large_archive_is_split_across_partitions(spark, tmp_path):
    write_archive(
        tmp_path, "2019-01-01-0.json.gz", *(f"{number}\r" for number in range(1000))
    )
    lines = archives.read_archives(
        spark, {f"{tmp_path}/2019-01-01-0.json.gz": 4000}, bytes_per_task=1000
    )
    assert_same_rows(
        lines, [("2019-01-01-0.json.gz", str(number)) for number in range(1000)]
    )
    assert lines.select(F.spark_partition_id()).distinct().count() == 4


def test_invalid_lines_report_first_rejection_reason(spark):
    # Synthetic malformed and edge-case lines.
    expected = {
        " \t": ("blank", None),
        "null": ("not_object", None),
        '{"id": "1"': ("not_object", None),
        '{"id": null}': ("missing_id", None),
        '{"id": "-1"}': ("bad_id", None),
        '{"id": "1\\n"}': ("bad_id", None),
        '{"id": "9223372036854775808"}': ("bad_id", None),
        '{"id": "1", "repo": {"id": "2"}, "created_at": "x"}': ("bad_repo_id", 1),
        '{"id": "1", "created_at": 1559390400}': ("bad_time", 1),
        '{"id": "007", "repo": {"id": null}}': (None, 7),
        '{"id": 8, "extra": 1}': (None, 8),
    }
    decoded = decode_lines(
        make_df(spark, [(line,) for line in expected], "line STRING")
    )
    assert {
        line: tuple(rest)
        for line, *rest in collect_rows(decoded.select("line", "reason", "event_id"))
    } == expected


def test_decoding_fuzzed_lines_matches_json_module(spark):
    # Simulate corruption by deleting, replacing and inserting characters at random positions.
    rng = random.Random(7)
    valid_line = json.dumps(push(12), separators=(",", ":"))
    lines = set()
    for _ in range(30_000):
        line = valid_line
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(line) + 1)
            n_deleted = rng.choice([0, 1, 1, 5, 400])
            line = (
                line[:pos]
                + rng.choice(["", "null", *'{}[]",:\\1 \t'])
                + line[pos + n_deleted :]
            )
        lines.add(line)

    def reference_decode(line):
        try:
            event = json.loads(line)
        except ValueError:
            return None
        if isinstance(event, dict):
            return {
                key: event[key] for key in STORED_KEYS if event.get(key) is not None
            }
        return None

    decoded = decode_lines(make_df(spark, [(line,) for line in lines], "line STRING"))
    for line, reason, data in collect_rows(decoded.select("line", "reason", "data")):
        is_object = reason not in ("blank", "not_object")
        assert (json.loads(data) if is_object else None) == reference_decode(line), line


def test_stored_json_drops_only_unknown_and_null_fields(spark, data_dir):
    def to_canonical_json(event):
        return json.dumps(event, sort_keys=True)

    lines = query_with_shared_sql(
        """
        SELECT file_name, event_id, coalesce(integer_at(data, 'repo.id'), 0), text_at(data, 'type'),
               flag_at(data, 'public'), text_time_at(data, 'created_at'), text_at(data, 'repo.name'),
               integer_at(data, 'actor.id'), text_at(data, 'actor.login'), text_at(data, 'org.login'), line
        FROM archived_lines WHERE event_id IS NOT NULL
        """,
        data_dir,
    )
    expected = []
    for *fields, line in lines:
        stored_event = {
            key: value
            for key, value in json.loads(line).items()
            if key in STORED_KEYS and value is not None
        }
        expected.append((*fields, to_canonical_json(stored_event)))
    decoded = [
        (*fields, to_canonical_json(json.loads(data)))
        for *fields, data in collect_rows(ingestion.event_decode(spark, data_dir))
    ]
    assert sorted(decoded, key=repr) == sorted(expected, key=repr)


def test_invalid_pages_and_elements_report_rejection_reason(spark):
    pages = [
        make_page_row(1, {"id": "5"}, None, {}),
        make_page_row(2),
        (3, START, 304, None, None),
    ]
    pages += [
        (4, START, 403, None, "[]"),
        (5, START, 200, None, '[{"id": "6"}'),
        (6, START, None, None, None),
    ]
    decoded = decode_pages(make_df(spark, pages, "poll_pages")).select(
        "poll_id", "pos", "event_id", "reason"
    )
    elements = [(1, 0, 5, None), (1, 1, None, "not_object"), (1, 2, None, "missing_id")]
    rejected_pages = [
        (4, None, None, "bad_status"),
        (5, None, None, "not_array"),
        (6, None, None, "bad_status"),
    ]
    assert_same_rows(decoded, elements + rejected_pages)
