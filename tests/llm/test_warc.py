"""Tests for WARC format compliance and chunked read/write round trips."""

from __future__ import annotations

import base64
import gzip
import hashlib
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest

from repoledger.llm import jobs, warc, warc_stream
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, run_sql


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_warc_record(block: bytes, name: str = "one") -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id: <urn:{name}>\r\ncontent-length:{len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_warc_records(folder: Path) -> list[tuple[dict[str, str], bytes]]:
    records = []
    for path in folder.glob("*.warc.gz"):
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            length = int(fields["Content-Length"])
            assert (version, remaining[length : length + 4]) == (
                "WARC/1.1",
                b"\r\n\r\n",
            )
            records.append((fields, remaining[:length]))
            remaining = remaining[length + 4 :]
    return sorted(records, key=str)


def make_pages_df(spark, rows: list[tuple]):
    columns = ["doc_id AS page_id", "text AS html", "1 AS digest", "2 AS payload"]
    # The CRLF in this synthetic URL must not inject an extra header field.
    url = r"if(doc_id % 2 = 0, 'http://site.example/a b\r\nWARC-Type: x', NULL) AS url"
    return make_documents_df(spark, rows).selectExpr(*columns, url)


def read_chunks(path: Path, chunk_bytes: int):
    return warc_stream.read_files(
        iter([pa.record_batch({"location": [f"file:{path}"]})]), chunk_bytes
    )


def test_edge_case_pages_round_trip_and_duplicates_become_revisits(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "one"),
        (3, "one"),
        (None, "one"),
        (51, "\r\n\r\nWARC/1.1"),
        (52, "x" * 2000),
    ]
    files = warc.archive_pages(
        make_pages_df(spark, rows), str(tmp_path), chunk_bytes=1000, file_bytes=900
    )
    records = warc.describe_records(warc.read_chunks(files, chunk_bytes=700)).collect()
    original_ids, expected = {1: 0, 50: 3}, []
    for page_id, html in rows:
        payload = (html or "").encode()
        record_type = "revisit" if page_id in original_ids else "response"
        expected.append(
            (
                page_id,
                len(payload),
                digest(payload),
                record_type,
                original_ids.get(page_id),
            )
        )
    assert sorted((row[:5] for row in records), key=str) == sorted(expected, key=str)
    assert all(row.is_intact for row in records) and files.count() > 2
    assert {row.url for row in records} == {
        "about:blank",
        "http://site.example/a%20b%0D%0AWARC-Type:%20x",
    }
    payloads = {
        fields.get("WARC-Page-ID"): block.split(b"\r\n\r\n", 1)[1]
        for fields, block in parse_warc_records(tmp_path)
    }
    assert (payloads["3"], payloads["50"], payloads["52"]) == (b"one", b"", b"x" * 2000)


def test_duplicates_below_threshold_stay_responses_and_shuffled_chunks_round_trip(
    spark, tmp_path
):
    pages = make_pages_df(spark, [(1, "abc"), (2, "abc"), (3, "abcd"), (4, "abcd")])
    warc.archive_pages(pages, str(tmp_path / "first"), min_revisit_bytes=4)
    chunks = warc.read_chunks(
        warc.list_archives(spark, str(tmp_path / "first")), chunk_bytes=1
    )
    warc.write_chunks(chunks.repartition(3), str(tmp_path / "second"))
    records = parse_warc_records(tmp_path / "second")
    assert records == parse_warc_records(tmp_path / "first")
    assert [
        fields["WARC-Page-ID"]
        for fields, _ in records
        if fields["WARC-Type"] == "revisit"
    ] == ["4"]


def test_chunks_include_running_digest(tmp_path):
    (tmp_path / "plain.warc").write_bytes(
        make_warc_record(b"abcdefg") + make_warc_record(b"", "two")
    )
    table = pa.Table.from_batches(read_chunks(tmp_path / "plain.warc", 3))
    columns = table.select(
        ["record_id", "chunk_number", "is_last", "data", "running_digest"]
    )
    assert [tuple(row.values()) for row in columns.to_pylist()] == [
        ("<urn:one>", 0, False, b"abc", digest(b"abc")),
        ("<urn:one>", 1, False, b"def", digest(b"abcdef")),
        ("<urn:one>", 2, True, b"g", digest(b"abcdefg")),
        ("<urn:two>", 0, True, b"", digest(b"")),
    ]


def test_large_record_is_read_with_bounded_memory(tmp_path):
    (tmp_path / "huge.warc.gz").write_bytes(
        gzip.compress(make_warc_record(bytes(100 << 20)), 1)
    )
    tracemalloc.start()
    sizes = [
        batch.nbytes
        for batch in read_chunks(tmp_path / "huge.warc.gz", warc.CHUNK_BYTES)
    ]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(sizes) > 100 << 20 and max(*sizes, peak) < 16 << 20


def test_corruption_is_reported_and_preceding_records_are_preserved(spark, tmp_path):
    # Simulate several kinds of file corruption.
    contents = {
        "cut.warc.gz": gzip.compress(make_warc_record(b"good"))
        + gzip.compress(make_warc_record(bytes(range(256))))[:-40],
        "short.warc": make_warc_record(b"good") + make_warc_record(b"longer")[:-6],
        "noise.warc": b"not an archive",
        "altered.warc": make_warc_record(b"evil").replace(
            b"WARC-Type", b"WARC-Payload-Digest: sha1:AAAA\r\nWARC-Type"
        ),
        "empty.warc": b"",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    files = spark.createDataFrame(
        [(f"file:{tmp_path / name}",) for name in contents], "location STRING"
    )
    records = warc.describe_records(warc.read_chunks(files.coalesce(1))).collect()
    outcomes = sorted((row.is_intact, row.fault is not None) for row in records)
    assert outcomes == [(False, False), *[(False, True)] * 3, *[(True, False)] * 2]


def test_record_with_missing_chunk_is_not_written(spark, tmp_path):
    files = warc.archive_pages(
        make_pages_df(spark, [(1, "abc")]), str(tmp_path / "first")
    )
    with pytest.raises(Exception, match="incomplete or out of order"):
        warc.write_chunks(
            warc.read_chunks(files, 1).where("chunk_number != 1"),
            str(tmp_path / "second"),
        )
    assert parse_warc_records(tmp_path / "second") == []


def test_empty_input_writes_no_archives(spark, tmp_path):
    files = warc.archive_pages(make_pages_df(spark, []), str(tmp_path))
    assert (
        warc.describe_records(warc.read_chunks(files)).collect()
        == parse_warc_records(tmp_path)
        == []
    )


def test_job_matches_reference_sql_on_sample_data(spark, small_dir):
    records = sorted(map(tuple, jobs.warc_round_trip(spark, small_dir).collect()))
    assert records == run_sql(warc.PAGE_RECORDS_SQL, small_dir)
