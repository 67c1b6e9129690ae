"""Serialize and parse WARC records inside a task, streaming each record one chunk at a time."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, count
from typing import BinaryIO

import pyarrow as pa

from repoledger.llm.files import open_file, save_file

CHUNK_SCHEMA = pa.schema(
    [
        ("file_name", pa.string()),
        ("record_number", pa.int64()),
        ("record_id", pa.string()),
        ("chunk_number", pa.int64()),
        ("is_last", pa.bool_()),
        ("warc_head", pa.binary()),
        ("http_head", pa.binary()),
        ("data", pa.binary()),
        ("running_digest", pa.string()),
        ("fault", pa.string()),
    ]
)

_RECORD_END = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_MAX_HEADER_BYTES = 1 << 24
_BATCH_BYTES = 1 << 23
_HEADER_FIELD_PATTERN = re.compile(
    rb"^(warc-record-id|content-type|content-length):[ \t]*(\S*)", re.I | re.M
)


class _CorruptArchiveError(ValueError):
    """Raised when an archive does not conform to the WARC format."""


def write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, file_bytes: int, level: int
) -> Iterator[pa.RecordBatch]:
    """Write ordered chunks as one gzip member per record, starting a new file after ``file_bytes``."""
    chunks = chain.from_iterable(batch.to_pylist() for batch in batches)

    def compress_records(first_chunk: dict) -> Iterator[bytes]:
        bytes_written = 0
        for header_chunk in chain([first_chunk], chunks):
            compressor = zlib.compressobj(level, wbits=zlib.MAX_WBITS | 16)
            for part in _serialize_record(header_chunk, chunks):
                bytes_written += len(compressed := compressor.compress(part))
                yield compressed
            bytes_written += len(compressed := compressor.flush())
            yield compressed
            if bytes_written >= file_bytes:
                return

    for first_chunk in chunks:
        file_name, n_bytes = save_file(
            compress_records(first_chunk), folder, ".warc.gz"
        )
        yield pa.record_batch({"file_name": [file_name], "n_bytes": [n_bytes]})


def read_files(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Read the archive at each ``location`` and yield chunks in batches of a few megabytes."""
    locations = chain.from_iterable(batch["location"].to_pylist() for batch in batches)
    rows, buffered_bytes = [], 0
    for row in chain.from_iterable(
        _read_file_chunks(location, chunk_bytes) for location in locations
    ):
        rows.append(row)
        buffered_bytes += (
            sum(
                len(row.get(field, b"")) for field in ("warc_head", "http_head", "data")
            )
            + 256
        )
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)


def _serialize_record(
    header_chunk: dict, remaining_chunks: Iterable[dict]
) -> Iterator[bytes]:
    for chunk_number, chunk in enumerate(chain([header_chunk], remaining_chunks)):
        if (chunk["record_id"], chunk["chunk_number"]) != (
            header_chunk["record_id"],
            chunk_number,
        ):
            break
        yield from filter(None, (chunk["warc_head"], chunk["http_head"], chunk["data"]))
        if chunk["is_last"]:
            yield _RECORD_END
            return
    raise ValueError(
        f"the chunks of record {header_chunk['record_id']} are incomplete or out of order"
    )


def _read_file_chunks(location: str, chunk_bytes: int) -> Iterator[dict]:
    with io.BufferedReader(open_file(location), 1 << 20) as file:
        stream = (
            gzip.GzipFile(fileobj=file)
            if file.peek(2).startswith(_GZIP_MAGIC)
            else file
        )
        for record_number in count():
            record_key = {"file_name": location, "record_number": record_number}
            try:
                if not (warc_header := _read_headers(stream, _MAX_HEADER_BYTES)):
                    return
                for chunk in _read_record_chunks(stream, warc_header, chunk_bytes):
                    yield record_key | chunk
            except (
                _CorruptArchiveError,
                EOFError,
                gzip.BadGzipFile,
                zlib.error,
            ) as error:
                yield record_key | {"fault": str(error)}
                return


def _read_record_chunks(
    stream: BinaryIO, warc_header: bytes, chunk_bytes: int
) -> Iterator[dict]:
    fields = {
        name.lower(): value
        for name, value in _HEADER_FIELD_PATTERN.findall(warc_header)
    }
    if not warc_header.startswith(b"WARC/") or not re.fullmatch(
        rb"\d{1,18}", fields.get(b"content-length", b"")
    ):
        raise _CorruptArchiveError("no WARC header with a length")
    remaining_bytes = int(fields[b"content-length"])
    headers = {"warc_head": warc_header}
    if fields.get(b"content-type", b"").lower().startswith(b"application/http"):
        headers["http_head"] = _read_headers(
            stream, min(remaining_bytes, _MAX_HEADER_BYTES)
        )
        remaining_bytes -= len(headers["http_head"])
    record_id = fields.get(b"warc-record-id", b"").decode(errors="replace")
    digest = hashlib.sha1()
    for chunk_number in range(max(1, -(-remaining_bytes // chunk_bytes))):
        data = stream.read(read_size := min(remaining_bytes, chunk_bytes))
        remaining_bytes -= read_size
        if (
            len(data) < read_size
            or not remaining_bytes
            and stream.read(len(_RECORD_END)) != _RECORD_END
        ):
            raise _CorruptArchiveError("a record does not have its declared length")
        digest.update(data)
        yield {
            "record_id": record_id,
            "chunk_number": chunk_number,
            "is_last": not remaining_bytes,
            "data": data,
            "running_digest": base64.b32encode(digest.digest()).decode(),
            **({} if chunk_number else headers),
        }


def _read_headers(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, consuming at most ``max_bytes``."""
    header = bytearray()
    while line := stream.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)
