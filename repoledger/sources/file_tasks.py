"""Executor-side file I/O: gzip validation, downloads and file writes.

This module is pickled by value with the tasks that use it, so executors do not need the library
installed. It therefore must not import anything else from the library.
"""

from __future__ import annotations

import gzip
import http.client
import io
import posixpath
import sys
import urllib.error
import urllib.parse
import urllib.request
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK_BYTES = 1 << 20
_GZIP_WBITS = zlib.MAX_WBITS | 16
_TIMEOUT_SECONDS = 60

_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def uncompressed_size(stream: BinaryIO) -> int | None:
    """Return a stream's uncompressed size, or ``None`` unless it contains only complete, valid gzip members."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    pending, size = b"", 0
    while pending := pending or stream.read(_CHUNK_BYTES):
        if decompressor.eof:
            decompressor = zlib.decompressobj(_GZIP_WBITS)
        try:
            size += len(decompressor.decompress(pending, _CHUNK_BYTES))
        except zlib.error:
            return None
        pending = (
            decompressor.unused_data
            if decompressor.eof
            else decompressor.unconsumed_tail
        )
    return size if decompressor.eof else None


def measure_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add ``n_bytes``, the :func:`uncompressed_size` of each ``location``, and refresh ``file_bytes``."""

    def get_sizes(location: str) -> tuple[int | None, int | None]:
        filesystem, path = resolve_location(location)
        try:
            with filesystem.open_input_file(path) as stream:
                return stream.size(), uncompressed_size(stream)
        except FileNotFoundError:
            return None, None

    for batch in batches:
        compressed_sizes, uncompressed_sizes = zip(
            *map(get_sizes, batch["location"]), strict=True
        )
        yield batch.assign(
            file_bytes=pd.array(compressed_sizes, "Int64"),
            n_bytes=pd.array(uncompressed_sizes, "Int64"),
        )


def inflate_contents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Decompress ``path, content`` into ``path, n_bytes, lines``, with a bounded batch of lines per row."""
    columns = ["path", "n_bytes", "lines"]
    for batch in batches:
        rows, buffered_bytes = [], 0
        for path, content in zip(batch["path"], batch["content"], strict=True):
            size = uncompressed_size(io.BytesIO(content))
            for lines in _iter_line_batches(content) if size else [[]]:
                if buffered_bytes >= _CHUNK_BYTES:
                    yield pd.DataFrame(rows, columns=columns, dtype=object)
                    rows, buffered_bytes = [], 0
                rows.append((path, size, lines))
                buffered_bytes += len(lines) + sum(map(len, lines))
        yield pd.DataFrame(rows, columns=columns, dtype=object)


def find_in_cache(
    batches: Iterator[pd.DataFrame], folder: str
) -> Iterator[pd.DataFrame]:
    """Add ``n_bytes``, the size of each ``path`` in the cache directory, or null on a cache miss."""

    def get_cached_size(path: str) -> int | None:
        filesystem, cached_path = resolve_location(_cache_path(folder, path))
        return filesystem.get_file_info(cached_path).size

    for batch in batches:
        yield batch.assign(
            n_bytes=pd.array([get_cached_size(path) for path in batch["path"]], "Int64")
        )


def save_contents(
    batches: Iterator[pd.DataFrame], folder: str
) -> Iterator[pd.DataFrame]:
    """Write each ``content`` to its ``path`` in the cache directory and yield ``path, outcome, n_bytes``."""
    for batch in batches:
        files = zip(batch["path"], batch["content"], strict=True)
        sizes = [
            _write_atomically([content], _cache_path(folder, path))
            for path, content in files
        ]
        yield pd.DataFrame(
            {
                "path": batch["path"],
                "outcome": "fetched",
                "n_bytes": pd.array(sizes, "Int64"),
            }
        )


def download_files(
    batches: Iterator[pd.DataFrame], folder: str
) -> Iterator[pd.DataFrame]:
    """Download each ``url`` to its ``path`` in the cache directory and yield ``path, outcome, n_bytes``."""

    def download(path: str, url: str) -> tuple[str, str, int | None]:
        try:
            return (
                path,
                "fetched",
                _write_atomically(
                    _stream_response_body(url), _cache_path(folder, path)
                ),
            )
        except urllib.error.URLError as error:
            is_absent = getattr(error, "code", None) == 404 or isinstance(
                error.reason, FileNotFoundError
            )
            return path, "absent" if is_absent else "failed", None
        except (OSError, http.client.HTTPException):
            return path, "failed", None

    for batch in batches:
        outcomes = pd.DataFrame(
            map(download, batch["path"], batch["url"]),
            columns=["path", "outcome", "n_bytes"],
        )
        yield outcomes.astype({"n_bytes": "Int64"})


def _iter_line_batches(content: bytes) -> Iterator[list[bytes]]:
    with gzip.open(io.BytesIO(content)) as stream:
        while lines := stream.readlines(_CHUNK_BYTES):
            yield [line.removesuffix(b"\r\n").removesuffix(b"\n") for line in lines]


def _cache_path(folder: str, path: str) -> str:
    """Return the cache location for ``path``. Paths come from data, so escape them to prevent path traversal."""
    segments = (
        urllib.parse.quote(segment) if segment.strip(".") else f"%{segment}"
        for segment in path.split("/")
    )
    return "/".join([folder, *segments])


def _stream_response_body(url: str) -> Iterator[bytes]:
    with urllib.request.urlopen(url, timeout=_TIMEOUT_SECONDS) as response:
        if response.status not in (None, 200):
            raise http.client.HTTPException(f"status {response.status}")
        n_bytes = 0
        while chunk := response.read(_CHUNK_BYTES):
            n_bytes += len(chunk)
            yield chunk
        if response.headers.get("Content-Length", str(n_bytes)) != str(n_bytes):
            raise http.client.HTTPException("the answer is shorter than announced")


def _write_atomically(chunks: Iterable[bytes], location: str) -> int:
    """Write to a hidden temporary file and rename it, so the destination is never partially written."""
    filesystem, path = resolve_location(location)
    parent = posixpath.dirname(path)
    temp_path = f"{parent}/.{uuid.uuid4().hex}.partial"
    filesystem.create_dir(parent)
    stream = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            n_bytes = sum(stream.write(chunk) for chunk in chunks)
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)
    return n_bytes


def resolve_location(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI (with a scheme, not percent-encoded) to a filesystem and path."""
    scheme, _, rest = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, path = rest.removeprefix("//").partition("/")
    filesystem, root = _get_filesystem(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, f"{root.rstrip('/')}/{path}"


def _get_filesystem(root_uri: str) -> tuple[fs.FileSystem, str]:
    if root_uri not in _filesystem_cache:
        _filesystem_cache[root_uri] = fs.FileSystem.from_uri(root_uri)
    return _filesystem_cache[root_uri]
