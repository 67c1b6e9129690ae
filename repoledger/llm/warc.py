"""Write and read web archives (WARC 1.1) as a table of chunks.

Each record is a sequence of ``record_id, chunk_number, is_last, data`` rows. The first row also has
``warc_head`` and, for HTTP records, ``http_head``. The reader adds ``file_name`` and
``record_number``, which distinguish duplicate records, and ``running_digest``: the base-32 SHA-1 of
the payload up to the end of the chunk. Tasks buffer a few megabytes of chunks rather than whole
records, so a payload may be larger than executor memory.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from repoledger.llm import warc_stream
from repoledger.llm.batches import distribute_library
from repoledger.llm.files import read_manifest, repartition_manifest, write_files
from repoledger.operators.joins import broadcast_if_small, join_dimension
from repoledger.scratch import save_and_measure

CHUNK_BYTES = 1 << 16

PAGE_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_page
    FROM pages
)
SELECT page_id, payload_bytes,
       array_to_string(list_transform(range(32), lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
           1 + ((CAST('0x' || substr(digest, 1 + 10 * (i // 8), 10) AS BIGINT) >> (35 - 5 * (i % 8))) & 31)
       ]), '') AS payload_digest,
       CASE WHEN page_id = first_page THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(first_page, page_id) AS refers_to
FROM payloads
"""
"""DuckDB reference query for the expected result of archiving ``pages`` and reading them back."""

_MANIFEST_SCHEMA = "file_name STRING, n_bytes BIGINT"
_WRITTEN_COLUMNS = [
    "record_id",
    "chunk_number",
    "is_last",
    "warc_head",
    "http_head",
    "data",
]
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def archive_pages(
    pages: DataFrame,
    folder: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write a WARC record for each ``page_id, url, html`` row and return the file manifest.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the smallest id is written as a response record and the
    rest as revisit records. Duplicate rows produce duplicate records, and a row with a null id is
    always a response. A missing URL becomes ``about:blank``, and whitespace in URLs is escaped.
    Deduplication uses digests, so pages are shuffled only if there are too many duplicates for a
    broadcast join.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    payloads = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest")
    )
    # Deduplicate on SHA-256 because SHA-1 is vulnerable to collision attacks.
    content_hashes, _ = save_and_measure(
        payloads.where(F.length("payload") >= min_revisit_bytes).select(
            "page_id", "digest", F.unhex(F.sha2("payload", 256)).alias("content")
        )
    )
    originals = content_hashes.groupBy("content").agg(
        F.min("page_id").alias("original")
    )
    revisits = join_dimension(content_hashes, originals, ["content"], "inner").where(
        "page_id > original"
    )
    revisits = revisits.groupBy("page_id", "digest").agg(
        F.min("original").alias("original")
    )
    records = payloads.join(broadcast_if_small(revisits), ["page_id", "digest"], "left")
    return _write_archives(
        _split_into_chunks(records, captured_at, chunk_bytes), folder, file_bytes
    )


def write_chunks(
    chunks: DataFrame, folder: str, file_bytes: int = 1 << 30
) -> DataFrame:
    """Write any subset of complete records from :func:`read_chunks` to new archives, byte for byte.

    Chunks may be in any order. The job fails if a record is missing a chunk.
    """
    record_key = ["file_name", "record_number"]
    ordered_chunks = chunks.repartition(*record_key).sortWithinPartitions(
        *record_key, "chunk_number"
    )
    return _write_archives(ordered_chunks, folder, file_bytes)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``location`` of every archive this module has written to ``folder``."""
    return read_manifest(spark, folder, _MANIFEST_SCHEMA)


def read_chunks(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Stream the plain or gzip archives at each ``location`` into chunks of at most ``chunk_bytes``.

    An empty payload produces one empty chunk. Payloads are returned as stored, without decoding any
    transfer encoding. For a corrupt archive, the last row has only ``file_name``, ``record_number``
    and an error message in ``fault``.
    """
    distribute_library(files.sparkSession)
    read_fn = partial(warc_stream.read_files, chunk_bytes=chunk_bytes)
    return repartition_manifest(files.select("location")).mapInArrow(
        read_fn, from_arrow_schema(warc_stream.CHUNK_SCHEMA)
    )


def describe_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record, with the size and digest of its full payload as read.

    Revisit records take these from the original record, whose page id is in ``refers_to``; all three
    are null if the original is missing. ``is_intact`` is true if the payload is complete and matches
    the digest in the header, when present.
    """
    fields = {
        "record_type": _extract_header_field("WARC-Type"),
        "page_id": _extract_header_field("WARC-Page-ID").try_cast("bigint"),
        "url": _extract_header_field("WARC-Target-URI"),
        "declared_digest": _extract_header_field("WARC-Payload-Digest"),
        "original_id": _extract_header_field("WARC-Refers-To"),
        "payload_digest": F.when(F.col("is_last"), F.col("running_digest")),
    }
    records, _ = save_and_measure(
        chunks.withColumns(fields)
        .withColumn("n_bytes", F.length("data"))
        .groupBy("file_name", "record_number")
        .agg(
            *(F.max(name).alias(name) for name in ("record_id", *fields, "fault")),
            F.sum("n_bytes").alias("payload_bytes"),
            F.count("chunk_number").alias("n_chunks"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = (
        records.where(~is_revisit)
        .groupBy(F.col("record_id").alias("original_id"))
        .agg(
            F.max(F.struct("payload_digest", "payload_bytes", "page_id")).alias(
                "original"
            )
        )
    )
    resolved_revisits = join_dimension(
        records.where(is_revisit), originals, ["original_id"]
    ).withColumns(
        {
            "payload_bytes": F.col("original.payload_bytes"),
            "payload_digest": F.col("original.payload_digest"),
            "refers_to": F.col("original.page_id"),
        }
    )
    actual_digest = F.concat(F.lit("SHA1:"), "payload_digest")
    is_intact = F.coalesce(
        F.coalesce(F.upper("declared_digest"), actual_digest) == actual_digest,
        F.lit(False),
    )
    return resolved_revisits.unionByName(
        records.where(~is_revisit), allowMissingColumns=True
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
        "url",
        "n_chunks",
        is_intact.alias("is_intact"),
        "fault",
    )


def _write_archives(
    ordered_chunks: DataFrame, folder: str, file_bytes: int
) -> DataFrame:
    write_fn = partial(warc_stream.write_partition, file_bytes=file_bytes, level=1)
    return write_files(
        ordered_chunks.select(_WRITTEN_COLUMNS), folder, write_fn, _MANIFEST_SCHEMA
    )


def _split_into_chunks(
    records: DataFrame, captured_at: str, chunk_bytes: int
) -> DataFrame:
    """Split ``page_id, url, payload, digest, original`` rows into chunks without a shuffle."""
    is_revisit = F.col("original").isNotNull()
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.length("payload"),
    }
    records = records.withColumns(
        {
            "http_head": _format_headers("HTTP/1.1 200 OK", http_fields),
            "stored": F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
        }
    )
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": F.lit(captured_at),
        "WARC-Target-URI": _escaped_url(),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _base32("digest")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Truncated": F.when(is_revisit, "length"),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length("http_head").cast("bigint") + F.length("stored"),
    }
    with_headers = records.select(
        _record_id("page_id").alias("record_id"),
        _format_headers("WARC/1.1", warc_fields).alias("warc_head"),
        "http_head",
        "stored",
        F.expr(f"int(greatest(length(stored) - 1, 0) DIV {chunk_bytes:d})").alias(
            "last_chunk"
        ),
    )
    chunk_number = F.col("chunk_number")
    return with_headers.withColumn(
        "chunk_number", F.explode(F.sequence(F.lit(0), "last_chunk"))
    ).withColumns(
        {
            "is_last": chunk_number == F.col("last_chunk"),
            "warc_head": F.when(chunk_number == 0, F.col("warc_head")),
            "http_head": F.when(chunk_number == 0, F.col("http_head")),
            "data": F.substring("stored", chunk_number * chunk_bytes + 1, chunk_bytes),
        }
    )


def _format_headers(start_line: str, fields: dict[str, Column]) -> Column:
    """Build a header block terminated by a blank line, omitting null fields."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit(start_line), *lines, F.lit("\r\n")).cast("binary")


def _extract_header_field(name: str) -> Column:
    pattern = rf"(?i)\n{name}:[ \t]*([^\r\n]*)"
    return F.get(
        F.regexp_extract_all(F.col("warc_head").cast("string"), F.lit(pattern)), 0
    )


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID so revisits can reference their original and retries are deterministic."""
    md5_hex = F.md5(F.concat_ws(" ", page_id_col, "digest"))
    return F.regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _escaped_url() -> Column:
    url = F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank"))
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return url


def _base32(hex_col: str) -> Column:
    """Encode a 160-bit hex digest as RFC 4648 base 32, converting 40 bits at a time."""
    groups = [
        F.lpad(F.conv(F.substring(hex_col, pos, 10), 16, 32), 8, "0")
        for pos in range(1, 40, 10)
    ]
    return F.translate(
        F.concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )
