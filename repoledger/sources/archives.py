"""Hourly archives: gzip files named ``YYYY-MM-DD-H.json.gz`` with one JSON event per line.

Gzip is not splittable, so a very large archive may also be a directory of that name containing
several gzip part files. :func:`write_archives` produces such directories.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repoledger.functions.times import SECONDS_PER_HOUR, hour_start, utc_day, utc_hour
from repoledger.scratch import checkpoint
from repoledger.sources import file_tasks

BYTES_PER_GIB = 1024**3

_FILE_NAME_PATTERN = r"(\d{4}-\d\d-\d\d)-(1?\d|2[0-3])\.json\.gz"
_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
_BYTES_PER_TASK = 64 << 20


def archive_name(hour: Column | str) -> Column:
    """Build the archive file name for an hour. The hour of the day is not zero-padded."""
    return F.concat(
        utc_day(hour).cast("string"),
        F.lit("-"),
        utc_hour(hour).cast("string"),
        F.lit(".json.gz"),
    )


def archive_day(file_name: Column | str) -> Column:
    """Parse the date from an archive file name."""
    return F.regexp_extract(file_name, _FILE_NAME_PATTERN, 1).try_cast("date")


def archive_hour(file_name: Column | str) -> Column:
    """Parse the start timestamp from an archive file name. Unlike the name, it sorts chronologically."""
    hour_of_day = F.regexp_extract(file_name, _FILE_NAME_PATTERN, 2).try_cast("bigint")
    return F.timestamp_seconds(
        (F.unix_date(archive_day(file_name)) * 24 + hour_of_day) * SECONDS_PER_HOUR
    )


def hours_between(first: datetime, last: datetime) -> Column:
    """Return an array of hour-start timestamps from ``first`` to ``last``, or null if ``last`` is earlier."""
    hours = F.sequence(
        hour_start(F.lit(first)), F.lit(max(first, last)), F.lit(timedelta(hours=1))
    )
    return F.when(F.lit(first <= last), hours)


def build_archive_manifest(
    spark: SparkSession,
    first: datetime,
    last: datetime,
    base_url: str = "",
    now: datetime | None = None,
) -> DataFrame:
    """Return ``hour_start, file_name, url`` for each hour from ``first`` to ``last``, capped at ``now``."""
    return (
        spark.range(1, numPartitions=1)
        .select(
            F.explode(hours_between(first, min(last, now or last))).alias("hour_start")
        )
        .withColumn("file_name", archive_name("hour_start"))
        .withColumn("url", F.concat(F.lit(base_url), "file_name"))
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the non-empty files in ``folder`` as ``location, file_bytes`` without opening them."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return files.select(
        F.col("path").alias("location"), F.col("length").alias("file_bytes")
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`list_files`, but keep only hourly archives and their part files, and add ``file_name``."""
    return _filter_archives(list_files(spark, folder))


def validate_archives(files: DataFrame) -> DataFrame:
    """Add ``n_bytes``, the uncompressed size of the file at each ``location``, or null if it is corrupt.

    Spark's built-in reader would either fail on a truncated file or return partial data.
    """
    repartitioned = files.repartition(
        files.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned.mapInPandas(
        file_tasks.measure_files, f"{files.schema.toDDL()}, n_bytes BIGINT"
    )


def read_archives(
    spark: SparkSession, sizes: Mapping[str, int], bytes_per_task: int = _BYTES_PER_TASK
) -> DataFrame:
    """Read validated archives as ``file_name, line`` rows, with no limit on line length.

    ``sizes`` maps each location to its uncompressed size. Each file must be decompressed by a single
    task, so lines from large files are repartitioned to parallelize the far more expensive parsing.
    """

    def read_lines(locations: list[str]) -> DataFrame:
        return _lines_with_file_name(
            spark.read.schema("value STRING").text(locations, lineSep="\n")
        )

    size_threshold = max(
        bytes_per_task, sum(sizes.values()) / spark.sparkContext.defaultParallelism
    )
    large_files = {
        location: size for location, size in sizes.items() if size > size_threshold
    }
    lines = read_lines([location for location in sizes if location not in large_files])
    if large_files:
        lines = lines.union(
            read_lines(list(large_files)).repartition(
                math.ceil(sum(large_files.values()) / bytes_per_task)
            )
        )
    return lines


def stream_archives(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the :func:`list_archives` listing, so each file can be validated before its lines are used."""
    reader = spark.readStream.format("binaryFile").option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.schema(_BINARY_FILE_SCHEMA).load(folder)
    return _filter_archives(
        files.selectExpr("path AS location", "length AS file_bytes")
    )


def write_archives(lines: DataFrame, folder: str) -> None:
    """Write ``file_name, line`` rows as hourly archives in a new directory, splitting large ones into parts."""
    rebalanced = lines.select("file_name", "line").hint("rebalance", "file_name")
    rebalanced.write.partitionBy("file_name").text(folder, compression="gzip")


def unpack_archives(files: DataFrame, lines_table: str) -> DataFrame:
    """Decompress gzip ``path, content`` rows into a new table of lines, and return a per-file report.

    Lines end in LF or CRLF. A file with any corruption is marked as not ``readable`` and
    produces no lines. The report also includes ``n_lines``, the uncompressed ``n_bytes`` and
    ``max_line_bytes``.
    """
    schema = "path STRING, n_bytes BIGINT, lines ARRAY<BINARY>"
    line_batches = checkpoint(
        files.select("path", "content").mapInPandas(file_tasks.inflate_contents, schema)
    )
    lines = line_batches.select(
        "path", "n_bytes", F.explode_outer("lines").alias("line")
    )
    lines.where(F.col("line").isNotNull()).select(
        "path", F.col("line").cast("string")
    ).write.parquet(lines_table)
    return lines.groupBy("path").agg(
        F.max("n_bytes").isNotNull().alias("readable"),
        F.count("line").alias("n_lines"),
        F.zeroifnull(F.max("n_bytes")).alias("n_bytes"),
        F.zeroifnull(F.max(F.length("line"))).cast("bigint").alias("max_line_bytes"),
    )


def _filter_archives(files: DataFrame) -> DataFrame:
    with_file_name = files.withColumn(
        "file_name", _extract_archive_name(F.col("location"))
    )
    return with_file_name.where(archive_day("file_name").isNotNull())


def _extract_archive_name(location: Column) -> Column:
    return F.regexp_extract(
        location, rf"[/=]({_FILE_NAME_PATTERN})(?:/[^/]+\.gz)?\z", 1
    )


def _lines_with_file_name(raw_lines: DataFrame) -> DataFrame:
    value = F.col("value")
    line = F.when(value.endswith("\r"), F.left(value, F.length(value) - 1)).otherwise(
        value
    )
    return raw_lines.select(
        _extract_archive_name(F.col("_metadata.file_path")).alias("file_name"),
        line.alias("line"),
    )
