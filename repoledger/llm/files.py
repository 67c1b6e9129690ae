"""Write files directly from tasks, with a commit protocol that tolerates retries and failures.

A file becomes visible only once it is complete, under a content-addressed name. Spark then writes
a manifest of the files from successful task attempts, and readers open only the files it lists.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repoledger.llm.batches import distribute_library
from repoledger.sources.file_tasks import resolve_location
from repoledger.sources.folders import Folder


def write_files(
    df: DataFrame,
    folder: str,
    writer: Callable[..., Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``writer(batches, folder=...)`` on every partition and save its output as the manifest.

    Fails without modifying anything if the folder already has a manifest.
    """
    spark = df.sparkSession
    distribute_library(spark)
    folder = Folder(spark, folder).path
    df.mapInArrow(partial(writer, folder=folder), schema).write.parquet(
        f"{folder}/manifest"
    )
    return read_manifest(spark, folder, schema)


def read_manifest(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a folder's manifest and add the full ``location`` of each ``file_name``."""
    folder = Folder(spark, folder).path
    manifest = spark.read.schema(schema).parquet(f"{folder}/manifest")
    return manifest.withColumn("location", F.concat(F.lit(f"{folder}/"), "file_name"))


def repartition_manifest(manifest: DataFrame) -> DataFrame:
    """Repartition a manifest for parallelism, since its rows are tiny but expensive to process."""
    max_partitions = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return manifest.repartition(max(1, min(max_partitions, manifest.count())))


def save_file(chunks: Iterable[bytes], folder: str, suffix: str) -> tuple[str, int]:
    """Stream bytes into a new file from within a task, and return its name and size."""
    fs, path = resolve_location(folder)
    fs.create_dir(path)
    temp_path = f"{path}/.{uuid.uuid4().hex}.partial"
    digest = hashlib.sha256()
    size = 0
    stream = fs.open_output_stream(temp_path, compression=None, buffer_size=1 << 20)
    try:
        with stream:
            for chunk in chunks:
                digest.update(chunk)
                size += stream.write(chunk)
    except BaseException:
        fs.delete_file(temp_path)
        raise
    name = f"{TaskContext.get().partitionId():07d}-{digest.hexdigest()[:20]}{suffix}"
    fs.move(temp_path, f"{path}/{name}")
    return name, size


def open_file(location: str) -> pa.NativeFile:
    """Open a file for reading from within a task."""
    fs, path = resolve_location(location)
    return fs.open_input_file(path)
