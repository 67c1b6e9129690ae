"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from repoledger.session import set_defaults
from repoledger.sources.folders import Folder

SCRATCH_DIR_SETTING = "spark.checkpoint.dir"

# Favor compact files and fast writes, since the copy is read only once.
_FAST_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}

# One open writer per partition value avoids buffering and sorting all of a task's rows.
# Spark falls back to sorting beyond this limit.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    configured_dir = (
        spark.conf.get(SCRATCH_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SCRATCH_DIR_SETTING} to a folder that all executors share"
        )
    return _local_scratch_dir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the scratch directory and return the checkpointed DataFrame."""
    spark = rows.sparkSession
    scratch_dir = Folder(spark, get_scratch_dir(spark)).path
    if not f"{spark.sparkContext.getCheckpointDir()}/".startswith(f"{scratch_dir}/"):
        spark.sparkContext.setCheckpointDir(scratch_dir)
    return rows.checkpoint()


def checkpoint_and_measure(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``rows`` and compute global aggregates in the same pass."""
    observed, get_metrics = observe(rows, **aggregates)
    return checkpoint(observed), get_metrics()


def save_and_measure(rows: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict]:
    """Like :func:`checkpoint_and_measure`, but materialize to Parquet so Spark has accurate size statistics.

    A checkpoint retains its plan's size estimate. Iterative self-joins square that estimate on
    every iteration, until computing it takes longer than the joins themselves.
    """
    folder = new_scratch_path(rows.sparkSession, "iteration")
    observed, get_metrics = observe(rows, **aggregates)
    observed.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder), get_metrics()


@contextmanager
def partitioned_copy(rows: DataFrame, column: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` and yield a temporary copy partitioned by ``column``.

    Partition pruning then avoids a full scan per value when iterating over the values of a
    computed column. The column should have low cardinality. The copy is deleted on exit.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "partitioned")
    parent, _, name = folder.rpartition("/")
    try:
        _write_partitioned(rows, column, folder)
        yield spark.read.schema(rows.schema).parquet(folder).select(*rows.columns)
    finally:
        Folder(spark, parent).remove(name)


def observe(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Callable[[], dict]]:
    """Attach observed metrics to ``rows``. The returned function gets their values after the next action.

    Avoid shuffles and joins between this call and the action: if their input is empty, Spark
    prunes it from the plan along with the metrics.
    """
    if not aggregates:
        return rows, dict
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return rows.observe(observation, *metrics), lambda: observation.get


def _write_partitioned(rows: DataFrame, column: str, folder: str) -> None:
    applied_keys = set_defaults(rows.sparkSession, _CONCURRENT_WRITER_SETTINGS)
    try:
        rows.write.options(**_FAST_PARQUET_OPTIONS).partitionBy(column).parquet(folder)
    finally:
        for key in applied_keys:
            rows.sparkSession.conf.unset(key)


@cache
def _local_scratch_dir() -> str:
    folder = tempfile.mkdtemp(prefix="repoledger-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
