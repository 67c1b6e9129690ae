"""Run vectorized functions on text columns inside Spark tasks, in size-bounded slices."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from repoledger.scratch import new_scratch_path
from repoledger.session import set_defaults
from repoledger.sources.folders import Folder

SLICE_BYTES = 1 << 19
"""Target slice size, small enough for a slice's temporary arrays to fit in the CPU cache."""

# Keep batches small: each is copied several times to and from Python, and is sliced anyway.
_ARROW_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}

_initialized_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors, once per application, so it need not be installed there.

    Also configures small Arrow batches, unless the session already sets the batch size.
    """
    set_defaults(spark, _ARROW_DEFAULTS)
    if spark.sparkContext in _initialized_contexts:
        return
    package_dir = Path(__file__).resolve().parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, new_scratch_path(spark, "library"))
    zip_name = f"{package_dir.name}-tasks.zip"
    folder.write(zip_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{zip_name}")
    _initialized_contexts.add(spark.sparkContext)


def broadcast_model[T](spark: SparkSession, model: T) -> Broadcast[T]:
    """Broadcast an object of bounded size. Each Python worker caches its copy across tasks."""
    distribute_library(spark)
    return spark.sparkContext.broadcast(model)


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def apply_arrow_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: Column,
) -> Column:
    """Apply an Arrow UDF, marked nondeterministic so that filters on its result do not re-evaluate it."""
    distribute_library(spark)

    def apply(values: pa.Array) -> pa.Array:
        return func(values)

    return F.arrow_udf(apply, return_type).asNondeterministic()(column)


def map_texts(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to slices of the sanitized ``text`` column. Slices never contain nulls."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[text_slice]) for text_slice in text_slices(texts)]
        )

    return apply_arrow_udf(spark, apply_in_slices, return_type, sanitized_text())


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``slice_bytes`` each, without splitting individual texts."""
    return bounded_slices(np.diff(flatten(texts)[1]), slice_bytes)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets = counts_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the value offsets into it."""
    if len(values) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    is_large = values.type in (pa.large_string(), pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    n_offsets = values.offset + len(values) + 1
    offsets = np.frombuffer(
        offset_buffer, np.int64 if is_large else np.int32, n_offsets
    )
    offsets = offsets[values.offset :].astype(np.int64)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of :func:`flatten`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum the values in each segment. Segments must cover all values; empty segments sum to zero."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums
