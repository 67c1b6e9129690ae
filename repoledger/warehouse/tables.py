"""Versioned Parquet tables with idempotent writes, so retries never duplicate or lose rows.

Each write has a version, goes to a new ``version=N/attempt=M`` folder, and becomes visible only once
its commit marker is created. Readers never see partial writes, and nothing is overwritten.
Retrying a version is a no-op if it was committed, and starts a new attempt otherwise. A range of
versions is rewritten as a new attempt of its last version, whose marker records the first. Each
table supports only one writer at a time.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repoledger.scratch import checkpoint_and_measure, observe
from repoledger.sources.folders import Folder

BEFORE_FIRST_VERSION = -(2**63)

_COMMIT_MARKER = "_COMMITTED"
_MARKER_STAT_PATTERN = re.compile(r"_([a-z]+)_(-?\d+)")

# A process may only delete folders that it created.
_folders_created_by_process: set[str] = set()


@dataclass(frozen=True)
class CommittedWrite:
    """A committed write. Its stats are encoded in the marker name, so reading them needs only a listing."""

    version: int
    folder: str
    n_rows: int
    highest_id: int | None = None
    rewritten_from: int | None = None

    @property
    def first_version(self) -> int:
        """The earliest version covered by this write."""
        return self.version if self.rewritten_from is None else self.rewritten_from


class AppendTable:
    """A table that is the union of all its versions. ``id_column`` optionally names an increasing integer id."""

    partition_columns: tuple[str, ...] = ("version", "attempt")

    def __init__(
        self, spark: SparkSession, path: str, schema: str, id_column: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.sorted_by: tuple[str, ...] = (id_column,) if id_column else ()
        self._id_column = id_column
        self._writes: list[CommittedWrite] = []
        self._replaced: list[CommittedWrite] = []
        self._fingerprint: int | None = None

    def writes(
        self, after: int = BEFORE_FIRST_VERSION, through: int | None = None
    ) -> list[CommittedWrite]:
        """Return the committed writes, oldest first, optionally limited to versions in ``(after, through]``."""
        if self.folder.fingerprint() != self._fingerprint:
            self._scan()
        return [
            write
            for write in self._writes
            if after < write.version and (through is None or write.version <= through)
        ]

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return [write.version for write in self.writes()]

    def last_version(self) -> int:
        """Return the latest committed version, or :data:`BEFORE_FIRST_VERSION` if there is none."""
        return max(self.versions(), default=BEFORE_FIRST_VERSION)

    def next_version(self) -> int:
        """Return the version for the next write, starting at 1 for a new table."""
        return max(self.versions(), default=0) + 1

    def is_complete(self, version: int) -> bool:
        """Return whether ``version`` has been committed."""
        return any(
            write.first_version <= version <= write.version for write in self.writes()
        )

    def current_folders(self) -> list[str]:
        """Return the folders containing the current data, relative to the table root."""
        return [write.folder for write in self.writes()]

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self._read(self.current_folders())

    def read_added(self, after: int, through: int) -> DataFrame:
        """Read the versions in ``(after, through]`` without opening files from other versions."""
        return self._read(write.folder for write in self.writes(after, through))

    def read_reaching(self, min_id: int | str) -> DataFrame:
        """Read all versions that may contain an id greater than or equal to ``min_id``."""
        non_empty_writes = (write for write in self.writes() if write.n_rows)
        return self._read(
            write.folder
            for write in non_empty_writes
            if write.highest_id is None or write.highest_id >= min_id
        )

    def write(self, version: int, rows: DataFrame) -> int:
        """Write ``rows``, cast to the table schema. Return the row count, or 0 if already committed."""
        return 0 if self.is_complete(version) else self._store(version, rows).n_rows

    def append(self, rows: DataFrame) -> int:
        """Write ``rows`` as the next version and return the row count."""
        return self.write(self.next_version(), rows)

    def read_writes(self, writes: Iterable[CommittedWrite]) -> DataFrame:
        """Read the combined contents of the given writes."""
        return self._read(write.folder for write in writes)

    def file_sizes(self, write: CommittedWrite) -> list[int]:
        """Return the size in bytes of each data file in a write."""
        return self.folder.file_sizes(f"{write.folder}/*.parquet")

    def rewrite(self, writes: Sequence[CommittedWrite], rows: DataFrame) -> None:
        """Atomically replace consecutive writes with ``rows``, without changing version numbers."""
        self._store(writes[-1].version, rows, rewritten_from=writes[0].first_version)

    def remove_replaced(self) -> list[str]:
        """Delete superseded folders created by this process, and return the paths of the remaining ones."""
        versions = self.versions()
        for write in list(self._replaced):
            if self._remove_own(write.folder):
                self._remove_own(_rewrite_marker_name(write))
                self._replaced.remove(write)
                if write.version not in versions and not self.folder.glob(
                    f"version={write.version}/*"
                ):
                    self._remove_own(f"version={write.version}")
        return [f"{self.folder.path}/{write.folder}" for write in self._replaced]

    def _store(
        self, version: int, rows: DataFrame, rewritten_from: int | None = None
    ) -> CommittedWrite:
        id_aggregates = (
            {"highest_id": F.max(self._id_column)} if self._id_column else {}
        )
        observed, get_metrics = observe(
            self._conform(rows), n_rows=F.count("*"), **id_aggregates
        )
        folder = self._new_attempt(version)
        observed.write.parquet(f"{self.folder.path}/{folder}")
        return self._commit(
            CommittedWrite(
                version, folder, **get_metrics(), rewritten_from=rewritten_from
            )
        )

    def _scan(self) -> None:
        """Reload all commit markers. An in-progress write may commit without changing the fingerprint."""
        fingerprint = self.folder.fingerprint()
        entries = self.folder.glob("*")
        self._writes, self._replaced = [], []
        for marker in sorted(
            self.folder.glob(f"version=*/attempt=*/{_COMMIT_MARKER}*"),
            key=_extract_integers,
        ):
            folder, suffix = marker.split(f"/{_COMMIT_MARKER}")
            stats = {
                name: int(value) for name, value in _MARKER_STAT_PATTERN.findall(suffix)
            }
            self._note(
                CommittedWrite(
                    _extract_integers(folder)[0],
                    folder,
                    *map(stats.get, ("rows", "highest", "from")),
                )
            )
        last_version = (
            self._writes[-1].version if self._writes else BEFORE_FIRST_VERSION
        )
        is_cacheable = all(
            version <= last_version
            for entry in entries
            for version in _extract_integers(entry)[:1]
        )
        self._fingerprint = fingerprint if is_cacheable else None

    def _note(self, write: CommittedWrite) -> None:
        start, end = (
            bisect_fn(self._writes, version, key=lambda existing: existing.version)
            for bisect_fn, version in (
                (bisect_left, write.first_version),
                (bisect_right, write.version),
            )
        )
        self._replaced += [
            existing for existing in self._writes[start:end] if existing != write
        ]
        self._writes[start:end] = [write]

    def _remove_own(self, name: str) -> bool:
        path = f"{self.folder.path}/{name}"
        if is_owned := path in _folders_created_by_process:
            self.folder.remove(name)
            _folders_created_by_process.remove(path)
        return is_owned

    def _new_attempt(self, version: int) -> str:
        previous_attempts = self.folder.glob(f"version={version}/attempt=*")
        last_attempt = max(
            (_extract_integers(folder)[1] for folder in previous_attempts), default=0
        )
        folder = f"version={version}/attempt={last_attempt + 1}"
        _folders_created_by_process.add(f"{self.folder.path}/{folder}")
        if not self.folder.glob(f"version={version}"):
            _folders_created_by_process.add(f"{self.folder.path}/version={version}")
        return folder

    def _commit(self, write: CommittedWrite) -> CommittedWrite:
        stats = {
            "rows": write.n_rows,
            "highest": write.highest_id,
            "from": write.rewritten_from,
        }
        suffix = "".join(
            f"_{name}_{value}" for name, value in stats.items() if value is not None
        )
        self.folder.touch(f"{write.folder}/{_COMMIT_MARKER}{suffix}")
        if write.rewritten_from is not None:
            # A rewrite adds no version folder, so this marker invalidates other readers' caches.
            self.folder.touch(_rewrite_marker_name(write))
            _folders_created_by_process.add(
                f"{self.folder.path}/{_rewrite_marker_name(write)}"
            )
        self._note(write)
        self._fingerprint = self.folder.fingerprint()
        return write

    def _conform(self, rows: DataFrame, *extra_columns: str) -> DataFrame:
        casts = (
            f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
            for field in self.schema
        )
        return rows.selectExpr(*casts, *extra_columns)

    def _read(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.folder.path}/{name}" for name in folders]
        if not paths:
            nulls = (f"NULL AS `{name}`" for name in self.schema.names)
            return self._conform(self.spark.range(1).selectExpr(*nulls)).limit(0)
        return self.spark.read.schema(self.schema).parquet(*paths)


class SnapshotTable(AppendTable):
    """A table in which each version is a full snapshot that replaces the previous one."""

    def current_folders(self) -> list[str]:
        return super().current_folders()[-1:]


class ChangeTable(AppendTable):
    """A merge-on-read table for frequent updates. Versions store only deltas, so cost scales with the change.

    ``resolve`` merges change records, each with its ``version``, into rows, e.g. by summing or keeping
    the latest. Its output must also be valid change records, so that compaction can merge versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        resolve: Callable[[DataFrame], DataFrame],
        sorted_by: Sequence[str],
    ) -> None:
        super().__init__(spark, path, schema)
        self.sorted_by = tuple(sorted_by)
        self._resolve = resolve

    def read(self) -> DataFrame:
        return self.read_writes(self.writes())

    def read_writes(self, writes: Iterable[CommittedWrite]) -> DataFrame:
        paths = [f"{self.folder.path}/{write.folder}" for write in writes]
        if not paths:
            return self._read([])
        reader = self.spark.read.schema(
            f"{self.schema.toDDL()}, version BIGINT, attempt BIGINT"
        )
        changes = reader.option("basePath", self.folder.path).parquet(*paths)
        return self._conform(self._resolve(changes.drop("attempt")))


class MergeTable(AppendTable):
    """A copy-on-write table for bulk updates. Each version rewrites only the affected partitions.

    ``partition_expr`` is a low-cardinality integer expression over the table's columns.
    A superseded version is retained for ``grace_versions`` further writes, so that in-flight reads
    can finish.
    """

    partition_columns = (*AppendTable.partition_columns, "part")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_expr: Column,
        grace_versions: int = 30,
    ) -> None:
        super().__init__(spark, path, schema)
        self._partition = partition_expr
        self._grace_versions = grace_versions
        self._written_here: set[CommittedWrite] = set()
        self._parts: dict[CommittedWrite, list[int]] = {}

    def current_folders(self) -> list[str]:
        return list(self.partitions().values())

    def partitions(self) -> dict[int, str]:
        """Map each partition to the folder containing its current data."""
        latest_writes = self._last_holders(self.writes())
        return {
            part: f"{write.folder}/part={part}" for part, write in latest_writes.items()
        }

    def read_partitions(self, partitions: Collection[int]) -> DataFrame:
        """Read the current contents of the given partitions."""
        return self._read(
            folder for part, folder in self.partitions().items() if part in partitions
        )

    def write(self, version: int, rows: DataFrame) -> int:
        """Replace the partitions present in ``rows`` (dynamic partition overwrite)."""
        return self.replace(version, (), rows).get("n_rows", 0)

    def merge(
        self,
        version: int,
        delta: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        **aggregates: Column,
    ) -> dict:
        """:meth:`replace` the partitions affected by ``delta`` with ``merge_fn(existing_rows, delta)``."""
        if self.is_complete(version):
            return {}
        delta, metrics = checkpoint_and_measure(
            delta, touched=F.collect_set(self._partition)
        )
        merged = merge_fn(self.read_partitions(metrics["touched"]), delta)
        return self.replace(version, metrics["touched"], merged, **aggregates)

    def replace(
        self,
        version: int,
        partitions: Collection[int],
        rows: DataFrame,
        **aggregates: Column,
    ) -> dict:
        """Replace the given partitions, and any others present in ``rows``, with ``rows``.

        Returns ``n_rows`` and the ``aggregates``, or an empty dict if the version is already committed.
        """
        if self.is_complete(version):
            return {}
        clustered = rows.withColumn("part", self._partition).hint("rebalance", "part")
        observed, get_metrics = observe(clustered, n_rows=F.count("*"), **aggregates)
        folder = self._new_attempt(version)
        writer = self._conform(observed, "part").write.partitionBy("part")
        writer.parquet(f"{self.folder.path}/{folder}")
        for part in partitions:
            self.folder.make_folder(f"{folder}/part={part}")
        metrics = get_metrics()
        self._written_here.add(
            self._commit(CommittedWrite(version, folder, metrics["n_rows"]))
        )
        self._expire_own_versions()
        return metrics

    def _last_holders(
        self, writes: Iterable[CommittedWrite]
    ) -> dict[int, CommittedWrite]:
        """Map each partition to the last of ``writes`` that contains it."""
        return {part: write for write in writes for part in self._parts_of(write)}

    def _parts_of(self, write: CommittedWrite) -> list[int]:
        if write not in self._parts:
            partition_folders = self.folder.glob(f"{write.folder}/part=*")
            self._parts[write] = [
                _extract_integers(folder)[-1] for folder in partition_folders
            ]
        return self._parts[write]

    def _expire_own_versions(self) -> None:
        """Delete this instance's writes once all their partitions have been superseded for the grace period."""
        if len(self._written_here) <= self._grace_versions:
            return
        old_writes = self.writes()[: -self._grace_versions]
        for write in self._written_here.intersection(old_writes) - set(
            self._last_holders(old_writes).values()
        ):
            self.folder.remove(write.folder)
            self._written_here.remove(write)
            self._writes = [existing for existing in self._writes if existing != write]
            del self._parts[write]


def month_partition_key(day: Column | str) -> Column:
    """Return a date's month as a ``yyyyMM`` integer partition key, such as 201912."""
    return F.year(day) * 100 + F.month(day)


def _rewrite_marker_name(write: CommittedWrite) -> str:
    return "_REWRITTEN_{}_{}".format(*_extract_integers(write.folder))


def _extract_integers(name: str) -> list[int]:
    return [int(digits) for digits in re.findall(r"-?\d+", name)]
