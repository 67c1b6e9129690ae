"""Replay a stored table through a streaming job to backfill its output or test restart behaviour."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from repoledger.scratch import new_scratch_path
from repoledger.sources.folders import Folder
from repoledger.streaming.running import read_landing_stream

DEFAULT_WAVES = 3


class Replay:
    """Replays a table one chunk at a time, split into similarly sized ranges of a numeric ``order``."""

    def __init__(
        self, rows: DataFrame, order: Column, n_chunks: int = DEFAULT_WAVES
    ) -> None:
        spark = rows.sparkSession
        self._folder = Folder(spark, new_scratch_path(spark, "replay"))
        self._folder.make_folder("landing")
        self.landing_dir = f"{self._folder.path}/landing"
        self.stream = read_landing_stream(spark, self.landing_dir, rows.schema)

        quantiles = [chunk_id / n_chunks for chunk_id in range(1, n_chunks + 1)]
        upper_bounds = (
            rows.agg(F.percentile_approx(order, quantiles, 100)).first()[0] or []
        )
        chunk_id = sum(
            ((order > bound).cast("int") for bound in upper_bounds[:-1]), F.lit(0)
        )
        rows.withColumn("wave", F.zeroifnull(chunk_id)).write.parquet(
            f"{self._folder.path}/waiting", partitionBy="wave"
        )
        self._waiting = sorted(
            int(entry.partition("=")[2])
            for entry in self._folder.glob("waiting/wave=*")
        )

    @property
    def finished(self) -> bool:
        """Whether every chunk has been moved to the landing directory."""
        return not self._waiting

    def land_next(self) -> None:
        """Move the next chunk (a ``wave`` partition), if any, to the landing directory."""
        if self._waiting:
            chunk_id = self._waiting.pop(0)
            self._folder.move(f"waiting/wave={chunk_id}", f"landing/{chunk_id}")


def run_replays(
    start_query: Callable[[], StreamingQuery], *replays: Replay
) -> list[StreamingQuery]:
    """Replay one chunk at a time, each time running a query that stops once it has caught up.

    Every run resumes from the stream's checkpoint. Returns the terminated queries.
    """
    queries = []
    while not queries or not all(replay.finished for replay in replays):
        for replay in replays:
            replay.land_next()
        queries.append(start_query())
        queries[-1].awaitTermination()
    return queries
