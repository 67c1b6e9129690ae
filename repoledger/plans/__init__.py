"""Predefined jobs that run on a directory of input tables.

Each job takes ``(spark, data_dir)``, selects the tables and parameters for one query, calls the
library, and returns a DataFrame. Jobs that write output use a new directory under
``spark.checkpoint.dir``. If a job can be expressed in SQL, ``sql/<job>.sql`` holds the equivalent query.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from repoledger.plans import (
    activity,
    collaboration,
    discovery,
    holdings,
    ingestion,
    repositories,
    streams,
    warehousing,
)

Job = Callable[[SparkSession, str], DataFrame]


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {
        name: job
        for module in (
            ingestion,
            warehousing,
            streams,
            activity,
            collaboration,
            repositories,
            holdings,
            discovery,
        )
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
