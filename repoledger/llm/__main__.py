"""Run a corpus job: ``python -m repoledger.llm <job> <data_dir> [--output <output_dir>]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from repoledger.llm import jobs
from repoledger.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, and show its result or write it to Parquet."""
    jobs_by_name = {
        name: job
        for name, job in inspect.getmembers(jobs, inspect.isfunction)
        if job.__module__ == jobs.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser(prog="repoledger.llm")
    parser.add_argument(
        "job", choices=jobs_by_name, metavar="job", help="one of: %(choices)s"
    )
    parser.add_argument("data_dir")
    parser.add_argument("--output", help="write the result to this new Parquet folder")
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    options = parser.parse_args(argv)
    result = jobs_by_name[options.job](build_session(options.master), options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
