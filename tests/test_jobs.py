"""Tests comparing each built-in job with its SQL definition on normal, malformed and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from repoledger.plans import get_all_jobs
from repoledger.plans.definitions import load_sql_definitions
from tests.building import CLUSTER_SCALE_SETTINGS
from tests.comparing import assert_matches_sql
from tests.odd_tables import write_empty_tables

SETTINGS = {
    "small_dir": {},
    "odd_dir": {
        **CLUSTER_SCALE_SETTINGS,
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    },
    "empty_dir": {},
}


@pytest.fixture(scope="module")
def empty_dir(small_dir, tmp_path_factory):
    return write_empty_tables(small_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=SETTINGS)
def runs(request, spark):
    """Yield the input directory and a future per selected job. Small jobs mostly wait, so run them concurrently."""
    input_dir = request.getfixturevalue(request.param)

    def run_job(name):
        session = spark.newSession()
        for setting, value in SETTINGS[request.param].items():
            session.conf.set(setting, value)
        return get_all_jobs()[name](session, input_dir).toArrow()

    tests = (item for item in request.session.items if "runs" in item.fixturenames)
    selected_jobs = dict.fromkeys(item.callspec.params["job"] for item in tests)
    pool = ThreadPoolExecutor(4)
    yield input_dir, {name: pool.submit(run_job, name) for name in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", get_all_jobs())
def test_job_runs_and_matches_sql_definition_if_present(runs, job):
    input_dir, futures = runs
    result = futures[job].result()
    if job in load_sql_definitions():
        assert_matches_sql(result, job, input_dir)


def test_every_sql_definition_has_a_job():
    assert set(load_sql_definitions()) <= set(get_all_jobs())
