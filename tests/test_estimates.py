"""Tests comparing sketch-based estimates with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from repoledger.plans import activity, collaboration
from repoledger.reports.estimates import find_heavy_hitters
from tests.comparing import query_with_shared_sql, collect_rows


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_rolling_visitors(spark, data_dir):
    exact = query_with_shared_sql(
        """
        WITH hits AS (
            SELECT repo_id, kind, CAST(timezone('UTC', ts) AS DATE) AS day, visitor_id FROM traffic_hits
            WHERE kind IN ('view', 'clone') AND ts IS NOT NULL AND visitor_id IS NOT NULL
        )
        SELECT ends.*, count(*), count(DISTINCT visitor_id)
        FROM (SELECT DISTINCT repo_id, kind, day FROM hits) ends JOIN hits USING (repo_id, kind)
        WHERE ends.day - hits.day BETWEEN 0 AND 13
        GROUP BY ALL
        """,
        data_dir,
    )
    estimated = {
        row[:4]: row[4]
        for row in collect_rows(activity.approx_traffic_uniques(spark, data_dir))
    }
    assert estimated == pytest.approx(
        {row[:4]: row[4] for row in exact}, rel=0.05, abs=1
    )


def test_active_counts(spark, data_dir):
    exact = query_with_shared_sql(
        """
        SELECT coalesce(period, 'all'), count(DISTINCT event_id), count(DISTINCT actor_id),
               count(DISTINCT nullif(repo_id, 0)), count(DISTINCT sha)
        FROM (SELECT *, strftime(created_at, '%Y-%m') AS period FROM stored_events WHERE period IS NOT NULL)
        LEFT JOIN (SELECT event_id, sha FROM pushed_commits) USING (event_id)
        GROUP BY ROLLUP (period)
        """,
        data_dir,
    )
    estimated = {
        row[:2]: row[2:]
        for row in collect_rows(activity.approx_active_counts(spark, data_dir))
    }
    assert estimated == {
        row[:2]: pytest.approx(row[2:], rel=0.05, abs=2) for row in exact
    }


def test_merge_time_quantiles(spark, data_dir):
    exact = query_with_shared_sql(
        """
        SELECT CAST(date_trunc('month', merged_at) AS DATE), list(micros // 1000000 ORDER BY micros)
        FROM (SELECT *, epoch_us(merged_at) - epoch_us(time_at(pull, 'created_at')) AS micros FROM current_pulls)
        WHERE merged AND micros >= 0
        GROUP BY ALL
        """,
        data_dir,
    )
    estimated = {
        month: rest
        for month, *rest in collect_rows(
            collaboration.approx_merge_time(spark, data_dir)
        )
    }
    assert len(estimated) == len(exact) > 0
    for month, durations in exact:
        n_pulls, *quantiles = estimated[month]
        assert n_pulls == len(durations)
        for probability, seconds in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = range(
                bisect_left(durations, seconds) + 1,
                bisect_right(durations, seconds) + 1,
            )
            assert any(
                abs(rank - probability * n_pulls) <= 0.01 * n_pulls + 1
                for rank in ranks
            )


def test_heavy_hitters(spark, data_dir):
    exact = query_with_shared_sql(
        """
        SELECT scope, id, count(*), CAST(sum(count(*)) OVER (PARTITION BY scope) AS BIGINT)
        FROM (
            SELECT 'repo' AS scope, repo_id AS id FROM repo_events
            UNION ALL SELECT 'actor', actor_id FROM stored_events
        )
        WHERE id IS NOT NULL
        GROUP BY scope, id
        """,
        data_dir,
    )
    estimated = {
        row[:2]: row[2:]
        for row in collect_rows(activity.approx_heavy_hitters(spark, data_dir))
    }
    for scope, item_id, n_events, n_total in exact:
        if (scope, item_id) in estimated:
            assert n_events >= 0.004 * n_total
            assert estimated.pop((scope, item_id)) == (
                pytest.approx(n_events, abs=0.001 * n_total),
                n_total,
            )
        else:
            assert n_events < 0.005 * n_total
    assert not estimated


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    repo_id = "CASE WHEN id % 200 = 0 THEN 1 WHEN id % 256 = 1 THEN 2 ELSE id + 10 END"
    events = spark.range(1_000_000).selectExpr(
        "id AS event_id", f"{repo_id} AS repo_id", "'{}' AS data"
    )
    assert collect_rows(find_heavy_hitters(events)) == [
        ("repo", 1, pytest.approx(5000, abs=500), 1_000_000)
    ]
