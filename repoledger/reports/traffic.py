"""Repository view and clone reports built from the access log."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repoledger.functions.times import utc_day, week_start
from repoledger.operators.ranking import top_n_per_group

KINDS = ("view", "clone")
WINDOW_DAYS = 14

# Each HLL sketch has at most 2**14 4-bit registers and a standard error below 1%.
_HLL_LG_CONFIG_K = 14


def hits_over_time(
    hits: DataFrame, as_of: datetime, days: int = WINDOW_DAYS
) -> DataFrame:
    """Count hits and exact unique visitors in the ``days`` before ``as_of``, per ``period`` (day, week, total)."""
    day = utc_day("ts")
    period_starts = {
        "day": day,
        "week": week_start(day),
        "total": F.lit((as_of.astimezone(UTC) - timedelta(days)).date()),
    }
    return (
        _filter_recent_hits(hits, as_of, days)
        .where(F.col("kind").isin(*KINDS))
        .withColumns(period_starts)
        .unpivot(
            ["repo_id", "kind", "visitor_id"],
            list(period_starts),
            "period",
            "period_start",
        )
        .groupBy("repo_id", "kind", "period", "period_start")
        .agg(
            F.count("*").alias("n_hits"),
            F.count_distinct("visitor_id").alias("uniques"),
        )
    )


def top_referrers_and_paths(
    hits: DataFrame, as_of: datetime, days: int = WINDOW_DAYS, limit: int = 10
) -> DataFrame:
    """Return each repository's top referrers and paths by views, with the latest title for each path."""
    views = _filter_recent_hits(hits, as_of, days).where(F.col("kind") == "view")
    unpivoted = views.unpivot(
        ["repo_id", "visitor_id"], ["referrer", "path"], "dimension", "value"
    )
    key_columns = ["repo_id", "dimension", "value"]
    counts = (
        unpivoted.where(F.col("value") != "")
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("n_hits"),
            F.count_distinct("visitor_id").alias("uniques"),
        )
    )
    top_values = top_n_per_group(
        counts,
        ["repo_id", "dimension"],
        [F.desc("n_hits"), F.desc("uniques"), "value"],
        limit,
    )

    title_last_seen = (
        views.dropna(subset="title")
        .groupBy("repo_id", "path", "title")
        .agg(F.max("ts").alias("ts"))
    )
    latest_titles = title_last_seen.groupBy(
        "repo_id", F.lit("path").alias("dimension"), F.col("path").alias("value")
    ).agg(F.max_by("title", F.struct("ts", "title")).alias("title"))
    return top_values.join(latest_titles, key_columns, "left").select(
        "repo_id", "dimension", "position", "value", "title", "n_hits", "uniques"
    )


def daily_visitor_summaries(hits: DataFrame) -> DataFrame:
    """Aggregate hits with a visitor ID into a count and a mergeable HLL sketch per repository, kind and day."""
    identified_hits = hits.where(F.col("kind").isin(*KINDS)).dropna(
        subset=["ts", "visitor_id"]
    )
    return identified_hits.groupBy("repo_id", "kind", utc_day("ts").alias("day")).agg(
        F.count("*").alias("n_hits"),
        F.hll_sketch_agg("visitor_id", _HLL_LG_CONFIG_K).alias("visitors"),
    )


def rolling_unique_visitors(summaries: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Compute hits and approximate unique visitors over each day's trailing window from daily summaries."""
    window = (
        Window.partitionBy("repo_id", "kind")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - days, 0)
    )
    return summaries.select(
        "repo_id",
        "kind",
        "day",
        F.sum("n_hits").over(window).alias("n_hits"),
        F.hll_sketch_estimate(F.hll_union_agg("visitors").over(window)).alias(
            "uniques"
        ),
    )


def _filter_recent_hits(hits: DataFrame, as_of: datetime, days: int) -> DataFrame:
    end = as_of.astimezone(UTC)
    return hits.where((F.col("ts") >= end - timedelta(days)) & (F.col("ts") < end))
