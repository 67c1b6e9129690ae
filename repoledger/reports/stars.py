"""Trending and co-starred repository reports. The event log records stars as watch events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repoledger.functions.times import utc_day
from repoledger.operators.ranking import top_n_per_group
from repoledger.operators.similarity import find_similar_items
from repoledger.scratch import checkpoint_and_measure
from repoledger.sources.events import filter_repository_events, read_events


def get_stars(events: DataFrame) -> DataFrame:
    """Return ``repo_id, user_id, starred_at``, deduplicated by repository and user.

    ``starred_at`` is the earliest valid timestamp, or null if there is none.
    """
    watch_events = read_events(
        filter_repository_events(events), "actor_id", "created_at", types=["WatchEvent"]
    )
    user_stars = watch_events.dropna(subset="actor_id").withColumnRenamed(
        "actor_id", "user_id"
    )
    return user_stars.groupBy("repo_id", "user_id").agg(
        F.min("created_at").alias("starred_at")
    )


def rank_trending_repositories(
    events: DataFrame, window_days: int = 7, limit: int = 10
) -> DataFrame:
    """Return each day's top repositories by stars gained over a rolling window.

    Each window covers the ``window_days`` days ending on that day. Results stop at the latest star's date.
    """
    daily_counts = (
        get_stars(events)
        .dropna()
        .groupBy("repo_id", utc_day("starred_at").alias("star_day"))
        .agg(F.count("*").alias("n"))
    )
    running_total = F.sum("n").over(Window.partitionBy("repo_id").orderBy("star_day"))
    daily_counts, metrics = checkpoint_and_measure(
        daily_counts.withColumn("so_far", running_total), last_day=F.max("star_day")
    )
    last_window_end = F.least(
        F.date_add("star_day", window_days - 1), F.lit(metrics["last_day"])
    )
    rolling_counts = (
        daily_counts.withColumn(
            "day", F.explode(F.sequence("star_day", last_window_end))
        )
        .groupBy("day", "repo_id")
        .agg(F.sum("n").alias("new_stars"), F.max("so_far").alias("total_stars"))
    )
    top_repositories = top_n_per_group(
        rolling_counts, ["day"], [F.desc("new_stars"), "repo_id"], limit
    )
    return top_repositories.select(
        "day", "position", "repo_id", "new_stars", "total_stars"
    )


def find_co_starred_repositories(
    stars: DataFrame, limit: int = 10, min_common: int = 2
) -> DataFrame:
    """Return each repository's most similar repositories by stargazer overlap.

    ``stars`` comes from :func:`get_stars`.
    """
    interactions = stars.select(
        F.col("repo_id").alias("item"), F.col("user_id").alias("user")
    )
    return find_similar_items(interactions, limit, min_common).select(
        F.col("item").alias("repo_id"),
        "position",
        F.col("other").alias("other_repo_id"),
        "n_common",
        "jaccard",
    )
