"""Approximate site-wide metrics from sketches, which need one pass and shuffle only a few kilobytes per task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repoledger.functions.json_fields import object_array, text
from repoledger.functions.times import utc_month
from repoledger.operators.commits import MAX_COMMITS_PER_PUSH, PUSH_EVENT
from repoledger.reports.pulls import merged_pulls
from repoledger.sources.events import NO_REPOSITORY_ID, read_events

# With 2**14 registers, a HyperLogLog distinct count has a standard error below 1 percent.
_SKETCH_BITS = 14

# A frequent-items sketch tracking n items has a maximum count error of this factor * total rows / n.
_FREQUENT_ITEMS_ERROR = 3.5


def estimate_active_counts(
    events: DataFrame, max_commits: int | None = MAX_COMMITS_PER_PUSH
) -> DataFrame:
    """Count events and estimate distinct users, repositories and commits per ``period`` (each month and ``all``)."""
    parsed = read_events(
        events,
        "type",
        "created_at",
        "actor_id",
        commits=object_array("commits", sha=text("sha")),
    )
    capped_shas = (
        F.col("commits.sha")
        if max_commits is None
        else F.slice("commits.sha", 1, max_commits)
    )
    shas = F.when(F.col("type") == PUSH_EVENT, capped_shas)
    exploded = parsed.select(
        utc_month("created_at").alias("month"),
        "actor_id",
        "repo_id",
        shas.alias("shas"),
    ).select(
        "month", "actor_id", "repo_id", F.posexplode_outer("shas").alias("pos", "sha")
    )
    sketch_inputs = {
        "n_users": F.col("actor_id"),
        "n_repos": F.nullif("repo_id", F.lit(NO_REPOSITORY_ID)),
        # The sketch ignores empty strings, so add a prefix to count an empty SHA as a distinct value.
        "n_commits": F.concat(F.lit("#"), "sha"),
    }
    monthly_sketches = exploded.groupBy("month").agg(
        F.count_if(F.zeroifnull("pos") == 0).alias("n_events"),
        *(
            F.hll_sketch_agg(column, _SKETCH_BITS).alias(name)
            for name, column in sketch_inputs.items()
        ),
    )
    period_sketches = monthly_sketches.dropna(subset="month").withColumn(
        "period", F.explode(F.array(F.date_format("month", "yyyy-MM"), F.lit("all")))
    )
    return period_sketches.groupBy("period").agg(
        F.sum("n_events").alias("n_events"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in sketch_inputs
        ),
    )


def estimate_merge_time_quantiles(
    events: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of pull request open-to-merge time, in whole seconds, per merge month."""
    pulls = merged_pulls(events, "opened_at").where(
        F.col("merged_at") >= F.col("opened_at")
    )
    seconds_to_merge = F.call_function(
        "div", F.unix_micros("merged_at") - F.unix_micros("opened_at"), F.lit(1_000_000)
    )
    quantiles = F.percentile_approx(
        seconds_to_merge, [percentile / 100 for percentile in percentiles]
    )
    return pulls.groupBy(utc_month("merged_at").alias("month")).agg(
        F.count("*").alias("n_pulls"),
        *(
            quantiles[index].alias(f"p{percentile}_seconds")
            for index, percentile in enumerate(percentiles)
        ),
    )


def find_heavy_hitters(
    events: DataFrame, min_share: float = 0.005, tolerance: float = 0.0005
) -> DataFrame:
    """Find repositories and actors with at least ``min_share`` of the events that have an id of that kind.

    There are no false negatives. The count error is at most ``tolerance`` times the total, so ids
    up to ``2 * tolerance`` below ``min_share`` may appear as false positives.
    """
    if not 0 < tolerance < min_share / 2:
        raise ValueError("tolerance must be positive and less than half the share")
    scopes = {
        "repo": F.nullif("repo_id", F.lit(NO_REPOSITORY_ID)),
        "actor": F.col("actor_id"),
    }
    top_k = math.ceil(1 / (min_share - 2 * tolerance))
    n_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / tolerance)
    frequent_items = F.call_function(
        "approx_top_k", "item_id", F.lit(top_k), F.lit(max(top_k, n_tracked))
    )
    ids = (
        read_events(events, "actor_id")
        .withColumns(scopes)
        .unpivot([], list(scopes), "scope", "item_id")
        .dropna()
    )
    top_items = ids.groupBy("scope").agg(
        frequent_items.alias("frequent"), F.count("*").alias("n_total")
    )
    candidates = top_items.select(
        "scope", F.inline("frequent").alias("item_id", "n_events"), "n_total"
    )
    return candidates.where(
        F.col("n_events") >= (min_share - tolerance) * F.col("n_total")
    )
