"""Stream-stream join of pushes with the build results for their head commit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repoledger.functions.json_fields import text
from repoledger.sources.events import read_deliveries

FINAL_STATES = ("success", "failure", "error")


def match_pushes_with_results(
    deliveries: DataFrame,
    minutes_apart: int = 60,
    lateness: str = "1 hour",
    n_lanes: int = 4,
) -> DataFrame:
    """Join each push to its head commit's final statuses received within ``minutes_apart`` of it.

    Either side may arrive first. When streaming, ``lateness`` is the watermark delay: a delivery is
    evicted from state once no on-time row can match it. To mitigate skew, a commit's statuses are
    salted into ``n_lanes`` buckets and its pushes are replicated to each bucket.
    """
    deliveries = deliveries.withWatermark("received_at", lateness)
    pushes = read_deliveries(
        deliveries, "push", sha=text("after"), pusher_login=text("sender.login")
    )
    statuses = read_deliveries(
        deliveries,
        "status",
        sha=text("sha"),
        context=text("context"),
        state=text("state"),
    )

    # A time bucket in the join key spreads a frequently built commit's deliveries across tasks.
    # Buckets are twice as wide as the tolerance, so a push's join window overlaps exactly two.
    tolerance_seconds = minutes_apart * 60
    received_seconds = F.unix_seconds("received_at")
    time_buckets = [
        F.floor((received_seconds + offset) / (2 * tolerance_seconds))
        for offset in (-tolerance_seconds, 0, tolerance_seconds)
    ]
    pushes = pushes.withColumn(
        "slot", F.explode(F.array(time_buckets[0], time_buckets[2]))
    )
    results = statuses.where(F.col("state").isin(*FINAL_STATES)).withColumn(
        "slot", time_buckets[1]
    )
    pushes = pushes.withColumn("lane", F.explode(F.lit(list(range(n_lanes)))))
    results = results.withColumn("lane", F.pmod(F.hash("delivery_id"), F.lit(n_lanes)))

    pushed_at = F.col("push.received_at")
    tolerance = F.expr(f"INTERVAL {minutes_apart:d} MINUTES")
    join_conditions = [
        *(
            F.col(f"push.{name}") == F.col(f"result.{name}")
            for name in ("repo_id", "sha", "slot", "lane")
        ),
        F.col("result.received_at").between(
            pushed_at - tolerance, pushed_at + tolerance
        ),
    ]
    return (
        pushes.alias("push")
        .join(results.alias("result"), join_conditions)
        .select(
            F.col("push.delivery_id").alias("push_delivery_id"),
            F.col("result.delivery_id").alias("status_delivery_id"),
            "push.repo_id",
            "push.sha",
            "pusher_login",
            "context",
            "state",
        )
    )
