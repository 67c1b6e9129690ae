"""Repository statistics. Commits are deduplicated per repository, and weeks start on Sunday (UTC)."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repoledger.functions.json_fields import boolean, array_length, text
from repoledger.functions.text import ascii_lower
from repoledger.functions.times import utc_day, utc_hour, utc_month, week_start, weekday
from repoledger.operators.commits import (
    MASTER_REF,
    MAX_COMMITS_PER_PUSH,
    commit_row_count,
    extract_distinct_commits,
)
from repoledger.operators.ranking import with_running_sums_and_lags
from repoledger.reports.pulls import merged_pulls
from repoledger.sources.events import filter_repository_events, read_events

WEEKS_PER_YEAR = 52
WEEKDAYS = ("sun", "mon", "tue", "wed", "thu", "fri", "sat")


def rank_contributors(
    events: DataFrame, max_commits: int | None = MAX_COMMITS_PER_PUSH
) -> DataFrame:
    """Rank each repository's authors by most commits, keyed by lowercase email with name as a fallback."""
    commits = extract_distinct_commits(
        events, "author_email", "author_name", max_commits=max_commits
    )
    author = F.coalesce(
        F.nullif(ascii_lower("author_email"), F.lit("")), "author_name", F.lit("")
    )
    counts = commits.groupBy("repo_id", author.alias("author")).agg(
        F.count("*").alias("contributions")
    )
    running_sums = {"position": F.lit(1), "commits": F.col("contributions")}
    ranked = with_running_sums_and_lags(
        counts, ["repo_id"], [F.desc("contributions"), "author"], running_sums
    )
    return ranked.select(
        *counts.columns,
        (F.col("contributions") / F.col("commits_total")).alias("share"),
        "position",
    )


def weekly_contributor_stats(
    events: DataFrame, max_commits: int | None = MAX_COMMITS_PER_PUSH
) -> DataFrame:
    """Aggregate each user's pushed commits and merged line changes per repository and week.

    ``total`` is the user's commit count in that repository across all weeks.
    """
    pushed = extract_distinct_commits(
        events, "actor_id", "created_at", max_commits=max_commits
    ).select(
        "repo_id",
        F.col("actor_id").alias("user_id"),
        F.col("created_at").alias("at"),
        F.lit(1).alias("commits"),
    )
    merged = merged_pulls(
        events, "user_id", "additions", "deletions"
    ).withColumnRenamed("merged_at", "at")
    weekly_stats = (
        pushed.unionByName(merged, allowMissingColumns=True)
        .dropna(subset=["user_id", "at"])
        .groupBy("repo_id", "user_id", week_start(utc_day("at")).alias("week"))
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("commits", "additions", "deletions")
            )
        )
    )
    return weekly_stats.withColumn(
        "total", F.sum("commits").over(Window.partitionBy("repo_id", "user_id"))
    )


def commits_by_weekday(
    events: DataFrame, as_of: datetime, max_commits: int | None = MAX_COMMITS_PER_PUSH
) -> DataFrame:
    """Count commits per repository, week and weekday over the last 52 full weeks, omitting empty weeks."""
    weekday_counts = [
        F.count_if(weekday("day") == index).alias(name)
        for index, name in enumerate(WEEKDAYS)
    ]
    commits = _commits_of_last_year(events, as_of, max_commits=max_commits)
    return commits.groupBy("repo_id", week_start("day").alias("week")).agg(
        *weekday_counts, F.count("*").alias("total")
    )


def owner_participation(
    events: DataFrame, as_of: datetime, max_commits: int | None = MAX_COMMITS_PER_PUSH
) -> DataFrame:
    """Count total and owner-pushed commits for each of the last 52 full weeks (week 0 is the oldest)."""
    commits = _commits_of_last_year(
        events, as_of, "actor_login", "repo_name", max_commits=max_commits
    )
    owner = F.when(
        F.col("repo_name").contains("/"), F.substring_index("repo_name", "/", 1)
    )
    week_index = F.floor(F.datediff("day", F.lit(_start_of_last_year(as_of))) / 7).cast(
        "int"
    )
    counts = F.struct(
        F.count("*").alias("all"),
        F.count_if(ascii_lower("actor_login") == ascii_lower(owner)).alias("owner"),
    )
    active_weeks = commits.groupBy("repo_id", week_index.alias("week_index")).agg(
        counts.alias("counts")
    )
    weeks_by_repo = active_weeks.groupBy("repo_id").agg(
        F.map_from_entries(F.collect_list(F.struct("week_index", "counts"))).alias(
            "weeks"
        )
    )
    all_weeks = weeks_by_repo.withColumn(
        "week_index", F.explode(F.sequence(F.lit(0), F.lit(WEEKS_PER_YEAR - 1)))
    )
    week_counts = F.try_element_at("weeks", "week_index")
    return all_weeks.select(
        "repo_id",
        "week_index",
        *(
            F.zeroifnull(week_counts[scope]).alias(f"{scope}_commits")
            for scope in ("all", "owner")
        ),
    )


def weekly_line_changes(events: DataFrame) -> DataFrame:
    """Sum lines added and deleted by merged pull requests per repository and week. Deletions are negative."""
    return (
        merged_pulls(events, "additions", "deletions")
        .groupBy("repo_id", week_start(utc_day("merged_at")).alias("week"))
        .agg(
            F.zeroifnull(F.sum("additions")).alias("additions"),
            F.zeroifnull(-F.sum("deletions")).alias("deletions"),
            F.count("*").alias("n_pulls"),
        )
    )


def commits_by_hour_of_week(
    events: DataFrame, max_commits: int | None = MAX_COMMITS_PER_PUSH
) -> DataFrame:
    """Count all-time commits per repository, weekday (0 is Sunday) and hour."""
    commits = extract_distinct_commits(
        events, "created_at", max_commits=max_commits
    ).dropna(subset="created_at")
    time_keys = (
        weekday(utc_day("created_at")).alias("weekday"),
        utc_hour("created_at").alias("hour"),
    )
    return commits.groupBy("repo_id", *time_keys).agg(F.count("*").alias("commits"))


def monthly_report(
    events: DataFrame, hits: DataFrame, max_commits: int | None = MAX_COMMITS_PER_PUSH
) -> DataFrame:
    """Aggregate monthly activity and views per repository, with the month-over-month change in master commits."""
    views = filter_repository_events(hits).where(
        (F.col("kind") == "view") & F.col("ts").isNotNull()
    )
    monthly_views = views.groupBy("repo_id", utc_month("ts").alias("month")).agg(
        F.count("*").alias("n_views")
    )
    monthly_stats = (
        _monthly_activity(events, max_commits=max_commits)
        .join(monthly_views, ["repo_id", "month"], "full")
        .fillna(0)
    )

    window = Window.partitionBy("repo_id").orderBy("month")
    is_consecutive = F.lag("month").over(window) == F.add_months("month", -1)
    prev_month_commits = F.when(
        is_consecutive, F.lag("master_commits").over(window)
    ).otherwise(0)
    return monthly_stats.withColumn(
        "commits_change", F.col("master_commits") - prev_month_commits
    )


def _monthly_activity(events: DataFrame, max_commits: int | None) -> DataFrame:
    """Aggregate activity per repository and month.

    Pre-aggregating by actor yields both distinct counts without shuffling any event twice.
    """
    parsed = read_events(
        filter_repository_events(events),
        "type",
        "created_at",
        "actor_id",
        ref=text("ref"),
        n_listed=array_length("commits"),
        action=text("action"),
        merged=boolean("pull_request.merged"),
    )
    event_type = F.col("type")
    action = F.col("action")
    per_actor = (
        parsed.dropna(subset="created_at")
        .groupBy("repo_id", utc_month("created_at").alias("month"), "actor_id")
        .agg(
            F.count("*").alias("n_events"),
            F.sum(
                F.when(
                    F.col("ref") == MASTER_REF,
                    commit_row_count("n_listed", max_commits),
                )
            ).alias("master_commits"),
            F.bool_or(event_type == "WatchEvent").alias("starred"),
            F.count_if((event_type == "IssuesEvent") & (action == "opened")).alias(
                "issues_opened"
            ),
            F.count_if(
                (event_type == "PullRequestEvent")
                & (action == "closed")
                & F.col("merged")
            ).alias("pulls_merged"),
        )
    )
    return per_actor.groupBy("repo_id", "month").agg(
        F.sum("n_events").alias("n_events"),
        F.count("actor_id").alias("n_actors"),
        F.sum("master_commits").alias("master_commits"),
        F.count_if(F.col("starred") & F.col("actor_id").isNotNull()).alias("n_stars"),
        F.sum("issues_opened").alias("issues_opened"),
        F.sum("pulls_merged").alias("pulls_merged"),
    )


def _start_of_last_year(as_of: datetime) -> date:
    day = as_of.astimezone(UTC).date()
    return day - timedelta(days=day.isoweekday() % 7, weeks=WEEKS_PER_YEAR)


def _commits_of_last_year(
    events: DataFrame, as_of: datetime, *fields: str, max_commits: int | None
) -> DataFrame:
    start_date = _start_of_last_year(as_of)
    commits = extract_distinct_commits(
        events, "created_at", *fields, max_commits=max_commits
    ).withColumn("day", utc_day("created_at"))
    return commits.where(
        F.col("day").between(
            start_date, start_date + timedelta(weeks=WEEKS_PER_YEAR, days=-1)
        )
    )
