"""Activity feeds, ordered newest first with null timestamps last and ties broken by descending event id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repoledger.functions.json_fields import text
from repoledger.operators.filters import columns_equal
from repoledger.operators.joins import broadcast_if_small, join_dimension, salted_join
from repoledger.operators.paging import PAGE_SIZE, page_number, get_page_by_offset
from repoledger.operators.ranking import (
    with_running_sums_and_lags,
    top_n_per_group,
    with_position,
)
from repoledger.payloads.event_types import webhook_to_event_type
from repoledger.reports.networks import resolve_fork_roots
from repoledger.reports.stars import get_stars
from repoledger.scratch import checkpoint
from repoledger.sources.events import (
    NO_REPOSITORY_ID,
    filter_repository_events,
    read_deliveries,
    read_events,
)

_FEED_ENTRY_COLUMNS = ("event_id", "repo_id", "type", "created_at")


def normalize_deliveries(deliveries: DataFrame) -> DataFrame:
    """Map webhook deliveries to the feed event schema, using ``received_at`` as the event time."""
    parsed = read_deliveries(
        deliveries,
        repo_name=text("repository.full_name"),
        actor_login=text("sender.login"),
        org_login=text("organization.login"),
        action=text("action"),
    )
    return parsed.select(
        "delivery_id",
        webhook_to_event_type("event_name").alias("type"),
        F.col("received_at").alias("created_at"),
        "repo_id",
        "repo_name",
        "actor_login",
        "org_login",
        "action",
    )


def build_activity_log(events: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Union feed events and webhook deliveries into one schema, keyed by ``origin`` and ``record_id``."""
    parsed = read_events(
        events,
        "type",
        "created_at",
        "repo_name",
        "actor_login",
        "org_login",
        action=text("action"),
    )
    webhook_records = normalize_deliveries(deliveries).withColumnRenamed(
        "delivery_id", "record_id"
    )
    feed_records = parsed.withColumns(
        {
            "record_id": F.col("event_id").cast("string"),
            "repo_id": F.nullif("repo_id", F.lit(NO_REPOSITORY_ID)),
        }
    )
    return feed_records.select(
        F.lit("feed").alias("origin"), *webhook_records.columns
    ).union(webhook_records.select(F.lit("hook"), "*"))


def get_feed_page(
    events: DataFrame,
    repo_id: int | None = None,
    org_id: int | None = None,
    actor_id: int | None = None,
    public_only: bool = True,
    page: int = 1,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one page of site-wide events, optionally filtered by repository, organization or user."""
    account_filters = {"org_id": org_id, "actor_id": actor_id}
    entries = _select_feed_entries(events, public_only, *account_filters).where(
        columns_equal(repo_id=repo_id, **account_filters)
    )
    return get_page_by_offset(
        entries.select(*_FEED_ENTRY_COLUMNS), _newest_first(), page, page_size
    )


def build_repository_feeds(
    events: DataFrame,
    repo_id: int | None = None,
    page: int | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return each repository's events with ``position`` and ``page``, optionally for one repository or page."""
    entries = read_events(
        filter_repository_events(events).where(columns_equal(repo_id=repo_id)),
        "type",
        "actor_login",
        "created_at",
    )
    entries = entries.select(*_FEED_ENTRY_COLUMNS, "actor_login")
    if page is None:
        ranked = with_position(entries, ["repo_id"], _newest_first())
    else:
        ranked = top_n_per_group(
            entries, ["repo_id"], _newest_first(), page * page_size
        )
    paged = ranked.withColumn("page", page_number("position", page_size)).where(
        columns_equal(page=page)
    )
    return paged.select(
        "event_id", "repo_id", "position", "page", "type", "actor_login", "created_at"
    )


def account_feeds(
    events: DataFrame, page_size: int = PAGE_SIZE, public_only: bool = True
) -> DataFrame:
    """Return the first page of each organization's and user's own activity, with its ``total_count``."""
    entries = _select_feed_entries(events, public_only, "org_id", "actor_id")
    renamed = entries.withColumnsRenamed({"org_id": "org", "actor_id": "actor"})
    account_entries = renamed.unpivot(
        _FEED_ENTRY_COLUMNS, ["org", "actor"], "scope", "account_id"
    ).dropna(subset="account_id")
    return _get_first_pages(account_entries, ["scope", "account_id"], page_size)


def build_network_feeds(events: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return the first page of public events for each fork network, keyed by ``root_repo_id``."""
    roots = broadcast_if_small(
        resolve_fork_roots(events).select("repo_id", "root_repo_id")
    )
    entries = join_dimension(
        _select_feed_entries(filter_repository_events(events), public_only=True),
        roots,
        ["repo_id"],
    )
    network_entries = entries.withColumn(
        "root_repo_id", F.coalesce("root_repo_id", "repo_id")
    )
    return _get_first_pages(network_entries, ["root_repo_id"], page_size)


def get_followed_repositories(subscriptions: DataFrame) -> DataFrame:
    """Return ``user_id, repo_id, since`` from the subscription log, excluding repositories the user ever ignored."""
    pairs = subscriptions.groupBy("user_id", "repo_id").agg(
        F.min(F.when(F.col("subscribed"), F.col("created_at"))).alias("since"),
        F.count_if("ignored").alias("n_ignored"),
    )
    return pairs.where(F.col("since").isNotNull() & (F.col("n_ignored") == 0)).drop(
        "n_ignored"
    )


def build_received_feeds(
    events: DataFrame,
    follows: DataFrame | None = None,
    page_size: int = PAGE_SIZE,
    public_only: bool = True,
    org_id: int | None = None,
) -> DataFrame:
    """Return each user's first page of events by other actors in the repositories they follow.

    Only events after the follow began are included. ``follows`` is the output of
    :func:`get_followed_repositories` and defaults to each user's starred repositories.

    Joining all followers to all events would cause a row explosion for popular repositories.
    Instead, each follower is joined to at most two pages of events per repository, and
    ``total_count`` is derived from running counts.
    """
    if follows is None:
        follows = get_stars(events).dropna().withColumnRenamed("starred_at", "since")
    entries = _select_feed_entries(events, public_only, "actor_id", "org_id").where(
        columns_equal(org_id=org_id)
    )
    entries = checkpoint(entries.dropna(subset="created_at").drop("org_id"))
    follows = checkpoint(_with_event_counts(checkpoint(follows), entries))

    # Cap each actor at one page, so two pages still leave a full page after excluding a user's own events.
    latest_per_actor = top_n_per_group(
        entries, ["repo_id", "actor_id"], _newest_first(), page_size
    ).drop("position")
    candidates = top_n_per_group(
        latest_per_actor, ["repo_id"], _newest_first(), 2 * page_size
    )
    received_events = salted_join(follows, candidates, ["repo_id"]).where(
        (F.col("position") <= page_size + F.col("n_own"))
        & (F.col("created_at") > F.col("since"))
        & ~F.col("actor_id").eqNullSafe(F.col("user_id"))
    )
    pages = top_n_per_group(
        received_events.select("user_id", *_FEED_ENTRY_COLUMNS),
        ["user_id"],
        _newest_first(),
        page_size,
    )
    totals = follows.groupBy("user_id").agg(
        F.sum(F.col("n_later") - F.col("n_own")).alias("total_count")
    )
    return pages.join(totals, "user_id").select(
        "user_id", "position", *_FEED_ENTRY_COLUMNS, "total_count"
    )


def _with_event_counts(follows: DataFrame, entries: DataFrame) -> DataFrame:
    """Add counts of repository events after each follow began: ``n_later`` (all) and ``n_own`` (the user's)."""
    follow_starts = follows.withColumn("created_at", F.col("since"))
    timeline = entries.select("repo_id", "created_at", "event_id").unionByName(
        follow_starts, allowMissingColumns=True
    )
    # A follow has a null event id, so it sorts before events with the same timestamp and does not count them.
    sort_order = [F.desc("created_at"), "event_id", "user_id"]
    running_counts = with_running_sums_and_lags(
        timeline,
        ["repo_id"],
        sort_order,
        sums={"n_later": F.col("event_id").isNotNull().cast("int")},
    )
    later_event_counts = running_counts.where(F.col("event_id").isNull()).select(
        *follows.columns, "n_later", F.lit(0).alias("n_own")
    )

    own_events = join_dimension(
        entries.withColumnRenamed("actor_id", "user_id"),
        follows,
        ["repo_id", "user_id"],
        "inner",
    )
    own_later_events = own_events.where(F.col("created_at") > F.col("since")).select(
        *follows.columns, F.lit(0), F.lit(1)
    )
    return (
        later_event_counts.union(own_later_events)
        .groupBy(*follows.columns)
        .agg(*(F.sum(name).alias(name) for name in ("n_later", "n_own")))
    )


def _select_feed_entries(
    events: DataFrame, public_only: bool, *extra_columns: str
) -> DataFrame:
    parsed = read_events(events, "type", "created_at", "is_public", *extra_columns)
    return (parsed.where("is_public") if public_only else parsed).select(
        *_FEED_ENTRY_COLUMNS, *extra_columns
    )


def _get_first_pages(
    entries: DataFrame, feed_key: list[str], page_size: int
) -> DataFrame:
    pages = top_n_per_group(
        entries, feed_key, _newest_first(), page_size, total="total_count"
    )
    return pages.select(*feed_key, "position", *_FEED_ENTRY_COLUMNS, "total_count")


def _newest_first() -> list[Column]:
    return [F.desc("created_at"), F.desc("event_id")]
