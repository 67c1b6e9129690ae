"""Repositories and related entities: name history, forks, refs, releases and other metadata."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repoledger.functions.json_fields import (
    boolean,
    integer,
    object_array,
    text,
    text_array,
    timestamp,
)
from repoledger.operators.commits import PUSH_EVENT
from repoledger.operators.filters import choice, columns_equal, is_distinct_from
from repoledger.operators.ranking import (
    descending_sort_key,
    with_running_sums_and_lags,
    with_positions,
)
from repoledger.operators.snapshots import earliest_per_key, latest_per_key
from repoledger.scratch import checkpoint
from repoledger.sources.events import (
    DELIVERY_ORDER,
    EVENT_ORDER,
    filter_repository_events,
    read_deliveries,
    read_events,
)

_REPOSITORY_FIELDS = {
    "name": text("name"),
    "full_name": text("full_name"),
    "owner_id": integer("owner.id"),
    "owner_login": text("owner.login"),
    "owner_type": text("owner.type"),
    "description": text("description"),
    "language": text("language"),
    "topics": text_array("topics"),
    "default_branch": text("default_branch"),
    "is_fork": boolean("fork"),
    "is_private": boolean("private"),
    "stargazers_count": integer("stargazers_count"),
    "forks_count": integer("forks_count"),
    "created_at": timestamp("created_at"),
    "updated_at": timestamp("updated_at"),
    "pushed_at": timestamp("pushed_at"),
}

# Maps each webhook event name to the JSON paths of the entity's ID and caption.
ENTITY_PATHS = {
    "label": ("label.id", "label.name"),
    "team": ("team.id", "team.name"),
    "project": ("project.id", "project.name"),
    "project_column": ("project_column.id", "project_column.name"),
    "project_card": ("project_card.id", "project_card.note"),
    "installation": ("installation.id", "installation.account.login"),
    "deploy_key": ("key.id", "key.title"),
    "page_build": ("id", "build.status"),
}

RELATION_TYPES = {
    "star": "WatchEvent",
    "fork": "ForkEvent",
    "collaborator": "MemberEvent",
}

_REF_PREFIXES = {"branch": "refs/heads/", "tag": "refs/tags/"}


def read_repository_snapshots(deliveries: DataFrame, *fields: str) -> DataFrame:
    """Extract ``action`` and the given repository fields from each delivery that has a repository."""
    repo_fields = {
        name: _REPOSITORY_FIELDS[name].under("repository") for name in fields
    }
    return read_deliveries(deliveries, action=text("action"), **repo_fields).dropna(
        subset="repo_id"
    )


def current_repositories(
    deliveries: DataFrame, *fields: str, with_gone: bool = False
) -> DataFrame:
    """Return the given fields from each repository's latest snapshot, excluding deleted repositories.

    Set ``with_gone`` to include deleted repositories, flagged by an ``is_gone`` column.
    """
    latest_snapshots = latest_per_key(
        read_repository_snapshots(deliveries, *fields),
        ["repo_id"],
        DELIVERY_ORDER,
        n_snapshots=F.count("*"),
    )
    is_deleted = F.expr("event_name = 'repository' AND action <=> 'deleted'").alias(
        "is_gone"
    )
    repositories = latest_snapshots.select(
        "repo_id",
        *fields,
        F.col("received_at").alias("seen_at"),
        "n_snapshots",
        is_deleted,
    )
    return (
        repositories if with_gone else repositories.where("NOT is_gone").drop("is_gone")
    )


def current_entities(
    deliveries: DataFrame, kinds: Sequence[str] = tuple(ENTITY_PATHS)
) -> DataFrame:
    """Return the latest record for each entity of the given kinds, excluding deleted entities."""
    fields = {}
    for kind in kinds:
        id_path, caption_path = choice("kind", kind, ENTITY_PATHS)
        fields |= {
            f"{kind}_entity_id": integer(id_path),
            f"{kind}_caption": text(caption_path),
        }
    entity_columns = [
        F.coalesce(
            *(
                F.when(F.col("event_name") == kind, F.col(f"{kind}_{name}"))
                for kind in kinds
            )
        ).alias(name)
        for name in ("entity_id", "caption")
    ]
    snapshots = read_deliveries(
        deliveries, *kinds, last_action=text("action"), **fields
    ).select(
        F.col("event_name").alias("kind"),
        *entity_columns,
        "repo_id",
        "last_action",
        *DELIVERY_ORDER,
    )
    latest_snapshots = latest_per_key(
        snapshots.dropna(subset="entity_id"),
        ["kind", "entity_id"],
        DELIVERY_ORDER,
        n_snapshots=F.count("*"),
    )
    return (
        latest_snapshots.where(is_distinct_from("last_action", "deleted"))
        .withColumnRenamed("received_at", "seen_at")
        .drop("delivery_id")
    )


def current_labels(deliveries: DataFrame) -> DataFrame:
    """Return the latest ``label_id, repo_id, name, description`` for each non-deleted label."""
    snapshots = read_deliveries(
        deliveries,
        "label",
        action=text("action"),
        label_id=integer("label.id"),
        name=text("label.name"),
        description=text("label.description"),
    )
    latest_snapshots = latest_per_key(
        snapshots.dropna(subset=["repo_id", "label_id"]), ["label_id"], DELIVERY_ORDER
    )
    return latest_snapshots.where(is_distinct_from("action", "deleted")).select(
        "label_id", "repo_id", "name", "description"
    )


def get_user_relations(
    events: DataFrame, kinds: Sequence[str] = tuple(RELATION_TYPES)
) -> DataFrame:
    """Return star, fork and collaborator relations per repository and user, with their start times."""
    parsed_events = read_events(
        filter_repository_events(events),
        "created_at",
        "actor_id",
        "actor_login",
        types=[choice("kind", kind, RELATION_TYPES) for kind in kinds],
        action=text("action"),
        member_id=integer("member.id"),
        member_login=text("member.login"),
    )
    is_member = F.col("type") == "MemberEvent"
    is_fork = F.col("type") == "ForkEvent"
    relations = parsed_events.where(
        ~is_member | (F.col("action") == "added")
    ).withColumns(
        {
            "kind": F.when(is_member, "collaborator")
            .when(is_fork, "fork")
            .otherwise("star"),
            "user_id": F.when(is_member, F.col("member_id")).otherwise(
                F.col("actor_id")
            ),
            "login": F.when(is_member, F.col("member_login")).otherwise(
                F.col("actor_login")
            ),
        }
    )
    return (
        relations.dropna(subset="user_id")
        .groupBy("kind", "repo_id", "user_id")
        .agg(
            F.max_by("login", "event_id").alias("login"),
            F.min("created_at").alias("since"),
            F.count("*").alias("n_events"),
        )
    )


def list_direct_forks(events: DataFrame) -> DataFrame:
    """Return each fork with its push count, ranked by age and watcher count within its parent repository."""
    fork_events = read_events(
        filter_repository_events(events),
        types=["ForkEvent"],
        fork_id=integer("forkee.id"),
        full_name=text("forkee.full_name"),
        forked_at=timestamp("forkee.created_at"),
        watchers=integer("forkee.watchers_count"),
    )
    forks = earliest_per_key(
        fork_events.dropna(subset="fork_id"), ["fork_id"], ["event_id"]
    )
    ranked_forks = with_positions(
        forks.select(
            "fork_id",
            "repo_id",
            "full_name",
            F.col("forked_at").alias("created_at"),
            "watchers",
        ),
        ["repo_id"],
        "fork_id",
        newest_position=descending_sort_key(F.unix_micros("created_at")),
        oldest_position=F.col("created_at"),
        watchers_position=descending_sort_key("watchers"),
    )
    push_counts = (
        read_events(events, types=[PUSH_EVENT])
        .groupBy(F.col("repo_id").alias("fork_id"))
        .agg(F.count("*").alias("n_pushes"))
    )
    return ranked_forks.join(push_counts, "fork_id", "left").fillna({"n_pushes": 0})


def current_refs(events: DataFrame) -> DataFrame:
    """Return the branches and tags that exist after replaying all create, push and delete events."""
    ref_events = read_events(
        filter_repository_events(events),
        "created_at",
        types=["CreateEvent", "DeleteEvent", PUSH_EVENT],
        ref=text("ref"),
        ref_type=text("ref_type"),
        head=text("head"),
    )
    ref = F.col("ref")
    is_push = F.col("type") == PUSH_EVENT
    normalized_ref = F.when(
        ~is_push & F.col("ref_type").isin(*_REF_PREFIXES), F.struct("ref_type", "ref")
    )
    for ref_type, prefix in _REF_PREFIXES.items():
        short_name = F.substr(ref, F.lit(len(prefix) + 1))
        normalized_ref = normalized_ref.when(
            is_push & ref.startswith(prefix),
            F.struct(F.lit(ref_type).alias("ref_type"), short_name.alias("ref")),
        )
    changes = ref_events.withColumn("named", normalized_ref).select(
        "repo_id",
        "named.*",
        F.when(is_push, F.col("head")).alias("head_sha"),
        "type",
        *EVENT_ORDER,
    )
    key_columns = ("repo_id", "ref_type", "ref")
    active_refs = latest_per_key(
        changes.dropna(subset="ref"), key_columns, EVENT_ORDER
    ).where(F.col("type") != "DeleteEvent")
    return active_refs.select(
        *key_columns, "head_sha", F.col("created_at").alias("updated_at")
    )


def list_releases_with_assets(
    events: DataFrame, tag: str | None = None, latest_only: bool = False
) -> DataFrame:
    """Return one row per asset of each non-deleted release.

    A release without assets gets a single row with ``asset_pos`` 0. ``is_latest`` flags each
    repository's most recently published release, excluding drafts and prereleases.
    """
    snapshots = read_events(
        filter_repository_events(events),
        "created_at",
        types=["ReleaseEvent"],
        action=text("action"),
        release_id=integer("release.id"),
        tag_name=text("release.tag_name"),
        draft=boolean("release.draft"),
        prerelease=boolean("release.prerelease"),
        published_at=timestamp("release.published_at"),
        assets=object_array(
            "release.assets",
            asset_name=text("name"),
            asset_size=integer("size"),
            download_count=integer("download_count"),
        ),
    )
    latest_snapshots = latest_per_key(
        snapshots.dropna(subset="release_id"), ["release_id"], EVENT_ORDER
    )
    releases = checkpoint(latest_snapshots.where(is_distinct_from("action", "deleted")))
    stable_releases = releases.where(
        F.col("published_at").isNotNull()
        & is_distinct_from("draft", True)
        & is_distinct_from("prerelease", True)
    )
    latest_releases = stable_releases.groupBy("repo_id").agg(
        F.max_by("release_id", F.struct("published_at", "release_id")).alias(
            "release_id"
        )
    )
    flagged_releases = releases.join(
        latest_releases.select("release_id", F.lit(True).alias("is_latest")),
        "release_id",
        "left",
    )
    filtered_releases = flagged_releases.fillna({"is_latest": False}).where(
        columns_equal(tag_name=tag, is_latest=latest_only or None)
    )
    return filtered_releases.select(
        "*", F.posexplode_outer("assets").alias("index", "asset")
    ).select(
        "release_id",
        F.zeroifnull(F.col("index") + 1).alias("asset_pos"),
        "repo_id",
        "tag_name",
        "draft",
        "prerelease",
        "published_at",
        "is_latest",
        "asset.*",
    )


def build_name_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of repository names, with validity periods numbered by ``version``."""
    repo_events = read_events(
        filter_repository_events(events), "repo_name", "created_at"
    )
    name_snapshots = repo_events.select("repo_id", "repo_name", *EVENT_ORDER).dropna()
    with_previous_name = with_running_sums_and_lags(
        name_snapshots,
        ["repo_id"],
        EVENT_ORDER,
        sums={"seen": F.lit(1)},
        previous=["repo_name"],
    )
    name_changes = with_previous_name.where(
        ~F.col("repo_name").eqNullSafe(F.col("previous_repo_name"))
    ).select(
        "repo_id",
        "repo_name",
        "created_at",
        (F.col("seen_total") - F.col("seen") + 1).alias("remaining"),
    )
    # In reverse chronological order, lag acts as lead and returns the next period's values.
    periods = with_running_sums_and_lags(
        name_changes,
        ["repo_id"],
        ["remaining"],
        sums={"age": F.lit(1)},
        previous=["created_at", "remaining"],
    )
    return periods.select(
        "repo_id",
        (F.col("age_total") - F.col("age") + 1).alias("version"),
        "repo_name",
        F.col("created_at").alias("valid_from"),
        F.col("previous_created_at").alias("valid_to"),
        (F.col("remaining") - F.zeroifnull("previous_remaining")).alias("n_events"),
    )
