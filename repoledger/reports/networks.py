"""Graph reports: fork networks, shared commits, team hierarchies and user-repository interactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repoledger.functions.json_fields import integer, text
from repoledger.operators.commits import MAX_COMMITS_PER_PUSH, explode_commits
from repoledger.operators.filters import is_distinct_from
from repoledger.operators.graphs import (
    connected_components,
    follow_to_roots,
    propagate_to_ancestors,
)
from repoledger.operators.joins import join_dimension
from repoledger.operators.pagerank import bipartite_pagerank
from repoledger.operators.snapshots import latest_per_key
from repoledger.scratch import checkpoint
from repoledger.sources.events import (
    DELIVERY_ORDER,
    NO_REPOSITORY_ID,
    filter_repository_events,
    read_deliveries,
    read_events,
)

INTERACTION_TYPES = ("PushEvent", "WatchEvent", "ForkEvent", "PullRequestEvent")


def resolve_fork_roots(events: DataFrame) -> DataFrame:
    """Return ``repo_id, parent_id, root_repo_id, depth`` for every fork.

    The parent comes from the fork's first fork event. Root and depth are null if the parent
    chain reaches a cycle.
    """
    forks = read_events(
        filter_repository_events(events), types=["ForkEvent"], node=integer("forkee.id")
    )
    valid_forks = forks.where(
        (F.col("node") != NO_REPOSITORY_ID) & (F.col("node") != F.col("repo_id"))
    )
    edges = valid_forks.groupBy("node").agg(
        F.min_by("repo_id", "event_id").alias("parent")
    )
    return follow_to_roots(edges).toDF("repo_id", "parent_id", "root_repo_id", "depth")


def build_fork_networks(events: DataFrame) -> DataFrame:
    """Extend :func:`resolve_fork_roots` with a row for each root and a ``network_size`` column."""
    forks = resolve_fork_roots(events)
    network_sizes = (
        forks.dropna(subset="root_repo_id")
        .groupBy("root_repo_id")
        .agg((F.count("*") + 1).alias("network_size"))
    )
    roots = network_sizes.withColumns(
        {"repo_id": F.col("root_repo_id"), "depth": F.lit(0)}
    )
    members = join_dimension(forks, network_sizes, ["root_repo_id"]).unionByName(
        roots, allowMissingColumns=True
    )
    return members.select(*forks.columns, "network_size")


def group_by_shared_commits(
    events: DataFrame, max_commits: int | None = MAX_COMMITS_PER_PUSH
) -> DataFrame:
    """Group repositories that share commits, directly or transitively, under their lowest id.

    For each SHA, repositories are linked only to the lowest ``repo_id`` containing it, which yields
    the same connected components as linking every pair. ``n_shared`` counts a repository's shared SHAs.
    """
    commits = explode_commits(
        filter_repository_events(events), "sha", max_commits=max_commits
    ).where(F.col("sha") != "")
    repo_commits = checkpoint(commits.select("sha", "repo_id").distinct())
    commit_stats = repo_commits.groupBy("sha").agg(
        F.min("repo_id").alias("other"), F.count("*").alias("n_holders")
    )
    shared_commits = commit_stats.where(F.col("n_holders") > 1).select("sha", "other")
    edges = checkpoint(
        join_dimension(repo_commits, shared_commits, ["sha"])
        .groupBy(F.col("repo_id").alias("node"), "other")
        .agg(F.count("other").alias("n"))
    )
    repositories = edges.groupBy("node").agg(F.sum("n").alias("n_shared"))
    repo_groups = repositories.join(
        connected_components(edges.dropna()), "node", "left"
    ).select(
        F.col("node").alias("repo_id"),
        F.coalesce("component", "node").alias("group_id"),
        "n_shared",
    )
    group_sizes = repo_groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return join_dimension(repo_groups, group_sizes, ["group_id"]).select(
        "repo_id", "group_id", "group_size", "n_shared"
    )


def current_teams(deliveries: DataFrame) -> DataFrame:
    """Return ``node, parent, permission`` for non-deleted teams, checkpointed to avoid recomputation."""
    snapshots = read_deliveries(
        deliveries,
        "team",
        node=integer("team.id"),
        parent=integer("team.parent.id"),
        permission=text("team.permission"),
        action=text("action"),
    )
    teams = latest_per_key(
        snapshots.dropna(subset="node"), ["node"], DELIVERY_ORDER
    ).where(is_distinct_from("action", "deleted"))
    return checkpoint(teams.select("node", "parent", "permission"))


def get_team_parent_edges(teams: DataFrame) -> DataFrame:
    """Return ``node, parent`` edges for teams whose parent exists."""
    parents = teams.select(F.col("node").alias("parent"))
    return join_dimension(
        teams.select("node", "parent"), parents, ["parent"], "left_semi"
    )


def resolve_team_members(
    deliveries: DataFrame, teams: DataFrame | None = None
) -> DataFrame:
    """Return ``team_id, user_id, distance`` for current teams, including members of descendant teams."""
    teams = current_teams(deliveries) if teams is None else teams
    changes = read_deliveries(
        deliveries,
        "membership",
        node=integer("team.id"),
        item=integer("member.id"),
        action=text("action"),
    )
    memberships = latest_per_key(
        changes.dropna(subset=["node", "item"]), ["node", "item"], DELIVERY_ORDER
    )
    direct_members = join_dimension(
        memberships.where(F.col("action") == "added"), teams, ["node"], "left_semi"
    )
    return propagate_to_ancestors(direct_members, get_team_parent_edges(teams)).toDF(
        "team_id", "user_id", "distance"
    )


def compute_repository_pagerank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on the user-repository interaction graph and return ``repo_id, score, n_users``."""
    interactions = read_events(
        filter_repository_events(events), "actor_id", types=INTERACTION_TYPES
    )
    edges = interactions.select("repo_id", "actor_id").dropna().distinct()
    scores = bipartite_pagerank(edges, "repo_id", "actor_id", iterations, damping)
    return scores.select("repo_id", "score", F.col("degree").alias("n_users"))
