"""User-repository relationships and access permissions for owners, collaborators and team members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repoledger.functions.json_fields import integer
from repoledger.operators.graphs import propagate_to_ancestors
from repoledger.operators.joins import join_dimension, salted_join
from repoledger.operators.ranking import with_position
from repoledger.reports.networks import (
    current_teams,
    get_team_parent_edges,
    resolve_team_members,
)
from repoledger.reports.repositories import current_repositories, get_user_relations
from repoledger.scratch import checkpoint
from repoledger.sources.events import read_deliveries

PERMISSIONS = ("read", "write", "admin")
_READ, _WRITE, _ADMIN = range(len(PERMISSIONS))
_REPO_USER_KEY = ["repo_id", "user_id"]


def check_relations(pairs: DataFrame, events: DataFrame) -> DataFrame:
    """Return ``is_starred`` and ``is_collaborator`` flags for each distinct ``repo_id, user_id`` pair."""
    flags = {"is_starred": "star", "is_collaborator": "collaborator"}
    relations = get_user_relations(events, list(flags.values())).select(
        *_REPO_USER_KEY, "kind"
    )
    requested_pairs = pairs.select(*_REPO_USER_KEY, F.lit("asked")).dropna(
        subset="user_id"
    )
    return (
        relations.union(requested_pairs)
        .groupBy(_REPO_USER_KEY)
        .agg(
            *(
                F.bool_or(F.col("kind") == kind).alias(name)
                for name, kind in (flags | {"is_asked": "asked"}).items()
            )
        )
        .where("is_asked")
        .drop("is_asked")
    )


def list_team_repositories(deliveries: DataFrame) -> DataFrame:
    """List each team's repositories, including inherited ones, ranked by name.

    ``distance`` is the number of levels up to the team that holds the grant. A team with no
    repositories gets a single row at position 0.
    """
    teams = current_teams(deliveries)
    repositories = current_repositories(deliveries, "full_name")
    reversed_edges = get_team_parent_edges(teams).selectExpr(
        "parent AS node", "node AS parent"
    )
    effective_grants = propagate_to_ancestors(
        _get_team_grants(deliveries, teams).withColumnRenamed("repo_id", "item"),
        reversed_edges,
    )
    team_repos = join_dimension(
        effective_grants.withColumnRenamed("item", "repo_id"),
        repositories,
        ["repo_id"],
        "inner",
    )
    ranked = with_position(
        team_repos, ["node"], [F.asc_nulls_last("full_name"), "repo_id"]
    )
    teams_without_repos = teams.join(
        ranked.where("position = 1"), "node", "left_anti"
    ).select("node")
    return ranked.unionByName(teams_without_repos, allowMissingColumns=True).selectExpr(
        "node AS team_id",
        "zeroifnull(position) AS position",
        "repo_id",
        "full_name",
        "distance",
    )


def resolve_repository_access(deliveries: DataFrame, events: DataFrame) -> DataFrame:
    """Return each existing repository's users with their highest permission and sources of access."""
    repositories = checkpoint(
        current_repositories(deliveries, "owner_id", "owner_type")
    )
    teams = current_teams(deliveries)
    grants = _get_team_grants(deliveries, teams).withColumnRenamed("node", "team_id")
    team_access = salted_join(
        resolve_team_members(deliveries, teams), grants, ["team_id"]
    )
    team_level = F.expr(
        f"CASE permission WHEN 'admin' THEN {_ADMIN} WHEN 'push' THEN {_WRITE} ELSE {_READ} END"
    )
    access_sources = {
        "as_owner": (
            repositories.where("owner_type = 'User'").withColumnRenamed(
                "owner_id", "user_id"
            ),
            _ADMIN,
        ),
        "as_collaborator": (get_user_relations(events, ["collaborator"]), _WRITE),
        "via_team": (team_access, team_level),
    }
    owners, collaborators, members = (
        df.select(
            *_REPO_USER_KEY, F.lit(source).alias("route"), F.lit(level).alias("level")
        )
        for source, (df, level) in access_sources.items()
    )
    access = (
        owners.union(collaborators)
        .union(members)
        .dropna(subset="user_id")
        .groupBy(_REPO_USER_KEY)
        .agg(
            F.get(F.lit(list(PERMISSIONS)), F.max("level")).alias("permission"),
            *(
                F.bool_or(F.col("route") == source).alias(source)
                for source in access_sources
            ),
        )
    )
    return join_dimension(
        access, repositories.select("repo_id"), ["repo_id"], "left_semi"
    )


def _get_team_grants(deliveries: DataFrame, teams: DataFrame) -> DataFrame:
    """Return ``node, repo_id, permission`` for every repository added to an existing team."""
    grants = read_deliveries(deliveries, "team_add", node=integer("team.id")).select(
        "node", "repo_id"
    )
    return join_dimension(
        grants.dropna().distinct(), teams.drop("parent"), ["node"], "inner"
    )
