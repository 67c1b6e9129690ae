"""Tests comparing graph and similarity operators with brute-force implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from repoledger.operators import graphs, similarity
from repoledger.operators.pagerank import bipartite_pagerank
from repoledger.operators.similarity import find_similar_items
from repoledger.plans import discovery
from tests.building import CLUSTER_SCALE_SETTINGS, make_df
from tests.comparing import assert_same_rows, query_with_shared_sql, collect_rows

LINKS_SCHEMA = "node BIGINT, parent BIGINT"


def ancestor_path(node, parents):
    path = [node]
    while path[-1] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


@pytest.fixture(scope="module")
def parents():
    """Return a node-to-parent mapping with random trees, a long chain, and a cycle with a tail."""
    rng = random.Random(2)
    forest = {node: rng.randrange(node) for node in range(5, 100)}
    chain = {node: node + 1 for node in range(1000, 1300)}
    return forest | chain | {200: 201, 201: 202, 202: 200, 203: 202, 204: 204}


def test_follow_to_roots_returns_root_and_depth(spark, parents):
    expected = []
    for node, parent in parents.items():
        path = ancestor_path(node, parents)
        expected.append(
            (
                node,
                parent,
                *((None, None) if path[-1] in parents else (path[-1], len(path) - 1)),
            )
        )
    assert_same_rows(
        graphs.follow_to_roots(make_df(spark, list(parents.items()), LINKS_SCHEMA)),
        expected,
    )


def test_items_propagate_to_all_ancestors_with_shortest_distance(spark, parents):
    node_items = [
        (1000, 1),
        (1100, 1),
        (203, 2),
        (200, 2),
        (204, 2),
        (99, 3),
        (5000, 4),
    ]
    distances_by_key = defaultdict(list)
    for node, item in node_items:
        for distance, ancestor in enumerate(ancestor_path(node, parents)):
            distances_by_key[ancestor, item].append(distance)
    links_df = make_df(spark, list(parents.items()), LINKS_SCHEMA)
    propagated_df = graphs.propagate_to_ancestors(
        make_df(spark, node_items, "node BIGINT, item BIGINT"), links_df
    )
    assert_same_rows(
        propagated_df,
        [(*key, min(distances)) for key, distances in distances_by_key.items()],
    )


def test_connected_components_of_paths_with_random_node_ids(spark):
    nodes = random.Random(3).sample(range(-50, 1000), 120)
    paths = [nodes[:100], nodes[100:118], nodes[118:]]
    edges = [edge for path in paths for edge in zip(path, path[1:])] + [
        (nodes[0], nodes[0])
    ]
    components_df = graphs.connected_components(
        make_df(spark, edges * 2, "node BIGINT, other BIGINT")
    )
    assert_same_rows(
        components_df,
        [(node, min(path)) for path in paths for node in path if node != min(path)],
    )


@pytest.mark.parametrize(
    ("operator", "schema", "top"),
    [
        (graphs.follow_to_roots, LINKS_SCHEMA, "root"),
        (graphs.connected_components, "node BIGINT, other BIGINT", "component"),
    ],
    ids=["roots", "components"],
)
def test_partition_count_stays_bounded_across_iterations(
    spark, configure, operator, schema, top
):
    n_partitions = spark.sparkContext.defaultParallelism
    configure(
        CLUSTER_SCALE_SETTINGS | {"spark.sql.shuffle.partitions": str(n_partitions)}
    )
    chain = [(node, node - 1) for node in range(1, 10)]
    result_df = operator(make_df(spark, chain, schema))
    assert_same_rows(result_df.select("node", top), [(node, 0) for node, _ in chain])
    assert result_df.rdd.getNumPartitions() <= 2 * n_partitions


def reference_pagerank(pairs, iterations):
    """Return PageRank ``(repo, score, degree)`` rows, updating repo and user nodes in every iteration."""
    edges = [(("repo", repo), ("user", user)) for repo, user in pairs]
    edges += [edge[::-1] for edge in edges]
    degrees = Counter(source for source, _ in edges)
    scores = dict.fromkeys(degrees, 1 / len(degrees))
    for _ in range(iterations):
        next_scores = dict.fromkeys(degrees, 0.15 / len(degrees))
        for source, target in edges:
            next_scores[target] += 0.85 * scores[source] / degrees[source]
        scores = next_scores
    repos = sorted(node for node in degrees if node[0] == "repo")
    return [
        (node[1], pytest.approx(scores[node], rel=1e-9), degrees[node])
        for node in repos
    ]


def test_influence_rank_matches_twenty_full_pagerank_iterations(spark, data_dir):
    pairs = query_with_shared_sql(
        "SELECT DISTINCT repo_id, actor_id FROM repo_events WHERE actor_id IS NOT NULL"
        " AND type IN ('PushEvent', 'WatchEvent', 'ForkEvent', 'PullRequestEvent')",
        data_dir,
    )
    assert sorted(
        collect_rows(discovery.repo_influence_rank(spark, data_dir))
    ) == reference_pagerank(pairs, 20)


@pytest.mark.parametrize("iterations", [0, 5, 20])
def test_pagerank_matches_reference_with_repo_and_user_hubs(spark, iterations):
    pairs = {
        pair for node in range(30) for pair in ((0, node), (node, 0), (node, node % 7))
    }
    edges_df = make_df(spark, list(pairs), "repo BIGINT, user BIGINT")
    ranked_df = bipartite_pagerank(
        edges_df, "repo", "user", iterations, 0.85, hub_above=0
    )
    assert sorted(collect_rows(ranked_df)) == reference_pagerank(pairs, iterations)


def expected_top_five_neighbors(interactions, min_common):
    users_by_item = {}
    for item, user in interactions:
        users_by_item.setdefault(item, set()).add(user)
    expected = []
    for item, item_users in users_by_item.items():
        overlaps = [
            (other_item, len(item_users & other_users), len(item_users | other_users))
            for other_item, other_users in users_by_item.items()
            if other_item != item
        ]
        scored_pairs = [
            (item, other_item, n_common, n_common / n_union)
            for other_item, n_common, n_union in overlaps
            if n_common >= min_common
        ]
        top_neighbors = sorted(
            scored_pairs, key=lambda row: (-row[3], -row[2], row[1])
        )[:5]
        expected += [(*row, position) for position, row in enumerate(top_neighbors, 1)]
    return expected


@pytest.mark.parametrize(
    ("min_common", "prolific_above"), [(2, 1000), (2, 20), (2, 0), (1, 20), (3, 6)]
)
def test_neighbors_are_exact_for_any_prolific_user_threshold(
    spark, min_common, prolific_above
):
    rng = random.Random(4)
    item_counts = [80, 70, 40, 25, *(rng.randrange(1, 10) for _ in range(40))]
    interactions = [
        (item, user)
        for user, n_items in enumerate(item_counts)
        for item in rng.sample(range(80), n_items)
    ]
    expected = expected_top_five_neighbors(interactions, min_common)
    neighbors_df = find_similar_items(
        make_df(spark, interactions, "item BIGINT, user BIGINT"),
        5,
        min_common,
        prolific_above,
    )
    assert_same_rows(neighbors_df, expected)


@pytest.mark.parametrize(
    ("n_users", "topic_size", "share"), [(30, 600, 0.25), (1200, 20, 0.04)]
)
def test_candidate_pairs_are_pruned_for_prolific_users_with_different_items(
    spark, monkeypatch, n_users, topic_size, share
):
    rng = random.Random(5)
    candidate_dfs = []
    related_classes = similarity.related_classes
    interactions = [
        ((user * topic_size + item) % 600, user)
        for user in range(n_users)
        for item in rng.sample(range(topic_size), topic_size // 2)
    ]
    interactions += [(item, -bot) for item in range(600) for bot in (1, 2, 3)]

    def capture_candidates(*args):
        candidate_dfs.append(related_classes(*args))
        return candidate_dfs[0]

    monkeypatch.setattr(similarity, "related_classes", capture_candidates)
    neighbors_df = find_similar_items(
        make_df(spark, interactions, "item BIGINT, user BIGINT"), 5, 2, prolific_above=5
    )
    assert_same_rows(neighbors_df, expected_top_five_neighbors(interactions, 2))
    assert candidate_dfs[0].count() < share * 600**2


def test_bots_interacting_with_every_item_do_not_cause_quadratic_work(spark):
    interactions_df = spark.range(300_000).selectExpr(
        "id DIV 3 AS item", "id % 3 AS user"
    )
    neighbors_df = find_similar_items(interactions_df, limit=2, min_common=2).where(
        "item IN (0, 99999)"
    )
    assert_same_rows(
        neighbors_df.select("item", "other", "n_common"),
        [(0, 1, 3), (0, 2, 3), (99999, 0, 3), (99999, 1, 3)],
    )
