"""PageRank on a bipartite graph. The edges are partitioned once; iterations shuffle only scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repoledger.scratch import checkpoint, checkpoint_and_measure

HUB_DEGREE_THRESHOLD = 20_000

_ITERATIONS_PER_CHECKPOINT = 4
_MIN_EDGES_PER_PARTITION = 20_000


def bipartite_pagerank(
    edges: DataFrame,
    side: str,
    other_side: str,
    iterations: int,
    damping: float,
    hub_above: int = HUB_DEGREE_THRESHOLD,
) -> DataFrame:
    """Run PageRank over distinct undirected edges with endpoint columns ``side`` and ``other_side``.

    Returns the nodes of ``side`` with their ``score`` and ``degree``. One side's scores depend only
    on the other's from the previous iteration, so each iteration computes just the side that the
    final result needs. The degree threshold ``hub_above`` affects performance but not the result.
    """
    edges, edge_metrics = checkpoint_and_measure(
        edges.select(side, other_side), n_edges=F.count("*")
    )
    n_partitions = _choose_num_partitions(edges.sparkSession, edge_metrics["n_edges"])
    # A hub has more edges than the average partition, so each side has fewer hubs than partitions.
    is_hub = F.col("degree") > max(hub_above, edge_metrics["n_edges"] / n_partitions)
    endpoints = edges.unpivot([], [side, other_side], "kind", "node")
    nodes, node_metrics = checkpoint_and_measure(
        endpoints.groupBy("kind", "node").agg(F.count("*").alias("degree")),
        n_nodes=F.count("*"),
        kinds_with_hubs=F.collect_set(F.when(is_hub, F.col("kind"))),
    )

    def partition_edges(source: str, target: str) -> _PartitionedEdges:
        directed = edges.select(source, target).toDF("node", "target")
        if source not in node_metrics["kinds_with_hubs"]:
            return _PartitionedEdges(directed, n_partitions)
        return _SkewedEdges(
            directed, n_partitions, nodes.where(F.col("kind") == source), is_hub
        )

    first_side, second_side = (
        (other_side, side) if iterations % 2 else (side, other_side)
    )
    edge_sets = [
        partition_edges(first_side, second_side),
        partition_edges(second_side, first_side),
    ]
    uniform_score = 1 / max(node_metrics["n_nodes"], 1)
    score = ((1 - damping) * uniform_score + damping * F.sum("offer")).alias("score")
    scores = nodes.where(F.col("kind") == first_side).withColumn(
        "score", F.lit(uniform_score)
    )
    try:
        for iteration in range(iterations):
            joined = edge_sets[iteration % 2].join(scores)
            contributions = joined.selectExpr(
                "target AS node", "score / degree AS offer"
            )
            scores = contributions.groupBy("node").agg(
                F.count("*").alias("degree"), score
            )
            if (iterations - 1 - iteration) % _ITERATIONS_PER_CHECKPOINT == 0:
                scores = checkpoint(scores)
    finally:
        for edge_set in edge_sets:
            edge_set.release()
    return scores.select(F.col("node").alias(side), "score", "degree")


class _PartitionedEdges:
    """Cached ``node, target`` edges, partitioned and sorted by node for sort-merge joins with scores."""

    def __init__(self, edges: DataFrame, n_partitions: int) -> None:
        self._by_node = _cache_eagerly(
            edges.repartition(n_partitions, "node").sortWithinPartitions("node")
        )

    def join(self, scores: DataFrame) -> DataFrame:
        return self._by_node.join(scores.hint("merge"), "node")

    def release(self) -> None:
        self._by_node.unpersist()


class _SkewedEdges(_PartitionedEdges):
    """Cached edges that avoid skew by partitioning hub edges by target and broadcasting hub scores."""

    def __init__(
        self, edges: DataFrame, n_partitions: int, nodes: DataFrame, is_hub: Column
    ) -> None:
        hubs = F.broadcast(nodes.where(is_hub))
        super().__init__(edges.join(hubs, "node", "left_anti"), n_partitions)
        hub_edges = edges.join(hubs, "node", "left_semi")
        self._of_hubs = _cache_eagerly(hub_edges.repartition(n_partitions, "target"))
        self._is_hub = is_hub

    def join(self, scores: DataFrame) -> DataFrame:
        scores = checkpoint(scores)
        scored_hub_edges = self._of_hubs.join(
            F.broadcast(scores.where(self._is_hub)), "node"
        )
        return super().join(scores).unionByName(scored_hub_edges)

    def release(self) -> None:
        super().release()
        self._of_hubs.unpersist()


def _choose_num_partitions(spark: SparkSession, n_edges: int) -> int:
    """Return the shuffle partition count, reduced for small graphs to avoid near-empty tasks."""
    max_partitions = max(
        spark.sparkContext.defaultParallelism, n_edges // _MIN_EDGES_PER_PARTITION
    )
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), max_partitions)


def _cache_eagerly(df: DataFrame) -> DataFrame:
    """Cache ``df`` eagerly, since the planner uses its partitioning only once it is materialized."""
    df.persist().count()
    return df
