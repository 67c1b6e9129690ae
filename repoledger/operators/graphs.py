"""Graph algorithms as iterative joins. Each iteration is materialized in the shared directory."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repoledger.operators.joins import join_dimension
from repoledger.scratch import checkpoint_and_measure, save_and_measure

_ITERATIONS_PER_TABLE_WRITE = 8


def follow_to_roots(links: DataFrame) -> DataFrame:
    """Resolve ``node, parent`` links, at most one per node, to ``node, parent, root, depth``.

    A root is a node without a parent link, and has no output row. ``root`` and ``depth`` are null
    for nodes whose parent chain reaches a cycle. Pointer jumping keeps the number of iterations
    logarithmic in the maximum depth.

    The state is saved as a table, so its size determines the next task count and join strategy.
    A checkpoint would retain its partitions and add those of another shuffle on every iteration.
    """
    state = links.selectExpr(
        "node", "parent", "parent AS ancestor", "1L AS depth", "false AS done"
    )
    prev_n_unresolved = None
    while True:
        state, metrics = save_and_measure(state, n_open=F.count_if(~F.col("done")))
        # The unresolved node nearest its root always resolves, so no progress means only cycles remain.
        if metrics["n_open"] in (0, prev_n_unresolved):
            break
        state = _pointer_jump(state)
        prev_n_unresolved = metrics["n_open"]
    return state.selectExpr(
        "node",
        "parent",
        "if(done, ancestor, NULL) AS root",
        "if(done, depth, NULL) AS depth",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of undirected ``node, other`` edges, as ``node, component``.

    A component is labelled by its lowest node, which has no output row. Each iteration contracts
    every node into its lowest neighbour and relabels the edges, which at least halves the number
    of remaining nodes every two iterations.
    """
    edges, metrics = save_and_measure(_canonicalize_edges(edges), n_edges=F.count("*"))
    merges = edges.limit(0).withColumnRenamed("other", "root")
    while metrics["n_edges"]:
        parent_links = edges.groupBy("node").agg(F.min("other").alias("parent"))
        roots = follow_to_roots(parent_links).select("node", "root")
        merges = merges.unionByName(roots)
        for endpoint in ("node", "other"):
            joined = join_dimension(
                edges, roots.withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = joined.withColumn(endpoint, F.coalesce("root", endpoint)).drop(
                "root"
            )
        edges, metrics = save_and_measure(
            _canonicalize_edges(edges), n_edges=F.count("*")
        )
    components = follow_to_roots(merges.withColumnRenamed("root", "parent"))
    return components.select("node", F.col("root").alias("component"))


def propagate_to_ancestors(node_items: DataFrame, links: DataFrame) -> DataFrame:
    """Propagate distinct ``node, item`` pairs to all ancestors along ``node, parent`` links.

    Returns ``node, item, distance``, with the shortest distance from a node that has the item
    in the input. The propagation distance doubles with every iteration, no intermediate result
    exceeds twice the size of the final one, and cycles are safe.
    """
    reached, jumps, prev_n_rows = (
        node_items.selectExpr("node", "item", "0L AS distance"),
        links,
        0,
    )
    for iteration in count(1):
        reached, n_rows = _materialize_and_count(reached, iteration)
        if n_rows == prev_n_rows:
            break
        jumps, n_jumps = _materialize_and_count(jumps, iteration)
        if n_jumps == 0:
            break
        stride, prev_n_rows = 2 ** (iteration - 1), n_rows
        propagated = join_dimension(reached, jumps, ["node"], "inner").select(
            "parent", "item", F.col("distance") + stride
        )
        reached = (
            reached.union(propagated)
            .groupBy("node", "item")
            .agg(F.min("distance").alias("distance"))
        )
        join_sides = (
            jumps.withColumnRenamed(endpoint, "halfway")
            for endpoint in ("parent", "node")
        )
        jumps = join_dimension(*join_sides, ["halfway"], "inner").drop("halfway")
    return reached


def _materialize_and_count(df: DataFrame, iteration: int) -> tuple[DataFrame, int]:
    """Materialize ``df`` as a checkpoint, or periodically as a table, and count its rows.

    Checkpoints are cheaper than tables, but only a table resets Spark's growing size estimate.
    """
    materialize = (
        checkpoint_and_measure
        if iteration % _ITERATIONS_PER_TABLE_WRITE
        else save_and_measure
    )
    materialized, metrics = materialize(df, n=F.count("*"))
    return materialized, metrics["n"]


def _pointer_jump(state: DataFrame) -> DataFrame:
    ancestor_state = state.selectExpr(
        "node AS ancestor", "struct(ancestor, depth, done) AS onward"
    )
    advanced = join_dimension(
        state.where("NOT done"), ancestor_state, ["ancestor"]
    ).selectExpr(
        "node",
        "parent",
        "coalesce(onward.ancestor, ancestor) AS ancestor",
        "depth + coalesce(onward.depth, 0) AS depth",
        "coalesce(onward.done, true) AS done",
    )
    return state.where("done").unionByName(advanced)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge from its higher node to its lower one, dropping self-loops and duplicates."""
    endpoints = ("node", "other")
    oriented = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("other")
    )
    return oriented.where(F.col("node") != F.col("other")).distinct()
