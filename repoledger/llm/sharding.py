"""Co-locate linked documents in evenly sized shards using balanced label propagation.

Documents are initially assigned to equal-sized shards in hash order. Each iteration joins linked
documents to their neighbours' shards and proposes a move to the shard that minimizes the document's
edge cut. Proposals are aggregated into small groups by source, target and gain. Groups are accepted
as capacity allows, highest gain per byte first, and the moves are applied with a join.

Small unlinked documents have no effect on the edge cut. They are excluded from the iterations and
then used to fill the remaining capacity, which balances the shards almost exactly.

Only ids and sizes are shuffled. Only group aggregates are collected to the driver, and their number
depends solely on the number of shards.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repoledger.operators.joins import join_dimension
from repoledger.scratch import save_and_measure

MAX_SHARDS = 1024
"""Capped because move quotas are computed per pair of shards. For more shards, shard recursively."""

_GROUPS_PER_GAIN = 1 << 16
_GAIN_CLASSES = 4
_MOVE_GROUP_KEY = ["shard", "target", "gain_class", "lot"]


def link_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, other_id`` links from each duplicate to the smallest id with the same text.

    This produces one link per duplicate rather than one per pair. Null text is treated as empty.
    """
    content_hash = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    hashes, _ = save_and_measure(docs.select("doc_id", content_hash.alias("content")))
    canonical_ids = hashes.groupBy("content").agg(
        F.min("doc_id").alias("other_id"), F.count("*").alias("n")
    )
    duplicates = join_dimension(
        hashes, canonical_ids.where("n > 1"), ["content"], "inner"
    )
    return duplicates.where("doc_id != other_id").select("doc_id", "other_id")


def assign_shards(
    sizes: DataFrame,
    links: DataFrame,
    n_shards: int,
    tolerance: float = 0.02,
    max_iterations: int = 10,
) -> DataFrame:
    """Return ``doc_id, size, shard, slot`` for each distinct id in the ``doc_id, size`` input.

    ``links`` has columns ``doc_id, other_id``. Links are undirected and duplicates add weight.
    Self-links and links to null or unknown ids are ignored. Moves keep every shard within
    ``tolerance`` of the mean size, plus or minus one document, so a connected component larger
    than a shard is split. Slots are numbered consecutively from 0, in pseudorandom order.

    Rows with the same id, including null, are merged into one document and their sizes summed. A
    null or zero size counts as one byte. The result is independent of the input partitioning.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"n_shards must lie between 1 and {MAX_SHARDS}")
    both_directions = F.expr(
        "inline(array((doc_id, other_id), (other_id AS doc_id, doc_id AS other_id)))"
    )
    edges, _ = save_and_measure(
        links.where("doc_id != other_id").select(both_directions)
    )
    degrees = edges.groupBy("doc_id").agg(F.count("*").alias("degree"))
    nodes = (
        sizes.groupBy("doc_id")
        .agg(F.sum("size").alias("size"))
        .join(degrees, "doc_id", "left")
    )
    nodes, node_metrics = save_and_measure(
        nodes.withColumn("weight", F.greatest("size", F.lit(1))),
        total=F.zeroifnull(F.sum("weight")),
    )
    mean_load = node_metrics["total"] / n_shards
    is_filler = F.col("degree").isNull() & (F.col("weight") <= mean_load / 10)

    assigned, _ = save_and_measure(
        _fill_least_loaded_shards(nodes.where(~is_filler), np.zeros(n_shards))
    )
    loads = np.zeros(n_shards)
    for shard, load in assigned.groupBy("shard").sum("weight").collect():
        loads[shard] = load
    limits = _ShardLimits(
        (1 - tolerance) * mean_load,
        (1 + tolerance) * mean_load,
        node_metrics["total"] - loads.sum(),
    )
    idle_iterations = 0
    for iteration in range(max_iterations):
        proposals, move_metrics = save_and_measure(
            _propose_moves(assigned, edges, n_shards, iteration), n=F.count("*")
        )
        accepted, loads = (
            _accept_moves(proposals, loads, limits)
            if move_metrics["n"]
            else (None, loads)
        )
        idle_iterations = idle_iterations + 1 if accepted is None else 0
        if not move_metrics["n"] or idle_iterations == 2:
            break
        if accepted is not None:
            reassigned = assigned.join(accepted, "doc_id", "left").withColumn(
                "shard", F.coalesce("target", "shard")
            )
            assigned, _ = save_and_measure(reassigned.drop("target"))

    all_assigned, _ = save_and_measure(
        assigned.unionByName(_fill_least_loaded_shards(nodes.where(is_filler), loads))
    )
    with_slots = _with_exclusive_prefix_sum(
        all_assigned, ["shard"], F.lit(1), "slot", n_shards
    )
    return with_slots.select("doc_id", "size", "shard", "slot")


def find_cross_shard_links(assignment: DataFrame, links: DataFrame) -> DataFrame:
    """Return the links whose endpoints are assigned to different shards."""
    shards = assignment.select("doc_id", "shard")
    with_shard = join_dimension(
        links.select("doc_id", "other_id"), shards, ["doc_id"], "inner"
    )
    with_both_shards = join_dimension(
        with_shard, shards.toDF("other_id", "other_shard"), ["other_id"], "inner"
    )
    return with_both_shards.where("shard != other_shard").select("doc_id", "other_id")


@dataclass(frozen=True)
class _ShardLimits:
    """Bounds on the final shard size, and the filler bytes available for underloaded shards."""

    lowest: float
    highest: float
    filler: float


def _propose_moves(
    assigned: DataFrame, edges: DataFrame, n_shards: int, iteration: int
) -> DataFrame:
    """Propose a target shard for each document with more neighbours there than in its current shard.

    To stop two neighbours from simply swapping shards, a document may only move towards a
    higher-ranked one. Ranking alternates between degree, which clusters documents around their
    hubs, and pseudorandom order, which lets the hubs move too.
    """
    doc_hash = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(iteration)), 32)
    priority = F.least("degree", F.lit(2**30)) if iteration % 2 == 0 else F.lit(0)
    linked = assigned.where("degree IS NOT NULL").withColumn(
        "rank", priority * 2**32 + doc_hash
    )
    neighbours = linked.selectExpr(
        "doc_id AS other_id", "shard AS target", "rank AS top_rank"
    )
    shard_votes = (
        join_dimension(edges, neighbours, ["other_id"], "inner")
        .groupBy("doc_id", "target")
        .agg(F.count("*").alias("votes"), F.max("top_rank").alias("top_rank"))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("votes", "top_rank", "target")).alias("tallies"))
    )
    current_shard_votes = F.expr(
        "zeroifnull(get(filter(tallies, tally -> tally.target = shard), 0).votes)"
    )
    return (
        linked.join(shard_votes, "doc_id")
        .withColumn("best", F.array_max("tallies"))
        .withColumn("gain", F.col("best.votes") - current_shard_votes)
        .where("gain > 0")
        .select(
            "doc_id",
            "weight",
            "gain",
            "shard",
            "best.target",
            F.least(F.floor(F.log2("gain")), F.lit(_GAIN_CLASSES - 1)).alias(
                "gain_class"
            ),
            F.pmod(doc_hash, F.lit(max(1, _GROUPS_PER_GAIN // n_shards**2))).alias(
                "lot"
            ),
            (F.col("best.top_rank") > F.col("rank")).alias("may_move"),
        )
    )


def _accept_moves(
    proposals: DataFrame, loads: np.ndarray, limits: _ShardLimits
) -> tuple[DataFrame | None, np.ndarray]:
    """Return the ``doc_id, target`` moves that fit the limits (or ``None``) and the updated loads."""
    proposals = proposals.where("may_move")
    group_totals = proposals.groupBy(_MOVE_GROUP_KEY).agg(
        F.sum("weight").alias("bytes"), F.sum("gain").alias("gain")
    )
    groups = group_totals.withColumn("value", F.col("gain") / F.col("bytes")).toArrow()
    groups = groups.sort_by(
        [(name, "ascending") for name in ("value", *_MOVE_GROUP_KEY)]
    )
    moves = [groups[name].to_numpy() for name in ("shard", "target", "bytes")]
    is_accepted, loads = _enforce_shard_limits(*moves, loads, limits)
    if not is_accepted.any():
        return None, loads
    accepted = proposals.sparkSession.createDataFrame(
        groups.filter(is_accepted).select(_MOVE_GROUP_KEY)
    )
    return (
        proposals.join(F.broadcast(accepted), _MOVE_GROUP_KEY).select(
            "doc_id", "target"
        ),
        loads,
    )


def _enforce_shard_limits(
    sources: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    loads: np.ndarray,
    limits: _ShardLimits,
) -> tuple[np.ndarray, np.ndarray]:
    """Accept all moves, then roll back the lowest-value ones until the shard limits are met.

    Moves must be sorted by ascending value. Accepting them all up front lets full shards swap
    documents. An existing violation caused by one large document is tolerated unless it gets worse.
    """
    n_shards = len(loads)
    new_loads = (
        loads
        + np.bincount(targets, weights, n_shards)
        - np.bincount(sources, weights, n_shards)
    )
    max_loads = np.maximum(loads, limits.highest)
    min_loads = np.minimum(loads, limits.lowest)
    max_deficit = max(limits.filler, (limits.lowest - min_loads).sum())
    incoming = [[] for _ in loads]
    outgoing = [[] for _ in loads]
    for move in reversed(range(len(weights))):
        incoming[targets[move]].append(move)
        outgoing[sources[move]].append(move)

    is_accepted = np.ones(len(weights), bool)
    while True:
        if (new_loads > max_loads).any():
            move = incoming[np.argmax(new_loads - max_loads)].pop()
        elif np.maximum(limits.lowest - new_loads, 0).sum() > max_deficit + 0.5:
            move = outgoing[np.argmax(min_loads - new_loads)].pop()
        else:
            return is_accepted, new_loads
        if is_accepted[move]:
            is_accepted[move] = False
            new_loads[sources[move]] += weights[move]
            new_loads[targets[move]] -= weights[move]


def _fill_least_loaded_shards(nodes: DataFrame, loads: np.ndarray) -> DataFrame:
    """Assign each node a ``shard`` so that the least-loaded shards reach the same load."""
    total_weight = nodes.agg(F.zeroifnull(F.sum("weight"))).first()[0]
    target_load = np.min(
        (total_weight + np.cumsum(np.sort(loads))) / np.arange(1, len(loads) + 1)
    )
    boundaries, shards = np.unique(
        np.cumsum(np.maximum(target_load - loads, 0)), return_index=True
    )
    with_offsets = _with_exclusive_prefix_sum(nodes, [], F.col("weight"), "before", 1)
    with_offsets = with_offsets.withColumn(
        "middle", F.col("before") + F.col("weight") / 2
    )
    bucketizer = Bucketizer(
        splits=[-1.0, *boundaries.tolist(), np.inf],
        inputCol="middle",
        outputCol="stretch",
    )
    shard = F.get(
        F.lit([*shards.tolist(), int(shards[-1])]), F.col("stretch").cast("int")
    )
    return bucketizer.transform(with_offsets).select(
        *nodes.columns, shard.alias("shard")
    )


def _with_exclusive_prefix_sum(
    materialized: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    output_col: str,
    n_groups: int,
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows of each group, ordered by a hash of the id.

    The high bits of the hash split each group into evenly sized buckets (``lane``). A window sum
    runs within each bucket, and the totals of the preceding buckets are broadcast. There are only
    a few such totals per shuffle partition.
    """
    n_partitions = int(
        materialized.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket_bits = (16 * n_partitions // n_groups + 1).bit_length()
    sort_key = F.xxhash64("doc_id", F.lit(output_col))
    bucketed = materialized.withColumn("lane", F.shiftright(sort_key, 64 - bucket_bits))
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    offset = F.sum(F.sum(value)).over(
        preceding.partitionBy(F.lit(0), *group_cols).orderBy("lane")
    )
    bucket_offsets = bucketed.groupBy(*group_cols, "lane").agg(
        F.zeroifnull(offset).alias("carried")
    )
    local_sum = F.sum(value).over(
        preceding.partitionBy(*group_cols, "lane").orderBy(sort_key, "doc_id")
    )
    return (
        bucketed.join(F.broadcast(bucket_offsets), [*group_cols, "lane"])
        .withColumn(output_col, F.col("carried") + F.zeroifnull(local_sum))
        .drop("lane", "carried")
    )
