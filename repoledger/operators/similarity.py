"""Exact item-to-item nearest neighbours by Jaccard similarity of their user sets.

Items are only compared if they share a user. A user with ``d`` items generates ``d * d`` pairs,
so a bot that touches every item would make the self-join quadratic. These prolific users are
excluded from that join. Instead, each item lists its prolific users in ``record``, and items with
the same list form an equivalence class. When two items share only prolific users, their classes
determine the overlap, and the best matches in a class are the items with the fewest users.

Comparing all pairs of classes would still be expensive, so a cheap first pass computes a lower
bound (``floor``) on each item's k-th best score. Classes are then joined only on their rarest
users (prefix filtering), and size and bitmap filters prune pairs that cannot reach the bound. If
all items overlap about equally, the bounds prune little and the join still takes quadratic time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repoledger.operators.joins import broadcast_if_small, join_dimension, salted_join
from repoledger.operators.ranking import top_n_per_group
from repoledger.scratch import checkpoint, checkpoint_and_measure

PROLIFIC_USER_THRESHOLD = 200

_FIRST_PASS_USERS = 4
_BITMAP_WORDS = 4
_ROUNDING_MARGIN = 1e-9


def find_similar_items(
    uses: DataFrame,
    limit: int,
    min_common: int = 1,
    prolific_above: int = PROLIFIC_USER_THRESHOLD,
) -> DataFrame:
    """Find each item's top ``limit`` neighbours by Jaccard similarity, given distinct ``item, user`` rows.

    Returns ``item, other, n_common, jaccard, position``. Neighbours share at least ``min_common``
    users; ties are broken by most common users, then by lowest id. Users with more than
    ``prolific_above`` items are handled by equivalence class, which affects cost but not results.
    """
    pairs, profiles = _generate_candidate_pairs(uses, limit, min_common, prolific_above)
    return _top_pairs_by_jaccard(pairs, profiles, limit, min_common)


def _generate_candidate_pairs(
    uses: DataFrame, limit: int, min_common: int, prolific_above: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``item, other, n_shared`` candidates covering all top neighbours, and the item profiles."""
    flagged_uses = _mark_prolific(
        checkpoint(uses.select("item", "user")), prolific_above
    )
    profiles, metrics = checkpoint_and_measure(
        _build_item_profiles(flagged_uses).where(F.col("size") >= min_common),
        longest_record=F.max(F.size("record")),
    )
    pairs = _pairs_by_ordinary_users(
        flagged_uses.where(F.col("n_items").isNull()), profiles, min_common
    )
    if (metrics["longest_record"] or 0) < min_common:
        return pairs, profiles

    pairs = checkpoint(pairs)
    eligible_items = profiles.where(F.size("record") >= min_common)
    first_pass = _top_pairs_by_jaccard(
        _merged(pairs, _pairs_by_rare_user(eligible_items, limit)),
        profiles,
        limit,
        min_common,
    )
    kth_scores = first_pass.where(F.col("position") == limit).select("item", "jaccard")
    lower_bound = F.zeroifnull("jaccard") * (1 - _ROUNDING_MARGIN)
    eligible_items = checkpoint(
        eligible_items.join(kth_scores, "item", "left").withColumn("floor", lower_bound)
    )
    return _merged(pairs, _pairs_by_class(eligible_items, limit, min_common)), profiles


def related_classes(classes: DataFrame, min_common: int) -> DataFrame:
    """Return ``item, other`` class pairs whose similarity could reach the first class's ``floor``.

    ``classes`` has columns ``item, record, size, floor``. Prefix filtering is safe because two sets
    that share ``n`` users must share one that is not among the ``n - 1`` most prolific of either.
    """
    bitmap_columns = {
        f"bits_{word}": F.expr(
            f"aggregate(filter(record, user -> pmod(hash(user) >> 6, {_BITMAP_WORDS}) = {word}), 0L,"
            " (bits, user) -> bits | shiftleft(1L, hash(user)))"
        )
        for word in range(_BITMAP_WORDS)
    }
    min_overlap = F.greatest(F.ceil(F.col("floor") * F.col("size")), F.lit(min_common))
    enriched_classes = classes.withColumns(
        {**bitmap_columns, "length": F.size("record"), "needed": min_overlap}
    )
    class_users = enriched_classes.select(
        "*", F.posexplode("record").alias("place", "user")
    ).drop("record")
    class_users = checkpoint(
        class_users.withColumn("left", F.col("length") - F.col("place"))
    )
    probe_side = class_users.where(F.col("left") >= F.col("needed"))
    index_side = _rename_as_other(
        class_users.where(F.col("left") >= min_common)
    ).withColumnRenamed("other_user", "user")

    hamming_distance_sql = " + ".join(
        f"bit_count({word} ^ other_{word})" for word in bitmap_columns
    )
    max_overlap = F.least(
        "left",
        "other_left",
        F.expr(f"(length + other_length - ({hamming_distance_sql})) DIV 2"),
    )
    can_reach_bound = max_overlap >= F.col("floor") * (
        F.col("size") + F.col("other_size") - max_overlap
    )
    candidates = salted_join(probe_side, index_side, ["user"]).where(
        can_reach_bound & (max_overlap >= min_common)
    )
    return candidates.select("item", "other").distinct()


def _top_pairs_by_jaccard(
    pairs: DataFrame, profiles: DataFrame, limit: int, min_common: int
) -> DataFrame:
    n_common = F.col("n_shared") + _count_common_prolific_users()
    jaccard = n_common / (F.col("size") + F.col("other_size") - n_common)
    scored_pairs = _join_pair_details(pairs, profiles).select(
        "item", "other", n_common.alias("n_common"), jaccard.alias("jaccard")
    )
    order_by = [F.desc("jaccard"), F.desc("n_common"), "other"]
    return top_n_per_group(
        scored_pairs.where(F.col("n_common") >= min_common), ["item"], order_by, limit
    )


def _merged(pairs: DataFrame, extra_pairs: DataFrame) -> DataFrame:
    """Union and deduplicate ``item, other`` pairs. Those not in ``pairs`` share no ordinary user."""
    all_pairs = pairs.unionByName(extra_pairs.withColumn("n_shared", F.lit(0)))
    return all_pairs.groupBy("item", "other").agg(F.max("n_shared").alias("n_shared"))


def _pairs_by_rare_user(profiles: DataFrame, limit: int) -> DataFrame:
    """Generate ``item, other`` pairs within small, overlapping blocks of items sorted by rare user."""
    sort_keys = ("rare_user", "size", "item")
    rare_users = F.explode(F.slice("record", 1, _FIRST_PASS_USERS)).alias("rare_user")
    user_items = profiles.select(rare_users, "size", "item")
    sorted_items = user_items.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    half_blocks = sorted_items.selectExpr(
        "item", f"monotonically_increasing_id() DIV {limit + 1:d} AS half"
    )
    candidates = _self_join_by_user(
        half_blocks.selectExpr("item", "explode(array(half, half + 1)) AS user")
    )
    return candidates.where(F.col("item") != F.col("other")).select("item", "other")


def _mark_prolific(uses: DataFrame, prolific_above: int) -> DataFrame:
    """Add ``n_items`` to the rows of prolific users; it is null for ordinary users."""
    item_counts = uses.groupBy("user").agg(F.count("*").alias("n_items"))
    return uses.join(
        broadcast_if_small(item_counts.where(F.col("n_items") > prolific_above)),
        "user",
        "left",
    )


def _build_item_profiles(flagged_uses: DataFrame) -> DataFrame:
    """Return each item's user count (``size``) and prolific users (``record``), least prolific first."""
    prolific_entry = F.when(F.col("n_items").isNotNull(), F.struct("n_items", "user"))
    prolific_users = F.sort_array(F.collect_list(prolific_entry))["user"]
    return flagged_uses.groupBy("item").agg(
        F.count("*").alias("size"), prolific_users.alias("record")
    )


def _pairs_by_ordinary_users(
    uses: DataFrame, profiles: DataFrame, min_common: int
) -> DataFrame:
    """Return ``item, other, n_shared`` in both directions for pairs that can still reach ``min_common``."""
    prolific_counts = profiles.select("item", F.size("record").alias("n_prolific"))
    user_items = join_dimension(
        uses.select("item", "user"), prolific_counts, ["item"], "inner"
    )
    pair_counts = (
        _self_join_by_user(user_items)
        .where(F.col("item") < F.col("other"))
        .groupBy(
            "item", "other", F.least("n_prolific", "other_n_prolific").alias("may_add")
        )
        .agg(F.count("*").alias("n_shared"))
        .where(F.col("n_shared") + F.col("may_add") >= min_common)
    )
    symmetric_pairs = F.stack(F.lit(2), "item", "other", "other", "item").alias(
        "item", "other"
    )
    return pair_counts.select(symmetric_pairs, "n_shared")


def _pairs_by_class(
    eligible_items: DataFrame, limit: int, min_common: int
) -> DataFrame:
    """Return ``item, other`` pairs for each item's top neighbours by prolific-user overlap alone.

    Each step keeps ``limit + 1`` candidates, since one of them may be the item itself.
    """
    class_members = eligible_items.select("item", "size", "record")
    smallest_items = checkpoint(
        top_n_per_group(class_members, ["record"], ["size", "item"], limit + 1)
    )
    min_aggregates = (F.min(name).alias(name) for name in ("item", "size", "floor"))
    classes = checkpoint(eligible_items.groupBy("record").agg(*min_aggregates))
    class_pairs = _join_pair_details(
        related_classes(classes, min_common), classes.select("item", "record")
    )

    candidates = (
        join_dimension(
            class_pairs.drop("item", "other"),
            _rename_as_other(smallest_items),
            ["other_record"],
            "inner",
        )
        .select(
            "record",
            _count_common_prolific_users().alias("overlap"),
            "other",
            "other_size",
        )
        .where(F.col("overlap") >= min_common)
    )
    top_candidates = top_n_per_group(
        candidates, ["record", "overlap"], ["other_size", "other"], limit + 1
    )
    pairs = salted_join(
        class_members, top_candidates.select("record", "other"), ["record"]
    )
    return pairs.where(F.col("item") != F.col("other")).select("item", "other")


def _join_pair_details(pairs: DataFrame, details: DataFrame) -> DataFrame:
    """Join ``details`` to both sides of each pair, prefixing the columns for ``other`` with ``other_``."""
    with_item_details = join_dimension(pairs, details, ["item"])
    return join_dimension(with_item_details, _rename_as_other(details), ["other"])


def _count_common_prolific_users() -> Column:
    return F.size(F.array_intersect("record", "other_record"))


def _self_join_by_user(user_items: DataFrame) -> DataFrame:
    """Self-join ``user, item`` rows on user, salting the join to spread each user across tasks."""
    user_items = checkpoint(user_items)
    return salted_join(
        user_items,
        _rename_as_other(user_items).withColumnRenamed("other_user", "user"),
        ["user"],
    )


def _rename_as_other(rows: DataFrame) -> DataFrame:
    return rows.toDF(
        *("other" if name == "item" else f"other_{name}" for name in rows.columns)
    )
