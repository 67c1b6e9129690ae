"""Sample labelled documents for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repoledger.llm.batches import sanitized_text
from repoledger.scratch import save_and_measure

_EXAMPLES_PER_TASK = 2500


def is_held_out(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id, text, label`` for the ids selected by :func:`sample_labelled_ids`."""
    return join_texts(sample_labelled_ids(docs, labels, max_examples), docs)


def sample_labelled_ids(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id, label`` for the ``max_examples`` valid ids with the smallest hashes.

    ``labels`` has columns ``doc_id, label``. Labels other than 0 and 1 are ignored, as are ids that
    are null, are missing from ``docs`` or have conflicting labels. Ids duplicated in ``docs`` are
    also excluded, because the label could belong to any of their texts.
    """
    doc_ids = docs.select("doc_id", F.lit(None).cast("int").alias("label"))
    binary_labels = labels.select("doc_id", F.col("label").cast("int")).where(
        "label IN (0, 1)"
    )
    is_usable = F.expr("min(label) = max(label) AND count_if(label IS NULL) = 1")
    grouped = doc_ids.union(binary_labels).where("doc_id IS NOT NULL").groupBy("doc_id")
    flagged_ids = grouped.agg(
        F.min("label").alias("label"), is_usable.alias("is_usable")
    )
    valid_ids, metrics = save_and_measure(
        flagged_ids.where("is_usable").drop("is_usable"), n=F.count("*")
    )
    # A limit collects its rows in one task, so first filter out ids well above the expected cutoff.
    id_hash = F.xxhash64("doc_id")
    fraction = (2 * max_examples + 100) / max(metrics["n"], 1)
    return (
        valid_ids.where(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash)
        .limit(max_examples)
    )


def join_texts(sampled_ids: DataFrame, docs: DataFrame) -> DataFrame:
    """Join texts to a bounded sample of ids, broadcasting it so only sampled texts are shuffled."""
    sampled_ids, metrics = save_and_measure(sampled_ids, n=F.count("*"))
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_ids), "doc_id"
    )
    n_partitions = 1 + metrics["n"] // _EXAMPLES_PER_TASK
    return sampled_docs.select("doc_id", sanitized_text(), "label").repartition(
        n_partitions
    )
