"""Turn raw documents into training tokens: filter, deduplicate, decontaminate and encode them.

Every stage takes ``(spark, docs, data_dir)`` and processes all of ``docs``; ``data_dir`` supplies the
``labels`` and ``benchmark`` tables. The first four stages filter rows and preserve all columns.
The first stage drops null and empty texts, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repoledger.llm import (
    bpe,
    decontamination,
    quality_classifier,
    quality_rules,
    simhash,
)
from repoledger.llm.examples import is_held_out
from repoledger.llm.jobs import RANK_FILE
from repoledger.llm.tables import load_table, resolve_tokenizer_path
from repoledger.scratch import new_scratch_path


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that are short, repetitive or rated low quality by the n-gram model."""
    labels = load_table(spark, data_dir, "labels").withColumnRenamed("quality", "label")
    return quality_rules.keep_good(docs, quality_rules.train(docs, labels))


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter with a classifier trained on trusted documents. Holds out 20% of labels for evaluation."""
    positive_labels = load_table(spark, data_dir, "labels").where(
        ~is_held_out(5, 0) & (F.col("quality") == 1)
    )
    return quality_classifier.keep_good(
        docs, quality_classifier.train(docs, positive_labels), min_score=0.3
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance <= 3), keeping the smallest id in each cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item's five-word shingles."""
    benchmark = load_table(spark, data_dir, "benchmark")
    return decontamination.drop_contaminated(
        docs, benchmark, shingle_words=5, min_containment=0.8
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each document with BPE and return ``doc_id, token_ids, n_tokens``."""
    encoded = bpe.encode(docs, bpe.read_ranks(resolve_tokenizer_path(RANK_FILE)))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch directory."""
    docs = load_table(spark, data_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
