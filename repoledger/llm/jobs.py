"""Job entry points that take ``(spark, data_dir)`` and apply each operator to a whole table."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repoledger.llm import (
    bpe,
    decontamination,
    licenses,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    token_files,
    toxicity,
    warc,
)
from repoledger.llm.batches import apply_arrow_udf, counts_to_offsets
from repoledger.llm.examples import is_held_out
from repoledger.llm.tables import load_table, resolve_tokenizer_path
from repoledger.scratch import new_scratch_path, save_and_measure

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
RECORD_OVERHEAD_BYTES = 16


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match documents to benchmark items at 80% or higher containment of five-word shingles."""
    docs, items = (
        load_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(
        docs, items, shingle_words=5, min_containment=0.8
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC, using revisits for duplicate payloads, and read back record metadata."""
    files = warc.archive_pages(
        load_table(spark, data_dir, "pages"), new_scratch_path(spark, "warc")
    )
    return warc.describe_records(warc.read_chunks(files)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded bytes."""
    ranks = bpe.read_ranks(resolve_tokenizer_path(RANK_FILE, tokenizer_dir))
    encoded = bpe.encode(load_table(spark, data_dir, "documents"), ranks)
    sha256 = partial(_digest_token_ids, lambda ids: hashlib.sha256(ids).hexdigest())
    ids_sha256 = apply_arrow_udf(spark, sha256, "string", F.col("token_ids"))
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        ids_sha256.alias("ids_sha256"),
        F.sha2(bpe.decoded(spark, ranks), 256).alias("decoded_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per license match, or one row with nulls for a document with no matches."""
    scanned = licenses.scan_licenses(load_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", F.inline_outer("matches")).select(
        "doc_id",
        "license",
        "category",
        "coverage",
        "matched_words",
        "span_start",
        "span_end",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by bytes, co-locating exact duplicates if they fit."""
    docs = load_table(spark, data_dir, "documents")
    content = F.coalesce("text", F.lit("")).cast("binary")
    size = F.length(content).cast("bigint") + RECORD_OVERHEAD_BYTES
    sizes, _ = save_and_measure(
        docs.select("doc_id", size.alias("size"), F.crc32(content).alias("text_crc32"))
    )
    assignment = sharding.assign_shards(
        sizes, sharding.link_exact_duplicates(docs), n_shards=40
    )
    shard_slots = assignment.select(F.col("doc_id").alias("placed_id"), "shard", "slot")
    return sizes.join(shard_slots, F.expr("doc_id <=> placed_id")).select(
        *sizes.columns,
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labels of a two-thirds split, then score every document."""
    docs = load_table(spark, data_dir, "documents")
    held_out = is_held_out(3, 1)
    labels = load_table(spark, data_dir, "labels").where(~held_out)
    model = toxicity.train(docs, labels.withColumnRenamed("toxic", "label"))
    return toxicity.score(docs, model).select(
        *_prediction_columns(held_out, 0.7),
        F.size("passages").cast("bigint").alias("n_passages"),
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to range-coded token files, then read back and summarize each document."""
    docs = load_table(spark, data_dir, "documents")
    folder = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        docs, folder, resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir), end_id=2
    )

    def summarize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        with_counts = batch.append_column(
            "n_tokens", batch["token_ids"].value_lengths().cast(pa.int64())
        )
        checksums = _digest_token_ids(zlib.crc32, batch["token_ids"])
        return with_counts.append_column("ids_crc32", checksums).drop_columns(
            "token_ids"
        )

    schema = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT"
    return token_files.map_token_files(spark, folder, summarize_batch, schema)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the heuristic and n-gram filters."""
    docs = load_table(spark, data_dir, "documents")
    labels = load_table(spark, data_dir, "labels").withColumnRenamed("quality", "label")
    return quality_rules.judge(docs, quality_rules.train(docs, labels))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model with positive labels from an 80% split, then score every document."""
    docs = load_table(spark, data_dir, "documents")
    held_out = is_held_out(5, 0)
    positives = load_table(spark, data_dir, "labels").where(
        ~held_out & (F.col("quality") == 1)
    )
    model = quality_classifier.train(docs, positives)
    return quality_classifier.score(docs, model).select(
        _prediction_columns(held_out, 0.3)
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and near-duplicate group, at Hamming distance up to 3."""
    docs = load_table(spark, data_dir, "documents")
    groups = simhash.find_near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def _prediction_columns(held_out: Column, threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return ["doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")]


def _digest_token_ids(
    digest: Callable[[np.ndarray], object], lists: pa.Array
) -> pa.Array:
    """Compute a digest of each token id list, encoded as little-endian unsigned 32-bit integers."""
    ids = lists.flatten().to_numpy().view("<u4")
    offsets = counts_to_offsets(lists.value_lengths().to_numpy())
    return pa.array([digest(ids[start:end]) for start, end in pairwise(offsets)])
