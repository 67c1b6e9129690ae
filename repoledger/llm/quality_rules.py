"""Filter out low-quality documents with count-based rules and a calibrated n-gram logistic regression.

Features are word unigrams, word bigrams and character trigrams, hashed into a fixed number of
buckets and normalized by text length. The model size is independent of the corpus, and
scoring is one table lookup per n-gram, done in Arrow batches without a shuffle.

Training partitions the labelled examples across tasks. Each fits the regression by stochastic
gradient descent, and Spark averages the weights (Zinkevich et al., 2010). A fifth of the examples
is held out to calibrate the probabilities, so that a fixed threshold is comparable across models.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repoledger.llm.batches import (
    map_texts,
    counts_to_offsets,
    segment_sums,
    broadcast_model,
    distribute_library,
    text_slices,
)
from repoledger.llm.calibration import Calibration, sigmoid
from repoledger.llm.examples import sample_labelled_docs
from repoledger.llm.text_counts import COUNT_COLUMNS, compute_text_counts
from repoledger.llm.words import Words, split_on_whitespace
from repoledger.scratch import save_and_measure

_BUCKET_BITS = 18
_N_BUCKETS = 1 << _BUCKET_BITS
_CHARACTER_MULTIPLIER = np.uint32(0x9E3779B1)
# Scales the feature vector of typical prose to roughly unit norm.
_FEATURE_SCALE = 8.0
_CALIBRATION_FOLDS = 5
_EXAMPLES_PER_TASK = 1000
_STEPS_PER_TASK = 12_000
_LEARNING_RATE = 2.0


@dataclass(frozen=True)
class Thresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


@dataclass(frozen=True)
class NgramModel:
    """One weight per hash bucket followed by the intercept, plus the probability calibration."""

    weights: np.ndarray
    calibration: Calibration = Calibration()

    def margins(self, texts: pa.Array, words: Words) -> np.ndarray:
        """Return the uncalibrated log-odds that each text is good."""
        margins = np.full(len(texts), float(self.weights[-1]))
        for buckets, offsets in _hash_ngrams(texts, words):
            margins += segment_sums(
                self.weights.take(buckets), offsets, np.float64
            ) * _ngram_increment(offsets)
        return margins


def train(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000) -> NgramModel:
    """Train on at most ``max_examples`` documents with a ``doc_id, label`` row; label 1 is good.

    With no examples the model always predicts 0.5, which passes the default probability threshold.
    """
    spark = docs.sparkSession
    distribute_library(spark)
    is_holdout = F.pmod("ticket", F.lit(_CALIBRATION_FOLDS)) == 0
    sample = sample_labelled_docs(docs, labels, max_examples)
    examples, metrics = save_and_measure(
        sample.select(F.xxhash64("doc_id").alias("ticket"), "text", "label"),
        n=F.count_if(~is_holdout),
    )
    n_tasks = 1 + metrics["n"] // _EXAMPLES_PER_TASK
    avg_weights = (
        examples.where(~is_holdout)
        .withColumn("task", F.pmod(F.xxhash64("ticket"), F.lit(n_tasks)))
        .repartition(4 * n_tasks, "task")
        .groupBy("task")
        .applyInArrow(_fit_logistic_regression, "bucket BIGINT, weight DOUBLE")
        .groupBy("bucket")
        .agg((F.sum("weight") / n_tasks).alias("weight"))
        .toArrow()
    )
    weights = np.zeros(_N_BUCKETS + 1, np.float32)
    weights[avg_weights["bucket"].to_numpy()] = avg_weights["weight"].to_numpy()

    model = NgramModel(weights)
    model_bc = broadcast_model(spark, model)
    margin = map_texts(
        spark,
        lambda texts: pa.array(
            model_bc.value.margins(texts, split_on_whitespace(texts))
        ),
        "double",
    )
    holdout = (
        examples.where(is_holdout)
        .select("ticket", margin.alias("margin"), "label")
        .toArrow()
        .sort_by("ticket")
    )
    return replace(
        model,
        calibration=Calibration().fitted(
            holdout["margin"].to_numpy(), holdout["label"].to_numpy()
        ),
    )


def judge(
    docs: DataFrame, model: NgramModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return quality metrics and pass/fail flags for every row, including duplicates and null ids.

    The columns are ``doc_id``, those of :func:`repoledger.llm.text_counts.compute_text_counts`,
    ``base_failed`` (too few words or too many repeated ones), ``kept`` and the ``probability`` of
    being good. Thresholds are inclusive. Null and empty texts have all-zero counts, and so fail.
    """
    metrics_df = docs.select("doc_id", _compute_metrics(docs, model).alias("measured"))
    return metrics_df.select(
        "doc_id",
        *(f"measured.{name}" for name in COUNT_COLUMNS),
        _fails_base_rules(F.col("measured"), thresholds).alias("base_failed"),
        _passes_quality_rules(F.col("measured"), thresholds).alias("kept"),
        "measured.probability",
    )


def keep_good(
    docs: DataFrame, model: NgramModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Filter to rows that :func:`judge` marks as ``kept``, preserving all columns."""
    # A single-element array lets the rules share one metrics evaluation without adding a column.
    return docs.where(
        F.exists(
            F.array(_compute_metrics(docs, model)),
            lambda metrics: _passes_quality_rules(metrics, thresholds),
        )
    )


def _fails_base_rules(metrics: Column, thresholds: Thresholds) -> Column:
    is_repetitive = (
        100 * metrics.n_repeat_words > thresholds.max_repeat_percent * metrics.n_words
    )
    return (metrics.n_words < thresholds.min_words) | is_repetitive


def _passes_quality_rules(metrics: Column, thresholds: Thresholds) -> Column:
    return ~_fails_base_rules(metrics, thresholds) & (
        metrics.probability >= thresholds.min_probability
    )


def _compute_metrics(docs: DataFrame, model: NgramModel) -> Column:
    model_bc = broadcast_model(docs.sparkSession, model)

    def compute_batch_metrics(texts: pa.Array) -> pa.Array:
        words = split_on_whitespace(texts)
        probabilities = model_bc.value.calibration.probabilities(
            model_bc.value.margins(texts, words)
        )
        return pa.record_batch(
            {**compute_text_counts(words), "probability": probabilities}
        ).to_struct_array()

    count_fields = ", ".join(f"{name}: bigint" for name in COUNT_COLUMNS)
    return map_texts(
        docs.sparkSession,
        compute_batch_metrics,
        f"struct<{count_fields}, probability: double>",
    )


def _hash_ngrams(
    texts: pa.Array, words: Words
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hash buckets and per-text offsets for words, word bigrams and character trigrams."""
    word_hashes = words.hashes()
    for hashes, offsets in (
        (word_hashes, words.offsets),
        words.shingles(word_hashes, 2),
    ):
        yield (hashes >> 64 - _BUCKET_BITS).view(np.int64), offsets

    code_points = np.frombuffer(
        words.data.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    offsets = counts_to_offsets(pc.utf8_length(texts).to_numpy())
    # One trigram ends at each character; texts are left-padded with zeros.
    ngrams = code_points * _CHARACTER_MULTIPLIER
    for _ in range(2):
        ngrams = np.roll(ngrams, 1)
        ngrams[offsets[offsets < len(ngrams)]] = 0
        ngrams += code_points
        ngrams *= _CHARACTER_MULTIPLIER
    yield ngrams >> 32 - _BUCKET_BITS, offsets


def _ngram_increment(offsets: np.ndarray) -> np.ndarray:
    """Return the length-normalized feature value of one n-gram occurrence in each text."""
    return _FEATURE_SCALE / np.maximum(np.diff(offsets), 1)


def _extract_sparse_features(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's sparse vector as distinct buckets and values, including the intercept."""
    for batch in text_slices(texts):
        ngram_groups = [
            (*ngrams, _ngram_increment(ngrams[1]))
            for ngrams in _hash_ngrams(texts[batch], split_on_whitespace(texts[batch]))
        ]
        for i in range(batch.stop - batch.start):
            text_buckets = [
                buckets[offsets[i] : offsets[i + 1]]
                for buckets, offsets, _ in ngram_groups
            ]
            values = np.repeat(
                [*(increments[i] for *_, increments in ngram_groups), 1.0],
                [*map(len, text_buckets), 1],
            )
            buckets, inverse = np.unique(
                np.concatenate([*text_buckets, [_N_BUCKETS]]), return_inverse=True
            )
            yield buckets, np.bincount(inverse, values).astype(np.float32)


def _fit_logistic_regression(examples: pa.Table) -> pa.Table:
    """Fit a logistic regression by SGD, dividing each step by the example's squared feature norm."""
    examples = examples.sort_by("ticket")
    features = list(
        _extract_sparse_features(
            examples["text"].cast(pa.large_string()).combine_chunks()
        )
    )
    labels = examples["label"].to_pylist()
    step_sizes = [_LEARNING_RATE / (v @ v) for _, v in features]
    weights = np.zeros(_N_BUCKETS + 1, np.float32)
    for step, i in enumerate(
        np.random.default_rng(0).integers(len(labels), size=_STEPS_PER_TASK)
    ):
        buckets, values = features[i]
        active_weights = weights.take(buckets)
        error = float(sigmoid(active_weights @ values)) - labels[i]
        weights[buckets] = (
            active_weights
            - step_sizes[i] * (1 - step / _STEPS_PER_TASK) * error * values
        )
    nonzero = np.flatnonzero(weights)
    return pa.table({"bucket": nonzero, "weight": weights[nonzero].astype(np.float64)})
