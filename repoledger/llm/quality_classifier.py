"""Classify text quality with positive-unlabelled (PU) learning on trusted documents and web text.

Unlabelled text is a mixture of positives (good text) and negatives (bad text), and the class prior
is the positive fraction. An unbiased estimate of the negative-class risk is therefore the loss on
the mixture minus the prior times the loss on trusted text. The true risk cannot be below zero, so
an estimate that is indicates overfitting and triggers a gradient ascent step (Kiryo et al., 2017).

The prior is estimated first, by best-bin estimation (Garg et al., 2021): the top-scoring bin of a
trusted-versus-unlabelled classifier contains only positives, so the prior is the ratio of the
unlabelled and trusted fractions that fall in that bin.

The features are structural rather than lexical, so they transfer across languages and do not
penalize topics missing from the trusted documents. Those documents must still be structurally
representative of good text: if only short documents are trusted, long ones will score low.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repoledger.llm.batches import to_list_array, map_texts, offsets_to_parent_indices
from repoledger.llm.calibration import sigmoid
from repoledger.llm.examples import sample_labelled_ids, join_texts
from repoledger.llm.text_counts import SYMBOLS, compute_text_counts
from repoledger.llm.words import split_on_whitespace

# Bytes not listed here, including non-ASCII bytes, are treated as lowercase letters.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\r\x0b\x0c",
    b"\n",
    b".,;:'\"()-",
    b"!?",
    SYMBOLS + b"+/=@[\\]^_`{}~",
)
_N_CLASSES = len(_BYTE_CLASSES) + 1
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES, 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)
_N_FEATURES = _N_CLASSES**2 + 3
# Length smoothing, so that one symbol in a very short text does not produce an extreme ratio.
_PADDING_WORDS = 5

_TRAINING_STEPS = 1000
_BATCH_SIZE = 1024
_LEARNING_RATE = 0.1
_L2_PENALTY = 0.3
_MIN_FEATURE_SCALE = 0.2


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over :func:`extract_features`, and the class prior used to train it."""

    weights: np.ndarray
    intercept: float
    prior: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each feature row."""
        return sigmoid((features * self.weights).sum(axis=1) + self.intercept)


def train(
    docs: DataFrame,
    trusted_ids: DataFrame,
    max_examples: int = 20_000,
    prior: float | None = None,
) -> QualityModel:
    """Train with the documents in ``trusted_ids`` as positives and all of ``docs`` as unlabelled.

    Spark extracts features for at most ``max_examples`` documents from each set, and the model is
    fitted to those small vectors on the driver. Pass a known ``prior`` to skip estimating it.
    With no trusted documents nothing can be learned, and the model always predicts 0.5.
    """
    trusted = sample_labelled_ids(
        docs, trusted_ids.select("doc_id", F.lit(1).alias("label")), max_examples
    )
    unlabelled = sample_labelled_ids(
        docs, docs.select("doc_id", F.lit(0).alias("label")), max_examples
    )

    def featurize_batch(texts: pa.Array) -> pa.Array:
        return to_list_array(
            extract_features(texts).ravel(), np.arange(len(texts) + 1) * _N_FEATURES
        )

    features_col = map_texts(docs.sparkSession, featurize_batch, "array<float>").alias(
        "features"
    )
    examples = join_texts(trusted.union(unlabelled), docs).withColumn(
        "ticket", F.xxhash64("doc_id")
    )
    table = examples.select("ticket", "label", features_col).toArrow().sort_by("ticket")
    features = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(-1, _N_FEATURES)
    )
    return fit(
        features, table["label"].to_numpy() == 1, table["ticket"].to_numpy() % 2, prior
    )


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id, score`` for every row, including duplicates and null ids, without a shuffle.

    The score is the probability that the text is good. Null texts and texts with no words score 0.
    """
    return docs.select("doc_id", _score(docs, model).alias("score"))


def keep_good(
    docs: DataFrame, model: QualityModel, min_score: float = 0.3
) -> DataFrame:
    """Filter to rows that score at least ``min_score``, preserving all columns."""
    return docs.where(_score(docs, model) >= min_score)


def extract_features(texts: pa.Array) -> np.ndarray:
    """Compute each text's repeated-word, duplicate-line and byte-class bigram frequency features."""
    words = split_on_whitespace(texts)
    classes = np.frombuffer(words.data.tobytes().translate(_CLASS_OF_BYTE), np.uint8)
    prev_classes = np.roll(classes, 1)
    prev_classes[words.text_offsets[words.text_offsets < len(classes)]] = (
        _CLASS_OF_BYTE[ord("\n")]
    )
    bins = offsets_to_parent_indices(words.text_offsets) * _N_CLASSES**2 + (
        prev_classes * _N_CLASSES + classes
    )
    bigram_counts = np.bincount(bins, minlength=len(texts) * _N_CLASSES**2).reshape(
        len(texts), _N_CLASSES, -1
    )
    counts = compute_text_counts(words)
    n_lines = bigram_counts[:, _CLASS_OF_BYTE[ord("\n")]].sum(axis=1)
    repeat_ratio = counts["n_repeat_words"] / (counts["n_words"] + _PADDING_WORDS)
    n_bytes = np.diff(words.text_offsets)[:, None] + 6 * _PADDING_WORDS
    features = [
        repeat_ratio,
        repeat_ratio**4,
        counts["n_dup_lines"] / (n_lines + 1),
        np.sqrt(bigram_counts.reshape(len(texts), -1) / n_bytes),
    ]
    return (
        np.column_stack(features).astype(np.float32) * (counts["n_words"] > 0)[:, None]
    )


def fit(
    features: np.ndarray,
    is_trusted: np.ndarray,
    fold_ids: np.ndarray,
    prior: float | None = None,
) -> QualityModel:
    """Minimize the non-negative PU risk. ``fold_ids`` defines two folds for estimating the prior."""
    if is_trusted.all() or not is_trusted.any():
        return QualityModel(np.zeros(features.shape[1]), 0.0, 0.5)
    mean = features[is_trusted].mean(axis=0)
    scale = np.maximum(features[~is_trusted].std(axis=0), _MIN_FEATURE_SCALE)
    inputs = np.column_stack(
        [(features - mean) / scale, np.ones(len(features), np.float32)]
    )
    if prior is None:
        prior = estimate_prior(inputs, is_trusted, fold_ids)
    params = _minimize_risk(inputs[is_trusted], inputs[~is_trusted], prior, prior)
    weights = params[:-1].astype(np.float64) / scale
    return QualityModel(weights, float(params[-1] - weights @ mean), prior)


def estimate_prior(
    inputs: np.ndarray, is_trusted: np.ndarray, fold_ids: np.ndarray
) -> float:
    """Estimate the positive fraction of the unlabelled examples, minus one standard error.

    The estimate is deliberately biased low: underestimating the prior only scales probabilities
    down slightly, whereas overestimating it forces false positives.
    """
    scores = np.zeros(len(inputs))
    for fold in (0, 1):
        trusted, unlabelled = (
            inputs[(fold_ids != fold) & mask] for mask in (is_trusted, ~is_trusted)
        )
        if len(trusted) and len(unlabelled):
            scores[fold_ids == fold] = inputs[fold_ids == fold] @ _minimize_risk(
                trusted, unlabelled, 1, 0
            )
    thresholds, unlabelled = np.sort(scores[is_trusted]), np.sort(scores[~is_trusted])
    trusted_above, unlabelled_above = (
        1 - sample.searchsorted(thresholds) / len(sample)
        for sample in (thresholds, unlabelled)
    )
    ratios = unlabelled_above / trusted_above
    margin = 1.4 * (len(thresholds) ** -0.5 + len(unlabelled) ** -0.5)
    ratio = min(
        ratios[np.argmin(ratios + margin / trusted_above)],
        1 - 1 / (len(unlabelled) + 1),
    )
    return float(
        np.clip(ratio - np.sqrt(ratio * (1 - ratio) / len(unlabelled)), 0.01, 0.99)
    )


def _minimize_risk(
    trusted: np.ndarray, unlabelled: np.ndarray, trusted_weight: float, prior: float
) -> np.ndarray:
    """Run mini-batch Adam on the logistic loss. A prior of 0 treats all unlabelled text as negative."""
    rng = np.random.default_rng(0)
    l2_penalty = np.full(trusted.shape[1], _L2_PENALTY / len(trusted), np.float32)
    l2_penalty[-1] = 0
    params, first_moment, second_moment = np.zeros((3, trusted.shape[1]), np.float32)
    for step in range(1, _TRAINING_STEPS + 1):
        trusted_batch, unlabelled_batch = (
            (
                rows
                if len(rows) <= _BATCH_SIZE
                else rows[rng.integers(len(rows), size=_BATCH_SIZE)]
            )
            for rows in (trusted, unlabelled)
        )
        trusted_logits = trusted_batch @ params
        unlabelled_logits = unlabelled_batch @ params
        neg_risk = (
            np.logaddexp(0, unlabelled_logits).mean()
            - prior * np.logaddexp(0, trusted_logits).mean()
        )
        neg_risk_grad = sigmoid(unlabelled_logits) @ unlabelled_batch / len(
            unlabelled_batch
        ) - prior * sigmoid(trusted_logits) @ trusted_batch / len(trusted_batch)
        pos_risk_grad = (
            -trusted_weight
            * sigmoid(-trusted_logits)
            @ trusted_batch
            / len(trusted_batch)
        )
        gradient = (
            pos_risk_grad + neg_risk_grad if neg_risk >= 0 else -neg_risk_grad
        ) + l2_penalty * params
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        params -= step_size * first_moment / (np.sqrt(second_moment) + 1e-3)
    return params


def _score(docs: DataFrame, model: QualityModel) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        features = extract_features(texts)
        return pa.array(model.probabilities(features) * features.any(axis=1))

    return map_texts(docs.sparkSession, score_batch, "double")
