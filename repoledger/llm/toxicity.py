"""Detect toxic passages as maximal-scoring segments and score documents by their significance.

1. Count the toxic and clean examples that contain each word. A word or stem whose frequency differs
   significantly between classes is scored by its log-odds ratio under a Dirichlet prior. Words with
   a significant stem use the stem's odds as their prior, so rare forms stay close to the stem's
   score while common harmless words override it. All other words share a slightly negative
   background score.
2. Find every maximal-scoring segment of a text with a linear-time scan (Ruzzo and Tompa, 1999).
3. Fit a Gumbel distribution to the clean examples. The top segment score of a clean text of ``n``
   words follows this distribution, with a mode that grows with ``log n`` (Karlin and Altschul,
   1990). The fit gives each segment an E-value: the expected number of segments scoring at least
   as high in a clean text of the same length.
4. Sum ``-log E`` over a document's segments with ``E < 1`` and convert this raw score to a
   probability with logistic calibration.

Steps 3 and 4 are fitted on out-of-fold scores.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from repoledger.llm.batches import (
    map_texts,
    offsets_to_parent_indices,
    broadcast_model,
    text_slices,
)
from repoledger.llm.calibration import Calibration
from repoledger.llm.examples import sample_labelled_docs
from repoledger.llm.hashing import HashIndex, hash_spans
from repoledger.llm.words import Words, extract_normalized_words
from repoledger.scratch import save_and_measure

_N_FOLDS = 5
_STEM_BYTES = 4
# Pseudo-counts for the corpus-level and stem-level priors.
_CORPUS_PRIOR, _STEM_PRIOR = 2.0, 1.0
# A term must pass a G-test at p < 0.00001, and its odds must differ by at least a factor of e.
_MIN_G_STATISTIC = 19.5
_MIN_LOG_ODDS = 1.0
_MAX_BACKGROUND_SCORE = -0.01
# Scores are fixed-point integers (thousandths), so sums do not depend on how texts are batched.
_UNITS_PER_NAT = 1000
_COUNTING_SLICE_BYTES = 1 << 22

_PASSAGE_TYPE = pa.struct(
    [
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("log_odds", pa.float64()),
        ("e_value", pa.float64()),
    ]
)
_PREDICTION_TYPE = pa.struct(
    [("score", pa.float64()), ("passages", pa.list_(_PASSAGE_TYPE))]
)


class Segment(NamedTuple):
    """An inclusive range of token indices and its total score."""

    first: int
    last: int
    total: int


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal-scoring segments in order, in linear time. Ties favour shorter segments."""
    prefix_sums = np.cumsum(scores)
    positive_idx = np.flatnonzero(scores > 0)
    lows = (prefix_sums[positive_idx] - scores[positive_idx]).tolist()
    highs = prefix_sums[positive_idx].tolist()
    # Entries: (first, last, prefix sum before, prefix sum after, index of the nearest earlier
    # entry with a lower starting prefix sum).
    stack: list[tuple[int, int, int, int, int]] = []
    for last, low, high in zip(positive_idx.tolist(), lows, highs, strict=True):
        first, candidate_idx = last, len(stack) - 1
        while True:
            while candidate_idx >= 0 and stack[candidate_idx][2] >= low:
                candidate_idx = stack[candidate_idx][4]
            if candidate_idx < 0 or stack[candidate_idx][3] >= high:
                break
            first, _, low, _, prev_idx = stack[candidate_idx]
            del stack[candidate_idx:]
            candidate_idx = prev_idx
        stack.append((first, last, low, high, candidate_idx))
    return [Segment(first, last, high - low) for first, last, low, high, _ in stack]


class Gumbel(NamedTuple):
    """Null distribution of segment scores in clean text.

    A text of ``n`` words is expected to have ``exp(log_k) * n * exp(-decay * s)`` segments scoring
    above ``s``.
    """

    decay: float = 1.0
    log_k: float = -5.0

    def surprise(self, log_odds: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return the negative log E-value of each segment."""
        return self.decay * log_odds - self.log_k - np.log(n_words)

    @classmethod
    def fitted(cls, max_scores: np.ndarray, n_words: np.ndarray) -> Gumbel:
        """Fit the distribution to clean texts, treating those without segments as censored at 0.

        A prior with a pseudo-count of one shrinks the decay towards 1, its value for exact log-odds.
        """
        if not n_words.sum():
            return cls()
        max_scores, log_n_words = max_scores[n_words > 0], np.log(n_words[n_words > 0])
        decays = np.geomspace(0.05, 5, 200)
        n_observed = np.count_nonzero(max_scores) + 1
        log_exposures = [
            np.logaddexp.reduce(log_n_words - decay * max_scores) for decay in decays
        ]
        log_ks = np.log(n_observed) - np.array(log_exposures)
        best_idx = np.argmax(
            n_observed * (np.log(decays) + log_ks) - decays * (max_scores.sum() + 1)
        )
        return cls(float(decays[best_idx]), float(log_ks[best_idx]))


@dataclass(frozen=True)
class Lexicon:
    """Score lookup for stems and words. Missing or zero scores default to ``background``."""

    terms: HashIndex
    scores: np.ndarray
    background: int

    def segments(self, words: Words) -> list[list[Segment]]:
        """Return the maximal segments of each text. Word scores take precedence over stem scores."""
        scores = np.zeros(len(words.starts), np.int64)
        for hashes in (_hash_stems(words), words.hashes()):
            word_indices, term_indices = self.terms.find(hashes)
            scores[word_indices] = self.scores[term_indices]
        scores[scores == 0] = self.background
        return [
            find_maximal_segments(text_scores)
            for text_scores in np.split(scores, words.offsets[1:-1])
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """The fitted model returned by :func:`train`."""

    lexicon: Lexicon
    chance: Gumbel
    calibration: Calibration

    def judge(self, texts: pa.Array, max_e_value: float) -> pa.Array:
        """Return the toxicity score and significant passages of each text."""
        words = extract_normalized_words(texts)
        raw_scores = np.zeros(len(texts))
        passages = [[] for _ in range(len(texts))]
        for text_idx, segments in enumerate(self.lexicon.segments(words)):
            if not segments:
                continue
            first_indices, last_indices, totals = np.array(segments).T
            neg_log_e = self.chance.surprise(
                totals / _UNITS_PER_NAT, words.counts[text_idx]
            )
            raw_scores[text_idx] = neg_log_e[neg_log_e > 0].sum()
            starts, ends = words.character_spans(text_idx)
            columns = (
                starts[first_indices],
                ends[last_indices],
                totals / _UNITS_PER_NAT,
                np.exp(-neg_log_e),
            )
            passages[text_idx] = [
                passage
                for passage in zip(*columns, strict=True)
                if passage[3] <= max_e_value
            ]
        scores = self.calibration.probabilities(raw_scores)
        return pa.array(list(zip(scores, passages, strict=True)), _PREDICTION_TYPE)


def train(
    docs: DataFrame, labels: DataFrame, max_examples: int = 100_000
) -> ToxicityModel:
    """Train on at most ``max_examples`` documents with a ``doc_id, label`` row; label 1 is toxic.

    Sampling bounds the size of the broadcast lexicon. Exact duplicates and most near-duplicates are
    removed so that rare words in a heavily duplicated text are not learned as toxic. If either class
    has no examples, no word is toxic and all documents get the same score.
    """
    spark = docs.sparkSession
    examples = _deduplicate_examples(sample_labelled_docs(docs, labels, max_examples))
    count_cols = [f"n{cell}" for cell in range(2 * _N_FOLDS)]
    count_exprs = (
        F.expr(f"sum(if(cell = {cell}, n, 0))").alias(name)
        for cell, name in enumerate(count_cols)
    )
    term_counts, totals = save_and_measure(
        examples.select("text", (2 * F.col("fold") + F.col("label")).alias("cell"))
        .mapInArrow(
            _count_terms, "term BIGINT, stem BIGINT, cell INT, n BIGINT, uses BIGINT"
        )
        .groupBy("term", "stem")
        .agg(*count_exprs, F.sum("uses").alias("uses")),
        **{name: F.zeroifnull(F.sum(name)) for name in (*count_cols, "uses")},
    )
    cell_totals = np.array([totals[name] for name in count_cols])
    *fold_lexicons, lexicon = _build_lexicons(
        term_counts, count_cols, cell_totals, totals["uses"]
    )

    lexicons_bc = broadcast_model(spark, fold_lexicons)
    oof_scores = examples.mapInArrow(
        lambda batches: _segments_out_of_fold(batches, lexicons_bc.value),
        "ticket BIGINT, label INT, n_words BIGINT, log_odds ARRAY<DOUBLE>",
    )
    oof_scores, _ = save_and_measure(oof_scores)
    max_score = F.zeroifnull(F.array_max("log_odds"))
    gumbel = Gumbel.fitted(
        *_collect_sorted(oof_scores.where("label = 0"), max_score, F.col("n_words"))
    )
    neg_log_e = F.transform(
        "log_odds", lambda total: gumbel.decay * total - gumbel.log_k - F.log("n_words")
    )
    raw_score = F.aggregate(
        neg_log_e, F.lit(0.0), lambda acc, x: acc + F.greatest(x, F.lit(0.0))
    )
    # The calibration prior maps an E-value of about 0.01 to a probability of 0.5.
    calibration = Calibration(1.0, -5.0).fitted(
        *_collect_sorted(oof_scores, raw_score, F.col("label"))
    )
    return ToxicityModel(lexicon, gumbel, calibration)


def score(
    docs: DataFrame, model: ToxicityModel, max_e_value: float = 0.01
) -> DataFrame:
    """Return ``doc_id, score, passages`` for every row, including duplicates and null ids.

    ``score`` is the probability that the text is toxic. ``passages`` lists every segment with an
    E-value of at most ``max_e_value``, as ``[start, end)`` code point offsets. Null and empty
    texts have no passages and the lowest score. Scoring does not require a shuffle.
    """
    model_bc = broadcast_model(docs.sparkSession, model)
    return_type = from_arrow_type(_PREDICTION_TYPE).simpleString()
    prediction = map_texts(
        docs.sparkSession,
        lambda texts: model_bc.value.judge(texts, max_e_value),
        return_type,
    )
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def _hash_stems(words: Words) -> np.ndarray:
    """Hash each word's prefix, inverting the bits to distinguish a stem from an identical word."""
    return ~hash_spans(
        words.data, words.starts, np.minimum(words.ends, words.starts + _STEM_BYTES)
    )


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Deduplicate examples by label and MinHash, returning ``ticket, text, label, fold``."""

    def compute_minhash(texts: pa.Array) -> pa.Array:
        words = extract_normalized_words(texts)
        hashes, offsets = words.shingles(words.hashes(), 5)
        min_hashes = np.minimum.reduceat(
            np.append(hashes.view(np.int64), 2**63 - 1), offsets
        )
        return pa.array(min_hashes[:-1], mask=np.diff(offsets) == 0)

    dedup_key = F.coalesce(
        map_texts(sample.sparkSession, compute_minhash, "bigint"), F.xxhash64("text")
    )
    keyed_examples, _ = save_and_measure(
        sample.select(
            F.xxhash64("doc_id").alias("ticket"),
            "text",
            "label",
            dedup_key.alias("likeness"),
        )
    )
    canonical_ids = (
        keyed_examples.groupBy("likeness", "label")
        .agg(F.min("ticket").alias("ticket"))
        .select("ticket")
    )
    fold = F.pmod("ticket", F.lit(_N_FOLDS)).cast("int")
    return keyed_examples.join(F.broadcast(canonical_ids), "ticket").select(
        "ticket", "text", "label", fold.alias("fold")
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's document frequency and total count per slice and ``cell`` (fold, label)."""
    for batch in batches:
        for cell in np.unique(batch["cell"]):
            texts = batch["text"].filter(batch["cell"].to_numpy() == cell)
            for text_slice in text_slices(texts, _COUNTING_SLICE_BYTES):
                words = extract_normalized_words(texts[text_slice])
                terms, first_indices, term_indices = np.unique(
                    words.hashes(), return_index=True, return_inverse=True
                )
                doc_term_keys = np.sort(
                    offsets_to_parent_indices(words.offsets) * len(terms) + term_indices
                )
                distinct_keys = doc_term_keys[np.diff(doc_term_keys, prepend=-1) != 0]
                yield pa.record_batch(
                    {
                        "term": terms.view(np.int64),
                        "stem": _hash_stems(words)[first_indices].view(np.int64),
                        "cell": np.full(len(terms), cell),
                        "n": np.bincount(distinct_keys % len(terms)),
                        "uses": np.bincount(term_indices),
                    }
                )


def _build_lexicons(
    term_counts: DataFrame,
    count_cols: Sequence[str],
    cell_totals: np.ndarray,
    n_tokens: int,
) -> list[Lexicon]:
    """Build one lexicon per held-out fold, followed by a lexicon trained on all folds."""
    stem_exprs, word_exprs = {}, {}
    for holdout_fold in range(_N_FOLDS + 1):
        train_folds = [fold for fold in range(_N_FOLDS) if fold != holdout_fold]
        class_totals = cell_totals.reshape(-1, 2)[train_folds].sum(axis=0) + 1
        n_clean, n_toxic = (
            reduce(add, (F.col(count_cols[2 * fold + label]) for fold in train_folds))
            for label in (0, 1)
        )
        counts = _TermCounts(n_toxic, n_clean, float(class_totals[1] / class_totals[0]))
        base_score = F.when(
            counts.is_significant(), counts.log_odds(F.lit(0.0), _CORPUS_PRIOR)
        )
        stem_score = F.col(f"stem{holdout_fold}")
        word_score = F.when(stem_score.isNull(), base_score).otherwise(
            counts.log_odds(stem_score, _STEM_PRIOR)
        )
        stem_exprs[f"stem{holdout_fold}"], word_exprs[f"word{holdout_fold}"] = (
            base_score,
            word_score,
        )

    stems = term_counts.groupBy("stem").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    stems = stems.withColumns(stem_exprs).select("stem", *stem_exprs).dropna(thresh=2)
    stems, _ = save_and_measure(stems)
    words = term_counts.join(F.broadcast(stems), "stem", "left").withColumns(word_exprs)
    words = words.dropna("all", subset=[*stem_exprs, *word_exprs])
    scored = words.select("term", *word_exprs, *count_cols).union(
        stems.select("*", *[F.lit(0)] * len(count_cols))
    )
    scored = scored.fillna(0.0).toArrow()
    scored = scored.take(np.argsort(scored["term"].to_numpy().view(np.uint64)))

    # Derive the background odds from the share of each class not covered by significant words.
    # Rescale per token, since the counts include a word once per text but the scan scores repeats.
    significant = scored.filter(scored[f"word{_N_FOLDS}"].to_numpy() != 0)
    significant_totals = (
        np.array([significant[name].to_numpy().sum() for name in count_cols])
        .reshape(-1, 2)
        .sum(axis=0)
    )
    clean_residual, toxic_residual = 1 - significant_totals / class_totals
    per_token_score = (
        np.log(toxic_residual / clean_residual) * cell_totals.sum() / max(n_tokens, 1)
    )
    background = round(_UNITS_PER_NAT * min(per_token_score, _MAX_BACKGROUND_SCORE))
    terms = HashIndex(scored["term"].to_numpy().view(np.uint64))
    quantized_scores = (
        (_UNITS_PER_NAT * scored[name].to_numpy()).astype(np.int64)
        for name in word_exprs
    )
    return [Lexicon(terms, scores, background) for scores in quantized_scores]


class _TermCounts(NamedTuple):
    """A term's document frequency in each class, and the toxic-to-clean ratio over all terms."""

    toxic: Column
    clean: Column
    usual_odds: float

    def is_significant(self) -> Column:
        expected_clean = (self.toxic + self.clean) / (1 + self.usual_odds)
        classes = (
            (self.toxic, expected_clean * self.usual_odds),
            (self.clean, expected_clean),
        )
        g_terms = (
            F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)
            for n, expected in classes
        )
        return 2 * reduce(add, g_terms) >= _MIN_G_STATISTIC

    def log_odds(self, prior_log_odds: Column, prior_count: float) -> Column:
        """Return the posterior log-odds ratio, or null if its magnitude is below the threshold."""
        prior_clean = prior_count / (1 + self.usual_odds * F.exp(prior_log_odds))
        odds = (self.toxic + prior_count - prior_clean) / (self.clean + prior_clean)
        log_ratio = F.log(odds / self.usual_odds)
        return F.when(F.abs(log_ratio) >= _MIN_LOG_ODDS, log_ratio)


def _segments_out_of_fold(
    batches: Iterator[pa.RecordBatch], fold_lexicons: Sequence[Lexicon]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for fold, lexicon in enumerate(fold_lexicons):
            rows = batch.filter(batch["fold"].to_numpy() == fold)
            for text_slice in text_slices(rows["text"]):
                words = extract_normalized_words(rows["text"][text_slice])
                segment_scores = [
                    [segment.total / _UNITS_PER_NAT for segment in segments]
                    for segments in lexicon.segments(words)
                ]
                yield (
                    rows[text_slice]
                    .select(["ticket", "label"])
                    .append_column("n_words", pa.array(words.counts))
                    .append_column(
                        "log_odds", pa.array(segment_scores, pa.list_(pa.float64()))
                    )
                )


def _collect_sorted(examples: DataFrame, *columns: Column) -> list[np.ndarray]:
    """Collect columns of the bounded sample to the driver in an order independent of partitioning."""
    table = examples.select("ticket", *columns).toArrow().sort_by("ticket")
    return [column.to_numpy() for column in table.columns[1:]]
