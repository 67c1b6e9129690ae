"""Detect license texts and notices in documents, reporting the coverage and span of each match.

The word 3-grams of each template are winnowed to a few fingerprints and stored in an inverted
index, which is probed with every 3-gram of a document. Each hit implies a diagonal (the template's
offset in the document), and enough hits on nearby diagonals form a candidate. Candidates are
verified by banded local alignment, which tolerates substitutions, insertions and deletions. The
scan needs no shuffle, and overlapping matches are resolved in Spark SQL.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from repoledger.llm.batches import map_texts, concat_ranges, broadcast_model
from repoledger.llm.hashing import HashIndex, hash_shingles
from repoledger.llm.license_templates import TEMPLATES, Template
from repoledger.llm.words import extract_normalized_words

MAX_TEMPLATE_CHARACTERS = 50_000_000
"""Limits the size of the broadcast index. Set to several times the full SPDX license list."""

_GRAM_WORDS = 3
_WINNOW_WINDOW = 4
_ALIGNMENT_BAND = 8
_SAME_WORD, _OTHER_WORD, _GAP = 2, -1, -1

_MATCH = pa.struct(
    [
        ("span_start", pa.int64()),
        ("span_end", pa.int64()),
        ("license", pa.string()),
        ("category", pa.string()),
        ("coverage", pa.float64()),
        ("matched_words", pa.int32()),
        ("score", pa.int32()),
        ("template", pa.int32()),
    ]
)

_BEST_MATCHES_SQL = """array_sort(filter(found, own -> NOT exists(found, rival ->
    2 * (least(own.span_end, rival.span_end) - greatest(own.span_start, rival.span_start))
        > own.span_end - own.span_start
    AND struct(rival.score * rival.coverage, -rival.template)
        > struct(own.score * own.coverage, -own.template))))"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return ``doc_id, matches`` for every row, including duplicate rows and null ids.

    ``matches`` lists, in text order, the ``license`` and ``category`` of each match, its
    ``coverage`` (the fraction of template words matched) and its span in code points,
    ``[span_start, span_end)``. It is empty for null and empty texts. Case and punctuation are
    ignored. A match is dropped if a higher-ranked one overlaps more than half of it. Matches are
    ranked by alignment ``score`` times coverage, with ties broken by the lower ``template`` index.
    """
    index = broadcast_model(docs.sparkSession, _TemplateIndex(templates, min_coverage))
    return_type = from_arrow_type(pa.list_(_MATCH)).simpleString()
    matches = map_texts(
        docs.sparkSession, lambda texts: index.value.scan(texts), return_type
    )
    return docs.select("doc_id", matches.alias("found")).select(
        "doc_id", F.expr(_BEST_MATCHES_SQL).alias("matches")
    )


def count_licenses(matches_df: DataFrame) -> DataFrame:
    """Aggregate a scan to ``license, category, n_documents``. A document counts once per license."""
    licenses = F.expr(
        "transform(matches, one -> (one.license AS license, one.category AS category))"
    )
    return (
        matches_df.select(F.inline(F.array_distinct(licenses)))
        .groupBy("license", "category")
        .agg(F.count("*").alias("n_documents"))
    )


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of the rightmost minimum hash in each sliding window."""
    windows = sliding_window_view(hashes, window)
    return np.unique(
        np.arange(len(windows)) + window - 1 - windows[:, ::-1].argmin(axis=1)
    )


@lru_cache(maxsize=1024)
def align(
    template: tuple[int, ...], passage: tuple[int, ...], lowest: int, highest: int
) -> tuple[int, tuple[tuple[int, int], ...]]:
    """Compute the best local alignment with banded Smith-Waterman.

    The band limits passage position minus template position to ``[lowest, highest]``. Returns the
    score and the position pairs of matching words. Ties go to the alignment that ends first.
    Results are cached because boilerplate repeats.
    """
    empty_cell = (0, None)
    best, prev_row = empty_cell, {}
    for row, word in enumerate(template):
        curr_row = {}
        for column in range(max(row + lowest, 0), min(row + highest + 1, len(passage))):
            score, path = prev_row.get(column - 1, empty_cell)
            if passage[column] == word:
                score = score + _SAME_WORD
                path = (row, column, path)
            else:
                score += _OTHER_WORD
            for gap_score, gap_path in (
                prev_row.get(column, empty_cell),
                curr_row.get(column - 1, empty_cell),
            ):
                if gap_score + _GAP > score:
                    score, path = gap_score + _GAP, gap_path
            if score > 0:
                curr_row[column] = (score, path)
                best = curr_row[column] if score > best[0] else best
        prev_row = curr_row
    pairs, path = [], best[1]
    while path:
        pairs.append(path[:2])
        path = path[2]
    return best[0], tuple(reversed(pairs))


class _TemplateIndex:
    """Hashed template words, plus an inverted index from fingerprint to template and position."""

    def __init__(self, templates: Sequence[Template], min_coverage: float) -> None:
        if (
            not 0
            < sum(len(template.text) for template in templates)
            <= MAX_TEMPLATE_CHARACTERS
        ):
            raise ValueError(
                f"the templates must hold 1 to {MAX_TEMPLATE_CHARACTERS} characters"
            )
        self._templates = list(templates)
        self._min_coverage = min_coverage
        self._words, self._required = zip(*map(_parse_template, templates), strict=True)
        fingerprints, positions = [], []
        for words in self._words:
            ngrams = hash_shingles(np.array(words, np.uint64), _GRAM_WORDS)
            # One changed word invalidates three n-grams, so keep every n-gram of a short notice.
            positions.append(winnow(ngrams, min(_WINNOW_WINDOW, 1 + len(ngrams) // 16)))
            fingerprints.append(ngrams[positions[-1]])
        n_fingerprints = np.array(list(map(len, fingerprints)))
        self._min_hits = np.maximum(
            n_fingerprints * (1 - _GRAM_WORDS * (1 - min_coverage)) // 2, 1
        )
        order = np.argsort(np.concatenate(fingerprints), kind="stable")
        unique_fingerprints, self._first_postings, self._n_postings = np.unique(
            np.concatenate(fingerprints)[order], return_index=True, return_counts=True
        )
        self._fingerprints = HashIndex(unique_fingerprints)
        self._posted_templates = np.arange(len(fingerprints)).repeat(n_fingerprints)[
            order
        ]
        self._posted_places = np.concatenate(positions)[order]

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return all template matches in each text, including overlapping ones."""
        words = extract_normalized_words(texts)
        word_hashes = words.hashes()
        results: list[list[tuple]] = [[] for _ in range(len(texts))]
        character_spans = lru_cache(maxsize=1)(words.character_spans)
        for text_idx, template_idx, diagonals in self._candidates(
            *words.shingles(word_hashes, _GRAM_WORDS)
        ):
            text_hashes = word_hashes[
                words.offsets[text_idx] : words.offsets[text_idx + 1]
            ]
            score, pairs = self._alignment(template_idx, text_hashes, *diagonals)
            coverage = len(pairs) / len(self._words[template_idx])
            has_required = self._required[template_idx] <= {
                template_pos for template_pos, _ in pairs
            }
            if pairs and has_required and coverage >= self._min_coverage:
                (starts, ends), (name, category, _) = (
                    character_spans(text_idx),
                    self._templates[template_idx],
                )
                span = starts[pairs[0][1]], ends[pairs[-1][1]]
                results[text_idx].append(
                    (*span, name, category, coverage, len(pairs), score, template_idx)
                )
        return pa.array([sorted(set(matches)) for matches in results], pa.list_(_MATCH))

    def _candidates(
        self, ngrams: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, tuple[int, int]]]:
        """Yield the text index, template index and diagonal range of each cluster with enough hits."""
        hits, entries = self._fingerprints.find(ngrams)
        postings = concat_ranges(
            self._first_postings[entries], self._n_postings[entries]
        )
        hits = hits.repeat(self._n_postings[entries])
        text_indices = offsets.searchsorted(hits, "right") - 1
        diagonals = hits - offsets[text_indices] - self._posted_places[postings]
        seeds = np.column_stack(
            [text_indices, self._posted_templates[postings], diagonals]
        )
        seeds, counts = (
            values.tolist() for values in np.unique(seeds, axis=0, return_counts=True)
        )
        cluster_start = 0
        for cluster_end, seed in enumerate([*seeds[1:], None] if seeds else [], 1):
            text_idx, template_idx, lowest = seeds[cluster_start]
            # Insertions shift a match to later diagonals; allow less than half the template length.
            if (
                seed
                and seed[:2] == [text_idx, template_idx]
                and 2 * (seed[2] - lowest) < len(self._words[template_idx])
            ):
                continue
            if sum(counts[cluster_start:cluster_end]) >= self._min_hits[template_idx]:
                yield text_idx, template_idx, (lowest, seeds[cluster_end - 1][2])
            cluster_start = cluster_end

    def _alignment(
        self, template_idx: int, text_hashes: np.ndarray, lowest: int, highest: int
    ) -> tuple[int, list[tuple[int, int]]]:
        """Run :func:`align` around a diagonal range, masking non-template words for more cache hits."""
        template = self._words[template_idx]
        vocab = set(self._words[template_idx])
        margin = min(_ALIGNMENT_BAND, len(template) // 2)
        lowest, highest = lowest - margin, highest + margin
        start = max(lowest, 0)
        passage = tuple(
            word if word in vocab else 0
            for word in text_hashes[start : highest + len(template)].tolist()
        )
        score, pairs = align(template, passage, lowest - start, highest - start)
        return score, [
            (template_pos, start + passage_pos) for template_pos, passage_pos in pairs
        ]


def _parse_template(template: Template) -> tuple[tuple[int, ...], set[int]]:
    """Return a template's word hashes and the positions of its required (braced) words."""
    words = extract_normalized_words(pa.array(re.split("[{}]", template.text)))
    if len(words.starts) < _GRAM_WORDS:
        raise ValueError(
            f"a template of {template.license} has fewer than {_GRAM_WORDS} words"
        )
    required = concat_ranges(words.offsets[:-1][1::2], words.counts[1::2])
    return tuple(words.hashes().tolist()), set(required.tolist())
