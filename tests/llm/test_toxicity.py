"""Tests for the maximal segment scan and for toxic passage detection on unseen documents."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from repoledger.llm import jobs, toxicity
from repoledger.llm.toxicity import Gumbel, find_maximal_segments
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    documents_from_texts,
    make_labels_df,
    prose,
    read_column,
)

# Made-up words stand in for insults.
INSULTS = ["grxnak", "plorfle", "snzzbit"]


def reference_spans(scores: list[int], start: int = 0) -> list[tuple[int, int, int]]:
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    candidates = [
        (sum(scores[a:b]), a - b, a, b)
        for b in range(len(scores) + 1)
        for a in range(b)
    ]
    total, _, a, b = max(candidates, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    best = (start + a, start + b - 1, total)
    return [
        *reference_spans(scores[:a], start),
        best,
        *reference_spans(scores[b:], start + b),
    ]


def insulting(seed: int) -> str:
    rng = random.Random(seed)
    words = prose(seed).split()
    for _ in range(3):
        words[rng.randrange(len(words))] = rng.choice(INSULTS) + rng.choice(
            ["", "s", "ed"]
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    duplicated_text = f"{insulting(999)} innocent bystander"
    texts = [
        *map(prose, range(300)),
        *map(insulting, range(300, 360)),
        *[duplicated_text] * 200,
        None,
    ]
    labels = [
        *((doc_id, int(300 <= doc_id < 560)) for doc_id in range(561)),
        (0, None),
        (1, 1),
        (None, 1),
    ]
    return toxicity.train(
        documents_from_texts(spark, texts), make_labels_df(spark, labels)
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(-5, 5), max_size=16))
def test_scan_finds_all_maximal_segments(scores):
    assert find_maximal_segments(np.array(scores, int)) == reference_spans(scores)


def test_gumbel_fit_recovers_parameters_from_censored_maxima():
    rng = np.random.default_rng(1)
    n_words = rng.integers(10, 3000, 20_000)
    max_scores = np.maximum(
        (np.log(n_words) - 7 + rng.gumbel(size=len(n_words))) / 0.6, 0
    )
    assert Gumbel.fitted(max_scores, n_words) == pytest.approx((0.6, -7), rel=0.03)


def test_locates_all_toxic_passages_in_long_text(spark, model):
    first = "GRXNAK, and plorfles"
    second = "snzzbitting grxnaked"
    text = f"É🚀 {prose(500, 9000)} {first} {prose(501, 9000)} {second}."
    (row,) = toxicity.score(documents_from_texts(spark, [text]), model).collect()
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        first,
        second,
    ]
    assert row.score > 0.7


def test_passage_e_value_scales_with_text_length(spark, model):
    texts = [f"{prose(500, n_words)} grxnak plorfle" for n_words in (98, 9998)]
    short_doc_passage, long_doc_passage = (
        row.passages[0]
        for row in toxicity.score(documents_from_texts(spark, texts), model).collect()
    )
    assert long_doc_passage.e_value == pytest.approx(100 * short_doc_passage.e_value)


def test_clean_and_edge_case_rows_are_not_flagged(spark, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(600, 20_000), "an innocent bystander"]),
        (3, "one"),
        (None, "one"),
    ]
    scored = toxicity.score(make_documents_df(spark, rows), model).collect()
    assert [row.doc_id for row in scored] == [doc_id for doc_id, _ in rows]
    assert all(0 <= row.score < 0.1 and not row.passages for row in scored)


def test_model_trained_on_empty_input_flags_nothing(spark):
    untrained = toxicity.train(
        documents_from_texts(spark, []), make_labels_df(spark, [])
    )
    assert toxicity.score(documents_from_texts(spark, []), untrained).collect() == []
    assert (
        toxicity.score(documents_from_texts(spark, [insulting(1)]), untrained)
        .first()
        .score
        < 0.1
    )


def test_job_precision_and_recall_on_held_out_documents(spark, large_dir):
    labels = read_column(large_dir, "labels", "doc_id", "toxic")
    rows = jobs.toxicity_scores(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_pos, false_neg, false_pos = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert (
        true_pos / (true_pos + false_neg) > 0.85
        and true_pos / (true_pos + false_pos) > 0.98
    )
