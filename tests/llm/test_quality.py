"""Tests that text counts are exact and both quality models classify unseen documents correctly."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from repoledger.llm import jobs, quality_classifier, quality_rules
from repoledger.llm.calibration import Calibration, sigmoid
from repoledger.llm.examples import is_held_out, sample_labelled_docs
from repoledger.llm.tables import load_table
from repoledger.llm.text_counts import TEXT_COUNTS_SQL, compute_text_counts
from repoledger.llm.words import split_on_whitespace
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    make_documents_df,
    documents_from_texts,
    junk,
    make_labels_df,
    prose,
    read_column,
    run_sql,
)

TEXTS = [*map(prose, range(240)), *map(junk, range(240, 300))]
EDGE_CASE_ROWS = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]


def plain_counts(text: str | None) -> tuple[int, ...]:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def rules(spark):
    labels = [(doc_id, int(doc_id < 240)) for doc_id in range(302)]
    return quality_rules.train(
        documents_from_texts(spark, [*TEXTS, None, ""]), make_labels_df(spark, labels)
    )


@pytest.fixture(scope="module")
def classifier(spark):
    return quality_classifier.train(
        documents_from_texts(spark, TEXTS), spark.range(80).toDF("doc_id")
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a\n", "é#", " ", "\n", "\r", "b\t"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_text_counts_match_python_reference(texts):
    counts = compute_text_counts(split_on_whitespace(pa.array(texts)))
    assert list(zip(*counts.values(), strict=True)) == list(map(plain_counts, texts))


def test_calibration_recovers_sigmoid_parameters():
    rng = np.random.default_rng(1)
    scores = rng.normal(0, 4, 20_000)
    labels = (rng.random(len(scores)) < sigmoid(0.4 * scores - 1)).astype(int)
    assert Calibration().fitted(scores, labels) == pytest.approx((0.4, -1), abs=0.05)


def test_sampling_requires_one_text_and_label_per_id_and_respects_limit(spark):
    docs_df = make_documents_df(
        spark,
        [(1, None), (2, "b"), (3, "c"), (4, "d"), (4, "e"), (5, "f"), (None, "g")],
    )
    labels_df = make_labels_df(
        spark,
        [(1, 0), (2, 1), (2, 1), (3, 0), (3, 1), (4, 1), (5, None), (6, 1), (None, 1)],
    )
    assert sorted(
        map(tuple, sample_labelled_docs(docs_df, labels_df, 9).collect())
    ) == [(1, "", 0), (2, "b", 1)]
    assert sample_labelled_docs(docs_df, labels_df, 1).count() == 1


def test_rules_compute_counts_for_edge_case_rows(spark, rules):
    rows = quality_rules.judge(
        make_documents_df(spark, EDGE_CASE_ROWS), rules
    ).collect()
    assert [row[:6] for row in rows] == [
        (doc_id, *plain_counts(text)) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert all(
        row.base_failed and not row.kept and 0 <= row.probability <= 1 for row in rows
    )


def test_rule_thresholds_are_inclusive(spark, rules):
    numbers = list(map(str, range(100)))
    texts = [
        " ".join(words)
        for words in (
            numbers[:49],
            numbers[:50],
            numbers[:75] + numbers[:25],
            numbers[:74] + numbers[:26],
        )
    ]
    rows = quality_rules.judge(documents_from_texts(spark, texts), rules).collect()
    assert [row.base_failed for row in rows] == [True, False, False, True]


def test_score_is_independent_of_other_texts_in_batch(rules, classifier):
    mixed_batch = pa.array([junk(1), "", prose(1), "é"])
    single_batch = pa.array([prose(1)])
    assert (
        rules.margins(mixed_batch, split_on_whitespace(mixed_batch))[2]
        == rules.margins(single_batch, split_on_whitespace(single_batch))[0]
    )
    assert np.array_equal(
        quality_classifier.extract_features(mixed_batch)[2],
        quality_classifier.extract_features(single_batch)[0],
    )


def test_both_models_filter_unseen_documents_by_quality(spark, rules, classifier):
    docs_df = documents_from_texts(
        spark,
        [
            prose(400, 20_000),
            *map(prose, range(401, 430)),
            *map(junk, range(430, 450)),
            None,
        ],
    )
    for filtered_df in (
        quality_rules.keep_good(docs_df, rules),
        quality_classifier.keep_good(docs_df, classifier),
    ):
        assert filtered_df.columns == docs_df.columns
        assert [row.doc_id for row in filtered_df.collect()] == list(range(30))


def test_class_prior_is_estimated_without_negative_labels(classifier):
    assert 0.72 < classifier.prior <= 0.8


def test_classifier_retains_all_documents_in_clean_corpus():
    features = quality_classifier.extract_features(
        pa.array(
            [prose(seed, 50 + 3 * seed) for seed in [*range(0, 160, 4), *range(150)]]
        )
    )
    model = quality_classifier.fit(features, np.arange(190) < 40, np.arange(190) % 2)
    assert model.probabilities(features).min() >= 0.3


def test_classifier_scores_edge_case_rows(spark, classifier):
    rows = quality_classifier.score(
        make_documents_df(spark, EDGE_CASE_ROWS), classifier
    ).collect()
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert [row.score for row in rows[:3]] == [0, 0, 0] and all(
        0 <= row.score <= 1 for row in rows
    )


@pytest.mark.parametrize("module", [quality_rules, quality_classifier])
def test_models_reject_nothing_without_training_data(spark, module):
    untrained_model = module.train(
        documents_from_texts(spark, []), make_labels_df(spark, [])
    )
    assert (
        module.keep_good(documents_from_texts(spark, []), untrained_model).collect()
        == []
    )
    assert (
        module.keep_good(
            documents_from_texts(spark, [prose(1), junk(2)]), untrained_model
        ).count()
        == 2
    )


def test_rules_job_matches_reference_sql_on_sample_data(spark, small_dir):
    rows = jobs.quality_verdicts(spark, small_dir).collect()
    assert sorted(row[:6] for row in rows) == run_sql(TEXT_COUNTS_SQL, small_dir)


def test_ngram_model_is_accurate_on_held_out_documents(spark, small_dir):
    docs_df = load_table(spark, small_dir, "documents")
    true_labels = read_column(small_dir, "labels", "doc_id", "quality")
    labels_df = load_table(spark, small_dir, "labels").withColumnRenamed(
        "quality", "label"
    )
    model = quality_rules.train(docs_df, labels_df.where(~is_held_out(3, 0)))
    rows = (
        quality_rules.judge(docs_df.where(is_held_out(3, 0)), model)
        .where("NOT base_failed")
        .collect()
    )
    assert (
        np.mean(
            [
                row.kept == true_labels[row.doc_id]
                for row in rows
                if row.doc_id in true_labels
            ]
        )
        > 0.98
    )


def test_classifier_job_is_accurate_on_held_out_documents(spark, large_dir):
    true_labels = read_column(large_dir, "labels", "doc_id", "quality")
    rows = jobs.quality_scores(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert (
        np.mean(
            [
                row.predicted == true_labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in true_labels
            ]
        )
        > 0.98
    )
