"""Tests that license scans detect each template, tolerate edits, and report spans and coverage."""

from __future__ import annotations

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from repoledger.llm import jobs
from repoledger.llm.license_templates import TEMPLATES, Template
from repoledger.llm.licenses import align, count_licenses, scan_licenses, winnow
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    documents_from_texts,
    prose,
    read_column,
)

MIT_WORDS = re.findall(r"\w+", TEMPLATES[0].text)
SEQUENCES = st.lists(st.integers(1, 3), max_size=12).map(tuple)


def scan(spark, texts: list[str | None], **options) -> list[list]:
    return [
        row.matches
        for row in scan_licenses(
            documents_from_texts(spark, texts), **options
        ).collect()
    ]


def test_winnowing_selects_rightmost_minimum_per_window():
    assert winnow(np.array([7, 3, 3, 9, 8, 8, 1, 5]), 3).tolist() == [2, 5, 6]


@settings(deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_wide_band_alignment_matches_full_smith_waterman_score(template, passage):
    scores = np.zeros((len(template) + 1, len(passage) + 1), int)
    for row, template_word in enumerate(template):
        for column, passage_word in enumerate(passage):
            diagonal_score = scores[row, column] + (
                2 if template_word == passage_word else -1
            )
            scores[row + 1, column + 1] = max(
                0,
                diagonal_score,
                scores[row, column + 1] - 1,
                scores[row + 1, column] - 1,
            )
    score, pairs = align(template, passage, -12, 12)
    assert score == scores.max()
    assert all(template[row] == passage[column] for row, column in pairs)


def test_each_template_matches_only_its_own_license(spark):
    license_texts = [re.sub("[{}]", "", template.text) for template in TEMPLATES]
    texts = [
        f"Ünï 🚀 {prose(seed, 30)}\n{license_text}\n{prose(1, 9)}"
        for seed, license_text in enumerate(license_texts)
    ]
    for template, license_text, text, matches in zip(
        TEMPLATES, license_texts, texts, scan(spark, texts), strict=True
    ):
        actual = [
            (match.license, match.coverage, text[match.span_start : match.span_end])
            for match in matches
        ]
        assert actual == [(template.license, 1.0, license_text.rstrip("./"))]


def test_edits_reduce_coverage(spark):
    edited_words = [
        *MIT_WORDS[:20],
        "changed",
        *MIT_WORDS[21:60],
        *prose(1, 25).split(),
        *MIT_WORDS[60:-9],
    ]
    edited_matches, partial_matches = scan(
        spark, ["\n# ".join(edited_words).upper(), " ".join(MIT_WORDS[:80])]
    )
    assert [(match.license, match.matched_words) for match in edited_matches] == [
        ("MIT", len(MIT_WORDS) - 10)
    ]
    assert partial_matches == []
    (partial_matches,) = scan(spark, [" ".join(MIT_WORDS[:80])], min_coverage=0.4)
    assert [match.coverage for match in partial_matches] == [80 / len(MIT_WORDS)]


def test_reports_every_occurrence_in_long_text(spark):
    notices = "All rights reserved. " * 50 + "Released under the MIT License."
    (matches,) = scan(spark, [f"{prose(1, 30_000)} {notices}"])
    assert [match.category for match in matches] == ["proprietary"] * 50 + [
        "permissive"
    ]


def test_similar_notices_and_edge_case_texts_do_not_match(spark):
    similar_notices = [
        "Released under the Acme License.",
        "Licensed under the Apache License, Version 1.1",
        "rights reserved",
    ]
    assert not any(
        scan(spark, [*EDGE_CASE_TEXTS, *similar_notices, "all rights", "reserved"])
    )
    assert scan(spark, []) == []


def test_custom_templates_duplicate_ids_and_license_counts(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, "For our eyes only; for our eyes only"),
            (1, "for our eyes only"),
            (None, None),
        ],
    )
    scanned_df = scan_licenses(
        docs_df, [Template("House", "proprietary", "For our eyes only")]
    )
    assert [len(row.matches) for row in scanned_df.collect()] == [2, 1, 0]
    assert list(map(tuple, count_licenses(scanned_df).collect())) == [
        ("House", "proprietary", 2)
    ]
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(docs_df, [Template("Short", "other", "too short")])


def test_job_detects_license_notices_in_sample_data(spark, small_dir):
    license_by_notice = {
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
        "Apache License": "Apache-2.0",
        "GNU General Public License": "GPL-3.0",
        "MIT License": "MIT",
        "CC BY-NC": "CC-BY-NC-4.0",
    }
    texts = read_column(small_dir, "documents", "doc_id", "text")
    expected = {
        (doc_id, license_id)
        for doc_id, text in texts.items()
        for notice, license_id in license_by_notice.items()
        if notice in text
    }
    rows = jobs.license_scan(spark, small_dir).collect()
    assert (
        {(row.doc_id, row.license) for row in rows if row.license} == expected != set()
    )
    assert {row.doc_id for row in rows} == set(texts)
