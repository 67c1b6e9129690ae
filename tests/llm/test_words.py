"""Tests for word splitting and hashing against plain Python references."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from repoledger.llm.batches import bounded_slices
from repoledger.llm.hashing import HashIndex, hash_spans
from repoledger.llm.words import Words, extract_normalized_words, split_on_whitespace
from tests.llm.corpora import WORD_PATTERN


def decode_words(words: Words) -> list[list[str]]:
    doc_spans = zip(words.offsets, words.counts, strict=False)
    return [
        [words.phrase(i, 1) for i in range(start, start + n)] for start, n in doc_spans
    ]


def test_span_hashes_match_xxhash_for_all_lengths():
    content = random.Random(1).randbytes(90)
    spans = np.array([(start, end) for start in range(91) for end in range(start, 91)])
    hashes = hash_spans(np.frombuffer(content, np.uint8), spans[:, 0], spans[:, 1])
    assert hashes.tolist() == [
        xxhash.xxh64_intdigest(content[a:b], 42) for a, b in spans
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("aB é\t\n\r\x0b\x0c\x1c\xa0日", max_size=12), min_size=2, max_size=6
    )
)
def test_whitespace_split_respects_text_boundaries(texts):
    sliced = pa.array(texts)[1:]
    assert decode_words(split_on_whitespace(sliced)) == [
        WORD_PATTERN.findall(text) for text in texts[1:]
    ]


def test_normalized_words_ignore_case_and_punctuation_and_keep_source_offsets():
    text = "“İst” ÉCOLE—v2.0, ©日本。x"
    words = extract_normalized_words(pa.array(["before", text]))
    assert decode_words(words)[1] == ["ist", "école", "v2", "0", "日本", "x"]
    spans = zip(*words.character_spans(1), strict=True)
    assert [text[start:end] for start, end in spans] == [
        "İst",
        "ÉCOLE",
        "v2",
        "0",
        "日本",
        "x",
    ]


def test_slices_stay_within_limit_unless_single_item_exceeds_it():
    parts = bounded_slices(np.array([3, 3, 0, 20, 1, 5, 1]), 6)
    assert [(part.start, part.stop) for part in parts] == [
        (0, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]


def test_hash_index_finds_only_indexed_keys():
    probes = np.array([7, 2**64 - 1, 5, 8, 2**63], np.uint64)
    probe_indices, entry_indices = HashIndex(np.array([5, 7, 2**63], np.uint64)).find(
        probes
    )
    assert (probe_indices.tolist(), entry_indices.tolist()) == ([0, 2, 4], [1, 0, 2])
    assert len(HashIndex(np.empty(0, np.uint64)).find(probes)[0]) == 0
