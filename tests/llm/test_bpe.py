"""Tests that byte-level BPE matches tiktoken's token ids and decodes back to the original bytes."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from repoledger.llm import bpe, jobs
from repoledger.llm.pieces import SPLIT_PATTERN, PieceCache
from repoledger.llm.tables import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    documents_from_texts,
    prose,
    read_column,
)

RANKS = bpe.read_ranks(resolve_tokenizer_path(jobs.RANK_FILE))
MERGER = bpe.BpeMerger(RANKS)


def make_reference_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


REFERENCE_ENCODING = make_reference_encoding(RANKS)


def test_queue_orders_by_rank_then_position_with_pushes_during_drain():
    rng = random.Random(1)
    queue = bpe.RankQueue(300_000)
    entries = [
        (rng.choice([1, 63, 64, 4095, 4096, 299_999]), rng.randrange(99))
        for _ in range(200)
    ]
    for entry in entries:
        queue.push(*entry)
    drain_iter = queue.drain()
    assert [next(drain_iter) for _ in range(150)] == sorted(entries)[:150]
    queue.push(0, 5)
    assert list(drain_iter) == [(0, 5), *sorted(entries)[150:]]


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.text("aslt' .1é日か\n\t\x1c\x85\xa0 　🚀", max_size=14),
        min_size=1,
        max_size=4,
    )
)
def test_splitting_into_pieces_preserves_token_ids(texts):
    encoded = PieceCache(MERGER.encode_pieces).encode(pa.array(texts))
    assert encoded.to_pylist() == [
        REFERENCE_ENCODING.encode_ordinary(text) for text in texts
    ]


def test_full_cache_preserves_token_ids():
    cache = PieceCache(MERGER.encode_pieces, capacity=20)
    for text in map(prose, [1, 2, 1]):
        assert cache.encode(pa.array([text])).to_pylist() == [
            REFERENCE_ENCODING.encode_ordinary(text)
        ]


def test_merge_can_enable_lower_rank_merge():
    rng = random.Random(2)
    tokens = list(
        {"".join(rng.choices("ab", k=rng.randint(2, 5))).encode(): 0 for _ in range(60)}
    )
    ranks = {
        token: rank
        for rank, token in enumerate([bytes([b]) for b in range(256)] + tokens)
    }
    merger = bpe.BpeMerger(ranks)
    reference_encoding = make_reference_encoding(ranks)
    for _ in range(300):
        word = "".join(rng.choices("ab", k=rng.randint(1, 40)))
        assert merger.merge(word.encode()) == reference_encoding.encode_ordinary(word)


def test_long_pre_token_is_merged_without_splitting():
    word = "".join(random.Random(3).choices("etaoinshr", k=60_000))
    assert MERGER.merge(word.encode()) == REFERENCE_ENCODING.encode_ordinary(word)


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.BpeMerger({b"a": 0})


def test_edge_case_rows_round_trip(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    encoded_df = bpe.encode(make_documents_df(spark, rows), RANKS)
    result = encoded_df.withColumn("decoded", bpe.decoded(spark, RANKS)).collect()
    assert [tuple(row) for row in result] == [
        (doc_id, REFERENCE_ENCODING.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]


def test_null_arrays_and_partial_utf8_decode_to_bytes(spark):
    token_ids_df = spark.createDataFrame(
        [(None,), ([RANKS[b"\xf0"]],)], "ids ARRAY<INT>"
    ).coalesce(1)
    assert [
        row[0]
        for row in token_ids_df.select(bpe.decoded(spark, RANKS, "ids")).collect()
    ] == [b"", b"\xf0"]


def test_empty_input_returns_no_rows(spark):
    assert bpe.encode(documents_from_texts(spark, []), RANKS).collect() == []


def test_job_matches_tiktoken_on_sample_data(spark, small_dir):
    expected = []
    for doc_id, text in read_column(small_dir, "documents", "doc_id", "text").items():
        token_ids = np.array(REFERENCE_ENCODING.encode_ordinary(text), "<u4")
        digests = [
            hashlib.sha256(content).hexdigest()
            for content in (token_ids, text.encode())
        ]
        expected.append((doc_id, len(token_ids), *digests))
    assert sorted(
        map(tuple, jobs.bpe_round_trip(spark, small_dir).collect())
    ) == sorted(expected)
