"""Tests that token files round-trip the tokenizers library's IDs and detect corruption on read."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from repoledger.llm import jobs, token_files
from repoledger.llm.range_coder import (
    MAX_BLOCK_IDS,
    MAX_TOKEN_ID,
    CorruptDataError,
    decode_blocks,
    encode_blocks,
)
from repoledger.llm.tables import resolve_tokenizer_path
from repoledger.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    documents_from_texts,
    prose,
    read_column,
)

BYTE_LEVEL = resolve_tokenizer_path(jobs.TOKENIZER_FILE)


@pytest.fixture(autouse=True)
def several_files(monkeypatch) -> None:
    monkeypatch.setattr(token_files, "_MIN_TEXT_BYTES_PER_FILE", 100)


def expected_rows(rows: list[tuple], tokenizer_path: str = BYTE_LEVEL) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    expected, start = [], 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, ids))
        start += len(ids)
    return expected


def read_back(spark, folder) -> list[tuple]:
    return sorted(
        map(tuple, read_token_files(spark, str(folder)).collect()),
        key=lambda row: row[1],
    )


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 2, 70_000, MAX_TOKEN_ID]), min_size=1),
        min_size=1,
    )
)
def test_arbitrary_blocks_round_trip(blocks):
    decoded = decode_blocks(
        encode_blocks([np.array(block, np.int32) for block in blocks])
    )
    assert [block.tolist() for block in decoded] == blocks


def test_max_length_blocks_decode_independently():
    rng = np.random.default_rng(1)
    blocks = [
        rng.permutation(MAX_BLOCK_IDS),
        np.zeros(MAX_BLOCK_IDS, int),
        np.append(np.full(MAX_BLOCK_IDS - 1, 9), 3),
        rng.zipf(1.3, 500) % 50_000,
    ]
    encoded = encode_blocks(blocks)
    assert all(map(np.array_equal, decode_blocks(encoded[::-1]), blocks[::-1]))
    assert np.array_equal(decode_blocks(encoded[3:])[0], blocks[3])


def test_context_model_compresses_patterns_of_each_order():
    rng = np.random.default_rng(2)
    skewed = rng.choice(16, 4096, p=[0.85] + [0.01] * 15)
    first_order = np.tile(rng.permutation(16), 256)
    second_order = np.tile([0, 0, 1, 0, 2, 0, 3, 1, 1, 2, 1, 3, 2, 2, 3, 3], 256)
    bits_per_token = [
        8 * len(block) / 4096
        for block in encode_blocks([skewed, first_order, second_order])
    ]
    assert (
        bits_per_token[0] < 1.7 and bits_per_token[1] < 0.2 and bits_per_token[2] < 0.2
    )


def test_corrupt_block_never_decodes_to_wrong_ids():
    ids = np.random.default_rng(3).zipf(1.5, 60) % 999
    (encoded,) = encode_blocks([ids])
    # Simulate corruption by flipping a bit in each byte in turn and by truncating the block.
    bit_flipped = [
        encoded[:pos] + bytes([encoded[pos] ^ 1]) + encoded[pos + 1 :]
        for pos in range(len(encoded))
    ]
    n_rejected = 0
    for corrupted in [*bit_flipped, encoded[:5], encoded[:-9], encoded[:-12]]:
        try:
            assert np.array_equal(decode_blocks([corrupted])[0], ids)
        except CorruptDataError:
            n_rejected += 1
    assert n_rejected > len(encoded) - 10


@pytest.mark.parametrize(
    "block", [[], [-1], [MAX_TOKEN_ID + 1], [0] * (MAX_BLOCK_IDS + 1)]
)
def test_invalid_blocks_are_rejected(block):
    with pytest.raises(ValueError):
        encode_blocks([np.array(block, int)])


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_edge_case_rows_round_trip_in_order_across_segments(spark, tmp_path, name):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *map(prose, range(30))]),
        (3, "one"),
        (3, "a tie"),
        (None, "x"),
        (-5, "y"),
    ]
    write_token_files(
        make_documents_df(spark, rows),
        str(tmp_path),
        resolve_tokenizer_path(name),
        2,
        block_ids=7,
    )
    assert read_back(spark, tmp_path) == expected_rows(
        rows, resolve_tokenizer_path(name)
    )


def test_file_can_contain_multiple_segments(spark, tmp_path, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    rows = list(enumerate(map(prose, range(90))))
    manifest = write_token_files(
        make_documents_df(spark, rows), str(tmp_path), BYTE_LEVEL, 2, block_ids=2
    )
    assert manifest.count() > len(list(tmp_path.glob("*.tokens"))) == 3
    assert read_back(spark, tmp_path) == expected_rows(rows)


def test_empty_input_writes_no_token_files(spark, tmp_path):
    write_token_files(documents_from_texts(spark, []), str(tmp_path), BYTE_LEVEL, 2)
    assert read_back(spark, tmp_path) == [] == list(tmp_path.glob("*.tokens"))


def test_orphan_files_are_ignored_and_corrupt_files_are_rejected(spark, tmp_path):
    docs = documents_from_texts(spark, [prose(1)])
    write_token_files(docs, str(tmp_path), BYTE_LEVEL, 2)
    (token_file,) = tmp_path.glob("*.tokens")
    content = token_file.read_bytes()
    (tmp_path / "0000000-left-by-a-lost-task.tokens").write_bytes(content)
    assert read_back(spark, tmp_path) == expected_rows([(0, prose(1))])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(docs, str(tmp_path), BYTE_LEVEL, 2)
    # Simulate corruption by zeroing 20 bytes.
    token_file.write_bytes(content[:-60] + bytes(20) + content[-40:])
    with pytest.raises(PythonException, match="is damaged"):
        read_back(spark, tmp_path)


def test_job_matches_tokenizers_library_on_sample_data(spark, small_dir):
    rows = list(read_column(small_dir, "documents", "doc_id", "text").items())
    assert sorted(
        map(tuple, jobs.token_file_round_trip(spark, small_dir).collect())
    ) == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in expected_rows(rows)
    ]
