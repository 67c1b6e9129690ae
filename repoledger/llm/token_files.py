"""Read and write the token ids of a corpus as compressed binary files.

Documents are range-partitioned and sorted by ``doc_id``, with one file per partition. A file is a
sequence of segments, which contain whole documents and are read in parallel. Each segment has:

- a header: the magic bytes, the document and block counts, and the CRC-32 of the index;
- an index: each document's id, validity flag and token count, followed by each block's size;
- the blocks, encoded by :mod:`repoledger.llm.range_coder`.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, chain, compress, pairwise
from operator import attrgetter, not_

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from repoledger.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    bounded_slices,
    split_bytes,
    counts_to_offsets,
    broadcast_model,
    distribute_library,
    text_slices,
    sanitized_text,
)
from repoledger.llm.files import (
    open_file,
    read_manifest,
    save_file,
    repartition_manifest,
    write_files,
)
from repoledger.llm.pieces import PieceCache
from repoledger.llm.range_coder import (
    MAX_BLOCK_IDS,
    CorruptDataError,
    decode_blocks,
    encode_blocks,
)
from repoledger.operators.ranking import with_running_sums_and_lags

_MAGIC = b"TOKENCM1"
_HEADER = struct.Struct("<8sIII")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_ids", "<u4")])
_MANIFEST_SCHEMA = (
    "file_name STRING, offset BIGINT, n_bytes BIGINT, n_docs BIGINT, n_ids BIGINT"
)
# Avoid small files: the cost per block drops as more blocks are coded in one vectorized batch.
_MIN_TEXT_BYTES_PER_FILE = 32 << 20
_BLOCKS_PER_SEGMENT = 1920
_BLOCKS_PER_BATCH = 2048
_TOKEN_ROW_SCHEMA = "doc_id BIGINT, start BIGINT, token_ids ARRAY<INT>"

# Byte-level vocabularies map non-printable bytes, in order, to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_TO_CODE_POINT = [
    256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]

type Encoder = Callable[[pa.Array], pa.Array]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    block_ids: int = 8192,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    Returns the manifest, with one row per segment. A null or empty text is stored as just ``end_id``.
    Duplicate rows are preserved; null ids sort first, and ties are broken by text. Special tokens
    that appear in a text are encoded as ordinary text. Empty input produces no token files.
    """
    if not 0 < block_ids <= MAX_BLOCK_IDS:
        raise ValueError(f"block_ids must lie between 1 and {MAX_BLOCK_IDS}")
    encoder = broadcast_model(docs.sparkSession, _load_encoder(tokenizer_file))
    text_bytes = docs.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    max_files = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_files = min(1 + text_bytes // _MIN_TEXT_BYTES_PER_FILE, max_files)
    sorted_docs = (
        docs.select(F.col("doc_id").cast("bigint"), "text")
        .repartitionByRange(n_files, "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .select("doc_id", sanitized_text())
    )
    write_partition = partial(
        _write_file, encoder=encoder, end_id=end_id, block_ids=block_ids
    )
    return write_files(sorted_docs, folder, write_partition, _MANIFEST_SCHEMA)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id, start, token_ids``, where ``start`` is the document's global token offset.

    A checksum mismatch in any segment fails the job with an error that names the file.
    """
    return map_token_files(spark, folder, lambda batch: batch, _TOKEN_ROW_SCHEMA)


def map_token_files(
    spark: SparkSession,
    folder: str,
    transform: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Transform :func:`read_token_files` batches in the decoding worker to avoid copying the ids."""
    distribute_library(spark)
    manifest = read_manifest(spark, folder, _MANIFEST_SCHEMA)
    segments = with_running_sums_and_lags(
        manifest, [], ["file_name", "offset"], sums={"end": F.col("n_ids")}
    )
    return repartition_manifest(segments).mapInArrow(
        lambda batches: map(transform, _read_segments(batches)), schema
    )


class _LibraryTokenizer:
    """Wrapper around a ``tokenizers`` tokenizer, single-threaded because each task has one core."""

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._definition = tokenizer_json
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level token string has one character per byte.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def __reduce__(self) -> tuple:
        return type(self), (self._definition,)

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Return each piece's packed ids. Plain words are single pre-tokens and skip pre-tokenization."""
        is_word = [piece.decode().removeprefix(" ").isalpha() for piece in pieces]
        non_word_ids = iter(
            self._split_and_encode([*compress(pieces, map(not_, is_word))])
        )
        tokenize = self._tokenizer.model.tokenize
        get_id = attrgetter("id")

        def encode_word(word: bytes) -> bytes:
            tokens = tokenize(word.decode("latin-1").translate(_BYTE_TO_CODE_POINT))
            return array("i", map(get_id, tokens)).tobytes()

        flagged = zip(pieces, is_word, strict=True)
        return [
            encode_word(piece) if is_plain else next(non_word_ids)
            for piece, is_plain in flagged
        ]

    def _split_and_encode(self, pieces: list[bytes]) -> list[bytes]:
        flat_ids = []
        for batch in batched(map(bytes.decode, pieces), 256):
            (encoding,) = self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )
            flat_ids += encoding.ids
        ids = np.array(flat_ids, np.int32)
        offsets = counts_to_offsets(self._token_bytes[ids]).searchsorted(
            counts_to_offsets(list(map(len, pieces)))
        )
        return (
            split_bytes(ids.view(np.uint8), 4 * offsets)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )


def _load_encoder(tokenizer_file: str) -> Encoder:
    """Load an encoder. Plain byte-level tokenizers cache each piece; others encode whole texts."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    tokenizer = _LibraryTokenizer(tokenizer_json)
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not config["model"].get("continuing_subword_prefix")
        and not config["model"].get("end_of_word_suffix")
        and all(token["special"] for token in config.get("added_tokens", []))
    )
    return (
        PieceCache(tokenizer.encode_pieces).encode
        if is_plain_byte_level
        else tokenizer.encode_texts
    )


def _write_file(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encoder: Broadcast[Encoder],
    end_id: int,
    block_ids: int,
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    manifest_entries = []

    def generate_segments() -> Iterator[bytes]:
        offset = 0
        tokenized = _tokenize(chain([first_batch], batches), encoder.value, end_id)
        for documents, ids in _coalesce_slices(
            tokenized, _BLOCKS_PER_SEGMENT * block_ids
        ):
            segment = _pack_segment(documents, ids, block_ids)
            sizes = {
                "n_bytes": len(segment),
                "n_docs": len(documents),
                "n_ids": len(ids),
            }
            manifest_entries.append({"offset": offset, **sizes})
            offset += len(segment)
            yield segment

    file_name, _ = save_file(generate_segments(), folder, ".tokens")
    yield pa.RecordBatch.from_pylist(
        [{"file_name": file_name, **entry} for entry in manifest_entries]
    )


def _tokenize(
    batches: Iterator[pa.RecordBatch], encode: Encoder, end_id: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index entries and token ids for each slice of documents."""
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            token_lists = encode(batch["text"][row_slice])
            doc_ids = batch["doc_id"][row_slice]
            lengths = token_lists.value_lengths().to_numpy()
            documents = np.empty(len(token_lists), _DOCUMENT_DTYPE)
            documents["doc_id"], documents["has_id"] = (
                doc_ids.fill_null(0),
                doc_ids.is_valid(),
            )
            documents["n_ids"] = lengths + 1
            yield documents, np.insert(
                token_lists.flatten().to_numpy(), np.cumsum(lengths), end_id
            )


def _coalesce_slices(
    slices: Iterator[tuple[np.ndarray, np.ndarray]], min_ids: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Concatenate slices into chunks of at least ``min_ids`` ids. The last chunk may be smaller."""
    for first_slice in slices:
        buffer, n_ids = [first_slice], len(first_slice[1])
        while n_ids < min_ids and (next_slice := next(slices, None)):
            buffer.append(next_slice)
            n_ids += len(next_slice[1])
        documents, ids = map(np.concatenate, zip(*buffer, strict=True))
        buffer.clear()
        yield documents, ids


def _pack_segment(documents: np.ndarray, ids: np.ndarray, block_ids: int) -> bytes:
    raw_blocks = np.split(ids, range(block_ids, len(ids), block_ids))
    blocks = list(
        chain.from_iterable(map(encode_blocks, batched(raw_blocks, _BLOCKS_PER_BATCH)))
    )
    index = documents.tobytes() + np.array(list(map(len, blocks)), "<u4").tobytes()
    header = _HEADER.pack(_MAGIC, len(documents), len(blocks), zlib.crc32(index))
    return b"".join([header, index, *blocks])


def _unpack_segment(segment: bytes) -> tuple[np.ndarray, np.ndarray]:
    if len(segment) < _HEADER.size or not segment.startswith(_MAGIC):
        raise CorruptDataError("a segment has no header")
    _, n_docs, n_blocks, checksum = _HEADER.unpack_from(segment)
    sizes_start = _HEADER.size + n_docs * _DOCUMENT_DTYPE.itemsize
    blocks_start = sizes_start + 4 * n_blocks
    if zlib.crc32(segment[_HEADER.size : blocks_start]) != checksum:
        raise CorruptDataError("an index does not match its checksum")
    offsets = blocks_start + counts_to_offsets(
        np.frombuffer(segment, "<u4", n_blocks, sizes_start)
    )
    blocks = (segment[start:end] for start, end in pairwise(offsets))
    raw_blocks = chain.from_iterable(
        map(decode_blocks, batched(blocks, _BLOCKS_PER_BATCH))
    )
    documents = np.frombuffer(segment, _DOCUMENT_DTYPE, n_docs, _HEADER.size)
    return documents, np.concatenate(list(raw_blocks)).view(np.int32)


def _read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(entry["location"]) as file:
            segment = file.read_at(entry["n_bytes"], entry["offset"])
        try:
            documents, ids = _unpack_segment(segment)
        except CorruptDataError as error:
            raise CorruptDataError(
                f"{entry['location']} is damaged: {error}"
            ) from error
        offsets = counts_to_offsets(documents["n_ids"])
        rows = pa.record_batch(
            {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=~documents["has_id"]
                ),
                "start": entry["end"] - entry["n_ids"] + offsets[:-1],
                "token_ids": to_list_array(ids, offsets),
            }
        )
        yield from (
            rows[row_slice]
            for row_slice in bounded_slices(documents["n_ids"], SLICE_BYTES)
        )
