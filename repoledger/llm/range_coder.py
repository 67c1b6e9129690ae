"""An adaptive context-mixing range coder for blocks of token ids.

Three models predict the next id. Order 0 uses the id frequencies seen so far in the block. Orders 1
and 2 predict the id that last followed the same one or two ids. The predictions are mixed with
weights based on each model's hit count in the same mixing context, and the mixture drives an
arithmetic coder. Only integer arithmetic is used, so decoding is deterministic across machines.

Each block resets the models and stores a checksum of its ids, so it can be decoded and validated
independently. This also allows coding to be vectorized across blocks, with one array lane each.

A block consists of a header (id count, CRC-32 of the ids, alphabet size in bytes), the alphabet
(distinct ids, delta-encoded and deflated) and the range-coded payload. Integers are 32 bits wide.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Sequence

import numpy as np

from repoledger.llm.batches import bounded_slices, counts_to_offsets, concat_ranges

MAX_BLOCK_IDS = 1 << 14
"""Block length limit that keeps a mixture's total frequency below the coder's minimum range."""

MAX_TOKEN_ID = (1 << 24) - 1

_HEADER = struct.Struct("<III")
_WORD_BITS = 32
_MIN_RANGE_BITS = 30
_RANGE_BITS = _MIN_RANGE_BITS + _WORD_BITS

_ORDER_2_SLOTS = 1 << 12
_CONTEXT_MULTIPLIER = 2531
_N_MIXING_CONTEXTS = 32
_RECOUNT_INTERVAL = 1024
_SYMBOLS_PER_RECOUNT = 1 << 15
_INITIAL_WEIGHTS = (2, 1, 1)


class CorruptDataError(ValueError):
    """Raised when stored token ids fail checksum or format validation."""


def encode_blocks(blocks: Sequence[np.ndarray]) -> list[bytes]:
    """Compress blocks of 1 to :data:`MAX_BLOCK_IDS` ids each."""
    if not all(0 < len(block) <= MAX_BLOCK_IDS for block in blocks):
        raise ValueError(f"a block holds 1 to {MAX_BLOCK_IDS} ids")
    alphabets, symbols = _blocks_to_symbols(blocks)
    model = _ContextMixingModel(alphabets, symbols)
    low = np.zeros(len(blocks), np.uint64)
    width = np.full(len(blocks), 1 << _RANGE_BITS, np.uint64)
    emitted_lanes = []
    emitted_words = []
    lane_dtype = np.min_scalar_type(len(blocks))
    for step_symbols in symbols:
        unit = width // model.predict()
        start, size = model.observe(step_symbols)
        low += unit * start
        width = unit * size
        (renorm_lanes,) = (width < 1 << _MIN_RANGE_BITS).nonzero()
        renorm_low = low[renorm_lanes]
        emitted_lanes.append(renorm_lanes.astype(lane_dtype))
        emitted_words.append(renorm_low >> _MIN_RANGE_BITS)
        low[renorm_lanes] = (renorm_low & (1 << _MIN_RANGE_BITS) - 1) << _WORD_BITS
        width[renorm_lanes] <<= _WORD_BITS

    lanes = np.concatenate(emitted_lanes)
    words = np.concatenate(emitted_words)[np.argsort(lanes, kind="stable")]
    words_by_lane = np.split(
        words, np.cumsum(np.bincount(lanes, minlength=len(blocks)))[:-1]
    )
    return list(map(_pack_block, blocks, alphabets, words_by_lane, low.tolist()))


def decode_blocks(packed: Sequence[bytes]) -> list[np.ndarray]:
    """Decompress any subset of blocks, in any order. Raises :class:`CorruptDataError` on corruption."""
    lengths, checksums, alphabets, payloads = zip(
        *map(_unpack_block, packed), strict=True
    )
    words = np.concatenate(payloads, dtype=np.uint32)
    cursor = counts_to_offsets([len(payload) for payload in payloads])[:-1] + 2
    code = words[cursor - 2].astype(np.uint64) << _WORD_BITS | words[cursor - 1]
    width = np.full(len(packed), 1 << _RANGE_BITS, np.uint64)
    symbols = np.empty((max(lengths), len(packed)), np.uint16)
    model = _ContextMixingModel(alphabets, symbols)
    for step_symbols in symbols:
        unit = width // model.predict()
        step_symbols[:] = model.symbols_at(code // unit)
        start, size = model.observe(step_symbols)
        code -= unit * start
        width = unit * size
        (renorm_lanes,) = (width < 1 << _MIN_RANGE_BITS).nonzero()
        read_offsets = cursor[renorm_lanes]
        code[renorm_lanes] = code[renorm_lanes] << _WORD_BITS | words.take(
            read_offsets, mode="clip"
        )
        cursor[renorm_lanes] = read_offsets + 1
        width[renorm_lanes] <<= _WORD_BITS

    lanes = zip(alphabets, _tiled_transpose(symbols), lengths, strict=True)
    blocks = [alphabet.take(lane[:length]) for alphabet, lane, length in lanes]
    for block_index, (block, checksum) in enumerate(
        zip(blocks, checksums, strict=True)
    ):
        if zlib.crc32(block) != checksum:
            raise CorruptDataError(f"block {block_index} does not match its checksum")
    return blocks


class _ContextMixingModel:
    """Model state for all lanes. ``history`` must contain the symbols of all observed steps.

    A symbol's frequency is its count times the order-0 weight, plus a boost from each higher order
    that predicts it. Arrays with two rows correspond to orders 1 and 2.

    Each symbol of each lane has four consecutive entries in a shared table: its order-1 slot, its
    exclusive cumulative count, its own count, and padding. The index of the first entry is the
    symbol's address. A slot stores the predicted address, with the hit history of its last two
    predictions in the two low bits. The order-2 slots come after the symbol entries. Weights are
    laid out by order, then mixing context, then lane.
    """

    def __init__(self, alphabets: Sequence[np.ndarray], history: np.ndarray) -> None:
        self._sizes = np.array([len(alphabet) for alphabet in alphabets], np.int32)
        lanes = np.arange(len(alphabets), dtype=np.int32)
        n_symbols = int(self._sizes.sum())
        self._first_symbols = counts_to_offsets(self._sizes)[:-1]
        self._bases = (4 * self._first_symbols).astype(np.int32)
        self._table = np.append(
            self._bases.repeat(4 * self._sizes), self._bases.repeat(_ORDER_2_SLOTS)
        )
        self._below, self._count = self._table[1:], self._table[2:]
        self._order_2_tables = 4 * n_symbols + lanes * _ORDER_2_SLOTS
        self._contexts = np.stack([self._bases, self._order_2_tables], dtype=np.int64)
        self._previous = np.zeros_like(lanes)
        self._lanes = lanes
        order_stride = _N_MIXING_CONTEXTS * len(lanes)
        self._weights = np.array(_INITIAL_WEIGHTS, np.int32).repeat(order_stride)
        self._weights_by_order = np.split(self._weights, len(_INITIAL_WEIGHTS))
        orders = np.array([[1], [2]], np.int32).repeat(len(lanes), axis=1)
        self._order_offsets = orders * order_stride
        self._record_strides = len(lanes) << 2 * orders - 1
        self._local_symbols = concat_ranges(np.zeros_like(lanes), self._sizes).astype(
            np.uint16
        )
        self._history = history
        self._step = 0
        self._counted = 0
        self._counts = np.ones(n_symbols, np.int64)
        self._recount()

    def predict(self) -> np.ndarray:
        """Mix the three predictions for the next step and return each lane's total frequency."""
        slots = self._table.take(self._contexts)
        self._records = slots & 3
        self._guesses = predictions = slots - self._records
        mixing_contexts = (
            np.sign(predictions[0] ^ predictions[1]) * len(self._lanes) + self._lanes
        )
        mixing_contexts += _sum_orders(self._records * self._record_strides)
        self._situations = mixing_contexts = mixing_contexts.astype(np.int64)
        self._scale, weight_1, weight_2 = (
            weights[mixing_contexts] for weights in self._weights_by_order
        )
        self._boosts = np.array([weight_1 * self._totals, weight_2 * self._totals])
        return (self._scale * self._totals + _sum_orders(self._boosts)).astype(
            np.uint64
        )

    def symbols_at(self, points: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains each lane's point.

        Subtracting the boosts reduces this to a lookup in the order-0 counts.
        """
        if self._by_count is None:
            self._by_count = self._local_symbols.repeat(self._counts)
        points = points.astype(np.int32)
        cum_counts = self._below.take(self._guesses)
        start_1 = self._scale * cum_counts[0]
        start_2 = self._scale * cum_counts[1]
        start_1 += self._boosts[1] & _negative_mask(start_2 - start_1)
        for start, boost in ((start_1, self._boosts[0]), (start_2, self._boosts[1])):
            points = np.minimum(points, np.maximum(start, points - boost))
        # Clamp to the lane. Only a corrupt or fully decoded block can point out of bounds.
        lookup_offsets = np.minimum(
            points.view(np.uint32) // self._scale.view(np.uint32), self._last_points
        )
        return self._by_count[self._lane_starts + lookup_offsets.astype(np.int64)]

    def observe(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each symbol's interval in the mixture, and update the model."""
        symbols = symbols.astype(np.int32)
        address = 4 * symbols + self._bases
        address_by_order = np.array([address, address])
        hit_mask = _negative_mask((self._guesses ^ address_by_order) - 1)
        slots = address_by_order | self._records + self._records - hit_mask & 3
        self._table[self._contexts.ravel()] = slots.ravel()
        # Increment the weight of the highest order that predicted correctly, falling back to order 0.
        hit_offsets = hit_mask & self._order_offsets
        self._weights[
            self._situations + np.maximum(hit_offsets[0], hit_offsets[1])
        ] += 1
        self._contexts[0] = address
        self._contexts[1] = self._order_2_tables + (
            self._previous + symbols & _ORDER_2_SLOTS - 1
        )
        self._previous = symbols * _CONTEXT_MULTIPLIER

        start = _sum_orders(
            self._boosts & _negative_mask(self._guesses - address_by_order)
        )
        start += self._scale * self._below[self._contexts[0]]
        size = (
            _sum_orders(self._boosts & hit_mask)
            + self._scale * self._count[self._contexts[0]]
        )
        self._step += 1
        if self._step - self._counted >= min(self._counted + 64, _RECOUNT_INTERVAL):
            self._recount()
        return start.astype(np.uint64), size.astype(np.uint64)

    def _recount(self) -> None:
        """Update the order-0 counts. Updates are batched because each one scans all the alphabets."""
        for lanes in bounded_slices(self._sizes, _SYMBOLS_PER_RECOUNT):
            offsets = counts_to_offsets(self._sizes[lanes])
            span = slice(
                self._first_symbols[lanes.start],
                self._first_symbols[lanes.start] + offsets[-1],
            )
            new_symbols = (
                self._history[self._counted : self._step, lanes] + offsets[:-1]
            )
            counts = self._counts[span]
            counts += np.bincount(new_symbols.ravel(), minlength=offsets[-1])
            cum_counts = np.cumsum(counts) - counts
            self._below[::4][span] = cum_counts - cum_counts[offsets[:-1]].repeat(
                self._sizes[lanes]
            )
            self._count[::4][span] = counts
        self._counted, self._totals = self._step, self._sizes + self._step
        self._lane_starts, self._by_count = counts_to_offsets(self._totals)[:-1], None
        self._last_points = (self._totals - 1).view(np.uint32)


def _negative_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask with all bits set for negative values, avoiding the casts a boolean mask needs."""
    return values >> 31


def _sum_orders(by_order: np.ndarray) -> np.ndarray:
    return by_order[0] + by_order[1]


def _blocks_to_symbols(
    blocks: Sequence[np.ndarray],
) -> tuple[list[np.ndarray], np.ndarray]:
    """Dictionary-encode each block, returning the alphabets and a (steps, lanes) matrix of indices."""
    symbols = np.zeros((len(blocks), max(map(len, blocks))), np.uint16)
    alphabets = []
    id_to_symbol = np.empty(MAX_TOKEN_ID + 1, np.uint16)
    for lane, block in zip(symbols, blocks, strict=True):
        sorted_ids = np.sort(block)
        if sorted_ids[0] < 0 or sorted_ids[-1] > MAX_TOKEN_ID:
            raise ValueError(f"token ids must lie between 0 and {MAX_TOKEN_ID}")
        alphabets.append(sorted_ids[np.append(True, sorted_ids[1:] != sorted_ids[:-1])])
        id_to_symbol[alphabets[-1]] = np.arange(len(alphabets[-1]))
        lane[: len(block)] = id_to_symbol.take(block)
    return alphabets, _tiled_transpose(symbols)


def _tiled_transpose(matrix: np.ndarray, tile_rows: int = 32) -> np.ndarray:
    """Return a contiguous transpose, copied in tiles that fit in the CPU cache."""
    result = np.empty(matrix.shape[::-1], matrix.dtype)
    for row in range(0, len(matrix), tile_rows):
        result[:, row : row + tile_rows] = matrix[row : row + tile_rows].T
    return result


def _pack_block(
    block: np.ndarray, alphabet: np.ndarray, words: np.ndarray, low: int
) -> bytes:
    def to_int(digits: np.ndarray) -> int:
        return int.from_bytes(digits.astype(">u4").tobytes())

    # An emitted word may have overflowed, so propagate its carry to the previous word.
    payload = (
        to_int(words) + (to_int(words >> _WORD_BITS) << _WORD_BITS) << _RANGE_BITS
    ) + low
    deltas = np.diff(alphabet, prepend=0).astype("<u4")
    compressed_alphabet = zlib.compress(
        deltas.view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )
    header = _HEADER.pack(
        len(block), zlib.crc32(block.astype("<u4")), len(compressed_alphabet)
    )
    return header + compressed_alphabet + payload.to_bytes(4 * (len(words) + 2))


def _unpack_block(packed: bytes) -> tuple[int, int, np.ndarray, np.ndarray]:
    try:
        length, checksum, n_alphabet_bytes = _HEADER.unpack_from(packed)
        payload_start = _HEADER.size + n_alphabet_bytes
        byte_planes = np.frombuffer(
            zlib.decompress(packed[_HEADER.size : payload_start]), np.uint8
        )
        alphabet = np.frombuffer(byte_planes.reshape(4, -1).T.tobytes(), "<u4").cumsum(
            dtype="<u4"
        )
        payload = np.frombuffer(packed, ">u4", offset=payload_start)
    except (struct.error, zlib.error, ValueError) as error:
        raise CorruptDataError(f"a block cannot be read: {error}") from error
    if not 0 < len(alphabet) <= length <= MAX_BLOCK_IDS or len(payload) < 2:
        raise CorruptDataError("a block has an impossible length")
    return length, checksum, alphabet, payload
