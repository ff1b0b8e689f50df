"""Range coder that compresses blocks of token ids using an adaptive mix of three predictors.

Order 0 is the frequency of each id so far. Orders 1 and 2 predict the next id from the previous one
or two, each with a confidence. An id's probability is a weighted sum of the three, with weights
learned for each combination of confidences. Every block starts from a fresh model and stores two
checksums, so blocks can be written, read and verified independently.

A block is split into lanes, each with its own coder (Martin, "Range encoding", 1979). The lanes
share the model and advance in lockstep, one id per step, so a step is a few vectorized operations.
The model uses only integers, so decoding is deterministic across platforms.

Layout (little-endian): the header, a 16-bit word count per lane, the lanes' 32-bit words, and a
CRC-32 of all preceding bytes.
"""

from __future__ import annotations

import struct
from zlib import crc32

import numpy as np

from vivier.llm.batches import lengths_to_offsets

MAGIC = b"VRC1"
MAX_IDS = 1 << 19

# Fields: magic bytes, id count, max id + 1, and the CRC-32 of the ids as 32-bit words.
_HEADER = struct.Struct("<4sQII")
_LANE_LENGTH = 512

_FREQUENCY_BITS = 20
_WEIGHT_BITS = 10
_ORDER_2_BITS = 18
_CONFIDENCE_BITS = 3
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
_N_STATES = 2 << 2 * _CONFIDENCE_BITS
_WORD = 1 << 32


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


class _ContextPredictor:
    """Maps each context to a predicted next id and its confidence, packed into one integer."""

    def __init__(self, n_contexts: int) -> None:
        self._table = np.zeros(n_contexts, np.int32)

    def look(self, contexts: np.ndarray) -> None:
        self._contexts, self._entries = contexts, self._table.take(contexts)
        self.guess, self.confidence = (
            self._entries >> _CONFIDENCE_BITS,
            self._entries & _MAX_CONFIDENCE,
        )

    def learn(self, ids: np.ndarray) -> None:
        """Update confidence: +3 on a hit, -1 on a miss. A miss at zero replaces the prediction."""
        hit = self.guess == ids
        entries = (
            self._entries
            - 1
            + hit * np.minimum(4, _MAX_CONFIDENCE + 1 - self.confidence)
        )
        keep_guess = hit | (self.confidence > 0)
        self._table[self._contexts] = keep_guess * entries + ~keep_guess * (
            ids << _CONFIDENCE_BITS
        )


class _ProbabilityModel:
    """Partitions [0, 2 ** 30) into one interval per id, for each lane's next step.

    Intervals are in ascending id order. Each has a width of the id's frequency times the order-0
    weight. A predicted id also has that predictor's bonus prepended to its interval.
    """

    def __init__(self, vocab_size: int, n_lanes: int) -> None:
        self._counts = np.zeros(vocab_size, np.int64)
        self._uncounted = []
        self._orders = _ContextPredictor(vocab_size), _ContextPredictor(
            1 << _ORDER_2_BITS
        )
        self._last = self._before_last = np.zeros(n_lanes, np.int64)
        self._credit = np.tile([[4], [1], [1]], _N_STATES) << _WEIGHT_BITS
        self._step = 0
        self._set_frequencies()
        self._set_weights()

    def predict(self) -> None:
        order1, order2 = self._orders
        order1.look(self._last)
        order2.look(
            (self._before_last * 0x9E3779B1 >> 12) + self._last
            & (1 << _ORDER_2_BITS) - 1
        )
        state = order1.confidence << _CONFIDENCE_BITS | order2.confidence
        self._state = (2 * state + (order1.guess == order2.guess)).astype(np.intp)
        self._weight, *self._bonuses = (
            shares.take(self._state) for shares in self._shares
        )

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval start and width for each lane's id."""
        start = self._weight * self._starts.take(ids)
        width = self._weight * self._frequencies.take(ids)
        for predictor, bonus in zip(self._orders, self._bonuses, strict=True):
            start += bonus * (predictor.guess < ids)
            width += bonus * (predictor.guess == ids)
        return start, width

    def id_at(self, points: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains each lane's point.

        Subtracting the bonuses reduces this to an order-0 lookup.
        """
        (order1, order2), (bonus1, bonus2) = self._orders, self._bonuses
        order1_first = order1.guess <= order2.guess
        offset1 = (
            points
            - self._weight * self._starts.take(order1.guess)
            - bonus2 * ~order1_first
        )
        offset2 = (
            points
            - self._weight * self._starts.take(order2.guess)
            - bonus1 * order1_first
        )
        points = points - np.minimum(np.maximum(offset1, 0), bonus1)
        points -= np.minimum(np.maximum(offset2, 0), bonus2)
        if self._owners is None:
            self._owners = np.arange(len(self._counts), dtype=np.int32).repeat(
                self._frequencies
            )
        return self._owners.take(points // self._weight, mode="clip")

    def learn(self, ids: np.ndarray, width: np.ndarray) -> None:
        """Update the predictors every step, and weights and frequencies less often over time."""
        self._step += 1
        self._uncounted.append(ids)
        if self._step < 16 or self._step % 16 == 0:
            self._give_credit(ids, width)
            self._set_weights()
        if self._step.bit_count() == 1:
            self._counts += np.bincount(
                np.ravel(self._uncounted), minlength=len(self._counts)
            )
            self._uncounted = []
            self._set_frequencies()
        for predictor in self._orders:
            predictor.learn(ids)
        self._before_last, self._last = self._last, ids.astype(np.int64)

    def _give_credit(self, ids: np.ndarray, width: np.ndarray) -> None:
        """Credit each predictor with its share of the probability assigned to the observed ids."""
        bonuses = [
            b * (p.guess == ids)
            for p, b in zip(self._orders, self._bonuses, strict=True)
        ]
        self._credit -= self._credit >> 2
        for credit, mass in zip(
            self._credit, [width - sum(bonuses), *bonuses], strict=True
        ):
            share = (mass.astype(np.int64) << _WEIGHT_BITS) // width
            credit += np.bincount(self._state, share, _N_STATES).astype(np.int64)

    def _set_weights(self) -> None:
        weights = 1 + self._credit * ((1 << _WEIGHT_BITS) - 3) // self._credit.sum(
            axis=0
        )
        weights[1:] <<= _FREQUENCY_BITS
        self._shares = weights.astype(np.int32)

    def _set_frequencies(self) -> None:
        smoothed = 64 * self._counts + 1
        remaining_mass = (1 << _FREQUENCY_BITS) - len(smoothed)
        self._frequencies = (1 + smoothed * remaining_mass // smoothed.sum()).astype(
            np.int32
        )
        self._starts, self._owners = (
            lengths_to_offsets(self._frequencies).astype(np.int32),
            None,
        )


def _lane_shape(n_tokens: int) -> tuple[int, int]:
    """Return the number of lanes and the lane length."""
    return -(-n_tokens // _LANE_LENGTH), min(n_tokens, _LANE_LENGTH)


def encode_block(ids: np.ndarray) -> bytes:
    """Compress any number of token ids, each in the range [0, ``MAX_IDS``)."""
    vocab_size = int(ids.max(initial=0)) + 1
    if ids.min(initial=0) < 0 or vocab_size > MAX_IDS:
        raise ValueError(f"ids must be from 0 to below {MAX_IDS}")
    n_lanes, lane_length = _lane_shape(len(ids))
    ids_by_step = np.pad(ids.astype(np.int32), (0, n_lanes * lane_length - len(ids)))
    ids_by_step = ids_by_step.reshape(n_lanes, lane_length).T.copy()

    model = _ProbabilityModel(vocab_size, n_lanes)
    low = np.zeros(n_lanes, np.uint64)
    range_size = np.full(n_lanes, _WORD**2 - 1, np.uint64)
    # A step emits at most one word per lane. 64-bit entries let us propagate carries at the end.
    buffer = np.zeros(n_lanes * (lane_length + 2), np.uint64)
    lane_offsets = np.arange(n_lanes) * (lane_length + 2)
    cursor = lane_offsets.copy()
    for step_ids in ids_by_step:
        model.predict()
        start, width = model.interval(step_ids)
        model.learn(step_ids, width)
        range_size >>= _TOTAL_BITS
        increment = range_size * start.astype(np.uint64)
        low += increment
        buffer[cursor.take((low < increment).nonzero()[0]) - 1] += 1
        range_size *= width.astype(np.uint64)
        to_renorm = (range_size < _WORD).nonzero()[0]
        buffer[cursor.take(to_renorm)] = low.take(to_renorm) >> 32
        cursor[to_renorm] += 1
        low[to_renorm] <<= 32
        range_size[to_renorm] <<= 32
    buffer[cursor], buffer[cursor + 1] = np.divmod(low, _WORD)

    sizes = cursor + 2 - lane_offsets
    words = buffer.reshape(n_lanes, lane_length + 2)[
        np.arange(lane_length + 2) < sizes[:, None]
    ]
    while (carries := words >> 32).any():
        words &= _WORD - 1
        words[:-1] += carries[1:]
    header = _HEADER.pack(MAGIC, len(ids), vocab_size, crc32(ids.astype("<u4")))
    block = header + sizes.astype("<u2").tobytes() + words.astype("<u4").tobytes()
    return block + crc32(block).to_bytes(4, "little")


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into little-endian 32-bit ids, or raise :class:`CorruptBlockError`."""
    payload = block[:-4]
    checksum = int.from_bytes(block[-4:], "little")
    if not payload.startswith(MAGIC) or crc32(payload) != checksum:
        raise CorruptBlockError("the block's bytes do not match their checksum")
    _, n_tokens, vocab_size, ids_checksum = _HEADER.unpack_from(payload)
    n_lanes, lane_length = _lane_shape(n_tokens)
    sizes = np.frombuffer(payload, "<u2", n_lanes, _HEADER.size)
    words = np.frombuffer(payload, "<u4", offset=_HEADER.size + sizes.nbytes).astype(
        np.uint64
    )

    model = _ProbabilityModel(vocab_size, n_lanes)
    cursor = lengths_to_offsets(sizes)[:-1] + 2
    code = words[cursor - 2] << 32 | words[cursor - 1]
    range_size = np.full(n_lanes, _WORD**2 - 1, np.uint64)
    ids_by_step = np.empty((lane_length, n_lanes), np.int32)
    for step_ids in ids_by_step:
        model.predict()
        range_size >>= _TOTAL_BITS
        step_ids[:] = model.id_at((code // range_size).astype(np.int32))
        start, width = model.interval(step_ids)
        model.learn(step_ids, width)
        code -= range_size * start.astype(np.uint64)
        range_size *= width.astype(np.uint64)
        to_renorm = (range_size < _WORD).nonzero()[0]
        code[to_renorm] = code.take(to_renorm) << 32 | words.take(
            cursor.take(to_renorm), mode="clip"
        )
        cursor[to_renorm] += 1
        range_size[to_renorm] <<= 32

    ids = ids_by_step.T.astype("<u4", order="C").ravel()[:n_tokens]
    if crc32(ids) != ids_checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return ids
