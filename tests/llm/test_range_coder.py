"""Test range coder round trips, compression at each context order, and corruption detection."""

from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from vivier.llm.range_coder import (
    MAX_IDS,
    CorruptBlockError,
    decode_block,
    encode_block,
)


def bits_per_id(ids: np.ndarray) -> float:
    block = encode_block(ids)
    assert np.array_equal(decode_block(block), ids)
    return 8 * len(block) / len(ids)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, MAX_IDS - 1), max_size=40))
def test_arbitrary_ids_round_trip(ids):
    assert decode_block(encode_block(np.array(ids, np.int64))).tolist() == ids


@pytest.mark.parametrize("count", [511, 512, 513, 40_000])
def test_handles_partially_filled_lanes(count):
    assert bits_per_id(np.random.default_rng(count).integers(0, 1024, count)) < 16


def test_order_0_approaches_entropy_of_independent_ids():
    probabilities = 1 / np.arange(1, 501)
    probabilities /= probabilities.sum()
    ids = np.random.default_rng(0).choice(500, 200_000, p=probabilities)
    assert bits_per_id(ids) < 1.05 * -(probabilities @ np.log2(probabilities))


def test_order_1_predicts_from_previous_id():
    first_ids = np.random.default_rng(1).integers(0, 256, 100_000)
    # Order 0 alone needs 9 bits per ID; with order 1, every second ID costs almost no bits.
    assert (
        bits_per_id(np.column_stack([first_ids, first_ids + 256]).ravel()) < 9 / 2 + 0.3
    )


def test_order_2_predicts_from_previous_two_ids():
    first_ids, second_ids = np.random.default_rng(2).integers(0, 16, (2, 70_000))
    ids = np.column_stack(
        [first_ids, second_ids + 16, (first_ids ^ second_ids) + 32]
    ).ravel()
    shuffled = ids.copy()
    shuffled[2::3] = np.roll(ids[2::3], 1)
    assert bits_per_id(ids) < bits_per_id(shuffled) - 1.3


def test_checksums_detect_corruption():
    block = encode_block(np.arange(2000) % 97)
    # The blocks are deliberately corrupted; the last has its outer checksum recomputed to match.
    bit_flipped = block[:60] + bytes([block[60] ^ 64]) + block[61:]
    with_valid_crc = bit_flipped[:-4] + crc32(bit_flipped[:-4]).to_bytes(4, "little")
    for corrupt_block in (b"", block[:-9], bit_flipped, with_valid_crc):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)


@pytest.mark.parametrize("unfit", [-1, MAX_IDS])
def test_rejects_out_of_range_ids(unfit):
    with pytest.raises(ValueError, match="ids must"):
        encode_block(np.array([unfit]))
