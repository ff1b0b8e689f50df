"""Tokenization by pre-token, relying on byte-level BPE never merging across pre-token boundaries.

A corpus has far fewer distinct pre-tokens than words, so only those need to be tokenized. Texts are
split at the byte level, and only where the tokenizer is guaranteed to split too; the few segments
that it would split further are passed to it intact. The token IDs are therefore identical to those
from encoding the full text.
"""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from vivier.llm.batches import concat_ranges, lengths_to_offsets
from vivier.session import add_package_to_worker_path

# Texts are processed in slices of this size. Each slice needs about 30 times its size in memory.
SLICE_BYTES = 4 << 20

_CACHE_BYTES = 48 << 20
_LATIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# A byte-level vocabulary maps unprintable bytes to code points starting at 256.
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
_BYTE_TO_CODE_POINT = [
    256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte
    for byte in range(256)
]


def _build_boundary_table() -> np.ndarray:
    """Build a lookup table of pre-token boundaries, indexed by pairs of adjacent bytes.

    Bit 0 is set if a pre-token starts at the first byte, and bit 1 if one starts at the second.
    """
    table = np.zeros((256, 256), np.uint8)
    # The last byte of a whitespace run starts a pre-token, unless a special token or Unicode
    # whitespace may follow.
    table[list(b" \t\n")] = 1
    table[:, list(b" \t\n\v\f\r\x1c\x1d\x1e\x1f<\xc2\xe1\xe2\xe3")] = 0
    letters = [byte for byte in range(128) if chr(byte).isalpha()]
    table[np.ix_(letters, list(b".,;:!?#*$%&"))] = 2
    return table.ravel()


_BOUNDARY_TABLE = _build_boundary_table()


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Validate that a ``tokenizers`` file is safe for :func:`pre_tokenize`, then broadcast it."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_tokens = [
        token
        for token in config["added_tokens"]
        if not re.fullmatch(r"<[\w|/]+>", token["content"])
        or any(token[option] for option in ("lstrip", "rstrip", "single_word"))
    ]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or config["normalizer"]
        or config["model"].get("dropout")
        or unsupported_tokens
    ):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    add_package_to_worker_path(spark)
    return spark.sparkContext.broadcast(tokenizer_json)


@dataclass(frozen=True)
class PreTokenizedTexts:
    """Texts stored as dictionary-encoded pre-tokens.

    ``codes`` holds indices into ``distinct``, and the codes of text i begin at ``starts[i]``.
    """

    distinct: pa.StringArray
    codes: np.ndarray
    starts: np.ndarray


def pre_tokenize(texts: pa.Array) -> PreTokenizedTexts:
    """Split texts into pre-tokens. The input must not contain nulls."""
    texts = texts.cast(pa.string())
    _, offsets, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    data_buffer = data_buffer[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    data = np.frombuffer(data_buffer, np.uint8)
    boundary_flags = _BOUNDARY_TABLE[data[:-1].astype(np.uint16) << 8 | data[1:]]
    # Ignore byte pairs that span two texts.
    boundary_flags[offsets[(offsets > 0) & (offsets < len(data))] - 1] = 0
    is_start = np.zeros(len(data) + 1, np.uint8)
    is_start[: len(boundary_flags)] = boundary_flags & 1
    is_start[1 : len(boundary_flags) + 1] |= boundary_flags >> 1
    is_start[offsets] = 1
    bounds = np.flatnonzero(is_start.view(bool)).astype(np.int32)
    pre_tokens = pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), data_buffer
    )
    encoded = pre_tokens.dictionary_encode()
    return PreTokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(bounds, offsets)
    )


class Encoder:
    """A tokenizer with a size-bounded cache of previously encoded pre-tokens."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def count_pieces(self, pre_tokens: pa.Array) -> pa.Int64Array:
        """Return the number of tokens in each pre-token."""
        return pa.array(
            [len(token_ids) for token_ids in self._pieces(pre_tokens)], pa.int64()
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token IDs, with ``end_id`` after each text, and per-text lengths."""
        pre_tokenized = pre_tokenize(texts)
        id_lists, rows = self._look_up(pre_tokenized.distinct)
        lengths = id_lists.value_lengths().to_numpy()[rows][pre_tokenized.codes]
        indices = concat_ranges(
            id_lists.offsets.to_numpy()[rows][pre_tokenized.codes], lengths
        )
        offsets = lengths_to_offsets(lengths)[pre_tokenized.starts]
        return (
            np.insert(id_lists.values.to_numpy()[indices], offsets[1:], end_id),
            np.diff(offsets) + 1,
        )

    def _look_up(self, pre_tokens: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return an array of token ID lists and each distinct pre-token's row index in it."""
        input_indices = (
            pc.index_in(self._known, value_set=pre_tokens).fill_null(-1).to_numpy()
        )
        rows = np.full(len(pre_tokens), -1)
        rows[input_indices[input_indices >= 0]] = np.flatnonzero(input_indices >= 0)
        uncached = pre_tokens.filter(rows < 0)
        rows[rows < 0] = len(self._known) + np.arange(len(uncached))
        uncached_ids = pa.array(self._pieces(uncached), self._known_ids.type)
        id_lists = pa.concat_arrays([self._known_ids, uncached_ids])
        if self._known.nbytes + uncached.nbytes + id_lists.nbytes <= _CACHE_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, uncached]),
                id_lists,
            )
        return id_lists, rows

    def _pieces(self, pre_tokens: pa.Array):
        # Latin words need no further splitting; calling the model directly is over twice as fast.
        tokenize = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        word_mask = pc.match_substring_regex(pre_tokens, _LATIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        for text, is_latin_word in zip(
            pre_tokens.to_numpy(zero_copy_only=False), word_mask.tolist()
        ):
            if is_latin_word:
                byte_level_text = (
                    text.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                )
                yield [token.id for token in tokenize(byte_level_text)]
            else:
                yield encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=1)
def encoder_for(tokenizer_json: str) -> Encoder:
    """Return this worker's cached encoder, which is reused across tasks."""
    return Encoder(tokenizer_json)
