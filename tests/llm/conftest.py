"""Shared tokenizer fixtures for the corpus tests."""

import os

import pytest
from tokenizers import Tokenizer

from vivier.llm.pre_tokens import get_tokenizer_path
from vivier.llm.queries import TOKENIZER


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return get_tokenizer_path(TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(tokenizer_path):
    """Return a function that encodes a full text to reference token IDs with ``tokenizers``."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
