"""Fixtures for comparing token ids against the public reference tokenizer."""

import pytest
from tokenizers import Tokenizer

from txnsieve.llm.byte_bpe import DEFAULT_FILE, ByteBpe, tokenizer_file


@pytest.fixture(scope="session")
def token_ids():
    tokenizer = Tokenizer.from_file(tokenizer_file(DEFAULT_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def encoder():
    return ByteBpe()
