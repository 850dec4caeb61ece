"""Fixtures for the corpus operators."""

import pytest
from tokenizers import Tokenizer

from landfall.llm.tokens import load_tokenizer


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return load_tokenizer()
