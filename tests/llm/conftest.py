"""Shared tokenizer fixtures for the LLM tests."""

import pytest

from sondeline.llm.vocabulary import Tokenizer


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.load()


@pytest.fixture(scope="session")
def tokens_of():
    """Return a reference encoder that tokenizes one text and appends the end-of-text token."""
    reference = Tokenizer.load()
    return lambda text: [
        *reference.encoding.encode_ordinary(text or ""),
        reference.end_of_text,
    ]
