"""Fixtures for the training-data operators."""

import pytest

from runledger.llm.encoding import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def ids_of(vocabulary):
    """Encode a full text directly with the tokenizer library to get reference token ids."""
    tokenizer = vocabulary.tokenizer()
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
