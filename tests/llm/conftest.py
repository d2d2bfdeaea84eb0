"""Shared fixtures for the corpus tests."""

import pytest

from strongroom.llm.jobs import PACKING_TOKENIZER, STORAGE_TOKENIZER
from strongroom.llm.tokenizing import resolve_tokenizer_path


@pytest.fixture(scope="session")
def corpus_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def byte_tokenizer():
    return resolve_tokenizer_path(STORAGE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer():
    return resolve_tokenizer_path(PACKING_TOKENIZER)
