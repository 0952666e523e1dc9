"""Fixtures specific to the corpus tests."""

import os

import pytest


@pytest.fixture(scope="session")
def rank_files():
    """Directory of public tokenizer vocabularies. Skips if TOKENIZER_DIR is unset."""
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
