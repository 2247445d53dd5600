"""Shared fixtures for the BPE vocabulary and its reference tokenizer from `tokenizers`."""

import os

import pytest
from tokenizers import Tokenizer

from channelmill.llm.bpe import DEFAULT_VOCABULARY, Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
