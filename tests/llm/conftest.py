"""Shared tokenizer fixtures."""

import pytest
import tokenizers

from rowtide.llm.queries import TRAINING_VOCABULARY
from rowtide.llm.vocabularies import Tokenizer, vocabulary_file


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer(vocabulary_file(TRAINING_VOCABULARY))


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes text to token ids using the ``tokenizers`` library directly."""
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        vocabulary_file(TRAINING_VOCABULARY)
    )
    reference_tokenizer.encode_special_tokens = True
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
