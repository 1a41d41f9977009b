from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from rulepress.llm.bpe import BytePairModel, get_tokenizer_path
from rulepress.llm.queries import BYTE_TOKENIZER


@pytest.fixture(scope="session")
def byte_model() -> BytePairModel:
    return BytePairModel(get_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder that uses the ``tokenizers`` library with the same vocabulary."""
    reference = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    return lambda text: reference.encode(text or "", add_special_tokens=False).ids
