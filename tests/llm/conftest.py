from __future__ import annotations

import pytest

from frostline.llm.queries import BYTE_TOKENIZER, PIECE_MODEL, vocabulary_file


@pytest.fixture(scope="session")
def piece_model() -> str:
    return vocabulary_file(PIECE_MODEL)


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return vocabulary_file(BYTE_TOKENIZER)
