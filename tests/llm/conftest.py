import pytest

from wardline.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from wardline.llm.tokenizer import resolve_tokenizer_path


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return resolve_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return resolve_tokenizer_path(WORD_TOKENIZER)
