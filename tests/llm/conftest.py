import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from postsieve.llm.tokens import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def token_ids(tokenizer_dir):
    """Return a function that gets reference token IDs by encoding a whole text directly."""
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / DEFAULT_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
