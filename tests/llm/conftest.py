import os
from collections.abc import Callable
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from roostcast.llm.tokenizer import DEFAULT_TOKENIZER_FILE


@pytest.fixture(scope="session")
def encode() -> Callable[[str], list[int]]:
    """Return a reference encoder that gets token IDs directly from the tokenizers library."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    )
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
