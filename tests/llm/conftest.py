"""Reference tokenizer fixtures backed by the Hugging Face `tokenizers` library."""

from collections.abc import Callable
from functools import cache

import pytest
from tokenizers import Tokenizer

from panelcast.llm.tokenizing import tokenizer_file


@pytest.fixture(scope="session")
def library_ids() -> Callable[[str, str | None], list[int]]:
    """Return a function that encodes a full text to token IDs using the named tokenizer file."""

    @cache
    def load_tokenizer(name: str) -> Tokenizer:
        tokenizer = Tokenizer.from_file(tokenizer_file(name))
        tokenizer.encode_special_tokens = True
        return tokenizer

    return (
        lambda name, text: load_tokenizer(name)
        .encode(text or "", add_special_tokens=False)
        .ids
    )
