"""Pre-tokenization consistent with the Unicode tables used by tokenizer libraries.

The `regex` module is fastest, but it may recognize letters and digits that are newer than those
tables. The rare texts containing such a character fall back to the `tokenizers` regex engine.
"""

import sys
from functools import cache
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex
from tokenizers.normalizers import Replace
from tokenizers.pre_tokenizers import Split


class PreTokenizer:
    """Splits texts into the matches of a pattern, which must have no capturing groups."""

    def __init__(self, pattern: str) -> None:
        self._fast = regex.compile(pattern)
        self._exact = Split(Regex(pattern), "removed", invert=True)
        self._disputed = _find_regex_engine_mismatches()

    def split(self, texts: pa.Array) -> list[pa.Array]:
        """Return the pre-tokens of each text as bytes. Texts must be non-null."""
        return [
            pa.array(self._matches(text, needs_fallback), pa.binary())
            for text, needs_fallback in zip(texts.to_pylist(), self._in_doubt(texts))
        ]

    def _in_doubt(self, texts: pa.Array) -> list[bool]:
        if not self._disputed:
            return [False] * len(texts)
        return pc.match_substring_regex(texts, f"[{self._disputed}]").to_pylist()

    def _matches(self, text: str, needs_fallback: bool) -> list[str]:
        if needs_fallback:
            return [match for match, _ in self._exact.pre_tokenize_str(text)]
        return self._fast.findall(text)


@cache
def _find_regex_engine_mismatches() -> str:
    """Return the characters that only one of the two engines classifies as a letter or a digit."""
    all_chars = "".join(
        map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    )
    mismatches: set[str] = set()
    for negated_class in (r"\P{L}+", r"\P{N}+"):
        class_chars = Replace(Regex(negated_class), "").normalize_str(all_chars)
        mismatches |= set(class_chars) ^ set(regex.sub(negated_class, "", all_chars))
    return "".join(sorted(mismatches))
