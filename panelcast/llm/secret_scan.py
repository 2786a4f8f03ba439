"""Credential detection using fixed rules and sliding-window Shannon entropy.

The rules match assignments to names such as `password`, access key ids and long hexadecimal
strings. The entropy scan adds secrets that have no keyword or known prefix. For each character
class, it slides a window over the long runs of that class, updating character counts incrementally.
A run is flagged if any window has entropy close to that of random text. The allow-list removes only
the matching substrings from a run, and never overrides a rule.
"""

import math
import re
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import batched

from panelcast.llm.spans import Span, filter_uncovered_spans

# Rule kind -> (pattern, capture group containing the secret, minimum secret length)
RULES = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        2,
        8,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
_RULE_PREFILTER_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]|AKIA|[0-9a-f]{32}"""
)


@dataclass(frozen=True)
class CharacterClass:
    """Flags runs of `characters` where any `window` has at least `min_bits` entropy per character.

    A run must also match every pattern in `mixture`, as nearly all random strings of the class do.
    """

    kind: str
    characters: str
    window: int
    min_bits: float
    mixture: tuple[str, ...]

    def looks_random(self, run: str) -> bool:
        """Return whether the run matches all `mixture` patterns and has a high-entropy window."""
        is_mixed = all(re.search(pattern, run) for pattern in self.mixture)
        return is_mixed and any(
            entropy >= self.min_bits for entropy in rolling_entropy(run, self.window)
        )


# Narrower classes come first. About 99% of random windows meet each threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", 24, 3.0, ("[0-9]", "[A-Fa-f]")),
    CharacterClass("entropy_base32", "A-Z2-7", 24, 3.5, ("[2-7]", "[A-Z]")),
    CharacterClass(
        "entropy_base64", "A-Za-z0-9+/_-", 20, 3.6, ("[0-9]|[a-z][A-Z]", "[A-Za-z]")
    ),
)

# High-entropy strings that aren't secrets. Matches are removed from a run before it is scanned.
ALLOWED_PATTERNS = (
    # Names, paths and slugs consisting only of words and short numbers
    r"^(?:[A-Z]?[a-z]{3,}+|[A-Z][a-z]{2}|[0-9]{1,8}+(?![0-9])|[/_-]"
    r"|(?<![A-Za-z0-9])(?:[A-Z]++|[A-Z]?[a-z]{1,2}+)[0-9]?(?![A-Za-z0-9]))++$",
    # UUIDs
    r"(?<![0-9A-Za-z])[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}(?![0-9A-Za-z])",
    # Integrity hashes of public files
    r"^sha(?:1|256|384|512)-[A-Za-z0-9+/]{1,86}",
    # Placeholders and sequential characters
    r"(?i:example|placeholder|changeme|xxxxxx|abcdefgh|01234567|12345678)",
)


@dataclass(frozen=True)
class SecretScanner:
    """A scanner for `spans.find_spans` and `spans.redact`; see those for edge-case row handling.

    Each rule's matches are leftmost and non-overlapping; those with too short a secret are dropped.
    An `assign` span includes the key name. An entropy span is added only if it covers new text.
    """

    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allowed_patterns: Sequence[str] = ALLOWED_PATTERNS
    allowed_values: Collection[str] = frozenset()

    @property
    def kinds(self) -> list[str]:
        """The span kinds, in tie-breaking order."""
        return [*RULES, *(char_class.kind for char_class in self.classes)]

    @property
    def hint(self) -> str:
        """A prefilter regex that matches every text containing a span."""
        run_patterns = (
            f"[{char_class.characters}]{{{char_class.window}}}"
            for char_class in self.classes
        )
        return "|".join([_RULE_PREFILTER_PATTERN, *run_patterns])

    def scan(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the secret spans found in each text."""
        return [self._spans(text) for text in texts]

    def _spans(self, text: str) -> list[Span]:
        rule_spans = [
            Span(kind, *match.span(), by_rule=True)
            for kind, (pattern, group, min_length) in RULES.items()
            for match in pattern.finditer(text)
            if len(match[group]) >= min_length
        ]
        return rule_spans + filter_uncovered_spans(
            text, rule_spans, self._random_runs(text)
        )

    def _random_runs(self, text: str) -> Iterator[Span]:
        for char_class in self.classes:
            for run in re.finditer(
                f"[{char_class.characters}]{{{char_class.window},}}", text
            ):
                for start, end in self._not_allowed(
                    text, *run.span(), char_class.window
                ):
                    if char_class.looks_random(text[start:end]):
                        yield Span(char_class.kind, start, end)

    def _not_allowed(
        self, text: str, start: int, end: int, min_length: int
    ) -> Iterator[tuple[int, int]]:
        """Yield the ranges of a run that remain after repeatedly removing allow-listed matches."""
        pending = [(start, end)]
        while pending:
            start, end = pending.pop()
            if (
                end - start < min_length
                or (segment := text[start:end]) in self.allowed_values
            ):
                continue
            for pattern in self.allowed_patterns:
                matches = (match for match in re.finditer(pattern, segment) if match[0])
                if boundaries := [
                    start + offset for match in matches for offset in match.span()
                ]:
                    pending += reversed(list(batched([start, *boundaries, end], 2)))
                    break
            else:
                yield start, end


def rolling_entropy(text: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window in bits per character, in O(1) per step.

    With counts c in a window of w characters, the entropy is log2(w) - sum(c log2 c) / w.
    """
    if len(text) < window:
        return
    terms = _entropy_terms(window)
    counts = Counter(text[:window])
    total = sum(terms[count] for count in counts.values())
    yield (terms[window] - total) / window
    for outgoing, incoming in zip(text, text[window:]):
        counts[outgoing] -= 1
        total += terms[counts[outgoing]] - terms[counts[outgoing] + 1]
        counts[incoming] += 1
        total += terms[counts[incoming]] - terms[counts[incoming] - 1]
        yield (terms[window] - total) / window


@cache
def _entropy_terms(window: int) -> list[float]:
    return [0.0, *(count * math.log2(count) for count in range(1, window + 1))]
