"""Candidate generation and feature extraction for PII detection.

Fixed rules match the formats that are always treated as PII. Candidate generators favour recall:
they produce many more spans, which may overlap and are mostly false positives.
"""

import ipaddress
from collections.abc import Iterator
from itertools import takewhile

import regex

from panelcast.llm.spans import Span

RULE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*RULE_KINDS, "national_id", "iban", "birth_date")

# Matches every text that contains a candidate.
PREFILTER_PATTERN = r"[0-9@]|[\[({] ?(?i:at|dot) ?[\])}]| (?i:at|dot) |:[A-Fa-f]*:"

# (*SKIP) resumes the search after a run that failed to match. No match can start inside such a run,
# and retrying from each of its characters would take quadratic time.
_RULE_PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9]++)++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_AT_PATTERN = r"(?: ?@ ?| ?[\[({] ?at ?[\])}] ?| at )"
_DOT_PATTERN = r"(?:\.| ?[\[({] ?dot ?[\])}] ?| dot )"
_MONTH_PATTERN = r"(?:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)[a-z]{0,6}\.?"
_EMAIL_PATTERN = regex.compile(
    rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+(?:{_DOT_PATTERN}\w{{1,64}}+){{0,2}}"
    rf"{_AT_PATTERN}[\w-]{{1,63}}+(?:{_DOT_PATTERN}[\w-]{{1,63}}+){{1,4}}",
    regex.IGNORECASE,
)
_CANDIDATE_PATTERNS = [
    (kind, regex.compile(pattern, regex.IGNORECASE))
    for kind, pattern in [
        ("ip", r"(?<![\w:])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}(?![\w:])"),
        (
            "iban",
            r"(?-i:\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b)",
        ),
        (
            "national_id",
            r"(?-i:\b(?:[A-Z]{2}(?: ?[0-9]{2}){3} ?[A-D]|[0-9]{8}-?[A-Z])\b)",
        ),
        ("birth_date", r"(?<![0-9])[0-9]{1,4}([./-])[0-9]{1,2}\1[0-9]{1,4}(?![0-9])"),
        (
            "birth_date",
            rf"\b(?:[0-9]{{1,2}} {_MONTH_PATTERN}|{_MONTH_PATTERN} [0-9]{{1,2}},?) [0-9]{{4}}\b",
        ),
    ]
]
# Generators search only around required anchors, within a radius that covers the longest candidate.
_EMAIL_ANCHOR_PATTERN = regex.compile(
    rf"(?:@|[aA](?<=[ \[({{].)[tT][ \])}}])[ \])}}]{{0,2}}[\w-]{{1,63}}+(?i:(?={_DOT_PATTERN}))"
)
_EMAIL_SEARCH_RADIUS = 320
_DIGITS_OR_COLONS_PATTERN = regex.compile(r"[0-9:]++")
_NUMBER_SEARCH_RADIUS = 48

_DIGIT_GROUP_PATTERN = regex.compile(r"\([0-9]++\)|\+?[0-9]++")
_NUMBER_PATTERN = regex.compile(
    rf"(?:{_DIGIT_GROUP_PATTERN.pattern})(?:[ ./-]?(?:{_DIGIT_GROUP_PATTERN.pattern}))*+"
)
# Valid digit counts for each numeric kind, and the maximum number of digit groups per candidate.
_DIGIT_COUNTS = {
    "card": range(13, 20),
    "phone": range(7, 16),
    "national_id": (9, 11, 15),
}
_MAX_DIGIT_GROUPS = 7

# Context keywords for each PII kind, in English, German, French and Spanish.
PII_KEYWORDS = {
    "email": "email mail contact write schreiben courriel écrire correo escribe".split(),
    "ip": "ip ipv address client host login adresse dirección".split(),
    "card": "card visa mastercard amex credit kreditkarte karte carte tarjeta".split(),
    "phone": (
        "phone telephone tel call ring dial text reach contact mobile cell fax whatsapp telefon"
        " telefonnummer handy handynummer téléphone portable joindre appelez teléfono móvil llame"
    ).split(),
    "national_id": (
        "ssn social security insurance taxpayer passport ausweis steuer sécu sociale dni"
    ).split(),
    "iban": "iban account bank konto compte cuenta".split(),
    "birth_date": (
        "born birth birthday dob geboren geburtsdatum né née naissance nacido nacida nacimiento"
    ).split(),
}
# Keywords that are also common words. They indicate PII only if directly linked to the value.
WEAK_PII_KEYWORDS = (
    "card credit karte carte phone telephone call ring text reach contact mobile cell portable"
    " social sociale security insurance passport steuer birth naissance nacimiento"
).split()
# Keywords that indicate non-personal numbers and addresses.
NON_PII_KEYWORDS = (
    "order invoice serial isbn version build part model item tracking ticket total price page"
    " published released updated population website visit bestellung rechnung commande facture"
    " pedido factura"
).split()
# Pronouns, words for "number" and other linking words allowed between a keyword and its value.
PRONOUNS = "my me your his him her our us their them s mein meine mich ihre mon ma son mi su".split()
NUMBER_WORDS = "number no nr id nummer numéro número".split()
_LINKING_WORDS = {
    *PRONOUNS,
    *NUMBER_WORDS,
    *"is was on at as to date ist lautet am unter est le au es el al".split(),
}
# Units that mark the preceding number as a quantity.
UNITS = (
    "people users views visitors units copies points bytes metres meters miles tons times dollars"
    " euros pounds einwohner besucher euro habitants visiteurs personnes habitantes personas"
).split()

_SENTENCE_END_PATTERN = regex.compile(r"[.!?]\s+(?=\p{Lu})")
_WORD_PATTERN = regex.compile(r"\p{L}+")
_DIGITS_PATTERN = regex.compile(r"[0-9]+")
_OBFUSCATION_PATTERN = regex.compile(
    r"[\[({] ?(?:at|dot) ?[\])}]| dot |@", regex.IGNORECASE
)
_CONTEXT_CHARS = 48
_MAX_KEYWORD_DISTANCE = 9

FEATURES = (
    *KINDS,
    *"length digits letters groups first_group last_group longest_group".split(),
    *"spaces dots dashes brackets opening well_formed".split(),
    *"joined_left joined_right own_cue other_cue harmless_cue cue_after".split(),
    *"cue_is_loose cue_leads_here person own_number unit_after currency_before".split(),
)


def rule_spans(text: str) -> list[Span]:
    """Return each rule's leftmost non-overlapping matches, dropping those that fail validation."""
    return [
        Span(kind, *match.span(), by_rule=True)
        for kind, pattern in _RULE_PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if _passes_rule(kind, match[0])
    ]


def generate_candidates(text: str) -> Iterator[Span]:
    """Yield candidate PII spans. Every run of consecutive digit groups is tried as a number."""
    for window in _surroundings(text, _EMAIL_ANCHOR_PATTERN, _EMAIL_SEARCH_RADIUS):
        yield from (
            Span("email", *match.span())
            for match in _EMAIL_PATTERN.finditer(text, *window)
        )
    for window in _surroundings(text, _DIGITS_OR_COLONS_PATTERN, _NUMBER_SEARCH_RADIUS):
        for kind, pattern in _CANDIDATE_PATTERNS:
            yield from (
                Span(kind, *match.span()) for match in pattern.finditer(text, *window)
            )
        yield from _generate_numeric_candidates(text, *window)


def _surroundings(
    text: str, anchor: regex.Pattern, radius: int
) -> Iterator[tuple[int, int]]:
    """Yield merged (start, end) windows extending `radius` characters around `anchor` matches."""
    start = end = 0
    for match in anchor.finditer(text):
        if match.start() - radius > end:
            if end:
                yield start, end
            start = match.start() - radius
        end = match.end() + radius
    if end:
        yield start, end


def _generate_numeric_candidates(text: str, start: int, end: int) -> Iterator[Span]:
    for number in _NUMBER_PATTERN.finditer(text, start, end):
        groups = list(_DIGIT_GROUP_PATTERN.finditer(text, *number.span()))
        for i, first in enumerate(groups):
            num_digits = 0
            for last in groups[i : i + _MAX_DIGIT_GROUPS]:
                num_digits += len(last[0].strip("+()"))
                kinds = (
                    kind
                    for kind, counts in _DIGIT_COUNTS.items()
                    if num_digits in counts
                )
                yield from (Span(kind, first.start(), last.end()) for kind in kinds)


def extract_features(text: str, span: Span) -> list[float]:
    """Return a candidate's kind, format and context features, in `FEATURES` order."""
    value = text[span.start : span.end]
    left_context = _SENTENCE_END_PATTERN.split(
        text[max(0, span.start - _CONTEXT_CHARS) : span.start]
    )[-1]
    right_context = text[span.end : span.end + _CONTEXT_CHARS]
    group_lengths = [len(group) for group in _DIGITS_PATTERN.findall(value)] or [0]
    left_words_reversed = _WORD_PATTERN.findall(left_context.lower())[::-1]
    distances = {
        kind: _keyword_distance(left_words_reversed, keywords)
        for kind, keywords in PII_KEYWORDS.items()
    }
    keyword_distance = distances.pop(span.kind)
    right_words = _WORD_PATTERN.findall(right_context.lower())
    keyword = (
        left_words_reversed[keyword_distance]
        if keyword_distance < _MAX_KEYWORD_DISTANCE
        else None
    )
    linking_words = set(takewhile(_LINKING_WORDS.__contains__, left_words_reversed))
    return [
        *(kind == span.kind for kind in KINDS),
        len(value),
        sum(group_lengths),
        sum(map(str.isalpha, value)),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        max(group_lengths),
        *map(value.count, " .-("),
        "+(0".find(value[0]),
        _is_well_formed(span.kind, value),
        _adjacency_score(left_context[:-3:-1]),
        _adjacency_score(right_context[:2]),
        keyword_distance,
        min(distances.values()),
        _keyword_distance(left_words_reversed, NON_PII_KEYWORDS),
        _keyword_distance(right_words, PII_KEYWORDS[span.kind]),
        keyword in WEAK_PII_KEYWORDS,
        bool(keyword)
        and linking_words.issuperset(left_words_reversed[:keyword_distance]),
        _keyword_distance(left_words_reversed, PRONOUNS),
        not (
            linking_words.isdisjoint(PRONOUNS) or linking_words.isdisjoint(NUMBER_WORDS)
        ),
        _keyword_distance(right_words, UNITS),
        left_context.rstrip().endswith(tuple("$€£")),
    ]


def luhn_remainder(digits: str) -> int:
    """Return the Luhn sum of a card number modulo 10, which is 0 for a valid number."""
    values = list(map(int, reversed(digits)))
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10


def iban_remainder(iban: str) -> int:
    """Return the ISO 7064 mod-97 remainder of an IBAN without spaces, which is 1 if it is valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _passes_rule(kind: str, value: str) -> bool:
    if kind == "ip":
        octets = [octet.lstrip("0") for octet in value.split(".")]
        return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    digits = "".join(_DIGITS_PATTERN.findall(value))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn_remainder(digits) == 0
    return kind == "email" or 9 <= len(digits) <= 15


# Common formats for each numeric kind.
_FORMAT_PATTERNS = {
    "card": regex.compile(r"[2-6]\d{3}(?:(?:\D?\d{4}){3}|\D?\d{6}\D?\d{5})"),
    "phone": regex.compile(
        r"(?:1[ .-])?(?:\([2-9]\d\d\) ?|[2-9]\d\d[.-])\d{3}[ .-]\d{4}"
        r"|0[1-9](?:[ .]\d\d){4}|\+.{10,}"
        r"|(?:0[1-9]\d{0,3}[ /-]|\(0[1-9]\d{0,3}\) ?)\d{3,5}[ -]?\d{3,4}"
    ),
    "national_id": regex.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"),
    "birth_date": regex.compile(r"(?:19|20)\d\d\D.*|.*\D(?:19|20)\d\d"),
}


def _is_well_formed(kind: str, value: str) -> bool:
    """Check that a candidate has a common format for its kind and, if applicable, a valid checksum."""
    if kind == "email":
        return bool(_OBFUSCATION_PATTERN.search(value)) and value[-2:].isalpha()
    if kind == "iban":
        return iban_remainder(value.replace(" ", "")) == 1
    if kind == "ip":
        try:
            return not ipaddress.IPv6Address(value).is_reserved
        except ValueError:
            return False
    return bool(_FORMAT_PATTERNS[kind].fullmatch(value)) and (
        kind != "card" or _passes_rule(kind, value)
    )


def _adjacency_score(adjacent_chars: str) -> int:
    """Score the two characters on one side of a span, given nearest first.

    Return 3 for an adjacent alphanumeric character, 2 for a number separated by a symbol, 1 for a
    number separated by whitespace, and 0 otherwise.
    """
    if adjacent_chars[:1].isalnum():
        return 3
    if adjacent_chars[1:].isdigit() or adjacent_chars[1:] in ("(", ")"):
        return 1 if adjacent_chars[0].isspace() else 2
    return 0


def _keyword_distance(words: list[str], keywords: list[str]) -> int:
    return next(
        (i for i, word in enumerate(words[:_MAX_KEYWORD_DISTANCE]) if word in keywords),
        _MAX_KEYWORD_DISTANCE,
    )
