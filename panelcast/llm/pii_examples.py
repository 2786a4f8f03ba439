"""Synthetic training sentences for fitting a PII detector without annotated text.

Each sentence embeds one value in filler text: either PII or a non-PII lookalike. Some values are
identifiable by format alone. Others, such as dates and plain digit strings, are PII only after a
context keyword, and not when that keyword is used in another sense. The detector has to learn this
distinction. No value belongs to a real person.
"""

import random
import re
import string
from collections.abc import Callable, Iterator
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelcast.llm.pii_candidates import (
    PII_KEYWORDS,
    NON_PII_KEYWORDS,
    WEAK_PII_KEYWORDS,
    NUMBER_WORDS,
    PRONOUNS,
    UNITS,
    iban_remainder,
    luhn_remainder,
)
from panelcast.llm.tasks import map_batches

_SCHEMA = "text string, spans array<struct<kind: string, start: long, end: long>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_EXAMPLES_PER_TASK = 4000

# (PII kind or None for non-PII, context preceding the value, value)
_Mention = tuple[str | None, str, str]

_DATE_FORMATS = "%Y-%m-%d|%d.%m.%Y|%d/%m/%Y|%m/%d/%y|%d-%m-%Y|%d %B %Y|%b %d, %Y".split(
    "|"
)
# Placeholders: # = digit, N = digit 2-9, H = four hex digits, W = word, L = uppercase letter.
_UNAMBIGUOUS_TEMPLATES = {
    "email": [
        "W.W [at] W [dot] com",
        "W(at)W.org",
        "W at W dot net",
        "W## @ W.de",
        "Wé@W.fr",
    ],
    "ip": ["2###:H:H:H:H:H:H:H", "2a0#:H::H", "2###:H:H::N", "fe80::H:H:H:H"],
    "phone": [
        "(N##) ###-####",
        "N##-###-####",
        "N##.###.####",
        "1-N##-###-####",
        "+N# ###/#######",
        "0N ## ## ## ##",
        "0N.##.##.##.##",
        "+1 (###) ###-####",
        "+N# ## #### ####",
        "0N# #### ####",
        "01## ### ####",
        "0N### ######",
        "01### ### ###",
        "(0N) #### ####",
        "0N0-####-####",
        "01N# #######",
    ],
    "national_id": [
        "1##-N#-N###",
        "3##-N#-###N",
        "5##-#N-N###",
        "LL ## ## ## B",
        "LL######C",
    ],
}
_AMBIGUOUS_TEMPLATES = {
    "card": ["4### #### #### ####", "5###############", "3###-######-#####"],
    "phone": [
        "N#########",
        "N##-####",
        "0N# #######",
        "0N##/######",
        "N## ### ####",
        "N## ## ## ##",
        "N## ### ###",
        "N#### #####",
    ],
    "national_id": [
        "N########",
        "N## ## ####",
        "########L",
        "N# ### ### ###",
        "1" + "#" * 14,
    ],
}
_NON_PII_TEMPLATES = [
    "W at W.com",
    "W at W.W.org",
    "W @ N.##",
    "W@N.#.#",
    "1#:##:##",
    "N:##:##",
    "add::face",
    "978-#-###-#####-#",
    "N.#.##",
    "N.##.####",
    "N## ### ### ###",
    "N.###.###",
    "19##-20##",
    "## ## ## ## ## ## ##",
    "#### #### #### #### #### ####",
    "19## 19## 20## 20##",
    "#####-####",
    "1############",
    "N#.#######",
    "W#########W",
    "HH####H########H",
    "AB##############",
    "N#.###.##.###",
    "1##.#.1##.##",
    "### ## ### # ####",
    "N###############",
    "+N #.###",
]
# Incidental numbers next to a value, such as a card's expiry date.
_ADJACENT_NUMBER_TEMPLATES = ["#", "##", "###", "20##", "0N/2#", "N#.##"]
# Text between a keyword and its value. P = pronoun, R = a word such as 'number'.
_CONNECTORS = [
    " ",
    ": ",
    "\n",
    ", ",
    " is ",
    " R ",
    " R: ",
    " R was ",
    " P on ",
    " P at ",
    " P: ",
]
_DATE_CONNECTORS = [" ", ": ", "\n", " on ", " is ", " date: ", " am ", " le ", " el "]
# Common words, mixed with random ones to generate filler text.
_FILLER_WORDS = (
    "the a and of to in that it for with as by from but not they we you she he when after about"
    " over than more new year said had have were will would there which some der die und mit von"
    " les des et pour dans los una por con is was on at her his my our"
).split()


def generate_synthetic_examples(
    spark: SparkSession, count: int = 16_000, seed: int = 1
) -> DataFrame:
    """Generate `count` rows of `text` and ground-truth `spans`, deterministic for a given seed."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rngs = (
                random.Random(f"{seed}:{row_id}") for row_id in batch["id"].to_pylist()
            )
            texts, spans = zip(*map(_generate_sentence, rngs))
            yield pa.record_batch(
                {"text": pa.array(texts), "spans": pa.array(spans, _SPANS_ARROW_TYPE)}
            )

    row_ids = spark.range(0, count, numPartitions=max(1, count // _EXAMPLES_PER_TASK))
    return map_batches(row_ids, generate_batches, _SCHEMA)


def _generate_sentence(draw: random.Random) -> tuple[str, list[tuple[str, int, int]]]:
    generators = [
        _generate_unambiguous_mention,
        _generate_unambiguous_mention,
        _generate_contextual_mention,
        _generate_contextual_mention,
        _generate_non_pii_mention,
        _generate_non_pii_mention,
        _generate_hard_negative,
    ]
    kind, context, value = draw.choice(generators)(draw)
    prefix = _generate_filler_text(draw, draw.randrange(8)) + draw.choice(
        [str, str.capitalize]
    )(context)
    suffix = draw.choice([" ", " ", ". ", ", ", "\n"]) + _generate_filler_text(
        draw, draw.randrange(5)
    )
    if not kind and draw.random() < 0.2:
        suffix = f" {draw.choice(UNITS)}{suffix}"
    if draw.random() < 0.15:
        prefix += _fill_template(draw.choice(_ADJACENT_NUMBER_TEMPLATES), draw) + " "
    if draw.random() < 0.15:
        suffix = (
            " " + _fill_template(draw.choice(_ADJACENT_NUMBER_TEMPLATES), draw) + suffix
        )
    return prefix + value + suffix, (
        [(kind, len(prefix), len(prefix) + len(value))] if kind else []
    )


def _generate_unambiguous_mention(draw: random.Random) -> _Mention:
    """Generate PII identifiable by format alone, with an adjacent, distant or absent keyword."""
    generators: dict[str, Callable[[random.Random], str]] = {
        "card": _generate_card_number,
        "iban": _generate_iban,
    }
    kind = draw.choice([*_UNAMBIGUOUS_TEMPLATES, *generators, "card", "phone", "phone"])
    value = (
        generators[kind](draw)
        if kind in generators
        else _fill_template(draw.choice(_UNAMBIGUOUS_TEMPLATES[kind]), draw)
    )
    keyword = draw.choice(PII_KEYWORDS[kind])
    adjacent_context = keyword + _fill_template(draw.choice(_CONNECTORS), draw)
    return (
        kind,
        draw.choice(
            [
                "",
                adjacent_context,
                f"{keyword} {_generate_filler_text(draw, draw.randint(1, 4))}",
            ]
        ),
        value,
    )


def _generate_contextual_mention(draw: random.Random) -> _Mention:
    """Generate a value that is PII only because of the preceding context."""
    kind = draw.choice([*_AMBIGUOUS_TEMPLATES, "birth_date"])
    keyword = draw.choice(PII_KEYWORDS[kind])
    connectors = _DATE_CONNECTORS if kind == "birth_date" else _CONNECTORS
    if keyword not in WEAK_PII_KEYWORDS:
        connectors = [*connectors, " in W on ", " W "]
    if kind == "phone" and draw.random() < 0.15:
        keyword = ""
        connectors = ["P R is ", "P R: ", "P R, "]
    return (
        kind,
        keyword + _fill_template(draw.choice(connectors), draw),
        _generate_ambiguous_value(kind, draw),
    )


def _generate_non_pii_mention(draw: random.Random) -> _Mention:
    """Generate a value that only resembles PII, optionally preceded by a non-PII keyword."""
    if draw.random() < 0.5:
        value = _fill_template(draw.choice(_NON_PII_TEMPLATES), draw)
    else:
        value = _generate_ambiguous_value(
            draw.choice([*_AMBIGUOUS_TEMPLATES, "birth_date"]), draw
        )
    if draw.random() < 0.5:
        return None, "", value
    if draw.random() < 0.2:
        value = _fill_template(
            draw.choice(["N##-###-####", "N##.###.####", "4##-N#-###N"]), draw
        )
    pronoun = _fill_template(draw.choice(["", "P "]), draw)
    connector = _fill_template(draw.choice(_CONNECTORS[:8]), draw)
    return None, pronoun + draw.choice(NON_PII_KEYWORDS) + connector, value


def _generate_hard_negative(draw: random.Random) -> _Mention:
    """Generate a non-PII number or date a few words after a keyword used in a non-PII sense."""
    kind = draw.choice([*_AMBIGUOUS_TEMPLATES, "birth_date"])
    keyword = draw.choice(
        [keyword for keyword in PII_KEYWORDS[kind] if keyword in WEAK_PII_KEYWORDS]
    )
    amount = str(draw.randrange(10**6, 10 ** draw.randint(7, 11)))
    value = (
        _generate_ambiguous_value(kind, draw)
        if kind == "birth_date" or draw.random() < 0.3
        else amount
    )
    return (
        None,
        f"{keyword} {_generate_word(draw)} {_generate_filler_text(draw, draw.randrange(3))}",
        value,
    )


def _generate_ambiguous_value(kind: str, draw: random.Random) -> str:
    if kind != "birth_date":
        return _fill_template(draw.choice(_AMBIGUOUS_TEMPLATES[kind]), draw)
    random_date = date(1925, 1, 1) + timedelta(draw.randrange(100 * 365))
    formatted = random_date.strftime(draw.choice(_DATE_FORMATS))
    return draw.choice([formatted, re.sub(r"\b0", "", formatted)])


def _generate_filler_text(draw: random.Random, num_words: int) -> str:
    """Generate `num_words` words, each followed by a space or a newline."""
    words = (
        draw.choice(_FILLER_WORDS) if draw.random() < 0.6 else _generate_word(draw)
        for _ in range(num_words)
    )
    return "".join(word + draw.choice("      \n") for word in words)


def _generate_card_number(draw: random.Random) -> str:
    digits = _fill_template(draw.choice(["4#", "5N", "60"]) + "#" * 13, draw)
    digits += str(-luhn_remainder(digits + "0") % 10)
    return _format_groups_of_four(digits, draw.choice(["", " ", "-", ".", "/"]))


def _generate_iban(draw: random.Random) -> str:
    country, length = draw.choice([("DE", 18), ("FR", 23), ("ES", 20), ("AT", 16)])
    account = _fill_template("#" * length, draw)
    check_digits = 98 - iban_remainder(f"{country}00{account}")
    return _format_groups_of_four(
        f"{country}{check_digits:02d}{account}", draw.choice(["", " "])
    )


def _format_groups_of_four(value: str, separator: str) -> str:
    return separator.join(value[start : start + 4] for start in range(0, len(value), 4))


def _fill_template(template: str, draw: random.Random) -> str:
    generators: dict[str, Callable[[], str]] = {
        "#": lambda: draw.choice(string.digits),
        "N": lambda: draw.choice(string.digits[2:]),
        "H": lambda: f"{draw.getrandbits(16):04x}",
        "W": lambda: _generate_word(draw),
        "L": lambda: draw.choice(string.ascii_uppercase),
        "P": lambda: draw.choice(PRONOUNS),
        "R": lambda: draw.choice(NUMBER_WORDS),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )


def _generate_word(draw: random.Random) -> str:
    return "".join(draw.choices(string.ascii_lowercase, k=draw.randint(3, 9)))
