"""Small test corpora. All words, names, numbers and credentials are synthetic."""

import random
from collections.abc import Iterable, Sequence
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

_SYLLABLES = "ka lo mi ten ra su ne dor vi pa el um".split()
_WORDS = [
    "".join(parts) for count in (1, 2, 3) for parts in product(_SYLLABLES, repeat=count)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(_WORDS) + 1)))

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "row key kept size digest text_key row_no spans ids new place tie shard slot count _salt"
).split() + ["odd.name"]


def generate_text(seed: object, num_words: int) -> str:
    """Generate text with Zipf-distributed word frequencies, as in natural language."""
    return " ".join(
        random.Random(str(seed)).choices(
            _WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words
        )
    )


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with newly generated ones."""
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


# Null, empty, blank and very long texts, null and duplicate IDs, and a duplicate row.
EDGE_CASE_ROWS = [
    (-5, None),
    (-4, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (-2, generate_text("very long", 400_000)),
    (-1, "Ünḯcödé \N{HOUSE BUILDING} 漢字 nul\0 it's <|endoftext|>  twice\n\n x"),
    (None, "a text without an id"),
    (None, "another text without an id"),
    (10**15, "the same row twice"),
    (10**15, "the same row twice"),
    (10**15, "the same id with other words"),
]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of IDs and texts, adding `lang`, `n_chars` and the conflicting columns."""
    df = make_df(spark, "doc_id bigint, text string", rows).repartition(partitions)
    conflicting_cols = [F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    n_chars = F.length("text").cast("long").alias("n_chars")
    return df.select("*", F.lit("en").alias("lang"), n_chars, *conflicting_cols)


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows in the same order as `comparison.collect_sorted`."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
