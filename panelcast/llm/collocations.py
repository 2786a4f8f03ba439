"""Mine the top collocations per language using best-first branch and bound over phrase prefixes.

Given a phrase that occurs a times among n words, split it into a prefix that occurs l times and a
suffix that occurs r times. The split scores floor(1000 * a * n / (l * r)): the ratio of observed to
expected co-occurrence (lift), in thousandths. A phrase's score is the minimum over its splits.

The suffix occurs wherever the phrase does, so r >= a, and no extension of a phrase can score above
1000 * n / l, where l is the count of any of its prefixes. The first word's count gives the tightest
of these upper bounds, and every extension inherits it.

The frontier starts with the frequent words. Each iteration takes the branches with the highest
bounds, extends them word by word while they remain frequent, and scores the results. A language's
threshold is the lowest score in its current top k. Branches whose bound is below the threshold are
pruned; those that could tie are kept. The search ends when the frontier is empty.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.phrase_counts import MAX_FILTER_BYTES, WordCorpus
from panelcast.operators.ordering import top_per_group
from panelcast.operators.skew import salted_join
from panelcast.sources.scratch import materialize_parquet
from panelcast.sources.summaries import build_summary_table

_METRIC_COLUMNS = ["a", "l", "r", "n", "score"]
_SCORED_SCHEMA = (
    "lang string, ids array<long>, a long, l long, r long, n long, score long"
)


@dataclass(frozen=True)
class MiningSettings:
    """Settings to mine `per_language` phrases of up to `max_words` words with count >= `min_count`.

    The other settings only control how the work is batched. The first iteration expands branches
    whose first word is at most `first_wave` times as frequent as the rarest. The factor is squared
    each iteration, so few are needed at any scale. `filter_bytes` caps each broadcast filter.
    """

    min_count: int = 100
    max_words: int = 5
    per_language: int = 2000
    first_wave: int = 64
    filter_bytes: int = MAX_FILTER_BYTES

    def __post_init__(self) -> None:
        if (
            min(self.min_count, self.per_language) < 1
            or min(self.max_words, self.first_wave) < 2
        ):
            raise ValueError(
                "Counts must be at least 1, and max_words and first_wave at least 2"
            )


def mine_collocations(
    docs: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Return the top phrases as `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n` and `score`.

    Texts are read in full, with A-Z lowercased. Phrases never span a line break or any of `.,;:!?`,
    and occurrences may overlap. If splits tie, the first is used. A phrase is excluded if it only
    occurs within a single longer phrase of at most `max_words` words. Score ties are broken by
    descending frequency, then by byte order.

    Null text is treated as empty and a null `lang` as 'und'. Duplicate rows are all counted, and
    other columns are ignored. Empty input, or a language with no frequent phrase, produces no rows.
    """
    corpus = WordCorpus.of(docs, settings.min_count, settings.filter_bytes)
    count = F.col("count")
    factor = settings.first_wave
    roots = salted_join(corpus.words.drop("word"), corpus.totals, ["lang"], ["id"])
    upper_bound = compute_split_score(F.lit(1), F.col("n"), count, F.lit(1))
    frontier = materialize_parquet(roots.withColumn("bound", upper_bound), "frontier")
    top_phrases = build_summary_table(docs.sparkSession, [], _SCORED_SCHEMA)

    while (min_frequency := frontier.agg(F.min(count)).first()[0]) is not None:
        should_expand = count <= float(min_frequency * factor)
        new_phrases = _explore(
            corpus, frontier.where(should_expand), settings.max_words
        )
        scored = materialize_parquet(
            top_phrases.unionByName(new_phrases), "scored-phrases"
        )
        thresholds = _get_score_thresholds(scored, settings.per_language)
        top_phrases = _filter_by_threshold(scored, "score", thresholds, "ids")
        frontier = materialize_parquet(
            _filter_by_threshold(
                frontier.where(~should_expand), "bound", thresholds, "id"
            ),
            "frontier",
        )
        factor *= factor

    phrases_with_text = _with_phrase_text(
        materialize_parquet(top_phrases, "leading-phrases"), corpus.words
    )
    sort_keys = [-F.col("score"), -F.col("a"), "phrase"]
    ranked = top_per_group(
        phrases_with_text, ["lang"], sort_keys, settings.per_language
    )
    return ranked.select(
        "lang", F.col("rank_no").cast("long").alias("rank"), "phrase", *_METRIC_COLUMNS
    )


def compute_split_score(
    joint: Column, total: Column, left: Column, right: Column
) -> Column:
    """Compute floor(1000 * joint * total / (left * right)), exact for counts of up to 16 digits."""
    joint, total, left, right = (
        count.cast("decimal(16, 0)") for count in (joint, total, left, right)
    )
    return F.call_function("div", joint * total * 1000, left * right)


def _explore(corpus: WordCorpus, roots: DataFrame, max_words: int) -> DataFrame:
    """Score frequent phrases starting with a root word, excluding those subsumed by a longer one."""
    prefixes = roots.select(F.array("id").alias("ids"))
    levels = []
    for length in range(1, max_words):
        prefixes = corpus.grow(prefixes, length)
        levels.append(prefixes)
        if prefixes.isEmpty():
            break
    expanded = reduce(DataFrame.union, levels).withColumn("id", F.col("ids")[0])
    root_matches = salted_join(
        expanded, roots.select("id", "lang", "n"), ["id"], ["ids"], "inner"
    )
    phrases = materialize_parquet(root_matches.drop("id"), "candidates")

    # Count suffixes here, since they may start with a word whose branch is never expanded.
    size, split_index = F.size("ids"), F.col("cut")
    suffix = F.slice("ids", split_index + 1, size)
    suffixes = phrases.withColumn("cut", F.explode(F.sequence(F.lit(0), size - 2)))
    phrase_stats = corpus.measure(suffixes.select(suffix.alias("ids")), max_words)
    counts = phrase_stats.select("ids", "count").union(
        corpus.words.select(F.array("id"), "count")
    )

    is_subsumed = F.col("has_fixed_neighbour") & (size < max_words)
    standalone = phrase_stats.where(~is_subsumed).selectExpr("ids", "count AS a")
    splits = phrases.join(standalone, "ids").withColumn(
        "cut", F.explode(F.sequence(F.lit(1), size - 1))
    )
    for count_col, part in (("l", F.slice("ids", 1, split_index)), ("r", suffix)):
        keyed_splits = materialize_parquet(splits.withColumn("part", part), "cuts")
        splits = salted_join(
            keyed_splits, counts.toDF("part", count_col), ["part"], ["ids"]
        )
    min_split = F.min(F.struct("score", "cut", "l", "r")).alias("weakest")
    return (
        splits.withColumn(
            "score", compute_split_score(*map(F.col, ["a", "n", "l", "r"]))
        )
        .groupBy("lang", "ids", "a", "n")
        .agg(min_split)
        .select("lang", "ids", "a", "n", "weakest.l", "weakest.r", "weakest.score")
    )


def _get_score_thresholds(scored: DataFrame, places: int) -> DataFrame:
    """Return the score at rank `places` for each language with at least that many phrases."""
    top_phrases = top_per_group(scored, ["lang"], [-F.col("score"), "ids"], places)
    return materialize_parquet(
        top_phrases.where(F.col("rank_no") == places).selectExpr(
            "lang", "score AS bar"
        ),
        "bars",
    )


def _filter_by_threshold(
    rows: DataFrame, value_col: str, thresholds: DataFrame, salt_col: str
) -> DataFrame:
    with_thresholds = salted_join(rows, thresholds, ["lang"], [salt_col])
    return with_thresholds.where(F.col(value_col) >= F.zeroifnull("bar")).drop("bar")


def _with_phrase_text(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Add a `phrase` column by resolving the word `ids` to text."""
    exploded = phrases.select("*", F.posexplode("ids").alias("place", "id"))
    ordered_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    with_words = salted_join(exploded, words.select("id", "word"), ["id"], ["ids"])
    return with_words.groupBy(*phrases.columns).agg(
        F.array_join(ordered_words, " ").alias("phrase")
    )
