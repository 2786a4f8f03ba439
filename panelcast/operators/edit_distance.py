"""An edit-distance join that uses blocking to find every match without a cross join.

Short strings are blocked on their variants with up to `max_edits` characters deleted (symmetric
delete): two strings within that distance always share a variant. Long strings have too many
variants, so they are blocked on `max_edits + 1` segments, at least one of which must be unedited.
When many long strings share a segment, it is removed along with their common prefix and suffix,
and they are blocked again on the remainder.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.skew import salted_join, with_group_stats
from panelcast.sources.scratch import materialize

_SHORT_TEXT_LENGTH = 24
_MAX_BLOCK_CANDIDATES = 64


def edit_distance_join(
    probes_df: DataFrame,
    targets_df: DataFrame,
    max_edits: int,
    max_candidates: int = _MAX_BLOCK_CANDIDATES,
) -> DataFrame:
    """Return all (`probe`, `target`) pairs whose Levenshtein `distance` is at most `max_edits`.

    Each input is a single column of distinct strings. Strings that share a segment are compared if
    either side has at most `max_candidates` of them; otherwise the block is subdivided.
    """
    if not 0 <= max_edits <= 3:
        raise ValueError(f"Can match within 0 to 3 edits, not {max_edits}")
    combined_df = probes_df.selectExpr("*", "true").union(
        targets_df.selectExpr("*", "false")
    )
    texts_df = materialize(
        combined_df.toDF("text", "is_probe").selectExpr(
            "*", "text AS rest", "0L AS block"
        )
    )
    # Target length determines the blocking strategy, so probes near the threshold use both.
    margin = f"if(is_probe, {max_edits}, 0)"
    candidate_dfs = []
    while True:
        short_df = texts_df.where(f"length(rest) <= {_SHORT_TEXT_LENGTH} + {margin}")
        candidate_dfs.append(_join_within_blocks(_deletion_blocks(short_df, max_edits)))

        segments_df = _segment_blocks(
            texts_df.where(f"length(rest) > {_SHORT_TEXT_LENGTH} - {margin}"), max_edits
        )
        min_side_count = F.expr(
            "least(count_if(is_probe), count_if(NOT is_probe))"
        ).alias("partners")
        shared_df = materialize(
            with_group_stats(segments_df, ["block"], ["text"], min_side_count).where(
                "partners > 0"
            )
        )
        small_block_dfs = _split_probes_and_targets(
            shared_df.where(F.col("partners") <= max_candidates)
        )
        candidate_dfs.append(
            salted_join(*small_block_dfs, ["block"], ["probe"], "inner")
        )

        oversized_df = shared_df.where(F.col("partners") > max_candidates)
        if oversized_df.isEmpty():
            break
        texts_df = materialize(_strip_common_affixes(oversized_df).distinct())
    pairs_df = reduce(
        DataFrame.union, [df.select("probe", "target") for df in candidate_dfs]
    )
    distances_df = pairs_df.withColumn(
        "distance", F.levenshtein("probe", "target", max_edits)
    )
    return distances_df.where("distance >= 0").distinct()


def _split_probes_and_targets(blocks_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (
        blocks_df.where("is_probe").selectExpr("block", "text AS probe"),
        blocks_df.where("NOT is_probe").selectExpr("block", "text AS target"),
    )


def _join_within_blocks(blocks_df: DataFrame) -> DataFrame:
    probes_df, targets_df = _split_probes_and_targets(blocks_df)
    # Force a sort-merge join: the planner can't size the exploded variants and may broadcast them.
    return probes_df.join(targets_df.hint("merge"), "block")


def _deletion_blocks(texts_df: DataFrame, max_edits: int) -> DataFrame:
    """Generate a blocking key for each way of deleting up to `max_edits` characters from `rest`."""
    df = texts_df.withColumn("cut", F.lit(1))
    for _ in range(max_edits):
        # Deletions proceed left to right; a position past the end is a no-op.
        df = df.withColumn("cut", F.expr("explode(sequence(cut, length(rest) + 1))"))
        df = df.withColumn("rest", F.expr("overlay(rest, '', cut, 1)"))
    return df.selectExpr("is_probe", "text", "xxhash64(block, rest) AS block")


def _segment_blocks(texts_df: DataFrame, max_edits: int) -> DataFrame:
    """Generate a blocking key for each target segment and each probe substring that could match."""
    num_segments = max_edits + 1
    offsets_sql = (
        f"explode(if(is_probe, sequence(-{max_edits}, {max_edits}), array(0)))"
    )
    return (
        texts_df.selectExpr("*", f"{offsets_sql} AS surplus")
        .selectExpr("*", f"{offsets_sql} AS shift", "length(rest) - surplus AS size")
        # Edits before a segment shift it; edits after it cover the remaining length difference.
        .where(
            f"size > {_SHORT_TEXT_LENGTH} AND abs(shift) + abs(surplus - shift) <= {max_edits}"
        )
        .selectExpr("*", f"explode(sequence(0, {num_segments - 1})) AS piece")
        .selectExpr(
            "*",
            f"int(piece * size div {num_segments}) + shift + 1 AS start",
            f"int((piece + 1) * size div {num_segments} - piece * size div {num_segments}) AS width",
        )
        .where("start >= 1 AND start + width <= length(rest) + 1")
        .selectExpr(
            "is_probe",
            "text",
            "overlay(rest, '', start, width) AS rest",
            "xxhash64(block, size, piece, substr(rest, start, width)) AS block",
        )
    )


def _strip_common_affixes(blocks_df: DataFrame) -> DataFrame:
    """Trim each `rest` by the lengths of the prefix and suffix common to its block's targets.

    Removing the same number of characters from the same end of two strings never increases their
    edit distance.
    """

    def common_prefix_length(text_sql: str) -> Column:
        min_text, max_text = (
            f"{agg}(if(is_probe, NULL, {text_sql}))" for agg in ("min", "max")
        )
        prefix_matches = f"n -> left({min_text}, n) = left({max_text}, n)"
        return F.expr(
            f"array_max(filter(sequence(0, length({min_text})), {prefix_matches}))"
        )

    prefix_len = common_prefix_length("rest").alias("head")
    suffix_len = common_prefix_length("reverse(rest)").alias("tail")
    return with_group_stats(
        blocks_df, ["block"], ["text"], prefix_len, suffix_len
    ).selectExpr(
        "is_probe",
        "text",
        "substr(rest, head + 1, length(rest) - head - tail) AS rest",
        "block",
    )
