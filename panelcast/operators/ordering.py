"""Skew-resistant window operations: ranks, running sums and lag/lead over groups of any size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelcast.functions.names import quoted
from panelcast.operators.skew import get_shuffle_partitions
from panelcast.sources.scratch import materialize

MAX_GROUP_ROWS_SETTING = "spark.panelcast.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 250_000
_SLICE = "_slice"
_CARRY = "_carry"


def has_large_group(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any group exceeds the row limit for sorting in a single task."""
    max_rows = int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(_DEFAULT_MAX_GROUP_ROWS))
    )
    return not df.groupBy(*keys).count().where(F.col("count") > max_rows).isEmpty()


@dataclass(frozen=True)
class OrderedGroups:
    """Window functions that never process a large group in a single task.

    If all groups are small, plain windows are used. Otherwise rows are range-partitioned into
    slices, each slice is windowed independently, and one summary row per slice carries totals and
    boundary values between slices. At most two groups per partition span a boundary, which limits
    the number of carry rows that are broadcast.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]
    sliced: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        large: bool | None = None,
    ) -> Self:
        """Group by `keys` and sort ascending by `order`; negate a number to sort descending.

        Pass a precomputed `has_large_group` result as `large` to skip counting group sizes.
        """
        if large is None:
            large = has_large_group(df, keys)
        if large:
            partitioned_df = df.repartitionByRange(
                get_shuffle_partitions(df.sparkSession), *keys, *order
            )
            # Range boundaries are sampled, so materialize before anything depends on them.
            df = materialize(
                partitioned_df.withColumn(
                    _SLICE, F.struct(F.spark_partition_id().alias("no"), *keys)
                )
            )
        return cls(df, keys, order, large)

    def number(self, name: str) -> Self:
        """Add the 1-based row number within each group."""
        return self._add_sums(
            {name: F.lit(1)},
            lambda _: F.row_number().over(self._window).cast("long"),
            _sum_before,
        )

    def running_sums(self, **values: Column) -> Self:
        """Add cumulative sums within each group, including rows tied with the current row."""
        return self._add_sums(
            values, lambda value: F.sum(value).over(self._window), _sum_before
        )

    def totals(self, **values: Column) -> Self:
        """Add sums over the whole group."""
        window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return self._add_sums(
            values, lambda value: F.sum(value).over(window), _sum_other_slices
        )

    def mid_rank(self, name: str, weight: Column) -> Self:
        """Add the rank, averaged across ties, counting each row `weight` times."""
        tied_weight = F.sum(weight).over(
            self._window.rangeBetween(Window.currentRow, Window.currentRow)
        )
        return self._add_sums(
            {name: weight},
            lambda value: F.sum(value).over(self._window) - (tied_weight - 1) / 2,
            _sum_before,
        )

    def previous(self, name: str, value: Column) -> Self:
        """Add the previous row's value (lag), or null for a group's first row."""
        return self._add_adjacent(name, value, F.lag, F.max_by)

    def following(self, name: str, value: Column) -> Self:
        """Add the next row's value (lead), or null for a group's last row."""
        return self._add_adjacent(name, value, F.lead, F.min_by)

    def where(self, condition: Column) -> Self:
        """Filter rows; subsequent operations see only the remaining rows."""
        filtered_df = self.rows.where(condition)
        return replace(
            self, rows=materialize(filtered_df) if self.sliced else filtered_df
        )

    def result(self) -> DataFrame:
        """Return the DataFrame with the columns added so far."""
        return self.rows.drop(_SLICE)

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*([_SLICE] if self.sliced else self.keys)).orderBy(
            *self.order
        )

    @property
    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(f"{_SLICE}.no")

    def _add_sums(
        self,
        values: dict[str, Column],
        local_fn: Callable[[Column], Column],
        carry_fn: Callable[[str, WindowSpec], Column],
    ) -> Self:
        local_sums = {name: local_fn(value) for name, value in values.items()}
        if not self.sliced:
            return replace(self, rows=self.rows.withColumns(local_sums))
        carry_cols = [
            carry_fn(name, self._across_slices).alias(name) for name in values
        ]
        df = self._with_carry(
            [F.sum(value).alias(name) for name, value in values.items()],
            F.struct(*carry_cols),
        )
        sums = {
            name: local_sums[name] + F.zeroifnull(F.col(_CARRY)[name])
            for name in values
        }
        return replace(self, rows=df.withColumns(sums).drop(_CARRY))

    def _add_adjacent(
        self,
        name: str,
        value: Column,
        shift_fn: Callable[[Column], Column],
        boundary_agg: Callable[[Column, Column], Column],
    ) -> Self:
        if not self.sliced:
            return replace(
                self,
                rows=self.rows.withColumn(name, shift_fn(value).over(self._window)),
            )
        # Wrap in a struct to distinguish a null adjacent value from a missing adjacent row.
        wrapped = F.struct(value.alias("value"))
        df = self._with_carry(
            [boundary_agg(wrapped, F.struct(*self.order)).alias(name)],
            shift_fn(F.col(name)).over(self._across_slices),
        )
        adjacent_value = F.coalesce(
            shift_fn(wrapped).over(self._window), F.col(_CARRY)
        )["value"]
        return replace(self, rows=df.withColumn(name, adjacent_value).drop(_CARRY))

    def _with_carry(self, aggregates: list[Column], carry: Column) -> DataFrame:
        slice_count = F.count("*").over(Window.partitionBy(*self.keys))
        carry_df = (
            self.rows.groupBy(*self.keys, _SLICE)
            .agg(*aggregates)
            .select(_SLICE, carry.alias(_CARRY), slice_count.alias("slices"))
            .where("slices > 1")
            .drop("slices")
        )
        return self.rows.join(F.broadcast(carry_df), _SLICE, "left")


def _sum_before(name: str, slices: WindowSpec) -> Column:
    return F.sum(name).over(slices.rowsBetween(Window.unboundedPreceding, -1))


def _sum_other_slices(name: str, slices: WindowSpec) -> Column:
    window = slices.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return F.sum(name).over(window) - F.col(name)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group in ascending `order`, numbered as `rank_no`.

    Up to Spark's window group limit threshold, each map task emits only its local top rows, so
    skew is not a problem. Larger limits are ranked with `OrderedGroups`.
    """
    if limit < 0:
        raise ValueError(f"A list cannot have {limit} entries")
    threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if limit <= int(threshold):
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return df.withColumn("rank_no", row_number).where(F.col("rank_no") <= limit)
    ranked_df = (
        OrderedGroups.of(materialize(df), keys, order).number("rank_no").result()
    )
    top_df = ranked_df.where(F.col("rank_no") <= limit)
    return top_df.withColumn("rank_no", F.col("rank_no").cast("int"))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the highest version. Map tasks prune older rows locally."""
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, version_cols))
    ranked_df = df.withColumn("_place", F.row_number().over(window))
    return ranked_df.where("_place = 1").drop("_place")


def as_of_join(
    df: DataFrame, history_df: DataFrame, key: str, time_col: str, history_time_col: str
) -> DataFrame:
    """Join each row to the latest history record for its key at or before the row's time.

    Intended for yearly tables, where the number of years bounds the rows per key. Both sides are
    unioned and sorted once, which avoids a range join.
    """
    history_cols = [quoted(name) for name in history_df.columns if name != key]
    entries_df = history_df.select(
        key,
        F.col(history_time_col).alias(time_col),
        F.struct(*history_cols).alias("_entry"),
    )
    window = (
        Window.partitionBy(key)
        .orderBy(time_col, F.col("_entry").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.unionByName(entries_df, allowMissingColumns=True)
        .withColumn("_newest", F.last("_entry", ignorenulls=True).over(window))
        .where("_entry IS NULL")
        .select(*map(quoted, df.columns), "_newest.*")
    )
