"""Replay a recorded log as batches for incremental jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_into_batches(
    df: DataFrame, time_col: str, num_batches: int = 3
) -> dict[str, DataFrame]:
    """Split a log into `num_batches` equal time ranges, keyed by range and ordered oldest first."""
    event_micros = F.unix_micros(time_col)
    min_micros, max_micros = df.agg(F.min(event_micros), F.max(event_micros)).first()
    if min_micros is None:
        return {}
    step = (max_micros - min_micros) // num_batches + 1

    def at_or_after(micros: int) -> Column:
        return F.col(time_col) >= F.timestamp_micros(F.lit(micros))

    return {
        f"{start}-to-{start + step}": df.where(
            at_or_after(start) & ~at_or_after(start + step)
        )
        for start in range(min_micros, max_micros + 1, step)
    }
