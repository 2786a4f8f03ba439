"""Helpers to avoid re-evaluating expensive column expressions."""

from pyspark.sql import Column, DataFrame

from panelcast.functions.names import quoted


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns so downstream filters reuse their values instead of recomputing them.

    Catalyst pushes a predicate below a projection by inlining the projected expressions. It can't
    do that with generator output, so a single-row generator serves as a pushdown barrier.
    """
    other_cols = [quoted(name) for name in rows.columns if name not in columns]
    return rows.withColumns(columns).selectExpr(
        *other_cols, f"inline(array(struct({', '.join(columns)})))"
    )
