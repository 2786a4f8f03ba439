"""Strict numeric helpers that convert invalid and non-finite values to null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"


def is_finite(value: Column) -> Column:
    """Return false for NaN and +/-infinity, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def is_finite_sql(value: str) -> str:
    """Return `is_finite` as a SQL string, for expressions generated per month."""
    return f"abs({value}) < double('inf')"


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null."""
    return F.when(is_finite(value), value)


def to_number(text: Column) -> Column:
    """Parse a finite decimal such as '+12' or '1.2e2'; '45%', '1,234' and '12f' return null.

    Validate with a regex first: a cast alone would accept '12f' and 'NaN', and is slow to fail.
    """
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def to_integer(text: Column) -> Column:
    """Parse a 64-bit integer with no decimal point or exponent; return null otherwise."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value to the range [lower, upper]."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def has_multiple_values(value: Column) -> Column:
    """Check whether a group has at least two distinct values. A variance check would be inexact."""
    return F.min(value) < F.max(value)


def root_mean_square(error: Column) -> Column:
    """Aggregate errors into the root mean squared error (RMSE)."""
    return F.sqrt(F.avg(error * error))
