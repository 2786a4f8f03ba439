"""Normalized join keys for matching spelling variants of city names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier so that dots, hyphens and spaces are safe."""
    return "`" + column.replace("`", "``") + "`"


def unquoted(identifier: str) -> str:
    """Return the column name for a plain or backtick-quoted identifier."""
    return (
        identifier[1:-1].replace("``", "`")
        if identifier.startswith("`")
        else identifier
    )


def city_key(column: str) -> Column:
    """Build the join key for prices, schools and requests: 'Cedar-Vale' -> 'CEDARVALE'.

    Keys contain only uppercase letters, digits and single inner spaces. Null maps to an empty key.
    """
    cleaned = F.regexp_replace(F.upper(quoted(column)), "[^A-Z0-9 ]+", "")
    return F.coalesce(F.trim(F.regexp_replace(cleaned, " {2,}", " ")), F.lit(""))


def search_key(column: str) -> Column:
    """Build the coordinate lookup key, treating punctuation as a word separator: 'CEDAR VALE'."""
    normalized = F.regexp_replace(F.upper(quoted(column)), "[^A-Z0-9]+", " ")
    return F.coalesce(F.trim(normalized), F.lit(""))


def has_text(text: Column) -> Column:
    """Check whether the text contains anything other than Unicode whitespace; false for null."""
    return text.isNotNull() & text.rlike(r"\P{IsWhite_Space}")
