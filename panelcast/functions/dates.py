"""Helpers for month labels, years in file names and dates independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def month_label(year: Column, month: Column) -> Column:
    """Format a year and month (1-12) as 'YYYY-MM'."""
    return F.concat(
        F.lpad(year.cast("string"), 4, "0"),
        F.lit("-"),
        F.lpad(month.cast("string"), 2, "0"),
    )


def label_year(label: Column) -> Column:
    """Extract the year from a label starting with 'YYYY-MM'."""
    return F.substring(label, 1, 4).try_cast("int")


def parse_month_label(label: Column) -> Column:
    """Extract the month from a label starting with 'YYYY-MM'."""
    return F.substring(label, 6, 2).try_cast("int")


def extract_year_from_filename(path: Column) -> Column:
    """Extract the first year (2000-2099) from a file name, ignoring directories and extension."""
    stem = F.regexp_replace(F.substring_index(path, "/", -1), r"\.[^.]*\z", "")
    return F.regexp_substr(stem, F.lit("20[0-9]{2}")).cast("int")


def to_utc_date(timestamp: Column) -> Column:
    """Convert a timestamp to its UTC date."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
