"""Locale-independent number formatting for display. Rounds half away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "N/A"


def format_percent(ratio: Column, decimals: int) -> Column:
    """Format a ratio as a percentage: 0.0725 -> '7.25%'. Tiny negatives keep the sign: '-0.00%'."""
    return _format_number(f"%.{decimals}f%%", ratio * 100)


def price_text(price: Column) -> Column:
    """Format a price as a whole number with thousands separators: 1234567.5 -> '1,234,568'."""
    return _format_number("%,.0f", price)


def _format_number(pattern: str, value: Column) -> Column:
    # Adding 0.0 normalizes -0.0 to 0.0.
    return F.when(value.isNull(), NOT_AVAILABLE).otherwise(
        F.format_string(pattern, value + 0.0)
    )
