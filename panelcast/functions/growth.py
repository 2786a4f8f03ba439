"""Compound annual growth rate (CAGR) and growth bands for map display."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def compound_growth(start: Column, end: Column, years: Column | int) -> Column:
    """Compute the CAGR from `start` to `end`; null unless all three arguments are positive."""
    years_col = F.lit(years)
    return F.when(
        (start > 0) & (end > 0) & (years_col > 0),
        F.pow(end / start, 1.0 / years_col) - 1,
    )


@dataclass(frozen=True)
class Bands:
    """Colour-coded growth bands defined by ascending bin edges. Lower bounds are inclusive."""

    edges: tuple[float, ...]
    colors: tuple[str, ...]

    def __post_init__(self) -> None:
        if (
            list(self.edges) != sorted(set(self.edges))
            or len(self.colors) != len(self.edges) + 1
        ):
            raise ValueError(
                "Bands need ascending edges and one colour more than edges"
            )

    def number(self, growth: Column) -> Column:
        """Return the zero-based band index for a growth rate."""
        return sum(((growth >= edge).cast("int") for edge in self.edges), F.lit(0))

    def color(self, band: Column) -> Column:
        """Return the colour for a band index."""
        return F.get(F.lit(list(self.colors)), band)

    def label(self, band: Column) -> Column:
        """Return the range label for a band index, such as '2% to 4%'."""
        edges = [f"{edge * 100:g}%" for edge in self.edges]
        inner_labels = [f"{low} to {high}" for low, high in zip(edges, edges[1:])]
        return F.get(
            F.lit([f"below {edges[0]}", *inner_labels, f"{edges[-1]} or more"]), band
        )


# Bin edges and fill colours for the marker map, from negative (blue) to high growth (red).
MARKER_BANDS = Bands(
    edges=(-0.05, 0.0, 0.02, 0.04, 0.06, 0.08),
    colors=(
        "#4b6cb7",
        "#88a8d8",
        "#c7c7c7",
        "#fee08b",
        "#fdae61",
        "#f46d43",
        "#d73027",
    ),
)

# Bin edges and fill colours for the heat map.
HEAT_BANDS = Bands(
    edges=(0.03, 0.06, 0.09, 0.12),
    colors=("#4575b4", "#91bfdb", "#ffffbf", "#fdae61", "#d73027"),
)
