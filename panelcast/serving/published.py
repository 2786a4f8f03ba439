"""The versioned serving table. Each forecast run publishes a new, immutable version.

Each version is partitioned by horizon and year, with files sorted by region. A ranking query reads
one partition, and a region lookup reads one row group per partition.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.names import quoted
from panelcast.models.features import with_yearly_features
from panelcast.models.store import GrowthModel
from panelcast.operators.ordering import OrderedGroups
from panelcast.operators.skew import salted_join
from panelcast.prices.snapshots import FEATURES, HORIZONS, snapshots
from panelcast.serving.rankings import RANKING_KEYS, RANKING_LENGTH
from panelcast.sources.outputs import LookupLayout, read_parquet
from panelcast.sources.scratch import materialize
from panelcast.sources.versions import Version, VersionedFolder

FORECAST_LAYOUT = LookupLayout(folders=RANKING_KEYS, key="region_id")


def build_region_snapshots(annual: DataFrame) -> DataFrame:
    """Build all snapshots of annual prices by region, with their price-derived features."""
    return snapshots(annual, "region_id").select(*RANKING_KEYS, "region_id", *FEATURES)


def with_city_features(
    regions: DataFrame, cities: DataFrame, features: DataFrame
) -> DataFrame:
    """Add point-in-time city features to region snapshots, using the `city_norm` in `cities`.

    Regions with the same city key share features. Regions with no key or no features get nulls.
    """
    join_keys = ["city_norm", "snapshot_year"]
    feature_cols = features.drop("city_norm", "year").columns
    city_regions = materialize(regions.join(cities, "region_id", "left"))
    # The city key can be heavily skewed, so look up each distinct key and year only once.
    lookup = with_yearly_features(city_regions.select(*join_keys).distinct(), features)
    return salted_join(
        city_regions.drop(*feature_cols), lookup, join_keys, ["region_id"]
    ).drop("city_norm")


def forecast_regions(regions: DataFrame, model: GrowthModel) -> DataFrame:
    """Score region snapshots and rank them per horizon and year, keeping the model's features.

    `rank_no` starts at 1 for the highest forecast, and ties are broken by ascending `region_id`.
    Raises ValueError if the snapshots lack a feature that the model requires.
    """
    extra_cols = {
        name for horizon in HORIZONS for name in model.features(horizon)
    } - set(FEATURES)
    if missing := extra_cols.difference(regions.columns):
        raise ValueError(
            f"The model needs {sorted(missing)}, which no prices or figures give"
        )
    matrices = regions.select(
        *RANKING_KEYS, "region_id", *FEATURES, *map(quoted, sorted(extra_cols))
    )
    order_by = [-F.col("predicted_cagr"), "region_id"]
    ranked = OrderedGroups.of(
        materialize(model.score(matrices)), RANKING_KEYS, order_by
    )
    return ranked.number("rank_no").result()


@dataclass(frozen=True)
class ForecastTable:
    """A versioned table of `forecast_regions` output. Reads default to the current version.

    Rows include `version_no` and `is_current`. Reads are snapshot-isolated: a reader stays on the
    version it started with, even if another is published concurrently.
    """

    spark: SparkSession
    path: str
    layout: LookupLayout = FORECAST_LAYOUT

    def draft(self, forecasts: DataFrame) -> str:
        """Stage a version and return its path. It is not visible until passed to `publish`."""
        with self._folder.drafting() as draft_path:
            self.layout.write(
                materialize(forecasts.drop("version_no", "is_current")), draft_path
            )
        return draft_path

    def publish(self, draft_path: str) -> int:
        """Make a draft the current version, and return its number."""
        return self._folder.publish(draft_path)

    def restore(self, version_no: int) -> int:
        """Republish an earlier version under a new number, without copying its data."""
        return self.publish(self._folder.version(version_no).folder)

    def read(self, version_no: int | None = None) -> DataFrame:
        """Read one full version. Raises if the table or version does not exist."""
        return self._rows(self._folder.version(version_no))

    def history(self) -> DataFrame:
        """Return the union of all published versions."""
        versions = self._folder.versions() or [self._folder.version()]
        return reduce(DataFrame.union, map(self._rows, versions))

    def ranking(
        self,
        year: int,
        horizon: int,
        top_n: int = RANKING_LENGTH,
        version_no: int | None = None,
    ) -> DataFrame:
        """Return the `top_n` highest forecasts for one year and horizon."""
        partition_filter = (F.col("horizon") == horizon) & (
            F.col("snapshot_year") == year
        )
        return self.read(version_no).where(
            partition_filter & (F.col("rank_no") <= top_n)
        )

    def region(self, region_id: int, version_no: int | None = None) -> DataFrame:
        """Return all forecasts for one region."""
        return self.read(version_no).where(F.col("region_id") == region_id)

    @property
    def _folder(self) -> VersionedFolder:
        return VersionedFolder(self.spark, self.path, "the forecast table")

    def _rows(self, version: Version) -> DataFrame:
        return read_parquet(
            self.spark, version.folder, f"version {version.number}"
        ).select(
            F.lit(version.number).alias("version_no"),
            "*",
            F.lit(version.is_current).alias("is_current"),
        )
