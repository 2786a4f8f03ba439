"""Region forecasting for streaming jobs, using a model and its required yearly features."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.names import quoted
from panelcast.models.features import validate_yearly_features, read_yearly_features
from panelcast.models.store import GrowthModel, load_model
from panelcast.prices.annual import last_prices
from panelcast.prices.snapshots import FEATURES, latest_snapshots
from panelcast.serving.published import with_city_features
from panelcast.sources import files
from panelcast.sources.keyed_table import KeyedTable
from panelcast.sources.scratch import materialize, create_temp_dir


@dataclass(frozen=True)
class Forecaster:
    """The model for one horizon, with its extra features (`added`) stored by city in `figures`.

    `origin` is a fingerprint of the horizon, the model and the feature data.
    """

    model: GrowthModel
    horizon: int
    added: list[str]
    figures: KeyedTable | None
    origin: str

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        model_path: str,
        features_path: str | None,
        horizon: int,
        num_buckets: int,
    ) -> Self:
        """Load the current model and yearly features. Raise if a required feature is missing."""
        paths = list(filter(None, [model_path, features_path]))
        for path, description in zip(paths, ["the saved model", "the figures"]):
            files.require_input(spark, path, description)
        # Fingerprint first, so a version published during loading is detected as a change later.
        fingerprint = "\n".join(
            [f"{horizon} years", *(files.fingerprint(spark, p) for p in paths)]
        )

        model = load_model(spark, model_path, [horizon])
        extra_cols = [name for name in model.features(horizon) if name not in FEATURES]
        features_df = (
            read_yearly_features(spark, features_path)
            if extra_cols and features_path
            else None
        )
        if missing := [
            name
            for name in extra_cols
            if features_df is None or name not in features_df.columns
        ]:
            raise ValueError(
                f"The model needs {missing}, which no prices or figures give"
            )
        feature_table = (
            _snapshot_city_features(features_df, extra_cols, num_buckets)
            if extra_cols
            else None
        )
        return cls(model, horizon, extra_cols, feature_table, fingerprint)

    def forecast(self, year_prices_df: DataFrame, names_df: DataFrame) -> DataFrame:
        """Forecast each region from its latest year of prices.

        Extra features are joined as of that year on the region's `city_norm` in `names_df`, reading
        only those cities' buckets. They are treated as missing if there is no name or feature data.
        """
        latest_df = latest_snapshots(last_prices(year_prices_df), ["region_id"]).select(
            F.lit(self.horizon).alias("horizon"),
            "region_id",
            "snapshot_year",
            *FEATURES,
        )
        if self.figures:
            cities_df = materialize(names_df.select("region_id", "city_norm"))
            feature_cols = [
                F.col("figures")[i].alias(name) for i, name in enumerate(self.added)
            ]
            features_df = self.figures.matching(cities_df.select("city_norm"))
            latest_df = with_city_features(
                latest_df,
                cities_df,
                features_df.select("city_norm", "year", *feature_cols),
            )
        return self.model.score(latest_df)


def _snapshot_city_features(
    df: DataFrame, feature_cols: list[str], num_buckets: int
) -> KeyedTable:
    """Copy the given features to a temporary table, isolating them from later source changes."""
    spark = df.sparkSession
    keys = ["city_norm", "year"]
    features_df = validate_yearly_features(
        df.drop(*set(df.columns).difference(keys, feature_cols))
    )
    table = KeyedTable(
        spark,
        create_temp_dir(spark, "figures"),
        "city_norm string, year int, figures array<double>",
        keys,
        bucket_by=["city_norm"],
        buckets=num_buckets,
    )
    feature_array = F.array(
        *(F.col(quoted(name)).cast("double") for name in feature_cols)
    )
    table.apply("figures", features_df.select(*keys, feature_array.alias("figures")))
    return table
