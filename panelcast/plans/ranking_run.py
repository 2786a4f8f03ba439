"""End-to-end pipeline that trains models from a raw price table and ranks cities.

Each stage writes its output to the working directory, followed by a checkpoint in `receipts`. The
checkpoint records the stage's inputs and settings, so a restarted run skips only the completed
stages whose inputs are unchanged. Output without a checkpoint is always recomputed.
"""

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.models.boosting import DEFAULT_SETTINGS, BoostingSettings, HoldoutErrors
from panelcast.models.jobs import error_summary, train_horizon
from panelcast.models.store import load_model
from panelcast.operators.ordering import OrderedGroups
from panelcast.operators.side_by_side import Outcomes, try_map_concurrently
from panelcast.prices.annual import panel_year_ends
from panelcast.prices.eligibility import DEFAULT_RULES, EligibilityRules
from panelcast.prices.jobs import build_panel, filter_prices, read_panel, store_matrices
from panelcast.prices.matrices import read_matrices
from panelcast.prices.snapshots import HORIZONS
from panelcast.sources import files
from panelcast.sources.outputs import read_parquet, write_parquet
from panelcast.sources.summaries import build_summary_table

logger = logging.getLogger(__name__)

_RANKING_SCHEMA = (
    "horizon int, city_norm string, price_level double, price_momentum_3y double, y_cagr double,"
    " predicted_cagr double, rank_no bigint"
)


def run_ranking(
    spark: SparkSession,
    prices_path: str,
    work_dir: str,
    year: int = 2015,
    horizons: Sequence[int] = HORIZONS,
    rules: EligibilityRules = DEFAULT_RULES,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run any incomplete or stale stages and return all cities for `year`, ranked per horizon.

    Writes filtered, panel, year_ends, matrices, models, errors, ranking and receipts to `work_dir`.
    A failed horizon is skipped and reported in errors; the run fails only if all horizons fail.
    """
    files.require_input(spark, prices_path, "the price table")
    files.require_disjoint_paths(spark, work_dir, prices_path)
    return _PipelineRun(
        spark, prices_path, work_dir, year, horizons, rules, settings
    ).finish()


@dataclass(frozen=True)
class StageCheckpoint:
    """Record of a completed stage. Each rerun gets a new `stamp`, invalidating later stages."""

    inputs: str
    stamp: str
    result: Any


@dataclass(frozen=True)
class _PipelineRun:
    spark: SparkSession
    prices_path: str
    work_dir: str
    year: int
    horizons: Sequence[int]
    rules: EligibilityRules
    settings: BoostingSettings

    def finish(self) -> DataFrame:
        spark = self.spark
        filtered = self._stage(
            "filtered",
            [files.fingerprint(spark, self.prices_path), self.rules],
            lambda: filter_prices(
                spark, self.prices_path, self._path("filtered"), self.rules
            ),
        )
        panel = self._stage(
            "panel",
            [filtered.stamp],
            lambda: build_panel(spark, self._path("filtered"), self._path("panel")),
        )
        year_ends = self._stage("year_ends", [panel.stamp], self._store_year_ends)
        outcomes = try_map_concurrently(
            spark,
            lambda horizon: self._model(horizon, year_ends),
            self.horizons,
            "Horizon",
        )
        metrics = {
            horizon: HoldoutErrors(**checkpoint.result)
            for horizon, checkpoint in outcomes.results.items()
        }
        write_parquet(
            error_summary(spark, Outcomes(metrics, outcomes.errors)),
            self._path("errors"),
        )
        if not metrics:
            outcomes.all_results()

        trained_horizons = [
            horizon for horizon in metrics if metrics[horizon].train_rows
        ]
        model_versions = [
            outcomes.results[horizon].stamp for horizon in trained_horizons
        ]
        self._stage(
            "ranking",
            [self.year, model_versions],
            lambda: write_parquet(
                self._ranking(trained_horizons), self._path("ranking")
            ),
        )
        return read_parquet(spark, self._path("ranking"), "the ranking")

    def _path(self, *names: str) -> str:
        return files.join_path(self.work_dir, *names)

    def _store_year_ends(self) -> int:
        panel = read_panel(self.spark, self._path("panel"))
        return write_parquet(panel_year_ends(panel), self._path("year_ends"))

    def _model(self, horizon: int, year_ends: StageCheckpoint) -> StageCheckpoint:
        matrix_dir = self._path("matrices")
        model_dir = self._path("models")

        def build_matrix() -> int:
            annual_prices = read_parquet(
                self.spark, self._path("year_ends"), "the yearly prices"
            )
            return store_matrices(annual_prices, matrix_dir, [horizon]).all_results()[
                horizon
            ]

        def train_model() -> dict[str, Any]:
            return asdict(
                train_horizon(self.spark, matrix_dir, model_dir, horizon, self.settings)
            )

        matrix = self._stage(f"matrix_{horizon}y", [year_ends.stamp], build_matrix)
        return self._stage(
            f"model_{horizon}y", [matrix.stamp, self.settings], train_model
        )

    def _ranking(self, horizons: Sequence[int]) -> DataFrame:
        if not horizons:
            return build_summary_table(self.spark, [], _RANKING_SCHEMA)
        matrices = read_matrices(self.spark, self._path("matrices"), horizons)
        features = matrices.where(F.col("snapshot_year") == self.year).drop(
            "snapshot_year"
        )
        scored = load_model(self.spark, self._path("models"), horizons).score(features)
        order_by = [-F.col("predicted_cagr"), "city_norm"]
        return (
            OrderedGroups.of(scored, ["horizon"], order_by).number("rank_no").result()
        )

    def _stage(
        self, name: str, inputs: list[object], task: Callable[[], Any]
    ) -> StageCheckpoint:
        path = self._path("receipts", f"{name}.json")
        previous = self._read_receipt(path)
        if previous and previous.inputs == repr(inputs):
            logger.info("Stage %s is already finished", name)
            return previous
        # Invalidate the old checkpoint first, since the stage's output is about to be overwritten.
        files.write_text(self.spark, path, "")
        checkpoint = StageCheckpoint(repr(inputs), uuid.uuid4().hex, task())
        files.write_text(self.spark, path, json.dumps(asdict(checkpoint)))
        return checkpoint

    def _read_receipt(self, path: str) -> StageCheckpoint | None:
        try:
            return StageCheckpoint(
                **json.loads(files.read_text(self.spark, path) or "")
            )
        except json.JSONDecodeError:
            return None
