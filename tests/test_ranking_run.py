"""Test the CLI and failure recovery in the end-to-end ranking pipeline."""

from collections import Counter

import pytest

from panelcast import cli
from panelcast.models.boosting import BoostingSettings
from panelcast.plans import ranking_run
from panelcast.sources.outputs import read_parquet
from tests.builders import city, save, make_constant_growth_prices, make_wide_table
from tests.comparison import collect_sorted

YEARS = range(2005, 2026)
FEW_TREES = BoostingSettings(trees=3)


def write_prices(path, cities=8):
    """Write synthetic prices with a constant growth rate per city, increasing by city index."""
    rows = [
        city(f"City {i}", make_constant_growth_prices(100_000, i / 100, YEARS))
        for i in range(cities)
    ]
    return save(make_wide_table(rows, YEARS), path)


@pytest.fixture
def stages(monkeypatch):
    """Count calls per stage. Stages listed in `failing` raise after writing their output."""
    call_counts = Counter()
    call_counts.failing = set()

    def patch_stage(name):
        stage = getattr(ranking_run, name)

        def wrapper(*args):
            call_counts[name] += 1
            result = stage(*args)
            if (
                name in call_counts.failing
                or (name, str(args[-2])) in call_counts.failing
            ):
                raise RuntimeError("stopped for the test")
            return result

        monkeypatch.setattr(ranking_run, name, wrapper)

    for name in ("filter_prices", "build_panel", "train_horizon"):
        patch_stage(name)
    return call_counts


def test_pipeline_resumes_from_failed_stage(spark, tmp_path, stages):
    prices_path = write_prices(tmp_path / "prices.parquet")
    work_dir = tmp_path / "work"

    def run_pipeline():
        ranking_df = ranking_run.run_ranking(
            spark, prices_path, str(work_dir), settings=FEW_TREES
        )
        return collect_sorted(ranking_df, "horizon", "rank_no", "city_norm")

    stages.failing = {"build_panel"}
    with pytest.raises(RuntimeError):
        run_pipeline()

    stages.failing = {("train_horizon", "10")}
    assert {row[0] for row in run_pipeline()} == {5}
    errors_df = read_parquet(spark, str(work_dir / "errors"))
    assert collect_sorted(errors_df, "horizon", "status") == [(5, "ok"), (10, "failed")]

    stages.failing = set()
    ranking = run_pipeline()
    assert [row[:2] for row in ranking] == [
        (horizon, rank) for horizon in (5, 10) for rank in range(1, 9)
    ]
    assert ranking[0][2] == "CITY 7"
    assert run_pipeline() == ranking
    assert stages == {"filter_prices": 1, "build_panel": 2, "train_horizon": 3}

    write_prices(tmp_path / "prices.parquet", cities=2)
    assert run_pipeline() == []


def test_cli_runs_individual_stages(spark, tmp_path, capsys):
    prices_path = write_prices(tmp_path / "prices.parquet")
    filtered_dir, panel_dir, matrices_dir, models_dir, ranking_dir = (
        str(tmp_path / name)
        for name in ("filtered", "panel", "matrices", "models", "ranking")
    )
    commands = [
        ["filter-prices", prices_path, filtered_dir, "--min-months", "12"],
        ["build-panel", filtered_dir, panel_dir],
        ["build-matrices", panel_dir, matrices_dir, "--horizons", "5"],
        ["train", matrices_dir, models_dir, "--horizons", "5", "--trees", "2"],
        [
            "rank",
            matrices_dir,
            models_dir,
            "--horizons",
            "5",
            "--years",
            "2015",
            "--save-as",
            ranking_dir,
        ],
    ]
    assert [cli.main(command) for command in commands] == [0] * len(commands)
    assert "baseline_rmse" in capsys.readouterr().out
    assert read_parquet(spark, ranking_dir).count() == 8

    assert cli.main(["rank", matrices_dir, models_dir]) == 1
    assert (
        cli.main(
            [
                "rank",
                matrices_dir,
                models_dir,
                "--horizons",
                "5",
                "--save-as",
                models_dir,
            ]
        )
        == 1
    )
    assert cli.main(["build-matrices", panel_dir, matrices_dir, "--horizons", "0"]) == 1
