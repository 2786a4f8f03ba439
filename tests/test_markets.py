"""Brute-force checks of market queries with no SQL equivalent, on sample and edge-case data."""

import math

import numpy as np
import pandas as pd
import pytest

from panelcast.markets import queries
from panelcast.markets.price_index import constant_mix_index
from tests.awkward_tables import write_tables
from tests.builders import make_df
from tests.comparison import run_reference_sql, collect_sorted


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, spark, sample_dir, tmp_path_factory):
    return (
        sample_dir
        if request.param == "sample"
        else write_tables(tmp_path_factory.mktemp("odd"))
    )


def test_price_index_matches_least_squares_fit(spark, data_dir):
    actual = queries.constant_mix_price_index(spark, data_dir).toPandas()
    annual_prices = (
        run_reference_sql("year_end_prices", data_dir)
        .to_pandas()
        .query("price_level > 0")
    )
    assert set(actual.metro) == set(annual_prices.metro)
    for metro, rows in annual_prices.groupby("metro"):
        year_dummies = pd.get_dummies(rows.year, drop_first=True)
        design_matrix = np.hstack(
            [year_dummies, pd.get_dummies(rows.city_norm)]
        ).astype(float)
        year_effects = np.linalg.lstsq(design_matrix, np.log(rows.price_level))[0][
            : year_dummies.shape[1]
        ]
        metro_index = actual[actual.metro == metro].sort_values("year")
        assert list(metro_index.cities) == list(rows.groupby("year").size())
        np.testing.assert_allclose(
            metro_index.price_index, 100 * np.exp([0, *year_effects]), rtol=1e-9
        )


def test_price_index_is_null_for_years_not_linked_to_base_year(spark):
    prices = [
        ("A", 2000, 10.0),
        ("A", 2003, 20.0),
        ("B", 2001, 500.0),
        ("B", 2003, 2000.0),
        ("C", 2002, 7.0),
        ("C", 2004, 8.0),
        ("C", 2003, 0.0),
    ]
    rows = [("Linked", *price) for price in prices] + [("Lone", "D", 2004, 1.0)]
    annual_df = make_df(
        spark, "metro string, city_norm string, year int, price_level double", rows
    )
    assert collect_sorted(constant_mix_index(annual_df, range(2000, 2005))) == [
        ("Linked", 2000, 1, 100),
        ("Linked", 2001, 1, pytest.approx(50)),
        ("Linked", 2002, 1, None),
        ("Linked", 2003, 2, pytest.approx(200)),
        ("Linked", 2004, 1, None),
        ("Lone", 2004, 1, 100),
    ]


def test_approx_city_counts_are_within_tolerance(spark, data_dir):
    prices = run_reference_sql("source_cells", data_dir).to_pandas()
    prices = prices.dropna(subset=["zhvi", "region_name", "metro"])
    expected = (
        prices[prices.metro.str.strip() != ""]
        .groupby(["metro", "year"])
        .region_name.nunique()
    )
    actual = {
        row[:2]: row[2]
        for row in collect_sorted(queries.approx_metro_city_counts(spark, data_dir))
    }
    assert actual == pytest.approx(expected.to_dict(), rel=0.03)


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    prices = run_reference_sql("source_cells", data_dir).to_pandas().query("zhvi > 0")
    groups = {
        key: np.sort(rows.zhvi) for key, rows in prices.groupby(["state_code", "year"])
    }
    actual = collect_sorted(queries.approx_price_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(rows) for key, rows in groups.items()
    }
    for state, year, count, *quantiles in actual:
        for probability, price in zip((0.1, 0.5, 0.9), quantiles):
            ranks = np.flatnonzero(groups[state, year] == price) + 1
            assert np.abs(ranks - probability * count).min() <= 0.005 * count + 1


def test_cities_are_assigned_to_nearest_segment_centroid(spark, data_dir):
    actual = (
        queries.city_growth_segments(spark, data_dir).toPandas().set_index("city_norm")
    )
    features = run_reference_sql("yearly_features", data_dir).to_pandas()
    max_year = features.snapshot_year.max()
    momentum = features.set_index(
        ["city_norm", "snapshot_year"]
    ).price_momentum_3y.unstack()
    expected = momentum[[max_year - 9, max_year - 6, max_year - 3, max_year]].dropna()
    vectors = actual.drop(columns="segment").sort_index()
    assert list(vectors.index) == list(expected.index)
    np.testing.assert_allclose(vectors, expected, atol=1e-12)

    centroids = vectors.groupby(actual.segment).mean()
    assigned_sq_dist = np.square(
        vectors - vectors.groupby(actual.segment).transform("mean")
    ).sum(axis=1)
    nearest_sq_dist = (
        np.square(vectors.to_numpy()[:, None] - centroids.to_numpy())
        .sum(axis=2)
        .min(axis=1)
    )
    assert np.mean(assigned_sq_dist <= nearest_sq_dist + 1e-15) >= 0.95
    if len(vectors) >= 100:
        assert list(centroids.index) == [0, 1, 2, 3, 4]
        assert assigned_sq_dist.sum() < 0.7 * math.fsum(
            np.square(vectors - vectors.mean()).sum()
        )
