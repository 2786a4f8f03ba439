"""Brute-force checks of tree scoring and attribution over arbitrary features. All trees are synthetic."""

import math
from itertools import permutations

import numpy as np
import pytest
from panelcast.models.range_model import RangeModel
from panelcast.serving.queries import current_forecasts
from panelcast.sources.tables import CITY_COORDS, MODEL_LEAVES, RANGED_LEAVES
from tests.builders import make_df
from tests.comparison import collect_sorted

FEATURES = ["a", "b.c", "effect", "d e", "unused"]
ROW_SCHEMA = "horizon int, row_id int, " + ", ".join(
    f"`{name}` double" for name in FEATURES
)
EDGE_CASE_POINTS = [
    [None] * 5,
    [math.nan, math.inf, -math.inf, -0.0, 1.0],
    *[[1.0, 2.0, 0, -1, 0]] * 2,
]


def grow(rng, depth, lows, highs):
    """Return the bounds and value of each leaf of a random tree with integer split thresholds."""
    feature = rng.integers(4)
    threshold = float(rng.integers(-2, 3))
    if not depth or not lows[feature] < threshold < highs[feature]:
        return [(lows, highs, rng.normal())]
    feature_mask = np.arange(len(lows)) == feature
    left = grow(rng, depth - 1, lows, np.where(feature_mask, threshold, highs))
    return left + grow(rng, depth - 1, np.where(feature_mask, threshold, lows), highs)


@pytest.fixture(scope="module")
def boxes():
    rng = np.random.default_rng(3)
    unbounded = np.full(len(FEATURES), math.inf)
    return [
        leaf
        for depth in (0, 1, 3, 6, 6)
        for leaf in grow(rng, depth, -unbounded, unbounded)
    ]


@pytest.fixture(scope="module")
def model(spark, boxes):
    def to_nullable_bounds(bounds):
        return [float(bound) if math.isfinite(bound) else None for bound in bounds]

    leaves = [
        (i, 5, 0, FEATURES, to_nullable_bounds(lows), to_nullable_bounds(highs), value)
        for i, (lows, highs, value) in enumerate(boxes)
    ]
    return RangeModel(make_df(spark, RANGED_LEAVES.schema, leaves))


def generate_points(seed, count):
    """Return the edge-case points plus random points, many of them exactly on a split threshold."""
    return (
        EDGE_CASE_POINTS
        + (np.random.default_rng(seed).integers(-6, 7, (count, 5)) / 2).tolist()
    )


def table(spark, points, horizon=5):
    return make_df(
        spark, ROW_SCHEMA, [(horizon, i, *point) for i, point in enumerate(points)]
    )


def to_model_input(points):
    return np.nan_to_num(np.array(points, float))


def forecasts(boxes, points):
    return sum(
        value * ((low <= points) & (points < high)).all(1) for low, high, value in boxes
    )


def shapley_values(boxes, point, background):
    """Compute exact Shapley values by averaging marginal contributions over all feature orderings."""
    contributions = np.zeros(len(point))
    orderings = list(permutations(range(len(point))))
    coalition_means = {}
    for ordering in orderings:
        for position, feature in enumerate(ordering):
            before = frozenset(ordering[:position])
            after = frozenset(ordering[: position + 1])
            for coalition in {before, after} - coalition_means.keys():
                samples = np.where(
                    [i in coalition for i in range(len(point))], point, background
                )
                coalition_means[coalition] = forecasts(boxes, samples).mean()
            contributions[feature] += coalition_means[after] - coalition_means[before]
    return contributions / len(orderings)


def test_scores_equal_sum_of_matching_leaf_values(spark, boxes, model):
    points = generate_points(1, 6000)
    scored_df = model.score(table(spark, points).union(table(spark, points, horizon=7)))
    actual = [
        score for _, score in collect_sorted(scored_df, "row_id", "predicted_cagr")
    ]
    np.testing.assert_allclose(
        actual, forecasts(boxes, to_model_input(points)), atol=1e-12
    )
