"""Test generic operators against brute-force results, with skew handling forced on."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from panelcast.operators.clusters import with_clusters
from panelcast.operators.edit_distance import edit_distance_join
from panelcast.operators.ordering import (
    OrderedGroups,
    as_of_join,
    has_large_group,
    top_per_group,
)
from panelcast.operators.proximity import EARTH_RADIUS_KM, site, radius_self_join
from panelcast.operators.side_by_side import try_map_concurrently, map_concurrently
from panelcast.operators.skew import (
    MAX_BROADCAST_SETTING,
    salted_join,
    with_group_stats,
)
from tests.builders import make_df
from tests.comparison import collect_sorted


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return 600 skewed rows: about half share a hot key; other keys, including null, are rarer."""
    rng = random.Random(3)
    keys = ["hot"] * 30 + [None] * 10 + [f"key {i}" for i in range(20)]
    rows = [(i, rng.choice(keys), rng.choice([None, 1, 2, 3, 50])) for i in range(600)]
    return make_df(spark, "id int, key string, value int", rows)


@pytest.fixture
def shuffled_joins(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")


def max_partition_size(df):
    return max(
        Counter(row[0] for row in df.select(F.spark_partition_id()).collect()).values()
    )


@pytest.mark.parametrize(
    "limit, is_broadcast", [("0", False), ("5000", True), ("9999999", False)]
)
def test_group_stats_match_window_aggregation_without_skew(
    lopsided, shuffled_joins, configure, capsys, limit, is_broadcast
):
    configure(MAX_BROADCAST_SETTING, limit)
    salted_df = with_group_stats(
        lopsided, ["key"], ["id"], F.sum("value").alias("total")
    )
    windowed_df = lopsided.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key"))
    )
    assert collect_sorted(salted_df) == collect_sorted(windowed_df)
    assert max_partition_size(salted_df) < 200
    salted_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join_without_skew(
    spark, lopsided, shuffled_joins, how
):
    labels = [("hot", 1), ("key 3", 2), ("key 3", 3), (None, 4)]
    lookup_df = make_df(spark, "key string, label int", labels)
    salted_df = salted_join(lopsided, lookup_df, ["key"], ["id"], how)
    assert collect_sorted(salted_df) == collect_sorted(
        lopsided.join(lookup_df, "key", how)
    )
    assert max_partition_size(salted_df) < 200


def test_sliced_windows_match_plain_windows(lopsided):
    def run_window_functions(large):
        value = F.col("value")
        return collect_sorted(
            OrderedGroups.of(lopsided, ["key"], [-F.col("id")], large)
            .previous("before", value)
            .where(F.expr("id % 7 <> 0 AND id NOT BETWEEN 100 AND 400"))
            .number("place")
            .following("after", value)
            .running_sums(so_far=F.zeroifnull(value))
            .totals(size=F.lit(1))
            .result()
        )

    assert run_window_functions(large=True) == run_window_functions(large=False)


@pytest.mark.parametrize("large", [False, True])
def test_mid_rank_assigns_average_rank_to_ties(spark, large):
    df = make_df(spark, "value int, copies int", [(5, 1), (7, 2), (7, 1), (9, 4)])
    ranked = OrderedGroups.of(df, [], ["value"], large).mid_rank(
        "rank", F.col("copies")
    )
    assert collect_sorted(ranked.result(), "value", "rank") == [
        (5, 1),
        (7, 3),
        (7, 3),
        (9, 6.5),
    ]


def test_top_per_group_returns_same_rows_when_sliced(lopsided, request):
    expected = collect_sorted(top_per_group(lopsided, ["key"], ["value", "id"], 40))
    assert not has_large_group(lopsided, ["key"])
    request.getfixturevalue("slice_all_groups")
    assert has_large_group(lopsided, ["key"])
    assert (
        collect_sorted(top_per_group(lopsided, ["key"], ["value", "id"], 40))
        == expected
    )
    with pytest.raises(ValueError):
        top_per_group(lopsided, ["key"], ["id"], -1)


def test_top_per_group_applies_small_limit_before_shuffle(lopsided, capsys):
    top_per_group(lopsided, ["key"], ["id"], 3).explain()
    assert "row_number(), 3, Partial" in capsys.readouterr().out


def test_as_of_join_ignores_future_records(spark):
    df = make_df(
        spark, "city string, year int", [("A", 1), ("A", 2), ("A", 9), ("B", 9)]
    )
    history_df = make_df(
        spark, "city string, since int, score int", [("A", 2, 20), ("A", 5, None)]
    )
    assert collect_sorted(as_of_join(df, history_df, "city", "year", "since")) == [
        ("A", 1, None, None),
        ("A", 2, 2, 20),
        ("A", 9, 5, None),
        ("B", 9, None, None),
    ]


def test_try_map_concurrently_isolates_failures(spark, caplog):
    outcomes = try_map_concurrently(spark, lambda x: 10 // x, [0, 5, 5], "Dividing by")
    assert outcomes.results == {5: 2} and "Dividing by 0 failed" in caplog.text
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda x: 10 // x, [0, 5])


def add_typos(rng, text, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "A", "B", "Z"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("max_edits, max_partners", [(1, 64), (2, 64), (2, 2)])
def test_edit_distance_join_matches_brute_force(spark, max_edits, max_partners):
    rng = random.Random(5)
    lengths = [1, 2, 3, 5, 8, 22, 23, 24, 25, 26, 27, 40] * 8
    targets = {"".join(rng.choices("ABC", k=length)) for length in lengths}
    targets |= {
        text[:4] + " CONSOLIDATED INDEPENDENT SCHOOL DISTRICT" for text in targets
    }
    filler = " AND THE PARISHES OF THE VALLEY OF "
    targets |= {f"{filler}{text[:2]}{filler}{text[2:3]}{filler}" for text in targets}
    probes = {
        add_typos(rng, text, num_edits)
        for text in sorted(targets)
        for num_edits in range(4)
    }
    left_df = make_df(spark, "probe string", [(text,) for text in probes])
    right_df = make_df(spark, "target string", [(text,) for text in targets])
    pairs_df = left_df.crossJoin(right_df).withColumn(
        "distance", F.levenshtein("probe", "target")
    )
    expected = collect_sorted(pairs_df.where(F.col("distance") <= max_edits))
    assert (
        collect_sorted(edit_distance_join(left_df, right_df, max_edits, max_partners))
        == expected
    )


def generate_geo_points():
    """Generate sparse and dense clusters, including near a pole and across the antimeridian."""
    rng = random.Random(9)
    clusters = [
        (30, -97, 0.5, 0.5),
        (30.1, -97.1, 0.01, 0.01),
        (0, 180, 0.3, 0.3),
        (89.7, 0, 0.25, 175),
        (-45, 10, 2, 2),
    ]
    return [
        (
            lat + rng.uniform(-lat_spread, lat_spread),
            lon + rng.uniform(-lon_spread, lon_spread),
        )
        for lat, lon, lat_spread, lon_spread in clusters
        for _ in range(60)
    ]


def great_circle_km(points):
    lat, lon = np.radians(points).T
    lon_term = (
        np.cos(lat)[:, None] * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    return (
        2
        * EARTH_RADIUS_KM
        * np.arcsin(np.sqrt(np.sin((lat[:, None] - lat) / 2) ** 2 + lon_term))
    )


def make_sites_df(spark, points):
    rows = [(i, *point) for i, point in enumerate(points)]
    df = make_df(spark, "id bigint, lat double, lon double", rows)
    return df.select("id", F.lit(1).alias("one"), site().alias("site"))


@pytest.mark.parametrize("max_compared", [128, 8])
def test_radius_self_join_counts_each_neighbor_once(spark, max_compared):
    points = generate_geo_points()
    in_radius = great_circle_km(points) <= 25
    neighbors_df = radius_self_join(
        make_sites_df(spark, points), 25, ["one", "id"], max_compared
    )
    sums_df = neighbors_df.groupBy("site").agg(
        F.sum("one"), F.sum("id"), F.count("*").alias("rows")
    )
    actual = collect_sorted(
        make_sites_df(spark, points).join(sums_df, "site").drop("site", "one")
    )
    assert [row[1:3] for row in actual] == [
        (row.sum(), np.flatnonzero(row).sum()) for row in in_radius
    ]
    assert (sum(row[3] for row in actual) < in_radius.sum()) == (max_compared == 8)


@pytest.mark.parametrize("max_compared", [128, 8])
def test_clusters_match_connected_components_with_long_chains(spark, max_compared):
    lat_step = math.degrees(14.9 / EARTH_RADIUS_KM)
    chain = [(-20 + i * lat_step, 60) for i in range(300) if i != 200]
    points = generate_geo_points() + chain + [chain[0]] * 3
    adjacency = great_circle_km(points) <= 15
    labels = np.arange(len(points))
    for _ in points:
        labels = np.where(adjacency, labels, len(points)).min(axis=1)
    clustered_df = with_clusters(make_sites_df(spark, points), 15, "id", max_compared)
    min_id = F.min("id").over(Window.partitionBy("cluster"))
    assert collect_sorted(clustered_df.select("id", min_id)) == list(enumerate(labels))


def test_non_finite_coordinates_form_singleton_clusters(spark):
    points = [
        (math.nan, 0.0),
        (math.nan, 0.0),
        (90.0, math.inf),
        (90.0, 0.0),
        (90.0, 50.0),
    ]
    sizes_df = (
        with_clusters(make_sites_df(spark, points), 15, "id").groupBy("cluster").count()
    )
    assert collect_sorted(sizes_df, "count") == [(1,), (1,), (1,), (2,)]
