import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gatetally.functions.geo import EARTH_RADIUS_M
from gatetally.operators import proximity
from gatetally.operators.components import connected_components
from gatetally.schemas import BIGINT, schema
from gatetally.sources.tables import create_small_df
from tests.builders import create_stations_df
from tests.compare import collect_sorted_rows


@pytest.fixture(scope="module")
def places() -> list[tuple[float, float]]:
    """Generate clusters from zero to a few kilometres wide, plus dense ones spaced near the distance threshold."""
    rng = random.Random(0)

    def make_cluster(
        latitude: float, longitude: float, width: float, count: int
    ) -> list[tuple[float, float]]:
        return [
            (latitude + rng.uniform(0, width), longitude + rng.uniform(0, width))
            for _ in range(count)
        ]

    points = (
        make_cluster(0, 0, 0, 100)
        + make_cluster(0, 0.001, 0.00005, 100)
        + make_cluster(-0.02, -0.02, 0.04, 150)
    )
    points += make_cluster(10, 179.99, 0.01, 20) + make_cluster(10, -180, 0.01, 20)
    points += [
        (rng.choice([90, rng.uniform(89.99, 90)]), rng.uniform(-180, 180))
        for _ in range(50)
    ]
    for i in range(8):
        points += make_cluster(1 + i * (0.0021 + i * 0.00002), 50, 0.0004, 60)
    rng.shuffle(points)
    return [(round(latitude, 6), round(longitude, 6)) for latitude, longitude in points]


@pytest.fixture(scope="module")
def distances(places) -> np.ndarray:
    lat, lon = np.radians(places).T
    haversine = np.sin((lat[:, None] - lat) / 2) ** 2
    haversine += (
        np.outer(np.cos(lat), np.cos(lat)) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    return np.floor(
        2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(haversine.clip(0, 1))) + 0.5
    ).astype(int)


def test_nearest_matches_brute_force_search(spark, places, distances):
    expected = []
    for station, row in enumerate(distances):
        candidates = sorted(
            (row[neighbour], neighbour)
            for neighbour in np.flatnonzero(row <= 1000)
            if neighbour != station
        )
        expected += [
            (station, rank, neighbour, distance_m)
            for rank, (distance_m, neighbour) in enumerate(candidates[:3], 1)
        ]
    assert (
        collect_sorted_rows(proximity.nearest(create_stations_df(spark, places)))
        == expected
    )


def test_spanning_edges_are_sparse_and_preserve_components(spark, places, distances):
    roots = np.arange(len(places))
    while not np.array_equal(
        roots, next_roots := np.where(distances <= 200, roots, len(places)).min(axis=1)
    ):
        roots = next_roots
    edges_df = proximity.build_spanning_edges(create_stations_df(spark, places), 200)
    assert collect_sorted_rows(connected_components(edges_df)) == [
        (node, root) for node, root in enumerate(roots) if node != root
    ]
    assert edges_df.count() < 5 * len(places) < (distances <= 200).sum() / 10


def test_radius_sum_and_distance_join_match_brute_force(spark, places, distances):
    locations_df = proximity.get_station_locations(create_stations_df(spark, places))
    sites_df = (
        locations_df.groupBy("place")
        .agg(F.min("station_id").alias("site"))
        .withColumn("group", col("site") % 2)
    )
    ids = np.array(collect_sorted_rows(sites_df, "site")).ravel()
    site_distances = np.where(
        ids[:, None] % 2 == ids % 2, distances[np.ix_(ids, ids)], -1
    )

    totals_df = proximity.sum_within_radius(
        sites_df, sites_df.withColumn("total", col("site")), 700, ["total"]
    )
    expected = zip(ids, ((site_distances >= 0) & (site_distances <= 700)) @ ids)
    assert collect_sorted_rows(
        totals_df.join(sites_df, ["group", "place"]), "site", "total"
    ) == list(expected)

    pairs_df = proximity.join_by_distance(
        sites_df.withColumnRenamed("site", "seeker"), sites_df, 250, 700
    )
    assert collect_sorted_rows(pairs_df, "seeker", "site", "distance_m") == [
        (ids[i], ids[j], site_distances[i, j])
        for i, j in np.argwhere((site_distances >= 250) & (site_distances <= 700))
    ]


def test_connected_components_handles_long_chains_and_star_graph(spark):
    shuffled_nodes = random.Random(0).sample(range(1000, 1200), 200)
    edges = [(node, node + 1) for node in range(200)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(2500, node) for node in range(2000, 2500)] + [(-1, -1)]
    components_df = connected_components(
        create_small_df(spark, edges, schema(node=BIGINT, neighbour=BIGINT))
    )
    nodes_by_root = {0: range(1, 201), 1000: range(1001, 1200), 2000: range(2001, 2501)}
    assert collect_sorted_rows(components_df) == [
        (node, root) for root, nodes in nodes_by_root.items() for node in nodes
    ]
