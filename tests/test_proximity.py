"""Compare neighbour searches and connected components with brute force on dense data and edge cases."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from skyledger.operators import places, proximity
from skyledger.operators.components import with_component
from tests.builders import make_df, make_location, settings
from tests.comparing import collect_sorted_rows

METRES_PER_DEGREE = 6_371_000 * np.pi / 180


def compute_pairwise_distances(sources: list[dict], targets: list[dict]) -> np.ndarray:
    """Return the haversine distance for every source-target pair, rounded to whole metres."""
    (lat, lon), (to_lat, to_lon) = (
        np.radians([(p["lat"], p["lon"]) for p in points]).T
        for points in (sources, targets)
    )
    lat_term = np.sin((lat[:, None] - to_lat) / 2) ** 2
    lon_term = (
        np.cos(lat[:, None]) * np.cos(to_lat) * np.sin((lon[:, None] - to_lon) / 2) ** 2
    )
    return np.rint(
        2 * 6_371_000 * np.arcsin(np.sqrt(np.minimum(lat_term + lon_term, 1)))
    ).astype(int)


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an adjacency matrix with the smallest node index in its component."""
    labels = np.arange(len(adjacency))
    while True:
        next_labels = np.minimum(
            labels, np.where(adjacency, labels, len(adjacency)).min(axis=1)
        )
        if (next_labels == labels).all():
            return labels
        labels = next_labels


def generate_clustered_locations(
    seed: int, *clusters: tuple[float, float, float, int]
) -> list[dict]:
    """Generate locations with shuffled IDs in square clusters of (lat, lon, half-width in metres, size)."""
    rng = Random(seed)
    coordinates = []
    for lat, lon, half_width_metres, size in clusters:
        half_width_degrees = half_width_metres / METRES_PER_DEGREE
        for _ in range(size):
            lon_offset = rng.uniform(-half_width_degrees, half_width_degrees) / max(
                np.cos(np.radians(lat)), 1e-3
            )
            coordinates.append(
                (
                    min(
                        lat + rng.uniform(-half_width_degrees, half_width_degrees), 90.0
                    ),
                    (lon + lon_offset + 180) % 360 - 180,
                )
            )
    rng.shuffle(coordinates)
    return [
        make_location(location_id, lat, lon)
        for location_id, (lat, lon) in enumerate(coordinates)
    ]


def test_groups_match_brute_force_for_dense_clusters_near_radius_boundary(spark):
    clusters = [(90, 0, 40_000, 40), (0, 180, 60_000, 120), (-30, 20, 0, 50)]
    for i, gap in enumerate([9_900, 9_960, 9_985, 9_995, 10_010]):
        clusters += [
            (0, 10 * i, 200, 120),
            ((gap + 400) / METRES_PER_DEGREE, 10 * i, 200, 120),
        ]
    points = generate_clustered_locations(1, *clusters)
    labels = label_connected_components(
        compute_pairwise_distances(points, points) <= 10_000
    )

    groups = places.group_nearby_locations(make_df(spark, "locations", points), 10_000)

    assert collect_sorted_rows(groups) == list(
        zip(range(len(points)), labels, np.bincount(labels)[labels])
    )


def test_dense_cluster_creates_edges_between_grid_cells_instead_of_locations(spark):
    _, edges = proximity.build_proximity_graph(
        make_df(
            spark, "locations", generate_clustered_locations(2, (45, 45, 3_000, 5_000))
        ),
        10_000,
    )

    assert edges.count() < 100


def test_nearest_neighbour_matches_brute_force_with_dense_and_tied_targets(spark):
    targets = generate_clustered_locations(
        3,
        (0, 180, 20_000, 600),
        (90, 0, 30_000, 100),
        (20, 20, 0.8, 200),
        (-5, 5, 0, 40),
    )
    sources = generate_clustered_locations(
        4,
        (0, 180, 90_000, 200),
        (90, 0, 90_000, 40),
        (20, 20, 50_000, 60),
        (-5, 5, 0, 2),
    )
    distances = compute_pairwise_distances(sources, targets)

    nearest = proximity.find_nearest_within_radius(
        make_df(spark, "locations", sources),
        make_df(spark, "locations", targets),
        50_000,
    )

    expected = zip(range(len(sources)), distances.argmin(axis=1), distances.min(axis=1))
    assert collect_sorted_rows(nearest) == [row for row in expected if row[2] <= 50_000]


@pytest.mark.parametrize(("metres", "groups"), [(10_000.4, 1), (10_000.6, 2)])
def test_distance_is_rounded_to_whole_metres_before_radius_check(spark, metres, groups):
    pair_df = make_df(
        spark,
        "locations",
        [make_location(1, 0.0, 0.0), make_location(2, metres / METRES_PER_DEGREE, 0.0)],
    )

    assert (
        len(
            set(
                collect_sorted_rows(
                    places.group_nearby_locations(pair_df, 10_000), "group_id"
                )
            )
        )
        == groups
    )


def test_connected_components_merge_across_small_edge_chunks(spark):
    rng = Random(5)
    nodes = rng.sample(range(400), 400)
    chain = nodes[:150]
    star = nodes[150:250]
    remaining = nodes[250:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star)]
    edges += [tuple(rng.choices(remaining, k=2)) for _ in range(70)]
    adjacency = np.zeros((400, 400), dtype=bool)
    adjacency[tuple(np.transpose(edges))] = True
    edges_df = spark.createDataFrame(
        pa.table(list(np.transpose(edges)), ["node", "other"])
    )

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        labelled = collect_sorted_rows(
            with_component(spark.range(400).toDF("node"), edges_df, edges_per_chunk=10),
            "node",
            "component",
        )

    min_node_by_component = {}
    actual = [
        min_node_by_component.setdefault(component, node)
        for node, component in labelled
    ]
    assert actual == list(label_connected_components(adjacency | adjacency.T))
