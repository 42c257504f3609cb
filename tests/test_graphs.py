"""Tests for graph operators, using small block sizes to force processing across many blocks."""

import itertools
import math
import random

import pytest

from mapgrove.operators.components import label_components, connected_components
from mapgrove.operators.shortest_paths import compute_shortest_distances
from tests.brute_force import group_by_label, find_connected_components
from tests.builders import make_box_ring, node, way
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def edges() -> list[tuple[int, int]]:
    """Return a long chain, a hub with a third of the edges, and some random edges, all with shuffled vertex ids."""
    rng = random.Random(3)
    ids = rng.sample(range(-500, 5_000_000_000), 700)
    random_edges = [(rng.choice(ids[500:]), rng.choice(ids[500:])) for _ in range(100)]
    hub_edges = [(ids[300], dst) for dst in ids[301:500]]
    return [
        *itertools.pairwise(ids[:300]),
        *hub_edges,
        *random_edges,
        *random_edges[:9],
        (7, 7),
    ]


@pytest.mark.parametrize("block_edges", [40, 10_000])
def test_connected_components(spark, edges, block_edges, many_partitions):
    components = find_connected_components(itertools.chain(*edges), edges)
    result_df = connected_components(
        spark.createDataFrame(edges, "src bigint, dst bigint"), block_edges
    )
    assert_same_rows(
        result_df,
        [
            (vertex, min(component), len(component))
            for component in components
            for vertex in component
        ],
    )


def test_label_components_with_string_vertex_ids(spark, edges):
    string_edges = [(f"v{src}", f"v{dst}") for src, dst in edges]
    labels_df = label_components(
        spark.createDataFrame(string_edges, "src string, dst string"), block_edges=300
    )
    assert group_by_label(collect_rows(labels_df)) == find_connected_components(
        itertools.chain(*string_edges), string_edges
    )


@pytest.mark.parametrize("block_links", [60, 10_000])
def test_shortest_distances(spark, block_links):
    rng = random.Random(4)
    grid_edges = [
        (12 * y + x, 12 * y + x + step)
        for y in range(11)
        for x in range(11)
        for step in (1, 12)
    ]
    weighted_edges = [
        (src, dst, rng.choice([0.0, 1.0, 2.5, 40.0]), src)
        for src, dst in [*grid_edges, *grid_edges[:5], (900, 901)]
    ]
    sources = [0, 77, 77, 5_000]
    distances = {
        vertex: 0.0 if vertex in sources else math.inf
        for edge in weighted_edges
        for vertex in edge[:2]
    }
    for _, (src, dst, length, _) in itertools.product(distances.copy(), weighted_edges):
        distances[src], distances[dst] = min(
            distances[src], distances[dst] + length
        ), min(distances[dst], distances[src] + length)

    result_df = compute_shortest_distances(
        spark.createDataFrame(
            weighted_edges, "src bigint, dst bigint, length double, locality bigint"
        ),
        spark.createDataFrame([(source,) for source in sources], "node bigint"),
        block_links,
    )
    assert_same_rows(
        result_df,
        [
            (vertex, None if math.isinf(distance) else distance)
            for vertex, distance in distances.items()
        ],
    )


def _make_medical_tags(amenity: str, name: str | None = None, **tags: str) -> dict:
    return {"amenity": amenity, **({"name": name} if name else {}), **tags}


def _make_building(way_id: int, west: float, tags: dict | None) -> list[dict]:
    corners = [
        node(100 * way_id + i, *point)
        for i, point in enumerate(make_box_ring(west, 1, west + 0.01, 1.01)[:4])
    ]
    return [
        *corners,
        way(way_id, [corner["id"] for corner in [*corners, corners[0]]], tags),
    ]
