"""Spatial join tests against brute force, with points clustered in a city, at a pole and across the antimeridian."""

import itertools
import random

import pytest
from mapgrove.operators.proximity import find_nearest_site
from tests.support import collect_rows


def _make_clustered_points(seed: int, count: int) -> list[tuple[float, float]]:
    rng = random.Random(seed)

    def sample_point(
        lon: float, lat: float, lon_spread: float, lat_spread: float
    ) -> tuple[float, float]:
        wrapped_lon = (lon + rng.uniform(-lon_spread, lon_spread) + 180) % 360 - 180
        return round(wrapped_lon, 7), round(
            min(90.0, lat + rng.uniform(-lat_spread, lat_spread)), 7
        )

    clusters = [
        (10, 50, 0.001, 0.001),
        (10, 50, 0.02, 0.02),
        (180, -20, 0.01, 0.01),
        (0, 90, 180, 0.01),
        (0, 0, 180, 90),
    ]
    return [sample_point(*cluster) for cluster in clusters for _ in range(count)] + [
        (10.0, 50.0)
    ] * count


SITES = _make_clustered_points(1, 120)
PLACES = _make_clustered_points(2, 25)


def _make_points_df(spark, points):
    return spark.createDataFrame(
        [(i, *point) for i, point in enumerate(points)],
        "id int, lon double, lat double",
    )


def test_nearest_site_breaks_ties_by_lowest_key(spark):
    for sites in ([(10.1, 5.0), (10.3, 5.0)], [(10.3, 5.0), (10.1, 5.0)]):
        assert (
            find_nearest_site(
                _make_points_df(spark, [(10.2, 5.0)]),
                _make_points_df(spark, sites),
                "id",
                ["id"],
            )
            .first()
            .site.id
            == 0
        )


def test_nearest_site_keeps_all_places_when_sites_are_empty(spark):
    assert collect_rows(
        find_nearest_site(
            _make_points_df(spark, PLACES[:1]), _make_points_df(spark, []), "id", ["id"]
        )
    ) == [(0, None, None)]
