"""Exact distance joins between *places* and *sites*. Both have ``lon`` and ``lat`` and can be of any size.

Coordinates are converted to 3D Cartesian points, so the antimeridian and the poles need no special handling, and
co-located sites are collapsed into one row. ``block_search`` then distributes the search across the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, expr, struct

from mapgrove.functions.sphere import chord_m, great_circle_m, space_position
from mapgrove.operators.block_search import (
    Route,
    column_list,
    coordinates,
    search_blocks,
)
from mapgrove.operators.components import label_components
from mapgrove.operators.kd_tree import KdTree, TwoArrays
from mapgrove.operators.scaling import join_skewed_groups, materialize

# Well above the rounding error of a chord length, so that all equidistant sites reach the final comparison.
_TIE_TOLERANCE_M = 1e-6


def find_nearest_site(
    places: DataFrame, sites: DataFrame, key: str, site_key: Sequence[str]
) -> DataFrame:
    """Return ``key``, the ``site`` struct and ``distance_m`` for each place's nearest site, with no distance limit.

    Ties are broken by the lowest ``site_key``. ``site`` and ``distance_m`` are null only if there are no sites.
    """
    queries = _add_cartesian_point(places.select(key, "lon", "lat"))
    site_points = (
        _add_cartesian_point(sites)
        .groupBy("lon", "lat", "point")
        .agg(F.min(struct(*site_key)).alias("site"))
    )

    def search(tree: KdTree, block: pa.Table, asking: pa.Table) -> Iterator[pa.Table]:
        for place_indices, site_indices in _query_nearest(tree, asking):
            matches = block.select(["site", "lon", "lat"]).take(site_indices)
            columns = (
                asking.select([key, "lon", "lat"]).take(place_indices).columns
                + matches.columns
            )
            yield pa.table(columns, [key, "lon", "lat", "site", "site_lon", "site_lat"])

    place_columns = column_list(queries, key, "lon", "lat")
    site_column = column_list(site_points, "site")
    schema = f"{place_columns}, {site_column}, site_lon double, site_lat double"
    block_matches = search_blocks(queries, site_points, _query_nearest, search, schema)
    distance = great_circle_m("lon", "lat", "site_lon", "site_lat").alias("distance_m")
    candidates = block_matches.select(key, struct(distance, "site").alias("offer"))
    candidates = candidates.unionByName(queries.select(key), allowMissingColumns=True)
    nearest = candidates.groupBy(key).agg(F.min("offer").alias("winner"))
    return nearest.select(key, "winner.site", "winner.distance_m")


def count_sites_within_distance(
    places: DataFrame,
    sites: DataFrame,
    key: str,
    distance_m: float,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Return ``key`` and, for each of the named ``conditions``, the number of matching sites within ``distance_m``."""
    radius = chord_m(distance_m)
    names = list(conditions)
    queries = _add_cartesian_point(places).select(key, "point")
    count_exprs = (
        count_if(condition).alias(name) for name, condition in conditions.items()
    )
    site_points = (
        _add_cartesian_point(sites).groupBy("lon", "lat", "point").agg(*count_exprs)
    )

    def search(tree: KdTree, block: pa.Table, asking: pa.Table) -> Iterator[pa.Table]:
        sums = tree.sums_within(
            coordinates(asking["point"]),
            radius,
            np.column_stack(block.select(names).columns),
        )
        yield pa.table([asking[key], *sums.T], [key, *names])

    schema = f"{column_list(queries, key)}, {column_list(site_points, *names)}"
    counts = search_blocks(
        queries, site_points, _make_radius_query(radius), search, schema
    )
    counts = counts.unionByName(queries.select(key), allowMissingColumns=True).fillna(
        0, names
    )
    return counts.groupBy(key).agg(*(F.sum(name).alias(name) for name in names))


def find_places_near_sites(
    places: DataFrame, sites: DataFrame, key: str, distance_m: float
) -> DataFrame:
    """Return the distinct ``key`` values of places that have a site within ``distance_m``."""
    radius = chord_m(distance_m)
    queries = _add_cartesian_point(places).select(key, "point")
    site_points = _add_cartesian_point(sites.select("lon", "lat").distinct())

    def search(tree: KdTree, block: pa.Table, asking: pa.Table) -> Iterator[pa.Table]:
        yield asking.select([key]).filter(
            tree.any_within(coordinates(asking["point"]), radius)
        )

    return search_blocks(
        queries,
        site_points,
        _make_radius_query(radius),
        search,
        column_list(queries, key),
    ).distinct()


def build_proximity_edges(
    sites: DataFrame, key: str, distance_m: float, by: Sequence[str] = ()
) -> DataFrame:
    """Build edges, as ``src`` and ``dst`` keys, that transitively connect sites at most ``distance_m`` apart.

    Every site appears in at least one edge, possibly a self-loop, and the graph stays sparse even in dense areas. Only
    sites with equal values in the ``by`` columns are connected.
    """
    radius = chord_m(distance_m)
    sites = materialize(
        _add_cartesian_point(sites, by, apart=radius + 1).select(
            key, "lon", "lat", "point"
        )
    )
    site_points = materialize(
        sites.groupBy("lon", "lat", "point").agg(
            F.min(key).alias("dst"), count("*").alias("_sites")
        )
    )

    def search(tree: KdTree, block: pa.Table, asking: pa.Table) -> Iterator[pa.Table]:
        src_indices, dst_indices = tree.links_within(
            coordinates(asking["point"]), radius
        )
        yield pa.table(
            {
                "src": asking["dst"].take(src_indices),
                "dst": block["dst"].take(dst_indices),
            }
        )

    schema = ", ".join(
        f"{endpoint} {dict(sites.dtypes)[key]}" for endpoint in ("src", "dst")
    )
    edges = search_blocks(
        site_points.select("dst", "point"),
        site_points,
        _make_radius_query(radius),
        search,
        schema,
    )
    colocated = join_skewed_groups(
        sites, site_points.filter("_sites > 1"), ["lon", "lat", "point"], size="_sites"
    )
    return edges.unionByName(colocated.select(col(key).alias("src"), "dst"))


def cluster_by_distance(
    sites: DataFrame, key: str, distance_m: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return each site's ``key`` (a number or string) and its component ``label`` in ``build_proximity_edges``."""
    return label_components(
        build_proximity_edges(sites, key, distance_m, by)
    ).withColumnRenamed("vertex", key)


def _query_nearest(tree: KdTree, asking: pa.Table) -> Iterator[TwoArrays]:
    return tree.nearest(coordinates(asking["point"]), _TIE_TOLERANCE_M)


def _make_radius_query(radius: float) -> Route:
    return lambda tree, asking: tree.touching(coordinates(asking["point"]), radius)


def _add_cartesian_point(
    df: DataFrame, by: Sequence[str] = (), apart: float = 0
) -> DataFrame:
    """Add the Cartesian ``point``. Two extra hash-based axes separate rows that differ in ``by`` by at least ``apart``."""
    group_hash = f"xxhash64({', '.join(by)})"
    group_axes = [
        expr(f"({hash_part}) * {apart}D")
        for hash_part in (
            f"shiftright({group_hash}, 32)",
            f"{group_hash} & {2**32 - 1}",
        )
        if by
    ]
    cast_df = df.withColumns({"lon": expr("double(lon)"), "lat": expr("double(lat)")})
    return cast_df.withColumn("point", array(*space_position(), *group_axes))
