"""Brute-force reference implementations used to verify the library's geometry operations."""

from __future__ import annotations

import itertools
import math
from collections.abc import Hashable, Iterable, Sequence
from fractions import Fraction

import numpy as np

Point = tuple[float, float]


def distance_m(a: Point, b: Point) -> float:
    (lon1, lat1), (lon2, lat2) = (map(math.radians, point) for point in (a, b))
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371008.8 * math.asin(math.sqrt(min(1.0, haversine)))


def find_connected_components(
    vertices: Iterable[Hashable], edges: Iterable[tuple]
) -> set[frozenset]:
    """Return the connected components of an undirected graph."""
    components = {vertex: {vertex} for vertex in vertices}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, components.values()))


def group_by_label(labelled_members: Iterable[tuple]) -> set[frozenset]:
    groups: dict = {}
    for member, label in labelled_members:
        groups.setdefault(label, set()).add(member)
    return set(map(frozenset, groups.values()))


class BruteForceLayer:
    """Point-in-polygon lookup that scans regions in order of precedence, using exact arithmetic."""

    def __init__(self, regions: Sequence[dict]) -> None:
        self._polygons = [
            (
                region["geoid"],
                [[(point["x"], point["y"]) for point in ring] for ring in polygon],
            )
            for region in regions
            for polygon in region["geometry"]
        ]
        self._low = np.array([np.min(rings[0], axis=0) for _, rings in self._polygons])
        self._high = np.array([np.max(rings[0], axis=0) for _, rings in self._polygons])

    def region_of(
        self, x: float | Fraction | None, y: float | Fraction | None
    ) -> str | None:
        if x is None or y is None:
            return None
        for geoid, (shell, *holes) in self._near((float(x), float(y))):
            if _place(shell, x, y) != "outside" and all(
                _place(hole, x, y) != "inside" for hole in holes
            ):
                return geoid
        return None

    def shares(self, start: Point, end: Point) -> Iterable[tuple[str | None, float]]:
        """Split a segment at region boundaries, and yield each subsegment's region and fraction of the length."""
        (x, y), (end_x, end_y) = (map(Fraction, point) for point in (start, end))
        breakpoints = {Fraction(0), Fraction(1)}
        bbox_min = list(map(min, start, end))
        bbox_max = list(map(max, start, end))
        rings = [ring for _, polygon in self._near(start, end) for ring in polygon]
        for a, b in itertools.chain(*map(itertools.pairwise, rings)):
            if all(
                min(a[axis], b[axis]) <= bbox_max[axis]
                and bbox_min[axis] <= max(a[axis], b[axis])
                for axis in (0, 1)
            ):
                start_side = _cross_product(a, b, x, y)
                end_side = _cross_product(a, b, end_x, end_y)
                if start_side * end_side < 0:
                    breakpoints.add(start_side / (start_side - end_side))
        for t_start, t_end in itertools.pairwise(sorted(breakpoints)):
            t_mid = (t_start + t_end) / 2
            yield self.region_of(
                x + (end_x - x) * t_mid, y + (end_y - y) * t_mid
            ), float(t_end - t_start)

    def _near(self, *points: Point) -> list:
        overlaps = (self._low <= np.max(points, axis=0)) & (
            self._high >= np.min(points, axis=0)
        )
        return [self._polygons[index] for index in np.flatnonzero(overlaps.all(axis=1))]


def _cross_product(a: Point, b: Point, x, y) -> Fraction:
    x1, y1, x2, y2, x, y = map(Fraction, (*a, *b, x, y))
    return (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)


def _place(ring: Sequence[Point], x, y) -> str:
    crossings, approx_y = 0, float(y)
    for a, b in itertools.pairwise(ring):
        if min(a[1], b[1]) <= approx_y <= max(a[1], b[1]):
            side = _cross_product(a, b, x, y)
            if side == 0 and min(a[0], b[0]) <= x <= max(a[0], b[0]):
                return "on"
            crossings += (a[1] > y) != (b[1] > y) and (side > 0) == (b[1] > a[1])
    return "inside" if crossings % 2 else "outside"
