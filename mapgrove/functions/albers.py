"""The Albers equal-area conic projection on an ellipsoid (Snyder 1987, Map Projections, chapter 14)."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class AlbersProjection:
    """An Albers projection in metres. Defaults to the standard United States parameters on the GRS80 ellipsoid."""

    first_parallel: float = 29.5
    second_parallel: float = 45.5
    origin_lat: float = 37.5
    origin_lon: float = -96.0
    semi_major_m: float = 6378137.0
    inverse_flattening: float = 298.257222101

    def point(self, lon: str = "lon", lat: str = "lat") -> Column:
        """Project the named longitude and latitude columns to a struct of ``x`` and ``y``."""
        return expr(self._point_sql(lon, lat))

    def geometry(self, geometry: str = "geometry") -> Column:
        """Project every vertex of a geometry, preserving vertex count and order."""
        projected = self._point_sql("point.x", "point.y")
        return expr(
            f"transform({geometry}, part -> transform(part, ring -> transform(ring, point -> {projected})))"
        )

    @property
    def _eccentricity(self) -> float:
        flattening = 1 / self.inverse_flattening
        return math.sqrt(flattening * (2 - flattening))

    def _q(self, lat: float) -> float:
        """Return Snyder's q, which is proportional to the area between the equator and a parallel."""
        e = self._eccentricity
        sin_lat = math.sin(math.radians(lat))
        return (1 - e * e) * (
            sin_lat / (1 - (e * sin_lat) ** 2) + math.atanh(e * sin_lat) / e
        )

    def _m_squared(self, lat: float) -> float:
        """Return the squared radius of a parallel, in units of the semi-major axis."""
        return math.cos(math.radians(lat)) ** 2 / (
            1 - (self._eccentricity * math.sin(math.radians(lat))) ** 2
        )

    def _cone(self) -> float:
        lat1 = self.first_parallel
        lat2 = self.second_parallel
        if lat1 == lat2:
            return math.sin(math.radians(lat1))
        return (self._m_squared(lat1) - self._m_squared(lat2)) / (
            self._q(lat2) - self._q(lat1)
        )

    def _radius_sql(self, lat: str) -> str:
        """Return SQL for the projected distance from the cone's apex to a parallel."""
        e, n = self._eccentricity, self._cone()
        c = self._m_squared(self.first_parallel) + n * self._q(self.first_parallel)
        sin_lat = f"sin(radians({lat}))"
        q = f"{1 - e * e}D * ({sin_lat} / (1 - pow({e}D * {sin_lat}, 2)) + atanh({e}D * {sin_lat}) / {e}D)"
        return f"{self.semi_major_m / n}D * sqrt({c}D - {n}D * {q})"

    def _point_sql(self, lon: str, lat: str) -> str:
        delta_lon = f"(double({lon}) - ({self.origin_lon}D))"
        angle = (
            f"{self._cone()}D * radians({delta_lon} - 360 * rint({delta_lon} / 360))"
        )
        radius = self._radius_sql(lat)
        origin_radius = self._radius_sql(f"{self.origin_lat}D")
        return f"named_struct('x', {radius} * sin({angle}), 'y', {origin_radius} - {radius} * cos({angle}))"


US_ALBERS_PROJECTION = AlbersProjection()
