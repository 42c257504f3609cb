"""Bounding boxes of longitude and latitude."""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col


class BoundingBox(NamedTuple):
    """Inclusive bounds in degrees. Boxes that cross the antimeridian are not supported."""

    west: float
    south: float
    east: float
    north: float


# The extent of the United States, from Hawaii and Alaska to Maine.
US_BOUNDING_BOX = BoundingBox(
    west=-161.75583, south=19.50139, east=-68.01197, north=64.85694
)


def in_bounding_box(
    bbox: BoundingBox = US_BOUNDING_BOX, lon: str = "lon", lat: str = "lat"
) -> Column:
    """Check whether a point is inside the bounding box or on its boundary.

    Returns null if one coordinate is null, unless the other is out of range.

    The bounds are decimal literals, so comparisons with decimal coordinates are exact and are pushed down to the file
    scan. A double literal would cast the column and prevent predicate pushdown.
    """
    west, south, east, north = (Decimal(str(bound)) for bound in bbox)
    return col(lon).between(west, east) & col(lat).between(south, north)
