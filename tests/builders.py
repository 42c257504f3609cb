"""Test data builders for small input tables. All places, names and people in the tests are fictional."""

from __future__ import annotations

import io
import struct
import zipfile
from collections.abc import Sequence
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mapgrove.sources.tables import SCHEMAS

Ring = Sequence[tuple[float, float]]


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table as Parquet, leaving unspecified tables empty. Requires an active Spark session."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def utc_datetime(iso_string: str) -> datetime:
    return datetime.fromisoformat(iso_string).replace(tzinfo=UTC)


def degrees(value: float | None) -> Decimal | None:
    return None if value is None else Decimal(f"{value:.7f}")


def make_entity(
    kind: str, entity_id: int, tags: dict | None, at: str = "2020-06-01", **columns
) -> dict:
    defaults = {
        "changeset": 1,
        "edited_at": utc_datetime(at),
        "uid": entity_id % 3 or None,
        "version": 1,
        "visible": True,
    }
    return {
        "type": kind,
        "id": entity_id,
        "tags": None if tags is None else list(tags.items()),
        **defaults,
        **columns,
    }


def node(
    entity_id: int,
    lon: float | None,
    lat: float | None,
    tags: dict | None = None,
    **columns,
) -> dict:
    return make_entity(
        "node", entity_id, tags, lon=degrees(lon), lat=degrees(lat), **columns
    )


def way(
    entity_id: int, refs: Sequence[int] | None, tags: dict | None = None, **columns
) -> dict:
    return make_entity(
        "way",
        entity_id,
        tags,
        nds=None if refs is None else [{"ref": ref} for ref in refs],
        **columns,
    )


def relation(
    entity_id: int, members: Sequence[tuple] | None, tags: dict | None = None, **columns
) -> dict:
    member_structs = (
        None
        if members is None
        else [{"type": kind, "ref": ref, "role": role} for kind, ref, role in members]
    )
    return make_entity("relation", entity_id, tags, members=member_structs, **columns)


def make_deletion(
    kind: str, entity_id: int, version: int, at: str = "2020-06-01"
) -> dict:
    return make_entity(kind, entity_id, None, at, version=version, visible=False)


def make_box_ring(west: float, south: float, east: float, north: float) -> Ring:
    """Return a closed rectangular ring in clockwise order."""
    return [(west, south), (west, north), (east, north), (east, south), (west, south)]


def region(
    geoid: str, ordinal: int, *polygons: Sequence[Ring], name: str | None = None
) -> dict:
    geometry = [
        [[{"x": float(x), "y": float(y)} for x, y in ring] for ring in polygon]
        for polygon in polygons
    ]
    attributes = {"geoid": geoid, "name": name or f"Area {geoid}", "statefp": geoid[:2]}
    return {**attributes, "ordinal": ordinal, "geometry": geometry}


def make_shapefile_zip(
    records: Sequence[tuple],
    without: str = "",
    encoding: str = "UTF-8",
    cut: int = 0,
    **overrides: bytes | str,
) -> bytes:
    """Build a zipped shapefile from (geoid, name, rings) records. A fourth element marks a record as deleted.

    ``without`` is the suffix of an archive member to omit, ``cut`` is the number of bytes to truncate from the ``.shp``
    file, and ``overrides`` adds or replaces archive members by file extension.
    """
    shp = b""
    for record_number, (_, _, rings, *_) in enumerate(records, 1):
        content = struct.pack("<i", 0)
        if rings is not None:
            ring_offsets = [sum(map(len, rings[:index])) for index in range(len(rings))]
            coords = [value for ring in rings for point in ring for value in point]
            struct_format = f"<i32xii{len(ring_offsets)}i{len(coords)}d"
            content = struct.pack(
                struct_format, 5, len(rings), len(coords) // 2, *ring_offsets, *coords
            )
        shp += struct.pack(">ii", record_number, len(content) // 2) + content
    shp = (
        struct.pack(">i20xi", 9994, 50 + len(shp) // 2)
        + struct.pack("<ii64x", 1000, 5)
        + shp
    )

    rows = [
        (b"*" if deleted else b" ", geoid[:2], geoid, name)
        for geoid, name, _, *deleted in records
    ]
    dbf = make_dbf(
        [("STATEFP", "C", 2), ("GEOID", "C", 11), ("NAME", "C", 40)], rows, encoding
    )
    contents = {".shp": shp[: len(shp) - cut], ".dbf": dbf, ".cpg": encoding}
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for suffix, content in (
            contents | {f".{suffix}": content for suffix, content in overrides.items()}
        ).items():
            if suffix != without:
                archive.writestr(f"layer{suffix}", content)
    return buffer.getvalue()


def make_dbf(
    fields: Sequence[tuple[str, str, int]],
    rows: Sequence[tuple],
    encoding: str = "UTF-8",
) -> bytes:
    """Build a ``.dbf`` file with (name, type, width) fields. The first element of each row is its deletion flag."""
    widths = [width for _, _, width in fields]
    dbf = struct.pack("<4xIHH20x", len(rows), 33 + 32 * len(fields), 1 + sum(widths))
    dbf += b"".join(
        struct.pack("<11sc4xB15x", name.encode(), dtype.encode(), width)
        for name, dtype, width in fields
    )
    dbf += b"\r"
    for deletion_flag, *values in rows:
        dbf += deletion_flag + b"".join(
            text.encode(encoding).ljust(width)
            for text, width in zip(values, widths, strict=True)
        )
    return dbf


def split(
    feature: int, threshold: float, low_value: float, high_value: float
) -> list[dict]:
    """Return the nodes of a decision stump: one split and two leaves."""
    return [
        {"feature": feature, "threshold": threshold, "low": 2, "high": 1},
        {"leaf": high_value},
        {"leaf": low_value},
    ]
