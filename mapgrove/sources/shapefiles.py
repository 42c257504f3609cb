"""Read zipped polygon shapefiles into a boundary table.

ZIP files are not splittable, so a single task unzips each archive and extracts its raw records. The records are
then rebalanced, so polygon decoding is distributed across the cluster even for one very large archive.
"""

from __future__ import annotations

import codecs
import io
import itertools
import logging
import struct
import zipfile
import zlib
from collections.abc import Iterator
from typing import IO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, lit, substring_index, when
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from mapgrove.operators.scaling import materialize_with_metrics
from mapgrove.sources.coordinate_systems import (
    CoordinateSystem,
    parse_coordinate_system,
)
from mapgrove.sources.tables import GEOMETRY_TYPE

log = logging.getLogger(__name__)

_SHAPE_HEADER_BYTES = 100
_NULL_SHAPE = 0
_POLYGON_SHAPES = (5, 15, 25)
_RECORDS_PER_BATCH = 2_000
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    struct.error,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)

_DECIMAL_PATTERN = r"\A[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\z"

_RECORD_SCHEMA = """
    file_name string, layer string, ordinal bigint, statefp string, geoid string, name string,
    attributes array<struct<name:string,type:string,text:string>>, shape binary, problem string"""
_CRS_SCHEMA = """
    is_readable boolean, crs_kind string, crs_name string, unit_name string, unit_factor double, in_degrees boolean"""


def read_archives(spark: SparkSession, path: str, layer: str) -> DataFrame:
    """Read the ZIP files at a path or glob into ``file_name``, ``layer`` and ``content`` columns."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.[zZ][iI][pP]")
        .load(path)
    )
    return files.select(
        substring_index("path", "/", -1).alias("file_name"),
        lit(layer).alias("layer"),
        "content",
    )


def read_boundaries(
    spark: SparkSession, path: str, layer: str = "county", id_field: str = "GEOID"
) -> DataFrame:
    """Read the valid records of the zipped shapefiles at a path or glob, materialized so they are decoded only once.

    Unreadable archives and records, and archives that declare a CRS not in degrees, are skipped with a warning.
    """
    decoded = decode_archives(
        read_archives(spark, path, layer), id_field, degrees_only=True
    )
    decoded, metrics = materialize_with_metrics(
        decoded, count=count("problem"), example=F.min("problem")
    )
    if metrics["count"]:
        log.warning(
            "Skipping %d archives or records in %s, such as: %s",
            metrics["count"],
            path,
            metrics["example"],
        )
    return get_valid_records(decoded)


def decode_archives(
    archives: DataFrame, id_field: str = "GEOID", degrees_only: bool = False
) -> DataFrame:
    """Decode archives into one row per record, setting ``problem`` for corrupt records and unreadable archives.

    Records that have no shape or are marked deleted are skipped. ``ordinal`` is the record's index in its file,
    counting skipped records, and is null for archive-level errors. ``attributes`` holds all of the record's fields.
    In ``geometry``, each clockwise ring starts a polygon, and any other ring is a hole in the smallest enclosing shell.
    With ``degrees_only``, an archive that declares a CRS other than longitude/latitude is also reported as an error.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            {"file_name": archive["file_name"], "layer": archive["layer"], **record}
            for batch in batches
            for archive in batch.to_pylist()
            for record in iter_archive_records(
                archive["content"], id_field, degrees_only
            )
        )
        return (
            pa.RecordBatch.from_pylist(chunk, schema)
            for chunk in itertools.batched(rows, _RECORDS_PER_BATCH)
        )

    records = (
        archives.select("file_name", "layer", "content")
        .mapInArrow(unpack, _RECORD_SCHEMA)
        .hint("rebalance")
    )
    return records.withColumn(
        "geometry", arrow_udf(_decode_shapes, GEOMETRY_TYPE)("shape")
    ).drop("shape")


def get_valid_records(decoded: DataFrame) -> DataFrame:
    return decoded.where("problem IS NULL").drop("problem")


def get_decode_errors(decoded: DataFrame) -> DataFrame:
    return decoded.where("problem IS NOT NULL").selectExpr(
        "file_name", "layer", "ordinal", "problem AS reason"
    )


def parse_numeric_attribute(attribute: Column) -> Column:
    """Parse an ``attributes`` element as a double. Return null unless it is a numeric field with a finite decimal."""
    number = attribute["text"].try_cast("double")
    is_number = attribute["type"].isin("N", "F") & attribute["text"].rlike(
        _DECIMAL_PATTERN
    )
    return when(is_number & (F.abs(number) < float("inf")), number)


def extract_coordinate_systems(archives: DataFrame) -> DataFrame:
    """Return ``is_readable`` and the ``CoordinateSystem`` fields for each archive. The fields are null without a CRS."""
    arrow_type = to_arrow_type(StructType.fromDDL(_CRS_SCHEMA))

    def read_crs(content: bytes) -> dict:
        try:
            crs = _ShapefileArchive(content).system()
        except _CORRUPT_ARCHIVE_ERRORS:
            return {"is_readable": False}
        return {"is_readable": True, **(crs._asdict() if crs else {})}

    def read_crs_batch(contents: pa.Array) -> pa.Array:
        return pa.array([read_crs(content.as_py()) for content in contents], arrow_type)

    crs_df = archives.select(
        "file_name",
        "layer",
        arrow_udf(read_crs_batch, _CRS_SCHEMA)("content").alias("system"),
    )
    return crs_df.select("file_name", "layer", "system.*")


class _ShapefileArchive:
    """A zipped shapefile with members indexed by suffix. Raises if it is corrupt or lacks a ``.shp`` or ``.dbf``."""

    def __init__(self, content: bytes) -> None:
        self._zip = zipfile.ZipFile(io.BytesIO(content))
        names = [
            name
            for name in self._zip.namelist()
            if not name.rpartition("/")[2].startswith(".")
        ]
        self._names = {name[-4:].lower(): name for name in sorted(names, reverse=True)}
        for suffix in (".shp", ".dbf"):
            if suffix not in self._names:
                raise ValueError(f"The archive has no {suffix} member")
        if corrupt_member := self._zip.testzip():
            raise ValueError(f"{corrupt_member} does not unzip")

    def open(self, suffix: str) -> IO[bytes]:
        """Open the member with the given suffix, or return an empty stream if it is missing."""
        return (
            self._zip.open(self._names[suffix])
            if suffix in self._names
            else io.BytesIO()
        )

    def system(self) -> CoordinateSystem | None:
        return parse_coordinate_system(
            self.open(".prj").read().decode(errors="replace")
        )


def iter_archive_records(
    content: bytes, id_field: str, degrees_only: bool = False
) -> Iterator[dict]:
    """Yield the ``decode_archives`` rows for one archive, leaving each ``shape`` as raw bytes."""
    try:
        archive = _ShapefileArchive(content)
    except _CORRUPT_ARCHIVE_ERRORS as error:
        yield {"problem": str(error) or type(error).__name__}
        return
    if degrees_only and (crs := archive.system()) and not crs.in_degrees:
        yield {"problem": f"{crs.crs_name} is not longitude and latitude in degrees"}
        return
    rows = _iter_dbf_records(
        archive.open(".dbf"), _resolve_encoding(archive.open(".cpg").read())
    )
    count_mismatch_error = ValueError(
        "The .shp and .dbf members differ in their number of records"
    )
    records = itertools.zip_longest(
        _shapes(archive.open(".shp")), rows, fillvalue=count_mismatch_error
    )
    for ordinal, (shape, row) in enumerate(records):
        if record_error := next(
            (part for part in (shape, row) if isinstance(part, ValueError)), None
        ):
            yield {"ordinal": ordinal, "problem": str(record_error)}
            if record_error is count_mismatch_error:
                return
        elif shape is not None and row is not None:
            attrs = {
                field["name"].upper(): field["text"].rstrip(" \0") for field in row
            }
            columns = {
                "statefp": attrs.get("STATEFP"),
                "geoid": attrs.get(id_field.upper()),
                "name": attrs.get("NAME"),
            }
            yield {"ordinal": ordinal, "shape": shape, "attributes": row, **columns}


def _resolve_encoding(code_page: bytes) -> str:
    try:
        return codecs.lookup(code_page.decode("ascii", "ignore").strip()).name
    except LookupError:
        return "utf-8"


def _shapes(stream: IO[bytes]) -> Iterator[bytes | ValueError | None]:
    """Yield each ``.shp`` record's bytes, a ValueError if it is invalid, or None if its shape is null or empty."""
    stream.read(_SHAPE_HEADER_BYTES)
    while header := stream.read(8):
        try:
            yield _validate_shape(stream.read(2 * struct.unpack(">4xI", header)[0]))
        except struct.error:
            yield ValueError("A polygon record is cut short")
        except ValueError as error:
            yield error


def _validate_shape(shape: bytes) -> bytes | None:
    shape_type = struct.unpack_from("<i", shape)[0]
    if shape_type == _NULL_SHAPE:
        return None
    if shape_type not in _POLYGON_SHAPES:
        raise ValueError(f"Shape type {shape_type} is not a polygon")
    ring_count, point_count = struct.unpack_from("<II", shape, 36)
    if len(shape) < 44 + 4 * ring_count + 16 * point_count:
        raise ValueError("A polygon record is cut short")
    offsets = [*struct.unpack_from(f"<{ring_count}i", shape, 44), point_count]
    if offsets[0] != 0 or offsets != sorted(set(offsets)):
        raise ValueError("A polygon record is damaged")
    return shape if ring_count else None


def _iter_dbf_records(
    stream: IO[bytes], encoding: str
) -> Iterator[list[dict[str, str]] | ValueError | None]:
    """Yield each ``.dbf`` record's fields, a ValueError if it is truncated, or None if it is marked deleted."""
    record_count, header_size, record_size = struct.unpack(
        "<4xIHH20x", stream.read(32).ljust(32, b"\0")
    )
    descriptors = stream.read(max(header_size - 32, 0))
    fields, offset = [], 1
    for name, field_type, width in struct.iter_unpack(
        "<11sc4xB15x", descriptors[: len(descriptors) // 32 * 32]
    ):
        if name.startswith(b"\r"):
            break
        metadata = {
            "name": name.split(b"\0")[0].rstrip(b" ").decode(encoding, "replace"),
            "type": chr(field_type[0]),
        }
        fields.append(
            (
                metadata,
                slice(offset, offset + width),
                bytes.rstrip if field_type == b"C" else bytes.strip,
            )
        )
        offset += width
    for _ in range(record_count):
        record = stream.read(record_size)
        if len(record) < max(record_size, 1):
            yield ValueError("The attribute table is cut short")
            return
        row = [
            {**field, "text": trim(record[span], b" ").decode(encoding, "replace")}
            for field, span, trim in fields
        ]
        yield None if record.startswith(b"*") else row


def _decode_shapes(shapes: pa.Array) -> pa.Array:
    geometries = [_polygons(shape) if shape else [] for shape in shapes.to_pylist()]
    polygons = [polygon for geometry in geometries for polygon in geometry]
    rings = [ring for polygon in polygons for ring in polygon]
    points = np.concatenate([np.empty((0, 2)), *rings])
    nested = pa.StructArray.from_arrays([points[:, 0], points[:, 1]], ["x", "y"])
    for level in (rings, polygons, geometries):
        nested = pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, level)], dtype=np.int32), nested
        )
    return nested


def _polygons(shape: bytes) -> list[list[np.ndarray]]:
    ring_count, point_count = struct.unpack_from("<ii", shape, 36)
    offsets = np.frombuffer(shape, "<i4", ring_count, 44)
    rings = np.split(
        np.frombuffer(shape, "<f8", 2 * point_count, 44 + 4 * ring_count).reshape(
            -1, 2
        ),
        offsets[1:],
    )
    if len(rings) == 1:
        return [rings]
    areas = [_signed_ring_area(ring) for ring in rings]
    polygons = {index: [ring] for index, ring in enumerate(rings) if areas[index] > 0}
    shells_by_area = sorted(polygons, key=areas.__getitem__)
    for index, ring in enumerate(rings):
        if areas[index] <= 0:
            enclosing = (
                s
                for s in shells_by_area
                if areas[s] >= -areas[index] and _contains_ring(rings[s], ring)
            )
            # A counterclockwise ring with no enclosing shell cannot be a hole, so treat it as a shell.
            polygons.setdefault(next(enclosing, index), []).append(ring)
    return list(polygons.values())


def _signed_ring_area(ring: np.ndarray) -> float:
    x, y = (ring - ring[0]).T
    return float(np.diff(x) @ (y[1:] + y[:-1])) / 2


def _contains_ring(shell: np.ndarray, ring: np.ndarray) -> bool:
    """Return whether ``shell`` contains ``ring``, ray casting from the first ring point not on the shell's boundary."""
    for point in ring:
        (x1, y1), (x2, y2) = (shell[:-1] - point).T, (shell[1:] - point).T
        cross_product = x1 * y2 - x2 * y1
        if not np.any((cross_product == 0) & (x1 * x2 <= 0) & (y1 * y2 <= 0)):
            return bool(
                np.count_nonzero(
                    ((y1 > 0) != (y2 > 0)) & ((cross_product > 0) == (y2 > y1))
                )
                % 2
            )
    return True
