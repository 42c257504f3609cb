"""Declared schemas and Parquet and ORC readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

GEOMETRY_TYPE = "array<array<array<struct<x:double,y:double>>>>"
TREE_NODES_TYPE = (
    "array<struct<feature:int,threshold:double,low:int,high:int,leaf:double>>"
)

_ENTITY_SCHEMA = """
    id bigint, type string, tags map<string,string>, lat decimal(9,7), lon decimal(10,7),
    nds array<struct<ref:bigint>>, members array<struct<type:string,ref:bigint,role:string>>,
    changeset bigint, edited_at timestamp, uid bigint, user_name string, version bigint, visible boolean"""

SCHEMAS = {
    "planet": _ENTITY_SCHEMA,
    "planet_history": _ENTITY_SCHEMA,
    "changesets": """
        id bigint, tags map<string,string>, created_at timestamp, is_open boolean, closed_at timestamp,
        comments_count bigint, min_lat decimal(9,7), max_lat decimal(9,7), min_lon decimal(10,7),
        max_lon decimal(10,7), num_changes bigint, uid bigint, user_name string""",
    "county_shapes": f"geoid string, name string, statefp string, ordinal bigint, geometry {GEOMETRY_TYPE}",
    "state_shapes": f"geoid string, name string, ordinal bigint, geometry {GEOMETRY_TYPE}",
    "boundary_archives": "file_name string, layer string, content binary",
    "readings": """
        id bigint, country string, temperature int, uniform double, biguniform double, normal double,
        bignormal double, uuid string, words string, wall_clock string, zone_name string""",
    "labeled_points": "point_id bigint, label int, features array<double>",
    "digit_lines": "line_id bigint, folder string, line string",
    "model_trees": f"tree_id bigint, model_name string, task string, round_no int, class_no int, nodes {TREE_NODES_TYPE}",
}

# Maps declared column names to the names used in public map exports.
_EXPORT_COLUMN_NAMES = {"edited_at": "timestamp", "user_name": "user"}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from the stored files or has a different type."""


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, a file or a directory, with the table's declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_with_schema_check(
    spark: SparkSession, path: str, table_name: str, format: str = "orc"
) -> DataFrame:
    """Read the files at ``path`` after validating their columns and types against the schema of ``table_name``.

    Without this check, Spark fills missing columns with nulls, so the wrong input silently produces an empty result.
    """
    declared_schema = StructType.fromDDL(SCHEMAS[table_name])
    df = (
        spark.read.schema(declared_schema)
        .format(format)
        .load(path)
        .select(declared_schema.names)
    )
    if not df.inputFiles():
        return df
    actual_types = dict(spark.read.format(format).load(path).dtypes)
    aliases = {
        name: alias
        for name, alias in _EXPORT_COLUMN_NAMES.items()
        if name not in actual_types and alias in actual_types
    }
    expected_types = {aliases.get(name, name): dtype for name, dtype in df.dtypes}
    mismatches = [
        f"column {name} is {actual_types.get(name, 'missing')}, expected {dtype}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaMismatchError(
            f"{path} is not a {table_name} table: {'; '.join(mismatches)}"
        )
    read_schema = ", ".join(
        f"`{name}` {dtype}" for name, dtype in expected_types.items()
    )
    return (
        spark.read.schema(read_schema)
        .format(format)
        .load(path)
        .select(*expected_types)
        .toDF(*declared_schema.names)
    )


def read_entities(spark: SparkSession, path: str) -> DataFrame:
    """Read a map snapshot or history, as Parquet if the path ends in ``.parquet`` and as ORC otherwise."""
    return read_with_schema_check(
        spark,
        path,
        "planet",
        "parquet" if path.rstrip("/").endswith(".parquet") else "orc",
    )
