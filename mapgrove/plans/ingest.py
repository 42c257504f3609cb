"""Jobs that ingest and validate the map tables before extraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    sort_array,
)

from mapgrove.functions.tags import element_count
from mapgrove.operators.entities import (
    ENTITY_KEY,
    ref_count,
    explode_relation_members,
    get_relations,
    explode_way_vertices,
    ways,
)
from mapgrove.operators.frames import union_all
from mapgrove.operators.scaling import (
    BYTES_PER_VALUE,
    broadcast_if_small,
    materialize_with_count,
)
from mapgrove.session import resolve_output_dir
from mapgrove.sources.sinks import copy_to_orc, write_table
from mapgrove.sources.tables import read_table


def map_orc_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the snapshot, history and changesets as ORC, and return control totals computed from the written files."""
    output_dir = resolve_output_dir(spark, output)
    planet, history, changesets = (
        copy_to_orc(read_table(spark, data_dir, table_name), output_dir, table_name)
        for table_name in ("planet", "planet_history", "changesets")
    )
    normalized_changesets = changesets.selectExpr(
        "'changeset' AS type", "id", "tags", "min_lat AS lat", "created_at AS edited_at"
    )
    control_rows = union_all(
        [
            _select_control_columns(planet, "planet", ref_count()),
            _select_control_columns(history, "planet_history", ref_count()),
            _select_control_columns(normalized_changesets, "changesets", lit(0)),
        ]
    )
    return control_rows.groupBy("source", "type").agg(
        count("*").alias("row_count"),
        count_distinct("id").alias("id_count"),
        count_if("has_null_tags").alias("null_tags"),
        F.sum("tag_count").alias("tag_count"),
        F.sum("ref_count").alias("ref_count"),
        F.sum(col("lat").cast("decimal(18,7)")).alias("lat_sum"),
        F.max("edited_at").alias("last_time"),
    )


def planet_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write invalid entities to a quarantine table and valid ones to a clean table, and return the rule violations."""
    planet = read_table(spark, data_dir, "planet")
    output_dir = resolve_output_dir(spark, output)
    violations, violation_count = materialize_with_count(find_rule_violations(planet))
    failed_rules = violations.groupBy(ENTITY_KEY).agg(
        sort_array(collect_list("rule")).alias("rules")
    )
    invalid_entities = broadcast_if_small(
        failed_rules, violation_count * BYTES_PER_VALUE * len(failed_rules.columns)
    )
    write_table(
        planet.join(invalid_entities, ENTITY_KEY).select(*planet.columns, "rules"),
        f"{output_dir}/quarantine",
    )
    write_table(
        planet.join(invalid_entities, ENTITY_KEY, "left_anti").select(planet.columns),
        f"{output_dir}/clean",
    )
    return violations


def find_rule_violations(planet: DataFrame) -> DataFrame:
    """Return ``type``, ``id``, ``rule`` and the number of ``defects`` for each rule that an entity violates."""
    row_rule_expr = """
        CASE WHEN type = 'node' AND (lat IS NULL OR lon IS NULL) THEN 'no_position'
             WHEN type = 'node' AND lat = 0 AND lon = 0 THEN 'zero_position'
             WHEN type = 'way' AND (nds IS NULL OR size(nds) < 2) THEN 'short_way'
        END"""
    row_violations = planet.selectExpr(
        "type", "id", f"{row_rule_expr} AS rule", "1 AS defects"
    ).filter("rule IS NOT NULL")
    node_refs = explode_way_vertices(ways(planet), "type", "id").selectExpr(
        "type",
        "id",
        "'missing_node' AS rule",
        "'node' AS member_type",
        "node_id AS member_id",
    )
    member_refs = explode_relation_members(
        get_relations(planet), "type", "id"
    ).selectExpr("type", "id", "'missing_member' AS rule", "member_type", "member_id")
    existing_keys = planet.selectExpr(
        "type AS member_type", "id AS member_id", "true AS is_present"
    )
    # An anti join would be pushed down into both sides of the union and shuffle all entities twice.
    joined_refs = node_refs.unionByName(member_refs).join(
        existing_keys, ["member_type", "member_id"], "left"
    )
    ref_violations = (
        joined_refs.filter("is_present IS NULL")
        .groupBy("type", "id", "rule")
        .agg(expr("int(count(*)) AS defects"))
    )
    return row_violations.unionByName(ref_violations)


def _select_control_columns(
    df: DataFrame, source: str, ref_count_col: Column
) -> DataFrame:
    return df.select(
        lit(source).alias("source"),
        "type",
        "id",
        isnull("tags").alias("has_null_tags"),
        element_count("tags").alias("tag_count"),
        ref_count_col.alias("ref_count"),
        "lat",
        "edited_at",
    )
