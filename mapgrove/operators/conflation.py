"""Entity resolution for the nodes, outlines and relations that represent the same medical facility.

Three rules match two entities: a node lies inside an outline; a relation that represents a single place (not a network
of branches) lists a member; or two entities with the same amenity and name are close together. A member that is only
its relation's perimeter, entrance or label always matches it. Otherwise the first two rules also check names, so a
practice inside a hospital remains a separate facility, and an unnamed entity never links two differently named ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    lower,
    nullif,
    regexp_replace,
    translate,
)

from mapgrove.functions.tags import has_tag, tag
from mapgrove.operators.amenities import resolve_entity_points
from mapgrove.operators.components import label_components, with_component_stats
from mapgrove.operators.containment import points_in_outlines
from mapgrove.operators.entities import (
    ENTITY_KEY,
    encode_entity_key,
    explode_relation_members,
    get_relations,
    select_with_nodes,
    ways,
)
from mapgrove.operators.frames import union_all
from mapgrove.operators.proximity import build_proximity_edges
from mapgrove.operators.scaling import materialize
from mapgrove.operators.way_shapes import outlines

SAME_NAME_MAX_DISTANCE_M = 150

# Relation types that group several places, and member roles that do not represent a standalone place.
GROUPING_TYPES = ("network", "route", "collection")
PART_ROLES = ("perimeter", "outer", "outline", "entrance", "label")

# Accented Latin letters and their ASCII equivalents, used to normalize names.
_ACCENTED_CHARS = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
_UNACCENTED_CHARS = "aaaaaaceeeeiiiinoooooouuuuyy"
_IGNORED_CHARS_PATTERN = r"[^\p{L}\p{M}\p{N}]|\p{InCombiningDiacriticalMarks}"

_PRECEDENCE_SQL = (
    "struct(array_position(array('relation', 'way', 'node'), type) AS tier, id, type)"
)


def name_key(name: Column) -> Column:
    """Normalize a name by lowercasing it and removing accents, whitespace and punctuation; null if nothing is left."""
    return nullif(
        regexp_replace(
            translate(lower(name), _ACCENTED_CHARS, _UNACCENTED_CHARS),
            _IGNORED_CHARS_PATTERN,
            "",
        ),
        lit(""),
    )


def match_facility_entities(
    planet: DataFrame, same_name_distance_m: float = SAME_NAME_MAX_DISTANCE_M
) -> DataFrame:
    """Assign a ``facility_type`` and ``facility_id`` to every medical entity, excluding grouping relations.

    A facility takes the key of its highest-precedence entity: relation, then way, then node.
    """
    is_grouping = (col("type") == "relation") & has_tag(["type"], GROUPING_TYPES)
    columns = [
        *ENTITY_KEY,
        "lat",
        "lon",
        "nds",
        "members",
        tag("amenity").alias("amenity"),
        tag("name").alias("name"),
    ]
    medical, node_coords = select_with_nodes(
        planet.filter(has_tag() & ~is_grouping).select(columns), planet
    )
    members = explode_relation_members(get_relations(medical)).withColumnsRenamed(
        {"member_type": "type", "member_id": "id"}
    )
    entities = materialize(_locate_entities(medical, members, planet))
    with_coords = entities.filter("lat IS NOT NULL AND NOT (lat = 0 AND lon = 0)")

    node_points = with_coords.filter("type = 'node'").selectExpr(
        "vertex AS part", "lon", "lat"
    )
    contained_nodes = points_in_outlines(
        node_points, outlines(ways(medical), node_coords)
    )
    member_pairs = members.select(
        expr("'relation/' || relation_id AS whole"),
        encode_entity_key().alias("part"),
        "role",
    )
    pairs = contained_nodes.selectExpr(
        "'way/' || way_id AS whole", "part", "'' AS role"
    ).unionByName(member_pairs)
    same_name_edges = build_proximity_edges(
        with_coords.filter("name_key IS NOT NULL"),
        "vertex",
        same_name_distance_m,
        by=["amenity", "name_key"],
    )

    labels = label_components(
        _match_same_facility_pairs(pairs, entities).unionByName(same_name_edges)
    )
    labelled = entities.join(labels, "vertex", "left").selectExpr(
        *ENTITY_KEY,
        "amenity",
        "name",
        "lat",
        "lon",
        "coalesce(label, vertex) AS label",
        f"{_PRECEDENCE_SQL} AS precedence",
    )
    return with_component_stats(labelled, "precedence", "lead", "members").selectExpr(
        "lead.type AS facility_type",
        "lead.id AS facility_id",
        *ENTITY_KEY,
        "amenity",
        "name",
        "lat",
        "lon",
    )


def merge_facility_entities(matched: DataFrame) -> DataFrame:
    """Return one row per facility: the first non-null amenity, name and coordinates by precedence, and entity counts."""
    first_non_null = (
        expr(
            f"min_by({column}, if({column} IS NULL, NULL, {_PRECEDENCE_SQL})) AS {column}"
        )
        for column in ("amenity", "name", "lat", "lon")
    )
    counts = (
        count_if(col("type") == entity_type).alias(f"{entity_type}s")
        for entity_type in ("node", "way", "relation")
    )
    return matched.groupBy("facility_type", "facility_id").agg(*first_non_null, *counts)


def _locate_entities(
    medical: DataFrame, members: DataFrame, planet: DataFrame
) -> DataFrame:
    """Return each medical entity with its coordinates, if any.

    A relation uses its lowest-id member node that has coordinates, falling back to its lowest-id way that has them.
    """
    required_keys = union_all(
        df.select(ENTITY_KEY) for df in (medical, members)
    ).distinct()
    points = materialize(
        resolve_entity_points(
            planet.join(required_keys, ENTITY_KEY, "left_semi"), planet
        )
    )
    relation_points = (
        members.join(points, ENTITY_KEY)
        .groupBy("relation_id")
        .agg(expr("min(struct(type, id, lat, lon)) AS first"))
        .selectExpr("'relation' AS type", "relation_id AS id", "first.lat", "first.lon")
    )
    attributes = medical.select(*ENTITY_KEY, "amenity", "name")
    keyed = attributes.withColumns(
        {"vertex": encode_entity_key(), "name_key": name_key(col("name"))}
    )
    return keyed.join(points.unionByName(relation_points), ENTITY_KEY, "left")


def _match_same_facility_pairs(pairs: DataFrame, entities: DataFrame) -> DataFrame:
    """Return the ``whole``/``part`` pairs that belong to the same facility, as ``src`` and ``dst`` edges.

    Pairs with equal names always match. A member with a role in ``PART_ROLES``, or an unnamed entity with the same
    amenity, links only to its best candidate. With a single outgoing edge, it cannot bridge two facilities.
    """
    wholes, parts = (
        entities.selectExpr(
            f"vertex AS {side}", f"struct(vertex, amenity, name_key) AS the_{side}"
        )
        for side in ("whole", "part")
    )
    candidates = (
        pairs.filter("whole != part")
        .join(wholes, "whole")
        .join(parts, "part")
        .withColumn("by_role", col("role").isin(*PART_ROLES))
        .selectExpr(
            "stack(2, the_part, the_whole, by_role, the_whole, the_part, false) AS (one, other, is_mere_part)"
        )
        .selectExpr(
            "*", "if(one.name_key = other.name_key, other.vertex, NULL) AS namesake"
        )
        .filter(
            "is_mere_part OR namesake IS NOT NULL OR one.name_key IS NULL AND one.amenity = other.amenity"
        )
    )
    best_match = expr(
        "min(struct(NOT is_mere_part, other.name_key IS NULL, other.vertex)).vertex AS dst"
    )
    return (
        candidates.groupBy(expr("one.vertex AS src"), "namesake")
        .agg(best_match)
        .drop("namesake")
    )
