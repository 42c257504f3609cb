"""Brute-force DuckDB reference SQL for the jobs in ``facilities`` that have exact results."""

from mapgrove.plans.shared_sql import (
    COUNTS_BY_KIND,
    CROSSES_EDGE,
    MAP_CTES,
    IS_MEDICAL,
    ON_EDGE,
    SEGMENTS_CTE,
    distance_m,
)

_PLACES_CTE = "places AS (FROM located WHERE tags['place'] IN ('city', 'town', 'village', 'hamlet'))"

NEAREST_HOSPITAL_TO_PLACES = f"""
    WITH {MAP_CTES}, {_PLACES_CTE}
    SELECT p.id AS place_id, f.type AS hospital_type, f.id AS hospital_id,
           if(f.id IS NULL, NULL, {distance_m("p", "f")}) AS distance_m
    FROM places p LEFT JOIN facilities f ON amenity = 'hospital'
    QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY distance_m, f.type, f.id) = 1"""

FACILITIES_NEAR_PLACES = f"""
    WITH {MAP_CTES}, {_PLACES_CTE}
    SELECT p.id AS place_id, {COUNTS_BY_KIND}
    FROM places p LEFT JOIN facilities f ON {distance_m("p", "f")} <= 5000 GROUP BY p.id"""

FACILITY_CLUSTERS = f"""
    WITH RECURSIVE {MAP_CTES},
    neighbours AS MATERIALIZED (
        SELECT struct_pack(a.type, a.id) AS one, struct_pack(b.type, b.id) AS other
        FROM facilities a JOIN facilities b ON b.lat BETWEEN a.lat - 0.002 AND a.lat + 0.002
        WHERE {distance_m("a", "b")} <= 200),
    chains AS (
        SELECT one AS member, other AS reached FROM neighbours
        UNION SELECT member, other FROM chains JOIN neighbours ON one = reached)
    SELECT member.type, member.id, min(reached).type AS cluster_type, min(reached).id AS cluster_id,
           count(*) AS cluster_size
    FROM chains GROUP BY member"""

FACILITY_NODES_IN_OUTLINES = f"""
    WITH {MAP_CTES}, {SEGMENTS_CTE},
    points AS (
        SELECT id AS node_id, tags AS node_tags, lon::DOUBLE AS x, lat::DOUBLE AS y FROM located WHERE {IS_MEDICAL}),
    edges AS MATERIALIZED (FROM segments WHERE way_id IN (SELECT id FROM outlines)),
    pairs AS (
        SELECT way_id, node_id FROM edges JOIN points ON y BETWEEN least(y1, y2) AND greatest(y1, y2)
        GROUP BY ALL HAVING bool_or({ON_EDGE}) OR count(*) FILTER ({CROSSES_EDGE}) % 2 = 1)
    SELECT way_id, node_id, list_contains(nds, {{'ref': node_id}}) AS is_vertex,
           tags['amenity'] = node_tags['amenity'] AS same_amenity,
           coalesce(tags['name'] = node_tags['name'], false) AS same_name
    FROM pairs JOIN outlines ON id = way_id JOIN points USING (node_id)"""

MEDICAL_RELATION_MEMBERS = f"""
    WITH RECURSIVE {MAP_CTES},
    reached (root_id, member_type, member_id, depth) USING KEY (root_id, member_type, member_id) AS (
        SELECT relation_id, member_type, member_id, 1 FROM memberships
        WHERE relation_id IN (SELECT id FROM planet WHERE type = 'relation' AND {IS_MEDICAL})
        UNION ALL
        SELECT r.root_id, m.member_type, m.member_id, r.depth + 1
        FROM reached r JOIN memberships m ON r.member_type = 'relation' AND m.relation_id = r.member_id
        ANTI JOIN recurring.reached seen
            ON seen.root_id = r.root_id AND seen.member_type = m.member_type AND seen.member_id = m.member_id)
    SELECT reached.*, id IS NOT NULL AS is_present
    FROM reached LEFT JOIN planet ON type = member_type AND id = member_id"""
