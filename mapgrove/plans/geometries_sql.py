"""DuckDB SQL equivalents of the ``geometries`` jobs."""

from mapgrove.plans.shared_sql import MAP_CTES, SEGMENTS_CTE

_SIGNED_AREA_M2 = "6371008.8::DOUBLE ^ 2 * sum(radians(x2 - x1) * (sin(radians(y1)) + sin(radians(y2)))) / 2"

WAY_VERTEX_COORDINATES = f"WITH {MAP_CTES} SELECT vertices.*, lat, lon FROM vertices JOIN nodes ON id = node_id"

WAY_GEOMETRIES = f"""
    WITH {MAP_CTES}, {SEGMENTS_CTE},
    extents AS (
        SELECT way_id AS id, count(*) AS found, min(lon) AS west, min(lat) AS south, max(lon) AS east, max(lat) AS north
        FROM vertices JOIN located ON id = node_id GROUP BY way_id)
    SELECT id AS way_id, coalesce(len(nds), 0)::INT AS vertex_count, coalesce(found, 0)::INT AS located_count,
           coalesce(len(nds) >= 4 AND nds[1] = nds[-1], false) AS is_closed,
           (SELECT coalesce(sum(s.length_m), 0) FROM segments s WHERE s.way_id = ways.id) AS length_m,
           west, south, east, north
    FROM ways LEFT JOIN extents USING (id)"""

FACILITY_FOOTPRINTS = f"""
    WITH {MAP_CTES}, {SEGMENTS_CTE}
    SELECT way_id, tags['amenity'] AS amenity, count(*)::INT AS corner_count, abs({_SIGNED_AREA_M2}) AS area_m2,
           sum(length_m) AS perimeter_m
    FROM outlines JOIN segments ON way_id = id GROUP BY ALL"""

MULTIPOLYGON_ASSEMBLY = f"""
    WITH RECURSIVE {MAP_CTES}, {SEGMENTS_CTE},
    areas AS (SELECT id AS relation_id FROM planet WHERE type = 'relation' AND tags['type'] = 'multipolygon'),
    drawn AS (
        SELECT way_id, nds[1].ref AS head, nds[-1].ref AS tail, {_SIGNED_AREA_M2} AS swept
        FROM ways JOIN segments ON way_id = id GROUP BY way_id, nds HAVING count(*) = len(nds) - 1),
    arcs AS (
        FROM (SELECT DISTINCT relation_id, role, member_id AS way_id FROM memberships JOIN areas USING (relation_id)
              WHERE member_type = 'way' AND role IN ('outer', 'inner'))
        LEFT JOIN drawn USING (way_id)),
    directed AS MATERIALIZED (FROM arcs UNION ALL SELECT relation_id, role, way_id, tail, head, -swept FROM arcs),
    statuses AS (
        SELECT relation_id, CASE
            WHEN count(*) FILTER (role = 'outer') = 0 OR count(swept) < count(*) THEN 'incomplete'
            WHEN relation_id IN (SELECT relation_id FROM directed GROUP BY relation_id, role, head HAVING count(*) != 2)
                THEN 'open'
            ELSE 'ok' END AS status
        FROM areas LEFT JOIN arcs USING (relation_id) GROUP BY relation_id),
    walks AS (
        SELECT relation_id, role, way_id AS first_way, way_id, head, tail, swept
        FROM arcs JOIN statuses USING (relation_id) WHERE status = 'ok'
        UNION ALL
        SELECT w.relation_id, w.role, first_way, d.way_id, w.head, d.tail, w.swept + d.swept
        FROM walks w JOIN directed d ON d.relation_id = w.relation_id AND d.role = w.role AND d.head = w.tail
        WHERE w.head != w.tail AND d.way_id != w.way_id AND d.way_id > first_way),
    rings AS (
        SELECT relation_id, (count(*) FILTER (role = 'outer'))::INT AS outer_rings,
               (count(*) FILTER (role = 'inner'))::INT AS inner_rings,
               sum(if(role = 'outer', abs(swept), -abs(swept))) AS area_m2
        FROM walks WHERE head = tail GROUP BY relation_id)
    FROM statuses LEFT JOIN rings USING (relation_id)"""
