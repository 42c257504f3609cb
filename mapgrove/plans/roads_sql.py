"""DuckDB SQL equivalents of the graph jobs in ``roads``, using recursive CTEs that iterate until convergence."""

from mapgrove.plans.shared_sql import MAP_CTES, SEGMENTS_CTE, distance_m

_ROAD_LINKS_CTES = """
    road_segments AS (
        FROM segments WHERE from_node != to_node AND way_id IN (SELECT id FROM ways WHERE tags['highway'] IS NOT NULL)),
    links AS MATERIALIZED (
        SELECT from_node, to_node, length_m FROM road_segments
        UNION ALL SELECT to_node, from_node, length_m FROM road_segments)"""

ROAD_NETWORK_COMPONENTS = f"""
    WITH RECURSIVE {MAP_CTES}, {SEGMENTS_CTE}, {_ROAD_LINKS_CTES},
    lowest (node_id, component_id) USING KEY (node_id) AS (
        SELECT DISTINCT from_node, from_node FROM links
        UNION ALL
        SELECT to_node, min(news.component_id)
        FROM lowest news JOIN links ON from_node = news.node_id JOIN recurring.lowest known ON known.node_id = to_node
        WHERE news.component_id < known.component_id GROUP BY to_node)
    SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM lowest"""

ROAD_DISTANCE_TO_HOSPITAL = f"""
    WITH RECURSIVE {MAP_CTES}, {SEGMENTS_CTE}, {_ROAD_LINKS_CTES},
    road_nodes AS (FROM located WHERE id IN (SELECT from_node FROM links)),
    hospitals AS (FROM located WHERE tags['amenity'] = 'hospital'),
    shortest (node_id, distance_m) USING KEY (node_id) AS (
        SELECT DISTINCT n.id, 0::DOUBLE
        FROM road_nodes n JOIN hospitals h ON n.lat BETWEEN h.lat - 0.002 AND h.lat + 0.002
        WHERE {distance_m("n", "h")} <= 200
        UNION ALL
        SELECT to_node, min(news.distance_m + length_m)
        FROM shortest news JOIN links ON from_node = news.node_id
        LEFT JOIN recurring.shortest known ON known.node_id = to_node
        WHERE known.distance_m IS NULL OR news.distance_m + length_m < known.distance_m GROUP BY to_node)
    SELECT id AS node_id, distance_m FROM road_nodes LEFT JOIN shortest ON node_id = id"""
