"""DuckDB SQL equivalents of the ``history`` jobs."""

from mapgrove.plans.shared_sql import (
    IS_MEDICAL,
    REF_COUNT,
    UTC_EDIT_TIME,
    assign_counties_sql,
)

VERSIONS_CTE = (
    "versions AS (SELECT DISTINCT ON (type, id, version) * FROM planet_history)"
)

_MERGED_CTE = """
    merged AS (
        SELECT *, bool_or(is_stored) OVER (PARTITION BY type, id) AS was_stored
        FROM (SELECT *, true AS is_stored FROM planet
              UNION ALL BY NAME SELECT *, false AS is_stored FROM planet_history)
        QUALIFY row_number() OVER (PARTITION BY type, id ORDER BY version DESC, is_stored DESC) = 1)"""

PLANET_HISTORY_UPSERT = f"""
    WITH {_MERGED_CTE}
    SELECT type, id, version, edited_at, lat, lon, tags['amenity'] AS amenity, {REF_COUNT} AS ref_count,
           CASE WHEN is_stored THEN 'kept' WHEN was_stored THEN 'updated' ELSE 'inserted' END AS action
    FROM merged WHERE visible"""

COUNTY_COUNTS_REFRESH = f"""
    WITH {_MERGED_CTE},
    counted AS (
        SELECT false AS is_new, id, lon, lat FROM planet WHERE type = 'node' AND visible AND {IS_MEDICAL}
        UNION ALL SELECT true, id, lon, lat FROM merged WHERE type = 'node' AND visible AND {IS_MEDICAL}),
    presence AS (
        SELECT geoid, id, bool_or(NOT is_new) AS was_there, bool_or(is_new) AS is_there
        FROM {assign_counties_sql("counted")} WHERE geoid IS NOT NULL GROUP BY ALL)
    SELECT geoid, count(*) FILTER (was_there) AS count_before, count(*) FILTER (NOT was_there) AS gained,
           count(*) FILTER (NOT is_there) AS lost, count(*) FILTER (is_there) AS count_after
    FROM presence GROUP BY geoid"""

MAP_SNAPSHOT_AS_OF = f"""
    SELECT type, id, version, edited_at, lat, lon, tags['amenity'] AS amenity, tags['name'] AS name,
           {REF_COUNT} AS ref_count
    FROM planet_history WHERE {UTC_EDIT_TIME} <= TIMESTAMP '2022-01-01 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY type, id ORDER BY version DESC) = 1 AND visible"""

FACILITY_CHANGE_EVENTS = f"""
    WITH {VERSIONS_CTE}, kinds AS (SELECT *, if(visible AND {IS_MEDICAL}, tags['amenity'], NULL) AS new_kind FROM versions)
    SELECT type, id, version, edited_at,
           CASE WHEN old_kind IS NULL THEN 'opened' WHEN new_kind IS NULL THEN 'closed' ELSE 'retyped' END AS event,
           old_kind, new_kind
    FROM (SELECT *, lag(new_kind) OVER (PARTITION BY type, id ORDER BY version) AS old_kind FROM kinds)
    WHERE old_kind IS DISTINCT FROM new_kind"""

COUNTY_FACILITIES_BY_YEAR = f"""
    WITH dated AS (SELECT *, year({UTC_EDIT_TIME}) AS edit_year FROM planet_history),
    years AS (SELECT unnest(generate_series(min(edit_year), max(edit_year)))::INT AS year FROM dated),
    counted AS (
        SELECT year, lon, lat FROM dated JOIN years ON edit_year <= year WHERE type = 'node'
        QUALIFY row_number() OVER (PARTITION BY id, year ORDER BY version DESC) = 1 AND visible AND {IS_MEDICAL}),
    counts AS (SELECT geoid, year, count(*) AS n FROM {assign_counties_sql("counted")} WHERE geoid IS NOT NULL GROUP BY ALL)
    SELECT geoid, year, coalesce(n, 0) AS facilities,
           facilities - coalesce(lag(n) OVER (PARTITION BY geoid ORDER BY year), 0) AS net_change
    FROM (SELECT DISTINCT geoid, unnest((SELECT list(year) FROM years)) AS year FROM counts)
    LEFT JOIN counts USING (geoid, year)"""

WAY_GEOMETRY_AT_EDIT_TIME = f"""
    WITH {VERSIONS_CTE},
    elements AS (
        SELECT id AS way_id, version AS way_version, edited_at AS drawn_at,
               (generate_subscripts(nds, 1) - 1)::INT AS position, unnest(nds).ref AS node_id
        FROM versions WHERE type = 'way' AND visible)
    SELECT way_id, way_version, position, node_id, version AS node_version,
           if(visible, lat, NULL) AS lat, if(visible, lon, NULL) AS lon
    FROM elements LEFT JOIN (FROM versions WHERE type = 'node') ON id = node_id AND edited_at <= drawn_at
    QUALIFY row_number() OVER (PARTITION BY way_id, way_version, position ORDER BY version DESC) = 1"""

FACILITY_EDITS_BY_SOFTWARE = f"""
    WITH {VERSIONS_CTE}
    SELECT coalesce(nullif(split_part(split_part(ltrim(c.tags['created_by'], ' '), ' ', 1), '/', 1), ''), 'unknown')
               AS software,
           year({UTC_EDIT_TIME})::INT AS year, count(*) AS versions, count(DISTINCT (type, v.id)) AS entities,
           count(DISTINCT changeset) AS changesets, count(DISTINCT v.uid) AS editors
    FROM versions v LEFT JOIN changesets c ON c.id = changeset WHERE visible AND v.{IS_MEDICAL} GROUP BY ALL"""

WAY_EDIT_PROPAGATION = """
WITH versions AS (SELECT *, 1 AS priority FROM planet UNION ALL SELECT *, 0 FROM planet_history),
newest AS (FROM versions QUALIFY row_number() OVER (PARTITION BY type, id ORDER BY version DESC, priority DESC) = 1),
states AS (
    SELECT 'old' AS state, type, id, lon, lat, nds FROM planet
    UNION ALL SELECT 'new', type, id, lon, lat, nds FROM newest WHERE visible),
vertices AS (
    SELECT state, id, unnest(nds).ref AS ref, generate_subscripts(nds, 1) AS place FROM states WHERE type = 'way'),
drawn AS (
    SELECT v.state, v.id, list(n.lon ORDER BY place) AS lons, list(n.lat ORDER BY place) AS lats
    FROM vertices v JOIN states n ON n.state = v.state AND n.type = 'node' AND n.id = v.ref
    WHERE n.lon IS NOT NULL AND n.lat IS NOT NULL GROUP BY ALL),
lines AS (
    SELECT state, id, nds, coalesce(lons, []) AS lons, coalesce(lats, []) AS lats
    FROM states LEFT JOIN drawn USING (state, id) WHERE type = 'way')
SELECT id AS way_id,
    CASE WHEN a.state IS NULL THEN 'created' WHEN b.state IS NULL THEN 'deleted'
         WHEN a.nds IS DISTINCT FROM b.nds THEN 'relinked' ELSE 'nodes_changed' END AS cause,
    coalesce(len(a.lons), 0)::INT AS points_before, coalesce(len(b.lons), 0)::INT AS points_after,
    list_min(list_concat(a.lons, b.lons)) AS west, list_min(list_concat(a.lats, b.lats)) AS south,
    list_max(list_concat(a.lons, b.lons)) AS east, list_max(list_concat(a.lats, b.lats)) AS north
FROM (FROM lines WHERE state = 'old') a FULL JOIN (FROM lines WHERE state = 'new') b USING (id)
WHERE coalesce(a.lons, []) != coalesce(b.lons, []) OR coalesce(a.lats, []) != coalesce(b.lats, [])"""
