"""DuckDB reference SQL for the jobs in ``extraction``."""

from mapgrove.plans.shared_sql import IN_NATIONAL_BOX, MAP_CTES, IS_MEDICAL

MEDICAL_PLACES_EXTRACT = f"WITH {MAP_CTES} SELECT * FROM broad_extract"

MEDICAL_FACILITY_POINTS = (
    f"WITH {MAP_CTES} SELECT * FROM facilities WHERE {IN_NATIONAL_BOX}"
)

MEDICAL_TAG_MATCHES = f"""
    SELECT type, id,
           CASE WHEN {IS_MEDICAL} THEN MAP {{'amenity': tags['amenity']}} WHEN tags IS NOT NULL THEN MAP {{}} END
               AS medical_amenity,
           NOT coalesce({IS_MEDICAL}, false) AS is_empty
    FROM planet WHERE type IN ('node', 'way')"""

BOX_EXTRACT_WITH_WAYS = f"""
    WITH {MAP_CTES},
    inside AS (SELECT id FROM nodes WHERE {IN_NATIONAL_BOX}),
    touching AS (SELECT DISTINCT way_id FROM vertices WHERE node_id IN (FROM inside))
    SELECT 'node' AS type, id, 'inside' AS reason FROM inside
    UNION ALL SELECT 'way', way_id, 'touching' FROM touching
    UNION ALL SELECT 'node', id, 'completing' FROM nodes
    WHERE id NOT IN (FROM inside) AND id IN (SELECT node_id FROM vertices JOIN touching USING (way_id))"""
