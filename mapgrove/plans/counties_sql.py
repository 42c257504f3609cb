"""DuckDB reference SQL for the jobs in ``counties`` that have exact results and need no shapefile."""

from mapgrove.plans.shared_sql import (
    COUNTS_BY_KIND,
    MAP_CTES,
    SHAPE_POINTS_CTES,
    assign_counties_sql,
    project_albers_sql,
)

NODE_COUNTY_ASSIGNMENT = (
    f"WITH {MAP_CTES} SELECT id, geoid, statefp FROM {assign_counties_sql('nodes')}"
)

COUNTY_LOOKUP_FUNCTION = f"""
    WITH centres AS (
        SELECT num_changes, uid, (min_lon + max_lon) * 0.5 AS lon, (min_lat + max_lat) * 0.5 AS lat FROM changesets)
    SELECT geoid, count(*) AS changesets, sum(num_changes)::BIGINT AS changes, count(DISTINCT uid) AS editors
    FROM {assign_counties_sql("centres")} GROUP BY geoid"""

FLOAT_NARROWING_COUNTY_CHANGES = f"""
    WITH {MAP_CTES}, narrowed AS (SELECT id, lon::DOUBLE::FLOAT AS lon, lat::DOUBLE::FLOAT AS lat FROM located)
    SELECT id, b.lat AS lat_float, b.lon AS lon_float, a.geoid AS geoid_exact, b.geoid AS geoid_narrowed
    FROM {assign_counties_sql("located")} a JOIN {assign_counties_sql("narrowed")} b USING (id)
    WHERE a.geoid IS DISTINCT FROM b.geoid"""

STATE_COUNTY_FACILITY_ROLLUP = f"""
    WITH {MAP_CTES},
    totals AS (
        SELECT CASE grouping(statefp, geoid) WHEN 0 THEN 'county' WHEN 1 THEN 'state' ELSE 'total' END AS level,
               coalesce(geoid, statefp, 'all') AS area_id, {COUNTS_BY_KIND}, count(*) AS facilities
        FROM {assign_counties_sql("facilities")} WHERE geoid IS NOT NULL GROUP BY ROLLUP (statefp, geoid)),
    area_names AS (SELECT 'county' AS level, geoid AS area_id, name FROM county_shapes
                   UNION ALL SELECT 'state', geoid, name FROM state_shapes)
    SELECT level, area_id, name, hospitals, doctors, clinics, facilities
    FROM totals LEFT JOIN area_names USING (level, area_id)"""

COUNTY_FACILITY_DENSITY = f"""
    WITH {MAP_CTES}, {SHAPE_POINTS_CTES},
    corners AS (
        SELECT geoid, polygon_no, ring_no, x_m * lead(y_m) OVER ring - lead(x_m) OVER ring * y_m AS product
        FROM {project_albers_sql("shape_points")} WHERE layer = 'county'
        WINDOW ring AS (PARTITION BY geoid, polygon_no, ring_no ORDER BY point_no)),
    areas AS (
        SELECT geoid, sum(if(ring_no = 0, area, -area)) / 1e6 AS area_km2
        FROM (SELECT geoid, polygon_no, ring_no, abs(sum(product)) / 2 AS area FROM corners GROUP BY ALL)
        GROUP BY geoid)
    SELECT geoid, count(id) AS facilities, count(*) FILTER (amenity = 'hospital') > 0 AS has_hospital, area_km2,
           1000 * count(id) / nullif(area_km2, 0) AS per_1000_km2
    FROM areas LEFT JOIN {assign_counties_sql("facilities")} USING (geoid) GROUP BY geoid, area_km2"""

COUNTY_TOP_AMENITIES = f"""
    WITH {MAP_CTES},
    amenities AS (SELECT tags['amenity'] AS amenity, lon, lat FROM located WHERE amenity IS NOT NULL)
    SELECT geoid, amenity, count(*) AS nodes, (rank() OVER (PARTITION BY geoid ORDER BY count(*) DESC))::INT AS rank,
           count(*) / sum(count(*)) OVER (PARTITION BY geoid) AS share
    FROM {assign_counties_sql("amenities")} WHERE geoid IS NOT NULL GROUP BY geoid, amenity QUALIFY rank <= 5"""
