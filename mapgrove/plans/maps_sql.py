"""DuckDB SQL equivalents of the ``maps`` jobs that do not read shapefiles."""

from mapgrove.plans.shared_sql import (
    COUNTS_BY_KIND,
    IN_NATIONAL_BOX,
    MAP_CTES,
    color_class,
    assign_counties_sql,
    project_albers_sql,
)

COUNTY_FACILITY_MAP = f"""
    WITH {MAP_CTES},
    counts AS (SELECT geoid, {COUNTS_BY_KIND}, count(*) AS facilities
               FROM {assign_counties_sql("facilities")} WHERE {IN_NATIONAL_BOX} GROUP BY geoid)
    SELECT geoid, name, hospitals, doctors, clinics, facilities, {color_class("facilities")}
    FROM counts JOIN county_shapes USING (geoid)"""

COUNTY_COUNTS_CAPPED = f"""
    WITH {MAP_CTES},
    kept AS (SELECT lon::DOUBLE::FLOAT AS lon, lat::DOUBLE::FLOAT AS lat
             FROM (FROM broad_extract ORDER BY id, type, lat NULLS FIRST, lon NULLS FIRST LIMIT 10000))
    SELECT geoid, count(*) AS number_of_hospitals FROM {assign_counties_sql("kept")} GROUP BY geoid"""

FACILITY_HEAT_GRID = f"""
    WITH {MAP_CTES},
    cells AS (SELECT floor(x_m / 25000)::INT AS cell_x, floor(y_m / 25000)::INT AS cell_y, count(*) AS facilities
              FROM {project_albers_sql("facilities")} WHERE {IN_NATIONAL_BOX} GROUP BY ALL)
    SELECT *, {color_class("facilities")} FROM cells"""

FACILITY_GEOJSON_EXPORT = f"""
    WITH {MAP_CTES}
    SELECT type, id, coalesce(statefp, 'none') AS statefp, geoid, amenity, name, lat, lon
    FROM {assign_counties_sql("facilities")}"""
