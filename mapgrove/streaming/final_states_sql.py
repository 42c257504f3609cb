"""DuckDB reference queries for the expected output of each stream once all input has been processed."""

from mapgrove.plans.digits_sql import SCORED_DIGITS_CTES
from mapgrove.plans.history_sql import VERSIONS_CTE
from mapgrove.plans.shared_sql import (
    COUNTS_BY_KIND,
    IS_MEDICAL,
    UTC_EDIT_TIME,
    assign_counties_sql,
)

STREAM_LATEST_ENTITIES = """
    SELECT type, id, version, visible, edited_at, lat, lon, tags['amenity'] AS amenity
    FROM planet_history QUALIFY row_number() OVER (PARTITION BY type, id ORDER BY version DESC) = 1"""

STREAM_DAILY_EDIT_COUNTS = f"""
    WITH {VERSIONS_CTE}
    SELECT {UTC_EDIT_TIME}::DATE AS day, type, count(*) AS edits, count(*) FILTER (version = 1) AS created,
           count(*) FILTER (NOT visible) AS deleted, count(*) FILTER (visible AND {IS_MEDICAL}) AS medical
    FROM versions GROUP BY ALL"""

STREAM_COUNTY_FACILITY_COUNTS = f"""
    WITH counted AS (
        FROM ({STREAM_LATEST_ENTITIES})
        WHERE type = 'node' AND visible AND amenity IN ('hospital', 'doctors', 'clinic'))
    SELECT geoid, {COUNTS_BY_KIND}, count(*) AS facilities
    FROM {assign_counties_sql("counted")} WHERE geoid IS NOT NULL GROUP BY geoid"""

STREAM_TEMPERATURE_RECORDS = """
    SELECT country, count(DISTINCT id) AS readings, max(temperature) AS max_temperature,
           first(id ORDER BY temperature DESC, id) AS record_id,
           (rank() OVER (ORDER BY max(temperature) DESC))::INT AS country_rank
    FROM readings WHERE country IS NOT NULL AND temperature IS NOT NULL GROUP BY country"""

STREAM_DIGIT_SCORING = f"""
    WITH RECURSIVE {SCORED_DIGITS_CTES} SELECT model_name, line_id, label, prediction, confidence FROM predicted"""
