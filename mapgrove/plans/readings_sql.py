"""DuckDB SQL equivalents of the ranking and labelling jobs in ``readings``."""

TEMPERATURE_RANK_BY_COUNTRY = """
    SELECT id, country, temperature, uuid,
           (rank() OVER (PARTITION BY country ORDER BY temperature NULLS FIRST))::INT AS rank
    FROM readings"""

TOP_RANKED_READINGS = f"""
    SELECT (row_number() OVER (ORDER BY rank DESC, id))::INT AS position, id, country, temperature, rank
    FROM ({TEMPERATURE_RANK_BY_COUNTRY}) QUALIFY position <= 20"""

HOTTEST_READINGS_PER_COUNTRY = """
    SELECT *, (rank() OVER (PARTITION BY country ORDER BY temperature DESC))::INT AS rank
    FROM (SELECT DISTINCT id, country, temperature FROM readings WHERE country IS NOT NULL AND temperature IS NOT NULL)
    QUALIFY rank <= 20"""

READING_SIGN_LABELS = """
    SELECT id, CASE WHEN value > 0 THEN 'Positive' WHEN value = 0 THEN 'Zero' ELSE 'Negative' END AS calculation,
           '2025-01-01' AS run_date, '2025-01-01 06:30:00' AS run_timestamp, 'UTC' AS run_zone
    FROM (SELECT id, normal * bignormal + temperature::DOUBLE * temperature AS value FROM readings)"""
