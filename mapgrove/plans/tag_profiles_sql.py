"""DuckDB reference queries that compute the exact results of ``tag_profiles``."""

TAG_PAIR_COUNTS = """
    SELECT type, tag_key, tag_value, count(*) AS entities
    FROM (SELECT type, unnest(map_keys(tags)) AS tag_key, unnest(map_values(tags)) AS tag_value FROM planet)
    GROUP BY ALL"""

TAG_KEY_STATISTICS = f"""
    SELECT type, tag_key, sum(entities)::BIGINT AS entities, count(*) AS distinct_values,
           first(tag_value ORDER BY entities DESC, tag_value) AS top_value, max(entities) AS top_count
    FROM ({TAG_PAIR_COUNTS}) GROUP BY type, tag_key"""
