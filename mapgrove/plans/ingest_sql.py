"""DuckDB SQL equivalents of the ``ingest`` jobs."""

from mapgrove.plans.shared_sql import MAP_CTES, REF_COUNT

MAP_ORC_LOAD = f"""
    SELECT source, type, count(*) AS row_count, count(DISTINCT id) AS id_count,
           count(*) FILTER (tags IS NULL) AS null_tags, coalesce(sum(cardinality(tags)), 0)::BIGINT AS tag_count,
           sum(refs)::BIGINT AS ref_count, sum(lat)::DECIMAL(28, 7) AS lat_sum, max(edited_at) AS last_time
    FROM (SELECT 'planet' AS source, type, id, tags, {REF_COUNT} AS refs, lat, edited_at FROM planet
          UNION ALL SELECT 'planet_history', type, id, tags, {REF_COUNT}, lat, edited_at FROM planet_history
          UNION ALL SELECT 'changesets', 'changeset', id, tags, 0, min_lat, created_at FROM changesets)
    GROUP BY source, type"""

PLANET_VALIDATION = f"""
    WITH {MAP_CTES}
    SELECT type, id, 'no_position' AS rule, 1 AS defects FROM nodes WHERE lat IS NULL OR lon IS NULL
    UNION ALL SELECT type, id, 'zero_position', 1 FROM nodes WHERE lat = 0 AND lon = 0
    UNION ALL SELECT type, id, 'short_way', 1 FROM ways WHERE coalesce(len(nds), 0) < 2
    UNION ALL SELECT 'way', way_id, 'missing_node', count(*)::INT
              FROM vertices ANTI JOIN nodes ON id = node_id GROUP BY way_id
    UNION ALL SELECT 'relation', relation_id, 'missing_member', count(*)::INT
              FROM memberships ANTI JOIN planet ON type = member_type AND id = member_id GROUP BY relation_id"""
