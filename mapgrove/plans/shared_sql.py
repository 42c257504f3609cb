"""DuckDB SQL fragments shared by the reference queries. Deliberately naive, with no indexing or optimization."""

IS_MEDICAL = "tags['amenity'] IN ('hospital', 'doctors', 'clinic')"
IN_NATIONAL_BOX = (
    "lon BETWEEN -161.75583 AND -68.01197 AND lat BETWEEN 19.50139 AND 64.85694"
)
REF_COUNT = "(coalesce(len(nds), 0) + coalesce(len(members), 0))::INT"
UTC_EDIT_TIME = "make_timestamp(epoch_us(edited_at))"

COUNTS_BY_KIND = """
    count(*) FILTER (amenity = 'hospital') AS hospitals, count(*) FILTER (amenity = 'doctors') AS doctors,
    count(*) FILTER (amenity = 'clinic') AS clinics"""

MAP_CTES = f"""
    nodes AS (SELECT * FROM planet WHERE type = 'node'),
    located AS (SELECT * FROM nodes WHERE lat IS NOT NULL AND lon IS NOT NULL),
    ways AS (SELECT * FROM planet WHERE type = 'way'),
    vertices AS (
        SELECT id AS way_id, (generate_subscripts(nds, 1) - 1)::INT AS position, unnest(nds).ref AS node_id FROM ways),
    memberships AS (
        SELECT id AS relation_id, member.type AS member_type, member.ref AS member_id, member.role
        FROM (SELECT id, unnest(members) AS member FROM planet WHERE type = 'relation')),
    facilities AS (
        SELECT type, id, tags['amenity'] AS amenity, tags['name'] AS name, lat, lon FROM located WHERE {IS_MEDICAL}
        UNION ALL
        SELECT w.type, w.id, w.tags['amenity'], w.tags['name'], n.lat, n.lon
        FROM ways w JOIN vertices v ON v.way_id = w.id JOIN located n ON n.id = v.node_id
        WHERE w.{IS_MEDICAL} QUALIFY row_number() OVER (PARTITION BY w.id ORDER BY v.position) = 1),
    broad_extract AS (
        SELECT w.id, w.type, w.tags, n.lat, n.lon
        FROM ways w JOIN vertices v ON v.way_id = w.id JOIN nodes n ON n.id = v.node_id
        WHERE w.{IS_MEDICAL} AND n.{IS_MEDICAL}
        UNION ALL
        SELECT id, type, tags, lat, lon FROM nodes WHERE {IN_NATIONAL_BOX})"""


def distance_m(a: str, b: str) -> str:
    """Return a SQL expression for the haversine distance in meters between table aliases ``a`` and ``b``."""
    return f"""(2 * 6371008.8 * asin(sqrt(least(1, sin(radians({b}.lat::DECIMAL(18, 7) - {a}.lat) / 2) ^ 2
        + cos(radians({a}.lat)) * cos(radians({b}.lat)) * sin(radians({b}.lon::DECIMAL(18, 7) - {a}.lon) / 2) ^ 2))))"""


SEGMENTS_CTE = f"""
    segments AS (
        SELECT u.way_id, a.id AS from_node, b.id AS to_node, {distance_m("a", "b")} AS length_m,
               a.lon::DOUBLE AS x1, a.lat::DOUBLE AS y1, b.lon::DOUBLE AS x2, b.lat::DOUBLE AS y2
        FROM vertices u JOIN vertices v ON v.way_id = u.way_id AND v.position = u.position + 1
        JOIN located a ON a.id = u.node_id JOIN located b ON b.id = v.node_id),
    outlines AS (
        SELECT * FROM ways WHERE {IS_MEDICAL} AND len(nds) >= 4 AND nds[1] = nds[-1]
        AND len(nds) - 1 = (SELECT count(*) FROM segments WHERE way_id = ways.id))"""

# Ray-casting predicates: whether (x, y) lies on the edge (x1, y1)-(x2, y2), and whether an eastward ray crosses it.
ON_EDGE = """((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1)
    AND x BETWEEN least(x1, x2) AND greatest(x1, x2) AND y BETWEEN least(y1, y2) AND greatest(y1, y2))"""
CROSSES_EDGE = "((y1 > y) != (y2 > y) AND x < x1 + (y - y1) * (x2 - x1) / (y2 - y1))"

COUNTY_RINGS_CTES = """
    county_rings AS (
        SELECT geoid, polygon_no, generate_subscripts(polygon, 1) AS ring_no, unnest(polygon) AS ring
        FROM (SELECT geoid, generate_subscripts(geometry, 1) AS polygon_no, unnest(geometry) AS polygon
              FROM county_shapes)),
    county_edges AS (
        SELECT geoid, polygon_no, ring_no, unnest(ring[:-2]).x AS x1, unnest(ring[:-2]).y AS y1,
               unnest(ring[2:]).x AS x2, unnest(ring[2:]).y AS y2
        FROM county_rings),
    ring_boxes AS (
        SELECT geoid, polygon_no, ring_no, min(x1) AS west, max(x1) AS east, min(y1) AS south, max(y1) AS north
        FROM county_edges GROUP BY ALL)"""


def assign_counties_sql(points: str) -> str:
    """Return a subquery adding the containing county's ``geoid`` and ``statefp`` to ``points`` (null if unmatched)."""
    return f"""(
        WITH {COUNTY_RINGS_CTES},
        near_rings AS MATERIALIZED (
            SELECT x, y, geoid, polygon_no, ring_no
            FROM (SELECT DISTINCT lon::DOUBLE AS x, lat::DOUBLE AS y FROM {points})
            JOIN ring_boxes ON x BETWEEN west AND east AND y BETWEEN south AND north),
        ring_tests AS (
            SELECT x, y, geoid, polygon_no, ring_no, bool_or({ON_EDGE}) AS is_on,
                   count(*) FILTER ({CROSSES_EDGE}) % 2 = 1 AS is_in
            FROM near_rings JOIN county_edges USING (geoid, polygon_no, ring_no)
            WHERE y BETWEEN least(y1, y2) AND greatest(y1, y2) GROUP BY ALL),
        containing AS (
            SELECT x, y, geoid FROM ring_tests GROUP BY x, y, geoid, polygon_no
            HAVING bool_or(ring_no = 1 AND (is_on OR is_in)) AND NOT bool_or(ring_no > 1 AND is_in AND NOT is_on)),
        first_county AS (
            SELECT x, y, geoid, statefp FROM containing JOIN county_shapes USING (geoid)
            QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY ordinal, geoid) = 1)
        SELECT p.*, geoid, statefp FROM {points} p LEFT JOIN first_county ON x = lon::DOUBLE AND y = lat::DOUBLE)"""


def color_class(count: str) -> str:
    count_range = f"nullif(max({count}) OVER () - min({count}) OVER (), 0)"
    return f"least(8, coalesce(9 * ({count} - min({count}) OVER ()) // {count_range}, 0))::INT AS color_class"


def project_albers_sql(points: str) -> str:
    """Return a subquery adding the Albers equal-area coordinates ``x_m`` and ``y_m`` to ``points``."""

    def q(lat: str) -> str:
        sine = f"sin(radians({lat}))"
        return f"((1 - e * e) * ({sine} / (1 - (e * {sine}) ^ 2) - ln((1 - e * {sine}) / (1 + e * {sine})) / (2 * e)))"

    def m_squared(lat: float) -> str:
        return f"(cos(radians({lat})) ^ 2 / (1 - (e * sin(radians({lat}))) ^ 2))"

    return f"""(
        SELECT * EXCLUDE (e, n, c, rho, theta), rho * sin(theta) AS x_m,
               6378137 * sqrt(c - n * {q("37.5")}) / n - rho * cos(theta) AS y_m
        FROM (SELECT *, 6378137 * sqrt(c - n * {q("lat")}) / n AS rho,
                     n * radians(if(lon > 84, lon - 360, lon)::DOUBLE + 96) AS theta
              FROM (SELECT *, sqrt(2 / 298.257222101::DOUBLE - 1 / 298.257222101::DOUBLE ^ 2) AS e,
                           ({m_squared(29.5)} - {m_squared(45.5)}) / ({q("45.5")} - {q("29.5")}) AS n,
                           {m_squared(29.5)} + n * {q("29.5")} AS c
                    FROM {points})))"""


SHAPE_POINTS_CTES = """
    shapes AS (SELECT 'county' AS layer, geoid, geometry FROM county_shapes
               UNION ALL SELECT 'state', geoid, geometry FROM state_shapes),
    shape_points AS (
        SELECT layer, geoid, polygon_no, ring_no, (generate_subscripts(ring, 1) - 1)::INT AS point_no,
               unnest(ring).x AS lon, unnest(ring).y AS lat
        FROM (SELECT *, (generate_subscripts(polygon, 1) - 1)::INT AS ring_no, unnest(polygon) AS ring
              FROM (SELECT *, (generate_subscripts(geometry, 1) - 1)::INT AS polygon_no, unnest(geometry) AS polygon
                    FROM shapes)))"""

POINT_CTES = """
    complete AS (SELECT * FROM labeled_points WHERE len(features) = 50
                 AND len(list_filter(features, lambda value: isfinite(value))) = 50),
    usable AS (SELECT *, (ntile(5) OVER (PARTITION BY label ORDER BY point_id) - 1)::INT AS fold
               FROM complete WHERE label IN (0, 1))"""

_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

DIGIT_CTES = f"""
    tokenised AS (
        SELECT *, list_filter(string_split(line, ' '), lambda token: token != '') AS tokens FROM digit_lines),
    paired AS (
        SELECT *, list_transform(tokens[2:], lambda token: TRY_CAST(split_part(token, ':', 1) AS DOUBLE)) AS indices,
               list_transform(tokens[2:], lambda token: TRY_CAST(split_part(token, ':', 2) AS DOUBLE)) AS amounts
        FROM tokenised),
    judged AS (
        SELECT *, CASE
            WHEN len(tokens) = 0 OR tokens[1] LIKE '#%' THEN 'skipped'
            WHEN NOT regexp_full_match(tokens[1], '{_NUMBER_PATTERN}')
                OR coalesce(TRY_CAST(tokens[1] AS DOUBLE), -1) NOT IN (0, 1, 2, 3, 4, 5, 6, 7, 8, 9) THEN 'bad_label'
            WHEN len(list_filter(tokens[2:], lambda token, i: regexp_full_match(token, '[0-9]+:{_NUMBER_PATTERN}')
                AND isfinite(amounts[i]) AND indices[i] BETWEEN 1 AND 784 AND (i = 1 OR indices[i] > indices[i - 1])
                )) < len(tokens) - 1 THEN 'bad_pair'
            ELSE 'ok' END AS status
        FROM paired),
    pixels AS (
        SELECT line_id, folder, tokens[1]::DOUBLE::INT AS label, (i - 1)::INT AS feature,
               coalesce(amount, 0) + 0 AS value
        FROM (SELECT line_id, folder, tokens[:1] AS tokens, unnest(range(1, 785)) AS i FROM judged WHERE status = 'ok')
        LEFT JOIN (SELECT line_id, unnest(indices) AS i, unnest(amounts) AS amount FROM judged) USING (line_id, i)),
    images AS (SELECT line_id, folder, label, list(value ORDER BY feature) AS features FROM pixels GROUP BY ALL)"""


def tree_traversal_sql(table: str, key: str, task: str) -> str:
    """Return recursive CTEs ending in ``leaves``: the leaf each row of ``table`` reaches in each tree for ``task``."""
    return f"""
    tree_nodes AS (
        SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS place, unnest(nodes, recursive := true)
        FROM model_trees WHERE task = '{task}'),
    row_values AS MATERIALIZED (
        SELECT {key}, generate_subscripts(features, 1) - 1 AS feature, unnest(features) AS value FROM {table}),
    paths AS (
        SELECT {key}, unnest((SELECT list(tree_id) FROM tree_nodes WHERE place = 0)) AS tree_id, 0 AS place FROM {table}
        UNION ALL
        SELECT {key}, tree_id, if(value < threshold, low, high)
        FROM paths JOIN tree_nodes USING (tree_id, place) JOIN row_values USING ({key}, feature) WHERE leaf IS NULL),
    leaves AS (
        SELECT {key}, model_name, round_no, class_no, leaf
        FROM paths JOIN tree_nodes USING (tree_id, place) JOIN model_trees USING (tree_id) WHERE leaf IS NOT NULL)"""


def auc_by_group_sql(table: str, group_cols: str, score_col: str) -> str:
    """Return a subquery with each group's rank-based (Mann-Whitney) ``auc`` and its positive and negative counts."""
    return f"""(
        SELECT {group_cols}, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
               (sum(mid_rank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
        FROM (SELECT *, rank() OVER (PARTITION BY {group_cols} ORDER BY {score_col})
                        + (count(*) OVER (PARTITION BY {group_cols}, {score_col}) - 1) / 2 AS mid_rank FROM {table})
        GROUP BY {group_cols})"""
