"""DuckDB reference SQL for the jobs in ``digits``."""

from mapgrove.plans.shared_sql import DIGIT_CTES, tree_traversal_sql

SCORED_DIGITS_CTES = f"""
    {DIGIT_CTES}, {tree_traversal_sql("images", "line_id", "digits")},
    margins AS (
        SELECT model_name, line_id, class_no, coalesce(sum(leaf), 0) AS margin
        FROM (SELECT *, unnest(range(10))::INT AS class_no FROM (SELECT DISTINCT model_name, line_id FROM leaves))
        LEFT JOIN leaves USING (model_name, line_id, class_no) GROUP BY ALL),
    scores AS (
        SELECT *, exp(margin) / sum(exp(margin)) OVER (PARTITION BY model_name, line_id) AS probability,
               row_number() OVER (PARTITION BY model_name, line_id ORDER BY margin DESC, class_no) = 1 AS is_predicted
        FROM margins),
    predicted AS (
        SELECT model_name, images.*, class_no AS prediction, probability AS confidence
        FROM scores JOIN images USING (line_id) WHERE is_predicted)"""

_GALLERY_CTE = """
    gallery AS (
        FROM predicted
        WHERE line_id IN (SELECT line_id FROM images WHERE folder = 'test' ORDER BY line_id LIMIT 250))"""

DIGIT_LINES_PARSE = f"""
    WITH {DIGIT_CTES}
    SELECT line_id, folder, status, label,
           len(list_filter(features, lambda value: value != 0))::INT AS nonzero, features
    FROM judged LEFT JOIN images USING (line_id, folder)"""

DIGIT_MEAN_IMAGES = f"""
    WITH {DIGIT_CTES}
    SELECT folder, label, feature // 28 AS pixel_row, feature % 28 AS pixel_col, count(*) AS images,
           count(*) FILTER (value != 0) AS inked, avg(value) AS mean_value
    FROM pixels GROUP BY ALL"""

DIGIT_FIRST_SPLITS = f"""
    WITH {DIGIT_CTES},
    counts AS (
        SELECT feature, value, unnest(range(10))::INT AS class_no, labels, len(labels) AS n
        FROM (SELECT feature, value, list(label) AS labels FROM pixels WHERE folder = 'train' GROUP BY ALL)),
    sides AS (
        SELECT class_no, feature, value AS threshold, sum(n) OVER rising - n AS low_n, sum(k) OVER rising - k AS low_k,
               sum(n) OVER whole AS all_n, sum(k) OVER whole AS all_k
        FROM (SELECT *, len(list_filter(labels, lambda label: label = class_no)) AS k FROM counts)
        WINDOW whole AS (PARTITION BY class_no, feature), rising AS (PARTITION BY class_no, feature ORDER BY value)),
    allowed AS (
        SELECT *, ((0.1 * low_n - low_k) ^ 2 / (0.18 * low_n + 1)
                   + (0.1 * (all_n - low_n) - (all_k - low_k)) ^ 2 / (0.18 * (all_n - low_n) + 1)
                   - (0.1 * all_n - all_k) ^ 2 / (0.18 * all_n + 1)) / 2 AS gain
        FROM sides WHERE 0.18 * least(low_n, all_n - low_n) >= 6 AND gain > 4
        QUALIFY gain >= max(gain) OVER (PARTITION BY class_no) * (1 - 1e-12))
    SELECT class_no::INT AS class_no, feature, threshold, gain, low_n::BIGINT AS low_lines
    FROM range(10) classes(class_no) LEFT JOIN allowed USING (class_no)
    QUALIFY row_number() OVER (PARTITION BY class_no ORDER BY feature, threshold) = 1"""

SAVED_DIGIT_MODEL_SCORES = f"WITH RECURSIVE {SCORED_DIGITS_CTES} FROM scores"

DIGIT_CONFUSION_MATRIX = f"""
    WITH RECURSIVE {SCORED_DIGITS_CTES},
    cells AS (
        SELECT model_name, (cell // 10)::INT AS label, (cell % 10)::INT AS prediction
        FROM (SELECT DISTINCT model_name, unnest(range(100)) AS cell FROM model_trees WHERE task = 'digits'))
    SELECT model_name, label, prediction, count(line_id) AS line_count,
           line_count / nullif(sum(line_count) OVER (PARTITION BY model_name, label), 0) AS share_of_label,
           line_count / nullif(sum(line_count) OVER (PARTITION BY model_name, prediction), 0) AS share_of_prediction
    FROM cells LEFT JOIN (FROM predicted WHERE folder = 'test') USING (model_name, label, prediction)
    GROUP BY model_name, label, prediction"""

DIGIT_REVIEW_GALLERY = f"""
    WITH RECURSIVE {SCORED_DIGITS_CTES}, {_GALLERY_CTE}
    SELECT model_name, line_id, label, prediction, (k // 5)::INT AS gallery_row, (k % 5)::INT AS gallery_col,
           n::INT AS class_size, ceil(n / 5)::INT AS gallery_height,
           list_transform(range(28), lambda r: features[28 * r + 1 : 28 * r + 28]) AS image
    FROM (SELECT *, row_number() OVER (PARTITION BY model_name, prediction ORDER BY line_id) - 1 AS k,
                 count(*) OVER (PARTITION BY model_name, prediction) AS n FROM gallery)"""

DIGIT_GALLERY_INDEX = f"""
    WITH RECURSIVE {SCORED_DIGITS_CTES}, {_GALLERY_CTE}
    SELECT model_name, prediction, count(*) AS examples, list(line_id ORDER BY line_id) AS ids
    FROM gallery GROUP BY ALL"""
