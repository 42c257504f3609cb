"""DuckDB reference queries that compute the exact results of ``saved_models``."""

from mapgrove.plans.shared_sql import POINT_CTES, auc_by_group_sql, tree_traversal_sql

_SCORED_CTES = f"""
    {POINT_CTES}, {tree_traversal_sql("complete", "point_id", "binary")},
    models AS (SELECT DISTINCT model_name FROM model_trees WHERE task = 'binary'),
    margins AS (SELECT model_name, point_id, sum(leaf) AS margin FROM leaves GROUP BY ALL),
    scored AS (SELECT model_name, margin, label, fold FROM margins JOIN usable USING (point_id))"""

SAVED_MODEL_SCORES = f"""
    WITH RECURSIVE {_SCORED_CTES}
    SELECT model_name, point_id, margin, 1 - 1 / (1 + exp(-margin)) AS probability_0,
           1 / (1 + exp(-margin)) AS probability_1, (margin > 0)::INT AS prediction
    FROM (SELECT unnest((SELECT list(model_name) FROM models)) AS model_name, point_id FROM labeled_points)
    LEFT JOIN margins USING (model_name, point_id)"""

SAVED_MODEL_SELECTION = f"""
    WITH RECURSIVE {_SCORED_CTES}
    SELECT model_name, avg(auc) AS mean_auc, min(auc) AS min_auc, max(auc) AS max_auc,
           row_number() OVER (ORDER BY round(mean_auc, 13) DESC, model_name) = 1 AND mean_auc IS NOT NULL AS is_best
    FROM models LEFT JOIN {auc_by_group_sql("scored", "model_name, fold", "margin")} USING (model_name) GROUP BY model_name"""

SAVED_MODEL_ROC_CURVE = f"""
    WITH RECURSIVE {_SCORED_CTES}
    SELECT DISTINCT model_name, margin AS threshold, (sum(label) OVER falling)::BIGINT AS true_positives,
           (sum(1 - label) OVER falling)::BIGINT AS false_positives,
           true_positives / nullif(sum(label) OVER model, 0) AS tpr,
           false_positives / nullif(sum(1 - label) OVER model, 0) AS fpr
    FROM scored WINDOW model AS (PARTITION BY model_name), falling AS (PARTITION BY model_name ORDER BY margin DESC)"""

SAVED_MODEL_LOSS_BY_ROUND = f"""
    WITH RECURSIVE {_SCORED_CTES},
    staged AS (
        SELECT model_name, round_no, label,
               sum(sum(leaf)) OVER (PARTITION BY model_name, point_id ORDER BY round_no) AS m
        FROM leaves JOIN usable USING (point_id) GROUP BY model_name, round_no, point_id, label)
    SELECT model_name, round_no, avg(ln(1 + exp(if(label = 1, -m, m)))) AS log_loss,
           count(*) FILTER ((m > 0)::INT != label) AS errors
    FROM (SELECT DISTINCT model_name, round_no FROM model_trees WHERE task = 'binary')
    LEFT JOIN staged USING (model_name, round_no) GROUP BY ALL"""

EXACT_MODEL_AUC = f"WITH RECURSIVE {_SCORED_CTES} FROM {auc_by_group_sql('scored', 'model_name', 'margin')}"
