"""DuckDB reference SQL for the jobs in ``features`` that have exact results."""

from mapgrove.plans.shared_sql import POINT_CTES, auc_by_group_sql

_FEATURE_VALUES_CTE = """
    feature_values AS (
        SELECT label, (generate_subscripts(features, 1) - 1)::INT AS feature, unnest(features) AS value FROM usable)"""

STRATIFIED_FOLDS = f"WITH {POINT_CTES} SELECT point_id, label, fold FROM usable"

FEATURE_ROC_AUC = f"""
    WITH {POINT_CTES}, {_FEATURE_VALUES_CTE}
    SELECT feature::INT AS feature, auc, coalesce(positives, 0) AS positives, coalesce(negatives, 0) AS negatives
    FROM range(50) numbers(feature) LEFT JOIN {auc_by_group_sql("feature_values", "feature", "value")} USING (feature)"""

TRAINING_TEXT_EXPORT = f"""
    WITH {POINT_CTES}, {_FEATURE_VALUES_CTE}
    SELECT label, feature + 1 AS feature_index, count(*) AS pair_count, min(value) AS min_value,
           max(value) AS max_value, sum(abs(value)) AS abs_sum,
           (SELECT count(*) FROM usable WHERE label = v.label) AS label_lines
    FROM feature_values v WHERE value != 0 GROUP BY label, feature"""
