"""Find the exact root split of each class's first tree under softmax loss, using sparse feature vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, greatest, lit

from mapgrove.functions.vectors import explode_sparse_entries
from mapgrove.ml.settings import BoostingSettings
from mapgrove.operators.ordered import add_running_aggregates
from mapgrove.operators.scaling import materialize_with_metrics

_TIE_TOLERANCE = 1e-12


def find_best_root_splits(train_df: DataFrame, settings: BoostingSettings) -> DataFrame:
    """Return the ``feature``, ``threshold``, ``gain`` and ``low_rows`` of the best valid split per ``class_no``.

    All classes are equally likely before the first round, so gradient sums can be derived from per-class row counts.
    Gains within a relative tolerance of 1e-12 are tied, and ties are broken by lowest feature, then lowest threshold.
    Classes with no valid split get nulls.
    """
    cumulative_df, class_sizes = _cumulative_class_counts(train_df, settings.classes)
    class_ids = range(settings.classes)
    num_rows = sum(class_sizes)
    hessian = f"{2 * (settings.classes - 1)} / {settings.classes**2}"

    def score_sql(row_count: str, class_count: str) -> str:
        return f"pow({row_count} / {settings.classes} - {class_count}, 2) / ({row_count} * {hessian} + {settings.l2}D)"

    child_scores = f"{score_sql('low_rows', 'low_own')} + {score_sql(f'({num_rows}L - low_rows)', '(own - low_own)')}"
    valid_splits_df, max_gains = materialize_with_metrics(
        cumulative_df.filter(
            f"least(low_rows, {num_rows}L - low_rows) * {hessian} >= {settings.min_child_weight}"
        )
        .selectExpr(
            "feature",
            "threshold",
            "low_rows",
            "posexplode(low_counts) AS (class_no, low_own)",
        )
        .withColumn("own", get(lit(class_sizes), "class_no"))
        .withColumn(
            "gain", expr(f"({child_scores} - {score_sql(f'{num_rows}L', 'own')}) / 2")
        )
        .filter(col("gain") > settings.min_split_gain),
        **{
            f"class_{n}": expr(f"max(if(class_no = {n}, gain, NULL))")
            for n in class_ids
        },
    )
    tie_cutoffs = lit(
        [(max_gains[f"class_{n}"] or 0.0) * (1 - _TIE_TOLERANCE) for n in class_ids]
    )
    best_splits_df = (
        valid_splits_df.filter(col("gain") >= get(tie_cutoffs, "class_no"))
        .groupBy("class_no")
        .agg(expr("min(struct(feature, threshold, gain, low_rows)) AS split"))
    )
    classes_df = train_df.sparkSession.range(0, settings.classes, 1, 1).selectExpr(
        "int(id) AS class_no"
    )
    return classes_df.join(best_splits_df, "class_no", "left").select(
        "class_no", "split.*"
    )


def _cumulative_class_counts(
    train_df: DataFrame, num_classes: int
) -> tuple[DataFrame, list[int]]:
    """Return total and per-class row counts below each ``threshold`` of each ``feature``, plus the class sizes."""
    count_cols = [f"class_{n}" for n in range(num_classes)]
    count_exprs = (
        expr(f"count_if(label = {n}) AS {name}") for n, name in enumerate(count_cols)
    )
    counts_df, class_sizes = materialize_with_metrics(
        train_df.select("label", explode_sparse_entries())
        .groupBy("feature", "value")
        .agg(*count_exprs),
        **{
            name: expr(f"coalesce(sum(if(feature = -1, {name}, 0)), 0)")
            for name in count_cols
        },
    )
    explicit_df = counts_df.filter("feature >= 0")
    implicit_zeros_df = explicit_df.groupBy("feature").agg(
        expr("0D AS value"),
        *(expr(f"{class_sizes[name]}L - sum({name}) AS {name}") for name in count_cols),
    )
    value_counts_df = explicit_df.unionByName(
        implicit_zeros_df.filter(greatest(*count_cols) > 0)
    )
    cumsum_cols = {f"low_{name}": name for name in count_cols}
    cumulative_df = add_running_aggregates(
        value_counts_df, ["feature"], ["value"], sums=cumsum_cols
    ).selectExpr(
        "feature",
        "value AS threshold",
        f"{' + '.join(cumsum_cols)} AS low_rows",
        f"array({', '.join(cumsum_cols)}) AS low_counts",
    )
    return cumulative_df, [class_sizes[name] for name in count_cols]
