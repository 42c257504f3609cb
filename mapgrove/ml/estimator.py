"""Boosted trees as a ``pyspark.ml`` estimator, for use in a ``Pipeline`` or a ``CrossValidator``.

Unlike ``GBTClassifier``, it supports multiclass classification, a minimum split gain and a minimum child weight.
"""

from __future__ import annotations

from dataclasses import asdict
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
    HasRawPredictionCol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, expr, struct

from mapgrove.ml.boosting import bin_examples, train
from mapgrove.ml.ensemble import Ensemble
from mapgrove.ml.scoring import with_multiclass_predictions, with_margins
from mapgrove.ml.settings import BoostingSettings
from mapgrove.sources.tables import SCHEMAS

_DEFAULTS = asdict(BoostingSettings())


class _BoostingParams(
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
    HasRawPredictionCol,
):
    classes = Param(
        Params._dummy(),
        "classes",
        "number of classes; labels count from 0",
        TypeConverters.toInt,
    )
    rounds = Param(
        Params._dummy(), "rounds", "number of boosting rounds", TypeConverters.toInt
    )
    learning_rate = Param(
        Params._dummy(), "learning_rate", "factor on every leaf", TypeConverters.toFloat
    )
    max_depth = Param(
        Params._dummy(), "max_depth", "most splits on a path", TypeConverters.toInt
    )
    colsample_bytree = Param(
        Params._dummy(),
        "colsample_bytree",
        "a tree's share of features",
        TypeConverters.toFloat,
    )
    min_split_gain = Param(
        Params._dummy(),
        "min_split_gain",
        "gain that a split must exceed",
        TypeConverters.toFloat,
    )
    min_child_weight = Param(
        Params._dummy(),
        "min_child_weight",
        "a child's least hessian sum",
        TypeConverters.toFloat,
    )
    l2 = Param(
        Params._dummy(), "l2", "L2 penalty on the leaves", TypeConverters.toFloat
    )
    seed = Param(
        Params._dummy(),
        "seed",
        "seed for the choice of each tree's features",
        TypeConverters.toInt,
    )

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._setDefault(**_DEFAULTS)
        self._set(**params)

    def _feature_array(self, dataset: DataFrame) -> Column:
        column = self.getFeaturesCol()
        is_vector = isinstance(dataset.schema[column].dataType, VectorUDT)
        return (
            vector_to_array(col(column))
            if is_vector
            else col(column).cast("array<double>")
        ).alias("features")


class BoostedTreesClassifier(
    _BoostingParams, Estimator, DefaultParamsReadable, DefaultParamsWritable
):
    """Gradient-boosted tree classifier.

    Accepts the ``BoostingSettings`` fields and the standard column params. Features can be ML vectors or arrays.
    """

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        train_df = dataset.select(
            col(self.getLabelCol()).alias("label"), self._feature_array(dataset)
        )
        first_row = train_df.select(array_size("features")).first()
        if first_row is None:
            raise ValueError("There are no examples to train on.")
        binned_data = bin_examples(train_df, first_row[0])
        settings = BoostingSettings(
            **{name: self.getOrDefault(name) for name in _DEFAULTS}
        )
        return self._copyValues(
            BoostedTreesModel(train(binned_data, settings), width=binned_data.width)
        )


class BoostedTreesModel(_BoostingParams, Model, MLReadable, MLWritable):
    """Fitted model that adds raw prediction (margins), probability and predicted class columns."""

    width = Param(Params._dummy(), "width", "number of features", TypeConverters.toInt)

    def __init__(self, ensemble: Ensemble | None = None, **params: Any) -> None:
        super().__init__(**params)
        self.ensemble = ensemble

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        num_classes = self.ensemble.classes
        input_df = dataset.select(
            struct("*").alias("row"), self._feature_array(dataset)
        )
        trees_df = self.ensemble.to_table(dataset.sparkSession, self.uid)
        scored_df = with_margins(
            input_df, trees_df, self.getOrDefault(self.width), num_classes
        )
        if num_classes == 2:
            scored_df = scored_df.withColumn("margins", expr("array(0D, margins[0])"))
        return with_multiclass_predictions(scored_df, num_classes).select(
            "row.*",
            array_to_vector(col("margins")).alias(self.getRawPredictionCol()),
            array_to_vector(col("probabilities")).alias(self.getProbabilityCol()),
            col("prediction").cast("double").alias(self.getPredictionCol()),
        )


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.ensemble.to_table(
            self.sparkSession, self.instance.uid
        ).write.parquet(f"{path}/trees")


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> BoostedTreesModel:
        model = super().load(path)
        trees_df = self.sparkSession.read.schema(SCHEMAS["model_trees"]).parquet(
            f"{path}/trees"
        )
        model.ensemble = Ensemble.from_table(trees_df, model.getOrDefault("classes"))
        return model


def fit_binary(
    train_df: DataFrame,
    learning_rate: float = 0.05,
    max_depth: int = 6,
    colsample_bytree: float = 1.0,
    n_estimators: int = 100,
) -> BoostedTreesModel:
    """Fit boosted trees with logistic loss on the ``label`` and ``features`` columns."""
    return BoostedTreesClassifier(
        learning_rate=learning_rate,
        max_depth=max_depth,
        colsample_bytree=colsample_bytree,
        rounds=n_estimators,
    ).fit(train_df)


def fit_multiclass(
    train_df: DataFrame,
    num_classes: int = 10,
    num_rounds: int = 10,
    learning_rate: float = 0.2,
    min_split_gain: float = 4,
    min_child_weight: float = 6,
) -> BoostedTreesModel:
    """Fit boosted trees with softmax loss on the ``label`` and ``features`` columns."""
    return BoostedTreesClassifier(
        classes=num_classes,
        rounds=num_rounds,
        learning_rate=learning_rate,
        min_split_gain=min_split_gain,
        min_child_weight=min_child_weight,
    ).fit(train_df)


def predict(model: BoostedTreesModel, df: DataFrame) -> DataFrame:
    """Add only the predicted class column."""
    return model.transform(df).drop(
        model.getRawPredictionCol(), model.getProbabilityCol()
    )


def predict_proba(model: BoostedTreesModel, df: DataFrame) -> DataFrame:
    """Add ``probabilities``, an array with one value per class."""
    probabilities = vector_to_array(col(model.getProbabilityCol()))
    return model.transform(df).select(*df.columns, probabilities.alias("probabilities"))
