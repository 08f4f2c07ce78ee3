"""Save and load a fitted MLlib regression and its learned constants."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, lit

from jobmart.sources.files import JsonRecord

# Just enough regularisation to keep the fit stable when features are constant or collinear.
_RIDGE_PENALTY = 1e-4


class StoredModel:
    """A model persisted in a folder, so that fitting and scoring can run as separate jobs."""

    def __init__(self, spark: SparkSession, folder: str):
        self._record = JsonRecord(spark.sparkContext, f"{folder}/model.json")
        self._folder = folder

    def fit(
        self,
        df: DataFrame,
        features: Mapping[str, Column],
        label: Column,
        logistic: bool = False,
    ) -> None:
        """Fit and save a linear or logistic regression. With empty input, it always scores 0."""
        feature_vector = array_to_vector(
            array(*features.values()).cast("array<double>")
        )
        training = (
            df.select(feature_vector, label.cast("double"))
            .toDF("features", "label")
            .persist()
        )
        try:
            has_rows = training.count() > 0
            if has_rows:
                estimator = (
                    LogisticRegression(tol=1e-4) if logistic else LinearRegression()
                )
                model = estimator.setRegParam(_RIDGE_PENALTY).fit(training)
                model.write().overwrite().save(f"{self._folder}/regression")
        finally:
            training.unpersist()
        self._record.update(
            features=list(features) if has_rows else [], logistic=logistic
        )

    def score(self, features: Mapping[str, Column]) -> Column:
        """Return the saved regression as a column expression (log odds for a logistic model)."""
        feature_names = self.recall("features")
        if not feature_names:
            return lit(0.0)
        model_class = (
            LogisticRegressionModel
            if self.recall("logistic")
            else LinearRegressionModel
        )
        model = model_class.load(f"{self._folder}/regression")
        terms = (
            features[name] * float(weight)
            for name, weight in zip(feature_names, model.coefficients)
        )
        return sum(terms, lit(model.intercept))

    def remember(self, **constants: Any) -> None:
        """Save learned constants to the model metadata."""
        self._record.update(**constants)

    def recall(self, name: str) -> Any:
        """Load a constant from the model metadata."""
        metadata = self._record.read()
        if name not in metadata:
            raise FileNotFoundError(
                f"no model with {name!r} has been fitted in {self._folder}"
            )
        return metadata[name]
