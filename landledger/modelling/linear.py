"""Linear models stored as plain tables of weights, which any SQL client can inspect or apply."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.sources.tables import create_literal_df

# Summation order in a distributed fit is nondeterministic. Rounding makes the weights reproducible.
_WEIGHT_DECIMALS = 6
_INTERCEPT = "(intercept)"


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        estimator: LinearRegression | LogisticRegression,
        train_df: DataFrame,
        features: Sequence[str],
    ) -> LinearModel:
        """Fit a model to the ``label`` column. Empty training data yields an all-zero model."""
        if train_df.isEmpty():
            return cls(0.0, dict.fromkeys(features, 0.0))
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        fitted = estimator.fit(assembler.transform(train_df))
        weights = fitted.coefficients.toArray().round(_WEIGHT_DECIMALS).tolist()
        return cls(
            round(fitted.intercept, _WEIGHT_DECIMALS), dict(zip(features, weights))
        )

    @classmethod
    def from_table(cls, weights_df: DataFrame) -> LinearModel:
        """Load a model serialized by `to_table`."""
        weights = dict(weights_df.select("feature", "weight").collect())
        return cls(weights.pop(_INTERCEPT), weights)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as a DataFrame with ``feature`` and ``weight`` columns."""
        terms = [(_INTERCEPT, self.intercept), *self.weights.items()]
        return create_literal_df(spark, terms, "feature string, weight double")

    def score(self) -> Column:
        """Compute the intercept plus the weighted sum of a row's features."""
        terms = (
            F.col(feature) * weight for feature, weight in sorted(self.weights.items())
        )
        return sum(terms, F.lit(self.intercept))
