"""Additive models over categorical factors: one effect per level, shrunk towards zero.

Rows with identical factor values are aggregated into one weighted cell before fitting. This gives the same fit
as the raw rows, and the number of cells depends on factor cardinality rather than the number of flights. Unseen
levels have no effect, so every row gets a finite prediction.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    get,
    lit,
    split,
    try_divide,
)

from flightlens.workspace import checkpoint_and_aggregate

_MAX_VOCAB_SIZE = 2**31 - 1


def _factor_levels(factors: Sequence[str]) -> Column:
    """Build an array of a row's factor levels, such as `origin=ORD`. Null is treated as a separate level."""
    return array(
        *(concat_ws("=", lit(factor), col(factor).cast("string")) for factor in factors)
    )


def _fit_encoder(cells: DataFrame) -> CountVectorizerModel:
    return CountVectorizer(
        inputCol="levels", outputCol="features", vocabSize=_MAX_VOCAB_SIZE
    ).fit(cells)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model. With empty or single-class training data, it has no `regression` and predicts a constant."""

    factors: Sequence[str]
    cells: DataFrame
    prediction: Column
    encoder: CountVectorizerModel | None = None
    regression: Model | None = None

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add predictions to `df` as `output_col`. The input must contain the factor columns."""
        scored = df
        if self.regression:
            encoded = self.encoder.transform(
                df.withColumn("levels", _factor_levels(self.factors))
            )
            scored = self.regression.transform(encoded)
        return scored.select(*df.columns, self.prediction.alias(output_col))

    def effects(self) -> DataFrame:
        """Return the `flight_count` and fitted `effect` for each `factor` and `code` seen in training."""
        levels = self.encoder.vocabulary if self.regression else []
        effects = self.regression.coefficients.toArray() if self.regression else []
        effects_table = pa.table(
            {
                "level": pa.array(levels, pa.string()),
                "effect": pa.array(effects, pa.float64()),
            }
        )
        by_level = self.cells.select(
            explode("levels").alias("level"), "weight"
        ).groupBy("level")
        parts = split("level", "=", 2)
        return (
            by_level.agg(F.sum("weight").alias("flight_count"))
            .join(self.cells.sparkSession.createDataFrame(effects_table), "level")
            .select(
                parts[0].alias("factor"),
                get(parts, 1).alias("code"),
                "flight_count",
                "effect",
            )
        )


def fit_ridge_model(
    df: DataFrame,
    factors: Sequence[str],
    target: Column,
    penalty: float,
    weight: Column | None = None,
) -> AdditiveModel:
    """Fit a ridge regression that predicts `target` as its overall mean plus the effects of a row's levels.

    The effects minimize the squared errors plus `penalty` times the squared effects. The penalty is applied by
    adding `penalty` pseudo-observations per level at the mean, so unregularized least squares solves exactly
    this objective regardless of the solver's internal scaling.
    """
    weight = lit(1) if weight is None else weight
    cells = df.groupBy(*factors).agg(
        F.sum(weight).alias("weight"), F.sum(weight * target).alias("total")
    )
    cells, mean = checkpoint_and_aggregate(
        cells.select(_factor_levels(factors).alias("levels"), "weight", "total"),
        try_divide(F.sum("total"), F.sum("weight")),
    )
    if mean is None:
        return AdditiveModel(factors, cells, lit(0.0))

    observed = cells.select(
        "levels", "weight", (col("total") / col("weight") - mean).alias("label")
    )
    priors = cells.select(explode("levels").alias("level")).distinct()
    priors = priors.select(array("level"), lit(float(penalty)), lit(0.0))
    encoder = _fit_encoder(cells)
    solver = LinearRegression(
        weightCol="weight", fitIntercept=False, maxIter=1000, tol=1e-12
    )
    regression = solver.fit(encoder.transform(observed.union(priors)))
    return AdditiveModel(factors, cells, col("prediction") + mean, encoder, regression)


def fit_logistic_model(
    df: DataFrame, factors: Sequence[str], outcome: Column, penalty: float
) -> AdditiveModel:
    """Fit a logistic regression for the probability of `outcome`, with a normal prior of precision `penalty`."""
    cells = df.groupBy(*factors, outcome.cast("double").alias("label")).agg(
        count("*").alias("weight")
    )
    cells, row_count, positive_rate = checkpoint_and_aggregate(
        cells.select(_factor_levels(factors).alias("levels"), "weight", "label"),
        F.sum("weight"),
        try_divide(F.sum(col("weight") * col("label")), F.sum("weight")),
    )
    if positive_rate in (None, 0.0, 1.0):
        return AdditiveModel(factors, cells, lit(positive_rate or 0.0))

    encoder = _fit_encoder(cells)
    solver = LogisticRegression(
        weightCol="weight",
        regParam=penalty / row_count,
        standardization=False,
        tol=1e-4,
    )
    regression = solver.fit(encoder.transform(cells))
    return AdditiveModel(
        factors, cells, vector_to_array("probability")[1], encoder, regression
    )
