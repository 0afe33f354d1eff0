"""Fit a generalized linear model on historical rows and score new ones.

Both solvers are exact and take few passes over the data, so the same input gives the same scores
however it is partitioned.
"""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwatch.session import cached, materialize


def log_scale(value: Column | str) -> Column:
    """Return ``ln(1 + value)``, treating nulls and negative values as zero."""
    return F.log1p(F.greatest(value, F.lit(0)))


def with_probability(
    examples: DataFrame,
    features: Sequence[Column],
    label: str,
    train: Column,
    score: Column,
) -> DataFrame:
    """Fit on the ``train`` rows and return the ``score`` rows with the ``probability`` of ``label``."""
    estimator = GeneralizedLinearRegression(family="binomial", regParam=0.01, tol=1e-4)
    return _fit_predict(
        estimator, examples, features, F.col(label), train, score, "probability"
    )


def with_estimate(
    examples: DataFrame,
    features: Sequence[Column],
    target: Column,
    train: Column,
    score: Column,
) -> DataFrame:
    """Fit on the ``train`` rows and return the ``score`` rows with an ``estimate`` of ``target``."""
    estimator = GeneralizedLinearRegression(family="gaussian", regParam=0.05)
    return _fit_predict(estimator, examples, features, target, train, score, "estimate")


def _fit_predict(
    estimator: GeneralizedLinearRegression,
    examples: DataFrame,
    features: Sequence[Column],
    target: Column,
    train: Column,
    score: Column,
    output_column: str,
) -> DataFrame:
    feature_columns = {
        f"feature_{i}": feature.cast("double") for i, feature in enumerate(features)
    }
    prepared = materialize(
        examples.withColumns({**feature_columns, "label": target.cast("double")})
    )
    vectors = VectorAssembler(
        inputCols=list(feature_columns), outputCol="features"
    ).transform(prepared)
    with cached(vectors.filter(train).select("features", "label")) as training:
        min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            # Predict a constant when the training set is empty or all labels are equal.
            scored = vectors.filter(score).withColumn(
                "prediction", F.lit(min_label or 0.0)
            )
        else:
            scored = estimator.fit(training).transform(vectors.filter(score))
    return scored.select(*examples.columns, F.col("prediction").alias(output_column))
