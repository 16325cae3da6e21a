"""Fit a Spark ML logistic regression and return it as a plain column expression."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_ITERATIONS = 30
_TOLERANCE = 1e-4


def fit_probability(
    training: DataFrame, label_col: str, regularization: float, otherwise: Column
) -> Column:
    """Fit on the `features` array and return the probability that boolean `label_col` is true.

    Returns `otherwise` if the training data does not contain both classes.
    """
    if training.select(label_col).distinct().count() < 2:
        return otherwise
    features = F.col("features")
    examples = training.select(
        array_to_vector(features).alias("features"),
        F.col(label_col).cast("double").alias("label"),
    )
    estimator = LogisticRegression(
        regParam=regularization, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
    )
    model = estimator.fit(examples)
    weights = enumerate(model.coefficients.toArray().tolist())
    margin = sum(
        (features[i] * weight for i, weight in weights), F.lit(model.intercept)
    )
    return 1 / (1 + F.exp(-margin))
