"""Linear models fitted with MLlib and applied as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, lit

# Just enough regularization to keep the fit solvable with collinear features or separable classes.
_L2_PENALTY = 1e-4
_TOLERANCE = 1e-4


def one_hot(column: Column, values: Sequence[object]) -> list[Column]:
    """Return one indicator column per value; unlisted values encode as all zeros."""
    return [column.eqNullSafe(value).cast("double") for value in values]


def assemble_features(
    df: DataFrame, features: Sequence[Column], *extra_columns: Column
) -> DataFrame:
    """Assemble the features into a ``features`` vector column, keeping ``extra_columns``."""
    names = [f"_x{index}" for index in range(len(features))]
    feature_columns = (
        f.cast("double").alias(name) for f, name in zip(features, names, strict=True)
    )
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    return assembler.transform(df.select(*feature_columns, *extra_columns)).drop(*names)


def fit_linear_regression(
    df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit least squares on ``df`` and return an expression that predicts ``label``."""
    return _fit(df, features, label, lit(1), logistic=False, uninformed=0.0)


def fit_logistic_regression(
    df: DataFrame, features: Sequence[Column], label: Column, weight: Column | int = 1
) -> Column:
    """Fit a logistic regression and return an expression for the predicted probability.

    A row may aggregate ``weight`` observations, with ``label`` as the fraction that are positive.
    """
    return _fit(df, features, label, lit(weight), logistic=True, uninformed=0.5)


def _fit(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column,
    logistic: bool,
    uninformed: float,
) -> Column:
    label_and_weight = label.cast("double").alias("label"), weight.cast("double").alias(
        "weight"
    )
    training_df = assemble_features(df, features, *label_and_weight).persist()
    try:
        min_label, max_label = training_df.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            return lit(uninformed if min_label is None else min_label)
        model = GeneralizedLinearRegression(
            family="binomial" if logistic else "gaussian",
            weightCol="weight",
            regParam=_L2_PENALTY,
            tol=_TOLERANCE,
        ).fit(training_df)
    finally:
        training_df.unpersist()
    terms = zip(features, model.coefficients.toArray().tolist(), strict=True)
    score = model.intercept + sum(
        feature.cast("double") * coef for feature, coef in terms
    )
    return 1 / (1 + exp(-score)) if logistic else score
