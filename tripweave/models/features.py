"""Build feature vectors from column expressions and train linear models on them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    nvl,
)

from tripweave.functions.columns import (
    ColumnOrName,
    as_column,
    array_literal,
    map_lookup,
    fill_null,
)
from tripweave.session import checkpointed

# One household in five, with all its persons and trips, is held out for model evaluation.
HOLDOUT_FOLDS = 5
PRIOR_WEIGHT = 1e-3


@dataclass(frozen=True)
class Features:
    """An array column of `size` non-null features. Sizes are known up front, so no indexing pass is needed."""

    values: Column
    size: int

    def __add__(self, other: "Features") -> "Features":
        return Features(concat(self.values, other.values), self.size + other.size)

    def per(self, column: ColumnOrName, categories: Sequence[str]) -> "Features":
        """Build interaction terms with a categorical column, whose values must all be in `categories`."""
        index = (
            array_position(
                array_literal(list(categories), "array<string>"), as_column(column)
            ).cast("int")
            - 1
        )
        size = self.size * len(categories)
        offset = self.size * index
        zero = lit(0.0)
        padded = concat(
            array_repeat(zero, offset),
            self.values,
            array_repeat(zero, size - self.size - offset),
        )
        return Features(padded, size)


def numbers(*columns: ColumnOrName) -> Features:
    """Cast numeric and boolean columns to double features, filling nulls with 0."""
    return Features(
        array(
            *(fill_null(as_column(column).cast("double"), 0.0) for column in columns)
        ),
        len(columns),
    )


def one_hot(column: ColumnOrName, categories: Sequence) -> Features:
    """One-hot encode a column. Values outside `categories` are encoded as all zeros."""
    encodings = {
        str(category): [float(category == other) for other in categories]
        for category in categories
    }
    indicators = map_lookup(
        as_column(column).cast("string"), encodings, "array<double>"
    )
    return Features(
        nvl(indicators, array_literal([0.0] * len(categories), "array<double>")),
        len(categories),
    )


def piecewise_linear(column: ColumnOrName, knots: Sequence[float]) -> Features:
    """Build a linear spline basis, clipped at the outer knots to limit outliers. Null maps to the lowest knot."""
    value = as_column(column).cast("double")
    ramps = (
        least(greatest((value - low) / (high - low), lit(0.0)), lit(1.0))
        for low, high in zip(knots, knots[1:])
    )
    return Features(array(*ramps), len(knots) - 1)


def is_held_out() -> Column:
    return col("survey_household_id") % HOLDOUT_FOLDS == 0


def _build_examples(
    df: DataFrame, keep_columns: Sequence[str], label: Column, features: Features
) -> DataFrame:
    columns = {
        "is_held_out": is_held_out(),
        "label": label.cast("double"),
        "features": array_to_vector(features.values),
    }
    return checkpointed(df.withColumns(columns).select(*keep_columns, *columns))


def _build_training_set(
    examples: DataFrame, num_features: int, prior_labels: Sequence[float]
) -> DataFrame:
    """Return the labelled non-holdout examples, plus a weak prior so a model can be fitted even if there are none."""
    prior = examples.sparkSession.range(1, numPartitions=1).select(
        explode(array_literal(list(prior_labels), "array<double>")).alias("label"),
        array_to_vector(array_repeat(lit(0.0), num_features)).alias("features"),
        lit(PRIOR_WEIGHT).alias("weight"),
    )
    observed = examples.filter("NOT is_held_out AND label IS NOT NULL").selectExpr(
        "label", "features", "1D AS weight"
    )
    return observed.union(prior)


def fit_predict_logistic(
    df: DataFrame,
    keep_columns: Sequence[str],
    label: Column,
    num_classes: int,
    features: Features,
    ridge: float,
) -> DataFrame:
    """Fit a logistic regression on a zero-based `label` and return every row's class `probabilities`."""
    examples = _build_examples(df, keep_columns, label, features)
    estimator = LogisticRegression(
        weightCol="weight", regParam=ridge, maxIter=40, tol=1e-3
    )
    scored = estimator.fit(
        _build_training_set(examples, features.size, range(num_classes))
    ).transform(examples)
    return scored.select(
        *keep_columns,
        "is_held_out",
        vector_to_array(col("probability")).alias("probabilities")
    )


def fit_predict_ridge(
    df: DataFrame,
    keep_columns: Sequence[str],
    label: Column,
    prior_mean: float,
    features: Features,
    ridge: float,
) -> DataFrame:
    """Fit a ridge regression in one pass and score every row. With no labels, the `prediction` is `prior_mean`."""
    examples = _build_examples(df, keep_columns, label, features)
    estimator = LinearRegression(weightCol="weight", regParam=ridge, solver="normal")
    model = estimator.fit(
        _build_training_set(examples, features.size, [prior_mean - 1, prior_mean + 1])
    )
    return model.transform(examples).select(*keep_columns, "is_held_out", "prediction")
