"""Models of 2010 households, based on home location and household composition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, when

from tripweave.functions.columns import is_true
from tripweave.models.features import (
    Features,
    fit_predict_logistic,
    fit_predict_ridge,
    numbers,
    one_hot,
    piecewise_linear,
)
from tripweave.operators.survey_2010 import aggregate_to_households
from tripweave.operators.zones import StudyArea

SOCIAL_CLASSES = range(1, 9)
HIGHEST_INCOME_CLASS = 9

MEMBER_CONDITIONS = {
    "adults": "age >= 18",
    "seniors": "age >= 65",
    "women": "sex = 'female' AND age >= 18",
    "workers": "employed",
    "students": "studies",
    "licensed": "has_license",
    **{
        f"social_class_{code}": f"socioprofessional_class = {code}"
        for code in SOCIAL_CLASSES
    },
}


def _build_household_profiles(persons: DataFrame) -> DataFrame:
    """Aggregate `LinkedSurvey.persons` to published households, counting the cleaned members in each category."""
    counts = (
        expr(f"count_if(NOT is_incomplete AND {condition}) AS {name}")
        for name, condition in MEMBER_CONDITIONS.items()
    )
    return aggregate_to_households(persons, *counts).filter("is_published")


def _build_composition_features(area: StudyArea) -> Features:
    return (
        one_hot("departement_id", area.departments)
        + piecewise_linear("household_size", (1, 2, 8))
        + piecewise_linear("consumption_units", (1, 5))
        + numbers(
            expr("licensed > 0"),
            expr("workers > 0"),
            *(expr(f"least({name}, 4)") for name in MEMBER_CONDITIONS),
        )
    )


def car_ownership(persons: DataFrame, area: StudyArea) -> DataFrame:
    """Predict the probability that each published household has a car or motorcycle, using logistic regression."""
    income = col("income_class")
    has_valid_income = income.between(0, HIGHEST_INCOME_CLASS)
    features = _build_composition_features(area) + numbers(
        has_valid_income, when(has_valid_income, income)
    )
    households = _build_household_profiles(persons).withColumn(
        "has_vehicle", is_true(col("number_of_vehicles") > 0)
    )
    keep_columns = ["household_id", "has_vehicle"]
    scored = fit_predict_logistic(
        households, keep_columns, col("has_vehicle"), 2, features, ridge=1e-2
    )
    return scored.selectExpr(
        *keep_columns, "is_held_out", "probabilities[1] AS probability"
    )


def impute_income_class(persons: DataFrame, area: StudyArea) -> DataFrame:
    """Impute missing or invalid income classes of published households, using ridge regression."""
    income = col("income_class")
    has_valid_income = is_true(income.between(0, HIGHEST_INCOME_CLASS))
    features = (
        _build_composition_features(area)
        + piecewise_linear("number_of_vehicles", (0, 1, 4))
        + piecewise_linear("number_of_bikes", (0, 6))
    )
    predicted = least(
        greatest(F.round("prediction"), lit(0)), lit(HIGHEST_INCOME_CLASS)
    ).cast("int")
    keep_columns = ["household_id", "income_class"]
    scored = fit_predict_ridge(
        _build_household_profiles(persons),
        keep_columns,
        when(has_valid_income, income),
        HIGHEST_INCOME_CLASS / 2,
        features,
        ridge=1e-2,
    )
    return scored.select(
        *keep_columns,
        (~has_valid_income).alias("is_imputed"),
        "is_held_out",
        predicted.alias("predicted_class"),
        when(has_valid_income, income).otherwise(predicted).alias("final_class"),
    )
