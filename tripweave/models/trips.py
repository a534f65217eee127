"""Trip-level models: mode choice and distance imputation."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    element_at,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    when,
)

from tripweave.codebooks import MODES_5, MODES_7, PURPOSES
from tripweave.functions import units
from tripweave.functions.columns import array_literal, is_true
from tripweave.models.features import (
    fit_predict_logistic,
    fit_predict_ridge,
    numbers,
    one_hot,
    piecewise_linear,
)
from tripweave.operators.zones import StudyArea

DISTANCE_KNOTS = (50, 400, 1_000, 2_500, 8_000, 100_000)
MINUTE_KNOTS = (1, 5, 10, 20, 45, 120, 360)
AGE_KNOTS = (0, 17, 18, 35, 65, 90)
HOUR_KNOTS = (4, 9, 16, 20, 28)

# Distances outside this range, in metres, are data entry errors and are clipped so they don't distort the fit.
PLAUSIBLE_DISTANCES = (10.0, 300_000.0)
TYPICAL_DISTANCE = 2_000.0


def mode_choice(trips: DataFrame, area: StudyArea) -> DataFrame:
    """Fit a multinomial logit on published `LinkedSurvey.trips` and return every trip's mode probabilities.

    To avoid leakage, it uses only what is known before the choice: no arrival time, duration or other trip's mode.
    """
    owns_vehicle = col("number_of_vehicles") > 0
    features = (
        piecewise_linear(
            log("euclidean_distance"), [math.log(metres) for metres in DISTANCE_KNOTS]
        )
        + piecewise_linear(col("departure_time") / units.HOUR, HOUR_KNOTS)
        + piecewise_linear("age", AGE_KNOTS)
        + piecewise_linear("income_class", (0, 9))
        + piecewise_linear("household_size", (1, 2, 6))
        + one_hot("preceding_purpose", PURPOSES)
        + one_hot("following_purpose", PURPOSES)
        + one_hot("origin_departement_id", area.departments)
        + one_hot("destination_departement_id", area.departments)
        + numbers(
            ~is_true(col("euclidean_distance") > 0),
            expr("sex = 'female'"),
            "employed",
            "has_license",
            "has_pt_subscription",
            owns_vehicle,
            owns_vehicle & col("has_license"),
            col("number_of_bikes") > 0,
        )
    )
    modes = array_literal(list(MODES_5), "array<string>")
    probs = col("probabilities")
    label = array_position(modes, col("mode")) - 1
    return fit_predict_logistic(
        trips, ["trip_id", "mode"], label, len(MODES_5), features, ridge=1e-3
    ).select(
        "trip_id",
        "mode",
        "is_held_out",
        element_at(modes, array_position(probs, array_max(probs)).cast("int")).alias(
            "predicted_mode"
        ),
        *(probs[index].alias(f"p_{mode}") for index, mode in enumerate(MODES_5)),
    )


def impute_distance(trips: DataFrame, area: StudyArea) -> DataFrame:
    """Impute the missing, zero and negative distances of 2018 trips.

    Log distance is regressed on log duration, with one spline per mode. A negative duration is assumed to mean
    that the departure and arrival times were swapped.
    """
    distance = col("euclidean_distance")
    minutes = F.abs(units.trip_duration()) / units.MINUTE
    spline = numbers(lit(1), minutes == 0) + piecewise_linear(
        log(minutes), [math.log(knot) for knot in MINUTE_KNOTS]
    )
    features = (
        spline.per("mode_7", MODES_7)
        + one_hot("origin_departement_id", area.departments)
        + numbers(expr("origin_departement_id = destination_departement_id"))
    )
    min_distance, max_distance = (lit(metres) for metres in PLAUSIBLE_DISTANCES)
    has_valid_distance = is_true(distance > 0)
    label = when(
        has_valid_distance, log(least(greatest(distance, min_distance), max_distance))
    )
    predicted = least(greatest(exp("prediction"), min_distance), max_distance)
    keep_columns = ["src_row", "euclidean_distance"]
    return fit_predict_ridge(
        trips, keep_columns, label, math.log(TYPICAL_DISTANCE), features, ridge=1e-4
    ).select(
        *keep_columns,
        (~has_valid_distance).alias("is_imputed"),
        "is_held_out",
        predicted.alias("predicted_distance"),
        when(has_valid_distance, distance).otherwise(predicted).alias("final_distance"),
    )
