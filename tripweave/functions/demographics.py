"""Person and household attributes. Boolean flags are never null: missing responses evaluate to false."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_add, try_divide, try_subtract, when

from tripweave import codebooks
from tripweave.functions.codes import recode
from tripweave.functions.columns import (
    ColumnOrName,
    as_column,
    bucketize,
    is_true,
    nan_to_null,
)

UNKNOWN_INCOME_CLASS = -1
ADULT_CONSUMER_AGE = 14


def sex(code: ColumnOrName) -> Column:
    return recode(code, codebooks.SEXES)


def age_band(age: ColumnOrName) -> Column:
    return bucketize(age, {"under_18": 18, "18_34": 35, "35_64": 65}, "65_plus")


def is_employed(occupation: ColumnOrName) -> Column:
    return is_true(as_column(occupation).isin(*codebooks.WORKING_OCCUPATIONS))


def is_studying(occupation: ColumnOrName) -> Column:
    return is_true(as_column(occupation).isin(*codebooks.STUDYING_OCCUPATIONS))


def has_license(car_license: ColumnOrName, motorcycle_license: ColumnOrName) -> Column:
    return as_column(car_license).eqNullSafe(1) | as_column(
        motorcycle_license
    ).eqNullSafe(1)


def has_pt_subscription(pass_kind: ColumnOrName) -> Column:
    """Check whether a person has a transit pass. Code 1 means no pass; higher codes are pass types."""
    return is_true(as_column(pass_kind) > 1)


def vehicle_count(cars: ColumnOrName, motorcycles: ColumnOrName) -> Column:
    return try_add(cars, motorcycles)


def income_class(income_band: ColumnOrName) -> Column:
    """Return the zero-based index of the reported income band, or -1 for non-response."""
    is_answered = ~as_column(income_band).isin(*codebooks.UNANSWERED_INCOME_BANDS)
    return when(is_answered, try_subtract(income_band, lit(1))).otherwise(
        UNKNOWN_INCOME_CLASS
    )


def income_per_unit(income: ColumnOrName, units: ColumnOrName) -> Column:
    """Return income per consumption unit. The result is infinite for non-zero income and zero units."""
    income = nan_to_null(income)
    units = F.round(units, 1)
    return when(units == 0, nan_to_null(income * float("inf"))).otherwise(
        try_divide(income, units)
    )


def income_bucket(income: ColumnOrName) -> Column:
    """Map income per unit to a bucket from 0 to 10. Upper bounds are inclusive; null maps to the top bucket."""
    income = as_column(income)
    first_bound, *remaining_bounds = codebooks.INCOME_BOUNDS
    bucket = when(income <= first_bound, 0)
    for index, bound in enumerate(remaining_bounds, start=1):
        bucket = bucket.when(income <= bound, index)
    return bucket.otherwise(len(codebooks.INCOME_BOUNDS))


def consumption_units(age: ColumnOrName) -> Column:
    """Sum a household's consumption units using the OECD-modified scale (Hagenaars, de Vos and Zaidi, 1994).

    The oldest member has weight 1. Other members have weight 0.5 if aged 14 or over and 0.3 otherwise. Weights are
    summed as integer tenths to avoid floating-point error.
    """
    weight_tenths = when(as_column(age) >= ADULT_CONSUMER_AGE, 5).otherwise(3)
    return (F.sum(weight_tenths) - F.max(weight_tenths) + 10) / 10.0
