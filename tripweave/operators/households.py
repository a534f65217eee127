"""Income, vehicle ownership, shared car trips and stratified sampling for 2010 households."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    lit,
    min_by,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tripweave.functions import demographics, units
from tripweave.functions.aggregates import or_all, row_count, weighted_mean
from tripweave.functions.columns import alias_columns, fill_null
from tripweave.operators.checks import require_columns
from tripweave.operators.skew import skew_join
from tripweave.operators.survey_2010 import Survey2010
from tripweave.session import checkpointed

# Sampling splits households into 2**16 hash ranges and sorts only within the ranges that the sample needs.
SAMPLE_RANGE_BITS = 16


def assign_income_buckets(households: DataFrame) -> DataFrame:
    """Bucket households by income per consumption unit, which is comparable across household sizes."""
    incomes = require_columns(
        households, ["household_id", "household_income", "consumption_units"]
    )
    income_per_unit = demographics.income_per_unit(
        "household_income", "consumption_units"
    )
    normalised = incomes.select(
        "household_id", income_per_unit.alias("income_per_unit")
    )
    return normalised.withColumn(
        "income_bucket", demographics.income_bucket("income_per_unit")
    )


def summarise_vehicle_ownership(households: DataFrame) -> DataFrame:
    """Compute weighted vehicle and bike ownership by department and income class, with subtotals."""
    dimensions = {
        "departement_id": fill_null("departement_id", "unknown"),
        "income_class": col("income_class").cast("string"),
    }
    metrics = {
        "households": row_count(),
        "total_weight": F.sum("household_weight"),
        "vehicles_per_household": weighted_mean(
            "number_of_vehicles", "household_weight"
        ),
        "bikes_per_household": weighted_mean("number_of_bikes", "household_weight"),
        "motorised_percentage": weighted_mean(
            expr("if(number_of_vehicles > 0, 100, 0)"), "household_weight"
        ),
    }
    return (
        households.filter("household_weight > 0")
        .withColumns(dimensions)
        .rollup(*dimensions)
        .agg(*alias_columns(metrics))
        .select(*map(or_all, dimensions), *metrics)
    )


def shared_car_trips(trips: DataFrame, tolerance: int = 10 * units.MINUTE) -> DataFrame:
    """Match each passenger trip to another household member's driver trip, by origin commune and nearest departure.

    For each household, commune and departure time, only the lowest trip ids of two distinct drivers can match,
    since at most one of those drivers is the passenger. Times are whole minutes, so the number of candidates
    per passenger is bounded regardless of household size.
    """
    join_keys = ["household_id", "origin_commune_id"]
    required_cols = [
        *join_keys,
        "trip_id",
        "person_id",
        "survey_person_id",
        "mode",
        "departure_time",
    ]
    trips = checkpointed(
        trips.filter("mode IN ('car', 'car_passenger')").select(*required_cols)
    )
    time_bin = floor(col("departure_time") / tolerance)
    departure_window = Window.partitionBy(*join_keys, "departure_time").orderBy(
        "driver_trip_id"
    )
    driver_trips = (
        trips.filter("mode = 'car' AND origin_commune_id IS NOT NULL")
        .groupBy(*join_keys, "departure_time", col("survey_person_id").alias("member"))
        .agg(
            F.min("trip_id").alias("driver_trip_id"),
            min_by("person_id", "trip_id").alias("driver_person_id"),
        )
        .withColumn("choice", row_number().over(departure_window))
        .filter("choice <= 2")
        .withColumn("slot", time_bin)
        .withColumnRenamed("departure_time", "leaves")
    )
    passenger_trips = trips.filter("mode = 'car_passenger'").withColumn(
        "slot", explode(sequence(time_bin - 1, time_bin + 1))
    )
    gap = F.abs(col("leaves") - col("departure_time"))
    candidate = when(
        (gap <= tolerance) & (col("member") != col("survey_person_id")),
        struct(gap.alias("gap_seconds"), "driver_trip_id", "driver_person_id"),
    )
    return (
        skew_join(passenger_trips, driver_trips, [*join_keys, "slot"], "left")
        .groupBy("trip_id", "household_id")
        .agg(F.min(candidate).alias("best"))
        .select(
            "trip_id",
            "household_id",
            "best.driver_trip_id",
            "best.driver_person_id",
            "best.gap_seconds",
        )
    )


def sample_households(households: DataFrame, rate: float, seed: int) -> DataFrame:
    """Sample a fraction `rate` of each department's households, rounding the count up, and rescale their weights.

    Households with the lowest hash of seed and id are selected, so row order and partitioning have no effect.
    """
    if not 0 < rate <= 1:
        raise ValueError(f"The sampling rate must be above 0 and at most 1, not {rate}")
    fraction = Fraction(rate).limit_denominator(10**12)
    sample_hash = xxhash64(lit(seed), "household_id")
    hashed_households = households.select(
        fill_null("departement_id", "unknown").alias("departement_id"),
        "household_id",
        "household_weight",
        sample_hash.alias("ticket"),
        shiftright(sample_hash, 64 - SAMPLE_RANGE_BITS).alias("ticket_range"),
    )
    range_keys = ["departement_id", "ticket_range"]
    stratum_window = Window.partitionBy("departement_id")
    # Use integer arithmetic, because 100 * 0.07 in floating point would be rounded up to 8.
    scaled_count_sql = f"cast(stratum_households AS decimal(20)) * {fraction.numerator}"
    sample_size = expr(
        f"({scaled_count_sql} + {fraction.denominator - 1}) div {fraction.denominator}"
    )
    sampled_ranges = (
        hashed_households.groupBy(*range_keys)
        .count()
        .select(
            *range_keys,
            F.sum("count").over(stratum_window).alias("stratum_households"),
            (
                F.sum("count").over(stratum_window.orderBy("ticket_range"))
                - col("count")
            ).alias("ahead"),
        )
        .filter(col("ahead") < sample_size)
    )
    rank = col("ahead") + row_number().over(
        Window.partitionBy(*range_keys).orderBy("ticket", "household_id")
    )
    expansion_factor = col("stratum_households") / sample_size
    return (
        skew_join(hashed_households, sampled_ranges, range_keys)
        .select(
            "departement_id",
            rank.alias("draw_no"),
            "stratum_households",
            expansion_factor.alias("expansion"),
            "household_id",
            (col("household_weight") * expansion_factor).alias("sample_weight"),
        )
        .filter(col("draw_no") <= sample_size)
    )


def build_sampled_survey(
    survey: Survey2010, sampled_households: DataFrame
) -> Survey2010:
    """Filter households, persons and trips to the sampled households, adding the `expansion` factor for weights."""
    expansion_factors = sampled_households.select("household_id", "expansion")
    return Survey2010._make(
        skew_join(table, expansion_factors, ["household_id"]).select(
            *table.columns, "expansion"
        )
        for table in survey
    )
