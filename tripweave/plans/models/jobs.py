"""Jobs that fit models to the surveys. Predictive jobs flag holdout households with `is_held_out`."""

from pyspark.sql import DataFrame, SparkSession

from tripweave.models import day_types, gravity, households, matching, segments, trips
from tripweave.operators import checks
from tripweave.operators.survey_2010 import LinkedSurvey
from tripweave.plans.inputs import Inputs
from tripweave.schemas import PERSON_KEY
from tripweave.settings import DEFAULT_SETTINGS, Settings


def mode_choice_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict mode probabilities for each published 2010 trip from trip, person and household features."""
    inputs = Inputs(spark, data_dir, settings)
    return trips.mode_choice(
        LinkedSurvey(inputs.raw_2010, inputs.area, wide_trips=True).published_trips,
        inputs.area,
    )


def car_ownership_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict motor vehicle ownership probability per published 2010 household from location, income and members."""
    inputs = Inputs(spark, data_dir, settings)
    return households.car_ownership(inputs.numbered_2010.persons, inputs.area)


def impute_income_class(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each published 2010 household's income class, imputing it where no valid value was reported."""
    inputs = Inputs(spark, data_dir, settings)
    return households.impute_income_class(inputs.numbered_2010.persons, inputs.area)


def impute_trip_distance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each published 2018 trip's distance, imputing it from duration where no valid value was reported."""
    inputs = Inputs(spark, data_dir, settings)
    imputed = trips.impute_distance(inputs.study_trips_2018, inputs.area)
    final_distances = imputed.selectExpr(
        "src_row", "final_distance AS euclidean_distance"
    )
    checks.require_no_violations(
        checks.missing_distances(final_distances), "Trips still without a distance"
    )
    return imputed


def gravity_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a gravity model per mode, relating 2010 flows between communes to commune trip volumes and distance."""
    inputs = Inputs(spark, data_dir, settings)
    return gravity.fit_gravity(
        gravity.compute_log_flows(inputs.unnumbered_2010.published_trips, inputs.zones)
    )


def traveller_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster the 2010 travellers into six segments by their mix of modes and trip purposes."""
    return segments.traveller_segments(
        Inputs(spark, data_dir, settings).person_numbered_2010.published_trips,
        seed=settings.seed,
    )


def day_sequence_typology(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each published 2010 person a day type, along with that type's representative observed diary."""
    survey = Inputs(spark, data_dir, settings).person_numbered_2010
    return day_types.day_sequence_typology(
        survey.published_trips, survey.homebound_persons, seed=settings.seed
    )


def match_survey_persons(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Impute published 2018 persons' demographics from the same-department 2010 donor with the most similar travel."""
    inputs = Inputs(spark, data_dir, settings)
    donor_trips = inputs.person_numbered_2010.published_trips
    person_columns = (*PERSON_KEY, *matching.DONOR_COLUMNS)
    return matching.match_persons(
        inputs.published_trips_2018, donor_trips, settings.seed, person_columns
    )
