"""Jobs that each write one cleaned or published 2018 table directly from the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tripweave.operators import survey_2018
from tripweave.operators.checks import require_columns
from tripweave.plans.inputs import Inputs
from tripweave.plans.outputs import Outputs
from tripweave.schemas import CLEANED_2018, PUBLISHED_2018
from tripweave.settings import DEFAULT_SETTINGS, Settings


def clean_2018_persons(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the persons derived from trips, numbered by first appearance, dropping those with a missing trip time."""
    inputs = Inputs(spark, data_dir, settings)
    outputs = Outputs(spark, settings)
    outputs.quarantine(
        2018, "trips", inputs.table("raw18_trips"), survey_2018.RAW_TRIP_KEY
    )
    persons = survey_2018.number_persons(inputs.trips_2018).persons
    outputs.report_dropped(2018, persons)
    return outputs.write(
        "2018/cleaned/persons",
        persons.filter("NOT is_incomplete").select(*CLEANED_2018["persons"]),
    )


def clean_2018_trips(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the cleaned persons' trips, with standardised keys, departments, modes and units (metres, seconds)."""
    inputs = Inputs(spark, data_dir, settings)
    outputs = Outputs(spark, settings)
    outputs.quarantine(
        2018, "trips", inputs.table("raw18_trips"), survey_2018.RAW_TRIP_KEY
    )
    trips = survey_2018.filter_by_persons(
        inputs.trips_2018, inputs.cleaned_persons_2018
    )
    return outputs.write("2018/cleaned/trips", trips.select(*CLEANED_2018["trips"]))


def clean_2018_legs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the cleaned persons' legs, with their transport codes mapped to modes."""
    inputs = Inputs(spark, data_dir, settings)
    outputs = Outputs(spark, settings)
    outputs.quarantine(
        2018, "legs", inputs.table("raw18_legs"), survey_2018.RAW_TRIP_KEY
    )
    legs = survey_2018.filter_by_persons(inputs.legs_2018, inputs.cleaned_persons_2018)
    return outputs.write("2018/cleaned/legs", legs.select(*CLEANED_2018["legs"]))


def filter_2018_persons(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the cleaned persons who live in the study area and make all their trips inside it."""
    persons = Inputs(spark, data_dir, settings).published_persons_2018
    return Outputs(spark, settings).write(
        "2018/published/persons", require_columns(persons, PUBLISHED_2018["persons"])
    )


def filter_2018_trips(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the trips of the published persons, and report trips with a missing distance."""
    trips = Inputs(spark, data_dir, settings).published_trips_2018
    return Outputs(spark, settings).publish_trips(
        2018, require_columns(trips, PUBLISHED_2018["trips"])
    )


def filter_2018_legs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the legs of the published persons, including legs with no matching trip."""
    inputs = Inputs(spark, data_dir, settings)
    legs = survey_2018.filter_by_persons(
        inputs.legs_2018, inputs.published_persons_2018
    )
    return Outputs(spark, settings).write(
        "2018/published/legs", require_columns(legs, PUBLISHED_2018["legs"])
    )
