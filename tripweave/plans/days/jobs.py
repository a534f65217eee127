"""Jobs that analyse daily activity in the 2010 survey."""

from pyspark.sql import DataFrame, SparkSession

from tripweave.operators import activities
from tripweave.plans.inputs import Inputs
from tripweave.plans.outputs import Outputs
from tripweave.settings import DEFAULT_SETTINGS, Settings
from tripweave.sources.day_plans import export_plans


def detailed_purposes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Decode each raw trip's purposes with the detailed codebook, and flag whether the short codes agree."""
    return activities.decode_detailed_purposes(
        Inputs(spark, data_dir, settings).table("raw10_trips")
    )


def trip_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute daily trips, minutes and kilometres per person by department and status, including non-travellers."""
    survey = Inputs(spark, data_dir, settings).unnumbered_2010
    return activities.trip_rates(survey.published_trips, survey.homebound_persons)


def home_tours(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each person's home-based tours, with their main purpose and main mode."""
    return activities.home_tours(
        Inputs(spark, data_dir, settings).person_numbered_2010.published_trips
    )


def stranded_vehicles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the tours that leave home by car or bike, with the vehicle's last location if they end without it."""
    return activities.stranded_vehicles(
        Inputs(spark, data_dir, settings).numbered_2010.published_trips
    )


def activity_patterns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count persons by daily activity chain."""
    survey = Inputs(spark, data_dir, settings).unnumbered_2010
    return activities.activity_patterns(
        survey.published_trips, survey.homebound_persons
    )


def presence_by_hour(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the population present at each hour of the day, by department and activity."""
    survey = Inputs(spark, data_dir, settings).unnumbered_2010
    return activities.presence_by_hour(survey.published_trips, survey.homebound_persons)


def export_day_plans(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export each published person's day as an XML plan for a traffic simulation, and return the exported data."""
    inputs = Inputs(spark, data_dir, settings)
    survey = inputs.person_numbered_2010
    communes = inputs.table("raw_zones").selectExpr("depcom AS commune_id")
    planned_activities = activities.build_planned_activities(
        survey.published_trips,
        survey.homebound_persons,
        communes,
        may_be_skewed=survey.is_skewed,
    )
    return export_plans(
        planned_activities, f"{Outputs(spark, settings).folder}/2010", "day_plans"
    )
