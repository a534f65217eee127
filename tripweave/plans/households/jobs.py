"""Jobs that analyse the 2010 households and their members."""

from pyspark.sql import DataFrame, SparkSession

from tripweave.operators import households, synthesis, weighting
from tripweave.operators.survey_2010 import (
    LinkedSurvey,
    Survey2010,
    aggregate_to_households,
    publish,
)
from tripweave.plans.inputs import Inputs
from tripweave.plans.outputs import Outputs
from tripweave.session import checkpointed
from tripweave.settings import DEFAULT_SETTINGS, Settings


def income_buckets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each cleaned household's income per consumption unit and assign a bucket from 0 to 10."""
    persons = LinkedSurvey(Inputs(spark, data_dir, settings).raw_2010).persons
    return households.assign_income_buckets(
        aggregate_to_households(persons).filter("NOT is_incomplete")
    )


def household_equipment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise vehicles and bikes per published household by department and income class, with subtotals."""
    persons = Inputs(spark, data_dir, settings).unnumbered_2010.persons
    return households.summarise_vehicle_ownership(
        aggregate_to_households(persons).filter("is_published")
    )


def shared_car_trips(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Match each car passenger trip to the trip of the likely driver in the same household."""
    return households.shared_car_trips(
        Inputs(spark, data_dir, settings).numbered_2010.published_trips
    )


def household_sample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Draw a reproducible household sample stratified by department and write it with its persons and trips."""
    survey = Inputs(spark, data_dir, settings).numbered_2010
    outputs = Outputs(spark, settings)
    published = publish(checkpointed(survey.persons), survey.trips)
    draws = households.sample_households(
        published.households, settings.sampling_rate, settings.seed
    )
    stored_draws = outputs.write("2010/sample/draws", draws)
    outputs.write_all(
        "2010/sample",
        households.build_sampled_survey(published, stored_draws)._asdict(),
    )
    return stored_draws


def synthesize_population(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write an unweighted population of replicated households, persons and trips, and return the household sizes."""
    survey = Inputs(spark, data_dir, settings).numbered_2010
    published = publish(checkpointed(survey.persons), survey.trips)
    population = synthesis.synthesize(published, settings.sampling_rate, settings.seed)
    stored_tables = Outputs(spark, settings).write_all(
        "2010/synthetic", population._asdict()
    )
    return synthesis.household_sizes(Survey2010(**stored_tables))


def rake_person_weights(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rake the weights of published persons so that they represent all residents, including dropped ones."""
    return weighting.rake_person_weights(
        Inputs(spark, data_dir, settings).numbered_2010.persons
    )


def effective_sample_sizes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the effective sample size of published persons per department, accounting for unequal weights."""
    persons = Inputs(spark, data_dir, settings).unnumbered_2010.persons
    return weighting.effective_sample_sizes(persons.filter("is_published"))
