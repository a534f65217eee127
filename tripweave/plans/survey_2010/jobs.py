"""Jobs that each build one linked, cleaned or published 2010 table directly from the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tripweave.operators.survey_2010 import (
    REQUIRED_NON_NULL_COLUMNS,
    LinkedSurvey,
    cleaned_table,
    aggregate_to_households,
    published_table,
)
from tripweave.plans.inputs import Inputs
from tripweave.plans.outputs import Outputs
from tripweave.schemas import PUBLISHED_2010
from tripweave.session import checkpointed
from tripweave.settings import DEFAULT_SETTINGS, Settings


def _link(
    spark: SparkSession, data_dir: str, outputs: Outputs, *tables_to_validate: str
) -> LinkedSurvey:
    raw = Inputs(spark, data_dir).raw_2010
    for table_name in tables_to_validate:
        outputs.quarantine(
            2010,
            table_name,
            getattr(raw, table_name),
            REQUIRED_NON_NULL_COLUMNS[table_name],
        )
    return LinkedSurvey(raw)


def _write_cleaned(
    outputs: Outputs, table_name: str, linked_df: DataFrame
) -> DataFrame:
    return outputs.write(
        f"2010/cleaned/{table_name}", cleaned_table(table_name, linked_df)
    )


def link_2010_ids(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the sequential ID of every household, person and trip, with its source row and parent IDs."""
    survey = _link(
        spark, data_dir, Outputs(spark, settings), *REQUIRED_NON_NULL_COLUMNS
    )

    def select_ids(
        kind: str, df: DataFrame, person_expr: str = "person_id"
    ) -> DataFrame:
        return df.selectExpr(
            f"'{kind}' AS record_kind",
            f"{kind}_id AS record_id",
            f"{kind}_row AS src_row",
            "household_id",
            person_expr,
        )

    households = select_ids(
        "household", survey.linked_households, "bigint(NULL) AS person_id"
    )
    return households.union(select_ids("person", survey.linked_persons)).union(
        select_ids("trip", survey.linked_trips)
    )


def repair_trip_times(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each trip's times after fixing midnight rollovers, swapped times and overlaps in its travel diary."""
    trips = LinkedSurvey(Inputs(spark, data_dir, settings).raw_2010).trips
    return trips.select(
        "trip_id", "person_id", "departure_time", "arrival_time", "is_repaired"
    )


def clean_2010_households(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the households that have a cleaned member, with their vehicles, income class and consumption units."""
    outputs = Outputs(spark, settings)
    survey = _link(spark, data_dir, outputs, "households")
    outputs.check_household_sizes(survey.size_mismatches)
    return _write_cleaned(
        outputs, "households", aggregate_to_households(survey.persons)
    )


def clean_2010_persons(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the persons with their decoded answers, dropping those with a missing trip time."""
    outputs = Outputs(spark, settings)
    linked_persons = _link(spark, data_dir, outputs, "persons").persons
    persons = checkpointed(
        linked_persons.select(*PUBLISHED_2010["persons"], "is_incomplete")
    )
    outputs.report_dropped(2010, persons)
    return _write_cleaned(outputs, "persons", persons)


def clean_2010_trips(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the cleaned persons' trips as consistent daily trip chains, with modes, purposes, durations and weights."""
    outputs = Outputs(spark, settings)
    return _write_cleaned(
        outputs, "trips", _link(spark, data_dir, outputs, "trips").trips
    )


def filter_2010_households(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the households that have a published member. Filtering doesn't change their size or consumption units."""
    households = aggregate_to_households(
        Inputs(spark, data_dir, settings).numbered_2010.persons
    )
    return Outputs(spark, settings).write(
        "2010/published/households", published_table("households", households)
    )


def filter_2010_persons(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the cleaned persons who live in the study area and make all their trips, if any, inside it."""
    persons = Inputs(spark, data_dir, settings).numbered_2010.persons
    return Outputs(spark, settings).write(
        "2010/published/persons", published_table("persons", persons)
    )


def filter_2010_trips(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the trips of the published persons, and report trips with a missing distance."""
    trips = Inputs(spark, data_dir, settings).numbered_2010.trips
    return Outputs(spark, settings).publish_trips(2010, published_table("trips", trips))
