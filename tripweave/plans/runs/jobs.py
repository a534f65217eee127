"""Resumable end-to-end jobs that build the published tables from source files."""

from pyspark.sql import DataFrame, SparkSession

from tripweave.operators import intermodal, shares
from tripweave.plans.runs.stages import Run2010, Run2018
from tripweave.settings import DEFAULT_SETTINGS, Settings


def run_survey_2018(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the 2018 persons, trips and legs from all usable workbooks, and return the trips."""
    return Run2018(spark, data_dir, settings).publish().trips.drop("src_row")


def run_modal_share(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Refresh the published 2018 survey from the workbooks and write its four modal share reports."""
    run = Run2018(spark, data_dir, settings)
    survey = run.publish()
    distinct_modes = shares.get_distinct_modes(run.decoded_trips, "mode_5", "mode_7")
    report = shares.modal_share_report(
        intermodal.classify_trips(survey.trips, survey.legs), distinct_modes
    )
    return run.results.write("2018/reports/modal_share", report).orderBy("report_rank")


def run_survey_2010(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the 2010 households, persons and trips from all usable deliveries, and return the trips."""
    return Run2010(spark, data_dir, settings).publish().trips
