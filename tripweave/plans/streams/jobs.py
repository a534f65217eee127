"""Streaming jobs. Each processes the data that arrived since its last run on the same output folder, then stops."""

from pyspark.sql import DataFrame, SparkSession

from tripweave.plans.inputs import Inputs
from tripweave.plans.outputs import Outputs
from tripweave.settings import DEFAULT_SETTINGS, Settings
from tripweave.sources import deliveries
from tripweave.sources.tables import fingerprint_input_files, stream_table
from tripweave.streaming.corrections import TripCorrections
from tripweave.streaming.intake import DailyIntake, WorkbookIntake
from tripweave.streaming.interviews import InterviewSessions
from tripweave.streaming.legs import IntermodalTrips, UnmatchedLegs
from tripweave.streaming.modal_share import RunningModalShare


def _folder(spark: SparkSession, settings: Settings, name: str) -> str:
    return f"{Outputs(spark, settings).folder}/2018/streams/{name}"


def stream_workbook_intake(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Ingest the trips and legs of each new workbook exactly once, and return a summary per workbook."""
    job = WorkbookIntake(
        spark, _folder(spark, settings, "workbook_intake"), settings.workbook_name
    )
    return job.catch_up(deliveries.stream_deliveries(spark, data_dir))


def stream_modal_share(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the running modal share. A trip that disqualifies a person also retracts their earlier trips."""
    job = RunningModalShare(
        spark,
        _folder(spark, settings, "modal_share"),
        Inputs(spark, data_dir, settings).area,
    )
    return job.catch_up(stream_table(spark, data_dir, "raw18_trips"))


def stream_intermodal_trips(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the car-and-transit trips seen so far, regardless of whether a trip or its legs arrived first."""
    job = IntermodalTrips(spark, _folder(spark, settings, "intermodal_trips"))
    return job.catch_up(
        stream_table(spark, data_dir, "raw18_trips"),
        stream_table(spark, data_dir, "raw18_legs"),
    )


def stream_daily_intake(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count distinct, duplicate and missing-time trip records per entry date and home department."""
    job = DailyIntake(spark, _folder(spark, settings, "daily_intake"))
    return job.catch_up(stream_table(spark, data_dir, "raw18_trips"))


def stream_unmatched_legs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the legs with no matching trip entered within an hour of the leg."""
    job = UnmatchedLegs(spark, _folder(spark, settings, "unmatched_legs"))
    return job.catch_up(
        stream_table(spark, data_dir, "raw18_trips"),
        stream_table(spark, data_dir, "raw18_legs"),
    )


def stream_interview_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each household's interview sessions. A gap of more than 30 minutes starts a new session."""
    job = InterviewSessions(spark, _folder(spark, settings, "interview_sessions"))
    return job.catch_up(stream_table(spark, data_dir, "raw18_trips"))


def stream_trip_corrections(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the stored trips with all upserts and deletes applied, tolerating out-of-order and duplicate changes."""
    job = TripCorrections(spark, _folder(spark, settings, "trip_corrections"))
    raw_trips = Inputs(spark, data_dir, settings).table("raw18_trips")
    job.trips.load(raw_trips, fingerprint_input_files(raw_trips))
    return job.catch_up(stream_table(spark, data_dir, "trip_corrections"))
