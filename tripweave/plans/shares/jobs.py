"""Modal share reporting jobs."""

from pyspark.sql import DataFrame, SparkSession

from tripweave.codebooks import INTERMODES_5
from tripweave.operators import intermodal, shares, uncertainty
from tripweave.operators.zones import StudyArea
from tripweave.plans.inputs import Inputs
from tripweave.settings import DEFAULT_SETTINGS, Settings

# Paris and its three adjacent departments.
INNER_DEPARTMENTS = ("75", "92", "93", "94")


def modal_share_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute weighted 2018 modal shares for five and seven modes, with and without car-transit intermodal classes."""
    inputs = Inputs(spark, data_dir, settings)
    return shares.modal_share_report(
        inputs.classified_trips_2018,
        shares.get_distinct_modes(inputs.screened_2018.modes, "mode_5", "mode_7"),
    )


def mode_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the sampled trips and persons for each weighted total in the 2018 report."""
    inputs = Inputs(spark, data_dir, settings)
    return shares.mode_totals(
        inputs.classified_trips_2018, inputs.screened_2018.trip_sample
    )


def modal_share_cube(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a cube of 2018 trip and kilometre shares over home department, distance band and time of day."""
    return shares.modal_share_cube(
        Inputs(spark, data_dir, settings).classified_trips_2018, "intermode_5"
    )


def modal_share_by_area(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute 2018 modal shares using each department, and the combined inner departments, as the study area."""
    inputs = Inputs(spark, data_dir, settings)
    areas = {code: StudyArea((code,)) for code in inputs.area.departments}
    areas["inner"] = StudyArea(
        tuple(code for code in INNER_DEPARTMENTS if code in areas)
    )
    return shares.modal_share_by_area(
        intermodal.classify_trips(inputs.trips_2018, inputs.legs_2018),
        "intermode_5",
        areas,
    )


def modal_share_by_group(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute 2010 modal shares by sex, age, licence, transit pass, income class and purpose."""
    trips = Inputs(spark, data_dir, settings).unnumbered_2010.published_trips
    return shares.modal_share_by_group(trips, "mode", shares.traveller_groups())


def modal_shift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the change in modal shares from 2010 to 2018, per home department and overall."""
    inputs = Inputs(spark, data_dir, settings)
    return shares.modal_shift(
        inputs.unnumbered_2010.published_trips, inputs.study_trips_2018
    )


def exclusion_bias(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure how dropping incomplete diaries and out-of-area travellers affects the 2018 sample and modal shares."""
    inputs = Inputs(spark, data_dir, settings)
    return shares.exclusion_bias(inputs.trips_2018, "mode_5", inputs.area)


def modal_share_errors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute household-clustered standard errors for 2018 modal shares per home department."""
    return uncertainty.compute_standard_errors(
        Inputs(spark, data_dir, settings).classified_trips_2018,
        "intermode_5",
        INTERMODES_5,
    )


def bootstrap_share_intervals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Bootstrap confidence intervals for 2018 modal shares per home department, using 200 household resamples."""
    trips = Inputs(spark, data_dir, settings).classified_trips_2018
    return uncertainty.compute_bootstrap_intervals(
        trips, "intermode_5", INTERMODES_5, seed=settings.seed
    )
