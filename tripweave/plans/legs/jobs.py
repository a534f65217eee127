"""Jobs that analyse intermodal trips."""

from pyspark.sql import DataFrame, SparkSession

from tripweave.operators import intermodal, survey_2018
from tripweave.plans.inputs import Inputs
from tripweave.plans.outputs import Outputs
from tripweave.settings import DEFAULT_SETTINGS, Settings
from tripweave.sources.exports import export_csv


def intermodal_trips(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build each published trip's chain of car and transit legs, classifying trips with both as car_pt or pt_car."""
    inputs = Inputs(spark, data_dir, settings)
    sample = inputs.travellers_2018.trip_sample
    classified = intermodal.classify_trips_with_chains(
        inputs.published_trips_2018, inputs.legs_2018, origin=sample
    )
    return classified.select(
        "src_row",
        "person_id",
        "survey_trip_id",
        "trip_weight",
        "chain_5",
        "intermode_5",
        "chain_7",
        "intermode_7",
    )


def extended_intermodal(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify published trips that combine transit with a car passenger, motorcycle or bike leg, by leg order."""
    inputs = Inputs(spark, data_dir, settings)
    return intermodal.classify_feeder_modes(
        inputs.study_trips_2018,
        inputs.legs_2018,
        origin=inputs.screened_2018.trip_sample,
    )


def main_mode_agreement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a confusion matrix of the reported main mode against the mode inferred from each trip's legs."""
    inputs = Inputs(spark, data_dir, settings)
    return intermodal.main_mode_agreement(inputs.study_trips_2018, inputs.legs_2018)


def transit_access_egress(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise transit access modes, egress modes and boarding counts."""
    inputs = Inputs(spark, data_dir, settings)
    return intermodal.transit_access_egress(inputs.study_trips_2018, inputs.legs_2018)


def top_leg_sequences(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the ten most frequent leg mode sequences for each reported main mode."""
    inputs = Inputs(spark, data_dir, settings)
    return intermodal.top_leg_sequences(inputs.study_trips_2018, inputs.legs_2018)


def leg_transfers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count within-trip transfers between vehicles for each pair of modes."""
    inputs = Inputs(spark, data_dir, settings)
    return intermodal.transfers(inputs.study_trips_2018, inputs.legs_2018)


def park_and_ride_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Match each outbound park-and-ride trip to its return trip and compute the time between them."""
    inputs = Inputs(spark, data_dir, settings)
    pairs = intermodal.park_and_ride_pairs(
        intermodal.classify_trips(inputs.trips_2018, inputs.legs_2018)
    )
    published = survey_2018.filter_by_persons(
        pairs, inputs.published_persons_2018, inputs.travellers_2018.trip_sample
    )
    return published.select(
        "src_row", "person_id", "trip_weight", "return_row", "away_seconds"
    )


def export_trip_legs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join raw legs to their trips, export them as semicolon-delimited CSV and return the exported rows."""
    inputs = Inputs(spark, data_dir, settings)
    legs = intermodal.join_legs_to_trips(
        inputs.table("raw18_trips"), inputs.table("raw18_legs")
    )
    return export_csv(legs, f"{Outputs(spark, settings).folder}/2018", "trip_legs")
