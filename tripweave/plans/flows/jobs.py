"""Jobs for origin-destination flows and trip distance and time distributions."""

from pyspark.sql import DataFrame, SparkSession

from tripweave.operators import distributions, flows, networks, zones
from tripweave.plans.inputs import Inputs
from tripweave.settings import DEFAULT_SETTINGS, Settings


def zone_domains(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the zones, communes and departments in the study area, with the zone count for each."""
    return zones.zone_domains(Inputs(spark, data_dir, settings).zones)


def od_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the weighted 2018 origin-destination matrix between departments, per mode and overall."""
    return flows.od_matrix(Inputs(spark, data_dir, settings).study_trips_2018, "mode_5")


def approx_travellers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate distinct sampled persons per 2018 flow and subtotal, to identify cells too small to publish."""
    return flows.estimate_travellers_per_flow(
        Inputs(spark, data_dir, settings).study_trips_2018, "mode_5"
    )


def frequent_commune_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find commune pairs that each account for at least 0.2% of reported 2010 trips."""
    return flows.frequent_commune_pairs(
        Inputs(spark, data_dir, settings).table("raw10_trips")
    )


def balance_commune_flows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Scale the 2010 flows between communes to match the 2018 origin and destination totals."""
    inputs = Inputs(spark, data_dir, settings)
    return flows.balance_commune_flows(
        inputs.unnumbered_2010.published_trips, inputs.study_trips_2018, inputs.zones
    )


def travel_basins(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group communes into travel basins by the main destination of their residents' 2010 trips from home."""
    inputs = Inputs(spark, data_dir, settings)
    return networks.find_travel_basins(
        inputs.unnumbered_2010.published_trips, inputs.zones
    )


def transit_travel_times(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the shortest transit time from each department's busiest commune to every reachable commune."""
    inputs = Inputs(spark, data_dir, settings)
    return networks.compute_transit_travel_times(
        inputs.unnumbered_2010.published_trips, inputs.zones
    )


def distance_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute exact weighted quartiles and p95 of 2018 distances per mode, by home department and overall."""
    return distributions.distance_quantiles(
        Inputs(spark, data_dir, settings).study_trips_2018, "mode_7"
    )


def approx_duration_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute approximate quantiles of raw 2018 durations per mode, to help choose cleaning thresholds."""
    return distributions.estimate_raw_duration_quantiles(
        Inputs(spark, data_dir, settings).table("raw18_trips")
    )


def trips_under_way(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the 2018 load curve: trips in progress per mode at 15-minute intervals."""
    return distributions.trips_under_way(
        Inputs(spark, data_dir, settings).study_trips_2018, "mode_5"
    )
