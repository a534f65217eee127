"""Jobs that report data quality issues and the records dropped by cleaning and filtering."""

from pyspark.sql import DataFrame, SparkSession

from tripweave.operators import audits, checks, diaries, survey_2018, zones
from tripweave.operators.ordered_groups import OrderedGroups
from tripweave.operators.survey_2010 import LinkedSurvey
from tripweave.plans.inputs import Inputs
from tripweave.schemas import PERSON_KEY
from tripweave.settings import DEFAULT_SETTINGS, Settings

# The surveyed region plus its northern neighbour, the most commonly requested study area extension.
WIDER_AREA = Settings(regions=(11, 32))


def _check_violations(
    violations: DataFrame, description: str, settings: Settings
) -> DataFrame:
    if settings.strict:
        checks.require_no_violations(violations, description)
    return violations


def check_region(
    spark: SparkSession, data_dir: str, settings: Settings = WIDER_AREA
) -> DataFrame:
    """Find zones of a proposed study area that are outside the surveyed region. Strict mode raises on violations."""
    unsurveyed_zones = zones.get_unsurveyed_zones(
        Inputs(spark, data_dir, settings).zones
    )
    return _check_violations(
        unsurveyed_zones, "Zones outside the surveyed region", settings
    )


def check_distances(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find published trips with a missing distance in either survey year. Strict mode raises on violations."""
    inputs = Inputs(spark, data_dir, settings)

    def get_violations(trips: DataFrame, year: int, id_column: str) -> DataFrame:
        return checks.missing_distances(trips).selectExpr(
            f"{year} AS survey",
            f"{id_column} AS trip_ref",
            "person_id",
            "survey_trip_id",
        )

    violations_2018 = get_violations(inputs.published_trips_2018, 2018, "src_row")
    return _check_violations(
        violations_2018.union(
            get_violations(inputs.numbered_2010.published_trips, 2010, "trip_id")
        ),
        "Trips without a distance",
        settings,
    )


def check_household_size(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find 2010 households whose reported size differs from their person count. Strict mode raises on violations."""
    mismatches = LinkedSurvey(
        Inputs(spark, data_dir, settings).raw_2010
    ).size_mismatches
    return _check_violations(
        mismatches, "Households of another size than reported", settings
    )


def check_trip_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find 2010 persons whose reported and recorded trip counts differ. Strict mode raises on violations."""
    persons = LinkedSurvey(Inputs(spark, data_dir, settings).raw_2010).persons
    counts = persons.select("person_id", "number_of_trips", "recorded_trips")
    return _check_violations(
        counts.filter("number_of_trips != recorded_trips"),
        "Persons with a wrong trip count",
        settings,
    )


def drop_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count total persons and persons dropped for missing times in each survey year."""
    inputs = Inputs(spark, data_dir, settings)
    counts_2010 = checks.dropped_persons(
        LinkedSurvey(inputs.raw_2010, ids=[]).persons, 2010
    )
    return counts_2010.union(
        checks.dropped_persons(
            survey_2018.compute_person_flags(inputs.trips_2018), 2018
        )
    )


def excluded_persons(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List cleaned persons removed by the study area filter in either survey year, with the exclusion reasons."""
    inputs = Inputs(spark, data_dir, settings)

    def get_excluded(persons: DataFrame, year: int) -> DataFrame:
        excluded = persons.filter("NOT is_incomplete AND NOT is_published")
        return excluded.selectExpr(
            f"{year} AS survey", "person_id", "outside_trips", "is_non_resident"
        )

    return get_excluded(inputs.travellers_2018.persons, 2018).union(
        get_excluded(inputs.numbered_2010.persons, 2010)
    )


def key_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Audit each raw table for null, duplicate, conflicting and orphan keys, which drop or fan out rows in joins."""
    return audits.key_audit(Inputs(spark, data_dir, settings).table)


def unknown_codes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find unmapped raw mode and purpose values, which cleaning replaces with a default."""
    return audits.unknown_codes(Inputs(spark, data_dir, settings).table)


def unknown_zones(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find raw department and commune codes that are invalid, as opposed to valid but outside the study area."""
    return audits.unknown_zones(Inputs(spark, data_dir, settings).table)


def suspect_trips(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find cleaned 2018 trips with an implausible duration, distance or speed, or a trip chain discontinuity."""
    inputs = Inputs(spark, data_dir, settings)
    trips_by_person = OrderedGroups.of(
        inputs.trips_2018, PERSON_KEY, ["survey_trip_id", "src_row"]
    )
    flagged = diaries.suspect_trips(inputs.trips_2018, trips_by_person)
    cleaned = survey_2018.filter_by_persons(
        flagged, inputs.cleaned_persons_2018, origin=inputs.trips_2018
    )
    return cleaned.select("src_row", "person_id", *diaries.ANOMALY_RULES)
