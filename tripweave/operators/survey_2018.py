"""Cleaning and filtering of the 2018 survey, which records trips and their legs but no persons.

A diary is kept or dropped as a whole, since a partial day would bias every per-person metric. Only
`number_persons` depends on source row order; the analyses use the survey's natural keys and skip that step.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count_if,
    explode_outer,
    lit,
    struct,
    when,
)

from tripweave.functions import codes, units
from tripweave.functions.columns import alias_columns, nan_to_null
from tripweave.operators.checks import filter_complete_rows, require_columns
from tripweave.operators.lookups import Lookup
from tripweave.operators.numbering import number_by_position
from tripweave.operators.skew import SampleSource, RowSample, is_sampled
from tripweave.operators.zones import StudyArea
from tripweave.schemas import CLEANED_2018, PERSON_KEY, PUBLISHED_2018, TRIP_KEY
from tripweave.session import checkpointed

RAW_TRIP_KEY = ("ident", "np", "nd")
KEY_NAMES = dict(zip((*RAW_TRIP_KEY, "nt"), (*TRIP_KEY, "survey_route_id")))


class Survey2018(NamedTuple):
    persons: DataFrame
    trips: DataFrame
    legs: DataFrame


def _with_standard_keys(raw: DataFrame, derived: dict[str, Column]) -> DataFrame:
    df = filter_complete_rows(raw, RAW_TRIP_KEY).withColumnsRenamed(KEY_NAMES)
    return df.withColumns(
        {"survey_household_person_id": codes.person_key(*PERSON_KEY), **derived}
    )


def decode_trips(raw_trips: DataFrame) -> DataFrame:
    """Standardise keys, departments, modes and units (metres, seconds), dropping trips with an incomplete key."""
    mode_5 = codes.trip_mode_5("modp_h7")
    return _with_standard_keys(
        raw_trips,
        {
            "trip_weight": nan_to_null("poids"),
            "departement_id": codes.department_of("resdep"),
            "origin_departement_id": codes.without_decimals("ordep"),
            "destination_departement_id": codes.without_decimals("destdep"),
            "departure_time": units.minutes_to_seconds("orhor"),
            "arrival_time": units.minutes_to_seconds("desthor"),
            "euclidean_distance": units.km_to_metres("dportee"),
            "mode_5": mode_5,
            "mode_7": codes.trip_mode_7("modp_h7"),
            "is_passenger": mode_5 == "car_passenger",
        },
    )


def decode_legs(raw_legs: DataFrame) -> DataFrame:
    """Standardise keys and modes, dropping legs with an incomplete trip key."""
    return _with_standard_keys(
        raw_legs,
        {
            "mode_route_5": codes.leg_mode_5("moyen"),
            "mode_route_7": codes.leg_mode_7("moyen"),
        },
    )


def is_outside_area(area: StudyArea) -> Column:
    """Whether a trip's origin, destination or traveller's home lies outside the area."""
    return ~(area.is_home() & area.covers_trip())


def is_disqualifying_trip(area: StudyArea) -> Column:
    """Whether a decoded trip excludes its traveller from the published tables."""
    return units.lacks_time() | is_outside_area(area)


def compute_person_flags(
    trips: DataFrame, area: StudyArea | None = None, *extra_keys: str
) -> DataFrame:
    """Return one row per traveller and any `extra_keys`, with their `first_row` and exclusion flags.

    `is_incomplete` flags a missing time. Given an area, also add `outside_trips`, `is_non_resident` and the
    overall `is_published` flag.
    """
    aggs = {
        "survey_household_person_id": codes.person_key(*PERSON_KEY),
        "first_row": F.min("src_row"),
        "is_incomplete": bool_or(units.lacks_time()),
    }
    if area is not None:
        aggs |= {
            "outside_trips": count_if(~area.covers_trip()),
            "is_non_resident": bool_or(~area.is_home()),
            "is_published": bool_and(~is_disqualifying_trip(area)),
        }
    return trips.groupBy(*PERSON_KEY, *extra_keys).agg(*alias_columns(aggs))


class Travellers(NamedTuple):
    persons: DataFrame
    trip_sample: RowSample


def number_persons(trips: DataFrame, area: StudyArea | None = None) -> Travellers:
    """Number the rows of `compute_person_flags` from 1 by first appearance, and sample the trips in the same pass.

    Every person gets an id, so that ids don't depend on the study area.
    """
    trip_struct = struct("src_row", "survey_trip_id")
    # Explode each sampled trip into two rows: one for the person's aggregate and one in its own group for the sample.
    sample_keys = when(
        is_sampled(trips.sparkSession, "src_row"), array(lit(None), trip_struct)
    )
    flags = checkpointed(
        compute_person_flags(
            trips.withColumn("sampled", explode_outer(sample_keys)), area, "sampled"
        )
    )
    persons = number_by_position(
        flags.filter("sampled IS NULL").drop("sampled"),
        ["first_row"],
        "person_id",
        start=1,
    )
    return Travellers(
        persons,
        RowSample(flags.filter("sampled IS NOT NULL").select(*PERSON_KEY, "sampled.*")),
    )


def _build_person_id_lookup(persons: DataFrame) -> Lookup:
    return Lookup(persons.select(*PERSON_KEY, "person_id"), PERSON_KEY, is_cheap=True)


def filter_by_persons(
    df: DataFrame, persons: DataFrame, origin: SampleSource | None = None
) -> DataFrame:
    """Keep the trips or legs of the given persons, and add their `person_id`. See `Lookup` for `origin`."""
    return _build_person_id_lookup(persons).join_to(df, "inner", "src_row", origin)


class ScreeningResult(NamedTuple):
    """The published persons' trips (without `person_id`), plus the modes and a row sample taken from all trips."""

    study_trips: DataFrame
    modes: DataFrame
    trip_sample: RowSample


def screen_trips(trips: DataFrame, area: StudyArea) -> ScreeningResult:
    """Filter decoded trips to published persons, finding the exclusions, modes and row sample in a single pass.

    In that pass, trips that are neither disqualifying nor sampled are deduplicated by mode.
    """
    in_sample = is_sampled(trips.sparkSession, "src_row")
    is_disqualifying = is_disqualifying_trip(area)
    person_keys = (
        when(is_disqualifying | in_sample, col(name)).alias(name) for name in PERSON_KEY
    )
    trip_keys = (
        when(in_sample, col(name)).alias(name) for name in ("src_row", "survey_trip_id")
    )
    summary = checkpointed(
        trips.select(
            *person_keys,
            *trip_keys,
            is_disqualifying.alias("is_faulty"),
            "mode_5",
            "mode_7"
        ).distinct()
    )
    sample = RowSample(summary.filter("src_row IS NOT NULL"))
    excluded_persons = Lookup(
        summary.filter("is_faulty").select(*PERSON_KEY), PERSON_KEY, is_cheap=True
    )
    return ScreeningResult(
        excluded_persons.join_to(trips, "left_anti", "src_row", sample),
        summary.select("mode_5", "mode_7"),
        sample,
    )


def clean(
    trips: DataFrame,
    legs: DataFrame,
    persons: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> Survey2018:
    """Build the cleaned survey from decoded trips and legs, keeping the persons who have no missing trip times.

    Pass `persons` from `number_persons` if already computed. `keep` lists extra columns
    to retain in both trips and legs, such as lineage columns.
    """
    complete_persons = (
        number_persons(trips).persons if persons is None else persons
    ).filter("NOT is_incomplete")
    id_lookup = _build_person_id_lookup(complete_persons)
    return Survey2018(
        complete_persons.select(*CLEANED_2018["persons"]),
        id_lookup.join_to(trips, "inner", "src_row").select(
            *keep, *CLEANED_2018["trips"]
        ),
        id_lookup.join_to(legs, "inner", "src_row").select(
            *keep, *CLEANED_2018["legs"]
        ),
    )


def restrict(survey: Survey2018, area: StudyArea) -> Survey2018:
    """Build the published survey from a cleaned one, keeping residents who never leave the area."""
    excluded_persons = Lookup(
        survey.trips.filter(is_outside_area(area)).select("person_id").distinct(),
        ["person_id"],
    )
    filtered = Survey2018(
        excluded_persons.join_to(survey.persons, "left_anti", "person_id"),
        excluded_persons.join_to(survey.trips, "left_anti", "src_row"),
        excluded_persons.join_to(survey.legs, "left_anti", "src_row"),
    )
    return Survey2018._make(map(_select_published_columns, filtered._fields, filtered))


def _select_published_columns(name: str, table: DataFrame) -> DataFrame:
    extra_columns = [
        column for column in table.columns if column not in CLEANED_2018[name]
    ]
    return require_columns(table, [*extra_columns, *PUBLISHED_2018[name]])
