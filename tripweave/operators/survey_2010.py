"""Linking, cleaning and filtering of the 2010 survey's households, persons and trips."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, bool_or, col, count_if, expr, lit

from tripweave.codebooks import INACTIVE_SOCIAL_CLASS
from tripweave.functions import codes, demographics, units
from tripweave.functions.aggregates import row_count
from tripweave.functions.columns import alias_columns, nan_to_null, fill_null
from tripweave.operators.checks import (
    filter_complete_rows,
    find_household_size_mismatches,
    require_columns,
)
from tripweave.operators.diaries import chain_activities, repair_times
from tripweave.operators.lookups import Lookup
from tripweave.operators.numbering import number_by_position
from tripweave.operators.ordered_groups import OrderedGroups, group_sum
from tripweave.operators.skew import HotKeys, with_shuffle_hint
from tripweave.operators.zones import StudyArea
from tripweave.schemas import HOUSEHOLD_KEY, PERSON_KEY, PUBLISHED_2010
from tripweave.session import checkpointed

# Raw rows with a null in any of these columns can't be joined or counted, and are rejected.
REQUIRED_NON_NULL_COLUMNS = {
    "households": ("nquest", "mnp", "nb_vd", "nb_2rm", "nb_velo"),
    "persons": ("nquest", "np", "age"),
    "trips": ("nquest", "np", "nd"),
}

ID_COLUMNS = ("household_id", "person_id", "trip_id")

# Questionnaire numbers aren't unique, so without `person_id`, source row positions are needed to identify a linked person.
LINKED_PERSON_COLUMNS = (*PERSON_KEY, "person_row", "household_row")
TRAVELLER_COLUMNS = (
    *LINKED_PERSON_COLUMNS,
    "household_id",
    "person_id",
    "departement_id",
    "trip_weight",
)

# The columns that linked persons and trips inherit from their household under the same name.
HOUSEHOLD_ATTRIBUTES = (
    "household_row",
    "household_id",
    "survey_household_id",
    "household_weight",
    "household_size",
    "number_of_vehicles",
    "number_of_bikes",
    "income_class",
    "household_income",
)


class Survey2010(NamedTuple):
    households: DataFrame
    persons: DataFrame
    trips: DataFrame


def _decode(
    raw: DataFrame,
    table_name: str,
    column_mapping: dict[str, str],
    derived: dict[str, Column],
) -> DataFrame:
    renamed = (expr(f"{source} AS {name}") for source, name in column_mapping.items())
    return filter_complete_rows(raw, REQUIRED_NON_NULL_COLUMNS[table_name]).select(
        *renamed, *alias_columns(derived)
    )


def decode_households(raw: DataFrame) -> DataFrame:
    column_mapping = {
        "src_row": "household_row",
        "nquest": "survey_household_id",
        "resdep": "household_departement_id",
        "mnp": "household_size",
        "nb_velo": "number_of_bikes",
    }
    derived = {
        "household_weight": nan_to_null("poidsm"),
        "number_of_vehicles": demographics.vehicle_count("nb_vd", "nb_2rm"),
        "income_class": demographics.income_class("revenu"),
    }
    if "household_income" in raw.columns:
        derived["household_income"] = nan_to_null("household_income")
    return _decode(raw, "households", column_mapping, derived)


def decode_persons(raw: DataFrame) -> DataFrame:
    column_mapping = {
        "src_row": "person_row",
        "nquest": "survey_household_id",
        "np": "survey_person_id",
        "resdep": "departement_id",
        "age": "age",
    }
    weight = nan_to_null("poidsp")
    derived = {
        "person_weight": weight,
        "trip_weight": weight,
        "sex": demographics.sex("sexe"),
        "has_license": demographics.has_license("permvp", "perm2rm"),
        "has_pt_subscription": demographics.has_pt_subscription("abontc"),
        "employed": demographics.is_employed("occp"),
        "studies": demographics.is_studying("occp"),
        "number_of_trips": fill_null("nbdepl", 0),
        "socioprofessional_class": fill_null("cs8", INACTIVE_SOCIAL_CLASS),
    }
    return _decode(raw, "persons", column_mapping, derived)


def decode_trips(raw: DataFrame) -> DataFrame:
    column_mapping = {
        "src_row": "trip_row",
        "nquest": "survey_household_id",
        "np": "survey_person_id",
        "nd": "survey_trip_id",
        "ordep": "origin_departement_id",
        "destdep": "destination_departement_id",
        "orcomm": "origin_commune_id",
        "destcomm": "destination_commune_id",
    }
    derived = {
        "departure_time": units.clock_to_seconds("orh", "orm"),
        "arrival_time": units.clock_to_seconds("desth", "destm"),
        "euclidean_distance": units.km_to_metres("dportee"),
        "mode": codes.trip_mode_2010("modp_h7"),
        "preceding_purpose": codes.purpose("ormot_h9"),
        "following_purpose": codes.purpose("destmot_h9"),
    }
    return _decode(raw, "trips", column_mapping, derived)


@dataclass
class _KeyJoiner:
    """Joins DataFrames derived from `table` to a lookup on `keys`, handling hot keys if the table may be skewed."""

    table: DataFrame
    keys: Sequence[str]
    row_id: str
    may_be_skewed: bool

    @cached_property
    def _hot_keys(self) -> HotKeys:
        return HotKeys.of(self.table, self.keys)

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join `df` to `lookup`. Without skew, use a plain join, which can reuse the existing partitioning."""
        if self.may_be_skewed:
            return self._hot_keys.join(df, lookup, how, self.row_id)
        return df.join(lookup, list(self.keys), how)


class LinkedSurvey:
    """The three raw tables joined into one hierarchy, before cleaning and area filtering.

    Each level is denormalised with its parents' attributes, so analyses need no further joins, and Spark prunes
    unused columns. Orphan rows are dropped, and each duplicate parent gets its own copy of the child rows. Filter on
    `NOT is_incomplete` for the cleaned survey or, given an area, on `is_published` for the published survey.

    Assigning sequential ids scans a level twice, so each level that gets one of the `ids` is checkpointed once linked.
    Omit ids that aren't needed. Checkpointed trips inherit only `TRAVELLER_COLUMNS`, unless `wide_trips` is set.
    """

    def __init__(
        self,
        raw: Survey2010,
        area: StudyArea | None = None,
        *,
        ids: Sequence[str] = ID_COLUMNS,
        wide_trips: bool = False,
    ):
        self._households = decode_households(raw.households)
        self._persons = decode_persons(raw.persons)
        self._trips = decode_trips(raw.trips)
        self._area = area
        self._ids = ids
        self._inherited = (
            ["*"] if wide_trips or "trip_id" not in ids else TRAVELLER_COLUMNS
        )

        # Any hot key implies a hot household key, so a single check usually rules out all skew.
        household_keys = (
            table.select(*HOUSEHOLD_KEY)
            for table in (self._households, self._persons, self._trips)
        )
        self._is_skewed = bool(
            HotKeys.of(reduce(DataFrame.union, household_keys), HOUSEHOLD_KEY).salts
        )
        self._members = _KeyJoiner(
            self._persons, HOUSEHOLD_KEY, "person_row", self._is_skewed
        )
        self._copies = _KeyJoiner(
            self._persons, PERSON_KEY, "person_row", self._is_skewed
        )
        self._travels = _KeyJoiner(self._trips, PERSON_KEY, "trip_row", self._is_skewed)

    @property
    def is_skewed(self) -> bool:
        """Whether any household has too many rows for one task. If false, no diary is skewed either."""
        return self._is_skewed

    @cached_property
    def linked_households(self) -> DataFrame:
        return self._number(self._households, ["household_row"], "household_id")

    @cached_property
    def linked_persons(self) -> DataFrame:
        persons = self._members.join(self._persons, self.linked_households)
        return self._number(persons, ["person_row", "household_row"], "person_id")

    @cached_property
    def linked_trips(self) -> DataFrame:
        """The trips as reported, before any repair."""
        return self._link(self._trips)

    @cached_property
    def trips(self) -> DataFrame:
        """The trips that remain after the time repair, linked into daily activity chains."""
        outside_trips = group_sum(self._is_outside_trip().cast("int"))
        chained = chain_activities(
            self._repaired, self._diaries, outside_trips=outside_trips
        )
        return self._with_verdict(self._link(chained).filter("NOT is_swallowed"))

    @cached_property
    def persons(self) -> DataFrame:
        """The linked persons, with flags and trip counts aggregated from their diaries."""
        diary_stats = self._repaired.groupBy(*PERSON_KEY).agg(
            bool_or("lacks_time").alias("is_incomplete"),
            bool_or(expr("NOT is_swallowed AND mode = 'car_passenger'")).alias(
                "is_passenger"
            ),
            count_if(self._is_outside_trip()).alias("outside_trips"),
            row_count().alias("recorded_trips"),
        )
        no_trip_defaults = {
            "is_incomplete": False,
            "is_passenger": False,
            "outside_trips": 0,
            "recorded_trips": 0,
        }
        return self._with_verdict(
            self._copies.join(self.linked_persons, diary_stats, "left").fillna(
                no_trip_defaults
            )
        )

    @cached_property
    def published_trips(self) -> DataFrame:
        return self.trips.filter("is_published")

    @cached_property
    def homebound_persons(self) -> DataFrame:
        """The residents of the area who report no trips."""
        travellers = self._trips.select(*PERSON_KEY).distinct()
        return self._copies.join(
            self.linked_persons.filter(self._area.is_home()), travellers, "left_anti"
        )

    @cached_property
    def size_mismatches(self) -> DataFrame:
        return find_household_size_mismatches(self.linked_households, self._persons)

    @cached_property
    def _has_hot_parent(self) -> bool:
        """Whether a household or person has so many duplicates that one child row's fan-out is too large for a task."""
        parents = (self._households, HOUSEHOLD_KEY), (self._persons, PERSON_KEY)
        return self._is_skewed and any(HotKeys.of(*parent).salts for parent in parents)

    @cached_property
    def _diaries(self) -> OrderedGroups:
        keys_and_order = (PERSON_KEY, ["trip_row"])
        return (
            OrderedGroups.of(self._trips, *keys_and_order)
            if self._is_skewed
            else OrderedGroups(*keys_and_order)
        )

    @cached_property
    def _repaired(self) -> DataFrame:
        """The trips with repaired times. Each diary is repaired once, before joins can duplicate it."""
        trips = self._diaries.set_apart(self._trips)
        return repair_times(
            trips.withColumn("lacks_time", units.lacks_time()), self._diaries
        )

    def _is_outside_trip(self) -> Column:
        return (
            lit(False)
            if self._area is None
            else ~(col("is_swallowed") | self._area.covers_trip())
        )

    def _link(self, trips: DataFrame) -> DataFrame:
        linked = self._travels.join(
            trips, with_shuffle_hint(self.linked_persons.select(*self._inherited))
        )
        return self._number(
            linked, ["trip_row", "person_row", "household_row"], "trip_id"
        )

    def _number(self, df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
        if name not in self._ids:
            return df
        if len(order_by) == 1:
            return number_by_position(df, order_by, name)
        return number_by_position(
            checkpointed(df), order_by, name, many_ties=self._has_hot_parent
        )

    def _with_verdict(self, df: DataFrame) -> DataFrame:
        if self._area is None:
            return df
        is_resident = self._area.is_home()
        has_valid_diary = expr("NOT is_incomplete AND outside_trips = 0")
        return df.withColumns(
            {
                "is_non_resident": ~is_resident,
                "is_published": is_resident & has_valid_diary,
            }
        )


def aggregate_to_households(persons: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate all `LinkedSurvey.persons` to household level, including any `extra_aggs`.

    A household is incomplete or unpublished only if all its members are. Its consumption units count every member.
    """
    available_columns = set(persons.columns)
    group_columns = [name for name in HOUSEHOLD_ATTRIBUTES if name in available_columns]
    group_columns.append(col("household_departement_id").alias("departement_id"))
    flags = [bool_and("is_incomplete").alias("is_incomplete")]
    if "is_published" in available_columns:
        flags.append(bool_or("is_published").alias("is_published"))
    return persons.groupBy(*group_columns).agg(
        demographics.consumption_units("age").alias("consumption_units"),
        *flags,
        *extra_aggs,
    )


def cleaned_table(name: str, linked: DataFrame) -> DataFrame:
    """Return the cleaned households, persons or trips by dropping incomplete rows from a linked table."""
    return require_columns(linked.filter("NOT is_incomplete"), PUBLISHED_2010[name])


def published_table(name: str, linked: DataFrame) -> DataFrame:
    """Return the same rows as `restrict_to_area` without a join. The survey must have been linked with an area."""
    return require_columns(linked.filter("is_published"), PUBLISHED_2010[name])


def clean(persons: DataFrame, trips: DataFrame) -> Survey2010:
    """Build the cleaned survey, keeping the persons of a `LinkedSurvey` who have no missing trip times."""
    return Survey2010._make(
        map(
            cleaned_table,
            Survey2010._fields,
            [aggregate_to_households(persons), persons, trips],
        )
    )


def publish(persons: DataFrame, trips: DataFrame) -> Survey2010:
    """Build the published survey directly from the persons and trips of a `LinkedSurvey` with an area."""
    return Survey2010._make(
        map(
            published_table,
            Survey2010._fields,
            [aggregate_to_households(persons), persons, trips],
        )
    )


def restrict_to_area(survey: Survey2010, area: StudyArea) -> Survey2010:
    """Build the published survey from a cleaned one, keeping residents who never leave the area and their households."""
    outside_travellers = survey.trips.filter(~area.covers_trip()).select("person_id")
    non_residents = survey.persons.filter(~area.is_home()).select("person_id")
    excluded_persons = Lookup(
        outside_travellers.union(non_residents).distinct(), ["person_id"]
    )
    persons = excluded_persons.join_to(survey.persons, "left_anti", "person_id")
    households = survey.households.join(
        persons.select("household_id").distinct(), "household_id", "left_semi"
    )
    filtered = Survey2010(
        households,
        persons,
        excluded_persons.join_to(survey.trips, "left_anti", "trip_id"),
    )
    return Survey2010._make(
        require_columns(table, PUBLISHED_2010[name])
        for name, table in filtered._asdict().items()
    )
