"""Source file layouts, raw table schemas and published table columns."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Layout:
    """The location and schema of a dataset within a delivered file.

    File headers are the upper-case column names. A layout without a `sheet` describes a CSV file.
    """

    year: int | None
    table: str
    file_name: str
    schema: str
    sheet: str | None = None
    header_row: int = 1

    @property
    def dataset(self) -> str:
        return self.sheet or self.table

    @property
    def raw_table(self) -> str:
        return f"raw{self.year % 100 if self.year else ''}_{self.table}"

    @property
    def position(self) -> str:
        """The name of the column that holds a row's position in its source file."""
        return "sheet_row" if self.sheet else "record_no"

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split() for field in self.schema.split(","))

    @property
    def headers(self) -> list[str]:
        return [name.upper() for name in self.types]


_TRIP_FIELDS_2018 = (
    "ident bigint, np int, nd int, resdep string, interne_idf int, poids double, ordep string, "
    "destdep string, orhor double, desthor double, dportee double, modp_h7 string"
)
_LEG_FIELDS_2018 = "ident bigint, np int, nd int, nt int, moyen string"
_HOUSEHOLD_FIELDS_2010 = (
    "nquest bigint, resdep string, rescomm string, poidsm double, nb_velo int, nb_vd int, nb_2rm int, "
    "revenu int, mnp int"
)
_PERSON_FIELDS_2010 = (
    "nquest bigint, np int, resdep string, poidsp double, sexe int, age int, permvp int, perm2rm int, "
    "abontc int, occp int, nbdepl int, cs8 int"
)
_TRIP_FIELDS_2010 = (
    "nquest bigint, np int, nd int, ordep string, destdep string, orcomm string, destcomm string, orh int, "
    "orm int, desth int, destm int, dportee double, modp_h7 int, ormot_h9 int, destmot_h9 int"
)
_ZONE_FIELDS = "code_iris string, depcom string, dep string, reg int"

WORKBOOK_NAME = "survey_2018.xlsx"
TRIPS_2018 = Layout(2018, "trips", WORKBOOK_NAME, _TRIP_FIELDS_2018, sheet="2_depl")
LEGS_2018 = Layout(2018, "legs", WORKBOOK_NAME, _LEG_FIELDS_2018, sheet="2_traj")
HOUSEHOLDS_2010 = Layout(
    2010, "households", "Menages_semaine.csv", _HOUSEHOLD_FIELDS_2010
)
PERSONS_2010 = Layout(2010, "persons", "Personnes_semaine.csv", _PERSON_FIELDS_2010)
TRIPS_2010 = Layout(2010, "trips", "Deplacements_semaine.csv", _TRIP_FIELDS_2010)
SURVEY_LAYOUTS = (TRIPS_2018, LEGS_2018, HOUSEHOLDS_2010, PERSONS_2010, TRIPS_2010)
ZONE_REGISTRY = Layout(
    None, "zones", "*.xlsx", _ZONE_FIELDS, sheet="Emboitements_IRIS", header_row=6
)
ZONE_REGISTRY_CSV = Layout(None, "zones", "*.csv", _ZONE_FIELDS)

# `src_row` is unique within a raw table and increases in file order.
TABLE_SCHEMAS = {
    "raw18_trips": f"src_row bigint, {_TRIP_FIELDS_2018}, entered_at timestamp",
    "raw18_legs": f"src_row bigint, {_LEG_FIELDS_2018}, entered_at timestamp",
    "trip_corrections": f"change_id bigint, changed_at timestamp, change_kind string, {_TRIP_FIELDS_2018}",
    "raw10_households": f"src_row bigint, {_HOUSEHOLD_FIELDS_2010}, household_income double",
    "raw10_persons": f"src_row bigint, {_PERSON_FIELDS_2010}",
    "raw10_trips": f"src_row bigint, {_TRIP_FIELDS_2010}, ormot int, destmot int",
    "raw_zones": _ZONE_FIELDS,
    "survey_files": "file_path string, delivery string, file_name string, modified_at timestamp, file_bytes binary",
    "zone_files": "edition bigint, file_path string, file_bytes binary",
}

# Composite keys: the questionnaire numbers persons per household and trips per person.
HOUSEHOLD_KEY = ("survey_household_id",)
PERSON_KEY = (*HOUSEHOLD_KEY, "survey_person_id")
TRIP_KEY = (*PERSON_KEY, "survey_trip_id")


def _split_names(text: str) -> tuple[str, ...]:
    return tuple(text.split())


PUBLISHED_2018 = {
    "persons": _split_names("survey_household_person_id person_id"),
    "trips": _split_names(
        """src_row person_id departement_id trip_weight mode_5 mode_7 origin_departement_id
        destination_departement_id euclidean_distance survey_household_id survey_person_id
        survey_household_person_id survey_trip_id"""
    ),
    "legs": _split_names(
        """src_row person_id mode_route_5 mode_route_7 survey_household_id survey_person_id
        survey_household_person_id survey_trip_id survey_route_id"""
    ),
}
CLEANED_2018 = {
    **PUBLISHED_2018,
    "trips": (
        *PUBLISHED_2018["trips"],
        "departure_time",
        "arrival_time",
        "is_passenger",
    ),
}

PUBLISHED_2010 = {
    "households": _split_names(
        """household_id survey_household_id household_weight household_size departement_id number_of_vehicles
        number_of_bikes income_class consumption_units"""
    ),
    "persons": _split_names(
        """person_id household_id survey_household_id survey_person_id person_weight trip_weight age sex
        departement_id employed studies has_license has_pt_subscription number_of_trips socioprofessional_class
        is_passenger"""
    ),
    "trips": _split_names(
        """trip_id person_id household_id survey_household_id survey_person_id survey_trip_id trip_weight mode
        preceding_purpose following_purpose origin_departement_id destination_departement_id euclidean_distance
        departure_time arrival_time trip_duration activity_duration is_first_trip is_last_trip"""
    ),
}
