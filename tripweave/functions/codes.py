"""Decode keys, zone codes, modes and purposes. Codes are matched exactly, without trimming or case folding."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substring, substring_index

from tripweave import codebooks
from tripweave.functions.columns import ColumnOrName, map_lookup, fill_null


def recode(code: ColumnOrName, codebook: dict, default: str | None = None) -> Column:
    """Look up a string or integer code in a codebook, returning `default` for null or unknown codes."""
    return fill_null(map_lookup(code, codebook, "string"), default)


def _recode_merged_mode(code: ColumnOrName, codebook: dict) -> Column:
    merged_modes = codebooks.MERGED_MODES
    return recode(
        code,
        {key: merged_modes.get(mode, mode) for key, mode in codebook.items()},
        merged_modes["other"],
    )


def person_key(household_id: ColumnOrName, person_number: ColumnOrName) -> Column:
    """Build a composite string key for a person, such as 1800042_2."""
    return concat(household_id, lit("_"), person_number)


def department_of(zone: ColumnOrName) -> Column:
    """Extract the department prefix from a commune or department code, e.g. 75 from 75113."""
    return substring(zone, 1, 2)


def without_decimals(code: ColumnOrName) -> Column:
    """Strip the decimal suffix that spreadsheets add to numeric codes, e.g. 75.0 becomes 75."""
    return substring_index(code, ".", 1)


def leg_code(means: ColumnOrName) -> Column:
    """Extract the transport mode code, dropping any interviewer comment after the first comma."""
    return substring_index(means, ",", 1)


def trip_mode_7(label: ColumnOrName) -> Column:
    return recode(label, codebooks.TRIP_MODES_2018, "other")


def trip_mode_5(label: ColumnOrName) -> Column:
    return _recode_merged_mode(label, codebooks.TRIP_MODES_2018)


def leg_mode_7(means: ColumnOrName) -> Column:
    return recode(
        leg_code(means), codebooks.invert_codebook(codebooks.LEG_CODES), "other"
    )


def leg_mode_5(means: ColumnOrName) -> Column:
    return _recode_merged_mode(
        leg_code(means), codebooks.invert_codebook(codebooks.LEG_CODES)
    )


def trip_mode_2010(code: ColumnOrName) -> Column:
    """Map a numeric 2010 mode code to the five-class scheme."""
    return _recode_merged_mode(code, codebooks.TRIP_MODES_2010)


def purpose(code: ColumnOrName) -> Column:
    return recode(code, codebooks.invert_codebook(codebooks.PURPOSE_CODES), "other")


def detailed_purpose(code: ColumnOrName) -> Column:
    return recode(
        code, codebooks.invert_codebook(codebooks.DETAILED_PURPOSE_CODES), "other"
    )
