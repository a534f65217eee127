"""Test jobs against hand-computed results on a small synthetic survey with ties, nulls and boundary values."""

from datetime import date, timedelta

import duckdb
import pyarrow as pa
import pytest

from tests.support.compare import assert_same_rows
from tests.support.files import build_survey_file_rows
from tests.support.running import run_jobs
from tests.support.tables import BASE_TIMESTAMP, parse_rows, write_tables

ZONES = """
    code_iris,depcom,dep,reg
    751010101,75101,75,11
    751020101,75102,75,11
    920120101,92012,92,11
    600010000,60001,60,32
"""

# Person 1 uses park-and-ride and starts the return trip at the arrival time. Person 2's walk is duplicated.
# Person 3 has a null weight, person 4 leaves the study area and person 5 has a null arrival time.
# Person 6 has an invalid home department, and the last row has a null person number.
TRIPS_2018 = """
    ident,np,nd,resdep,ordep,destdep,poids,orhor,desthor,dportee,modp_h7,minute
    1,1,1,75,75,92,10,420,450,5.0,A1_TC,0
    1,1,2,75,92,75,10,450,465,1.0,A1_TC,30
    2,1,1,92,92,92,20,540,555,,A7_Marche,0
    2,1,1,92,92,92,20,540,555,,A7_Marche,0
    3,1,1,75,75,75,,600,600,0.5,A4_2RM,0
    4,1,1,75,75,60,40,480,490,31.0,A1_TC,1440
    5,1,1,75,75,75,100,480,,0,A7_Marche,0
    6,1,1,#V,75,75,0,500,490,0,bus,0
    1,,1,75,75,75,1,1,2,1.0,A1_TC,61
"""

# B21 is car, B22 car passenger, B31 motorcycle, B61 walk, and B11 and B12 transit. The last leg has no matching trip.
LEGS_2018 = """
    ident,np,nd,nt,moyen,minute
    1,1,1,2,B21,60
    1,1,1,3,B61,61
    1,1,1,1,B11,0
    1,1,2,1,B11,0
    1,1,2,2,B12,0
    1,1,2,3,B21,0
    3,1,1,1,B31,0
    3,1,1,2,B11,0
    3,1,1,3,B31,0
    3,1,1,3,B22,0
    9,1,1,1,b11,0
"""

# Minute 44640 is the start of February. Changes 1 and 2 have the same timestamp, change 4 is older than change 3,
# and change 5 has an invalid change_kind.
CORRECTIONS = """
    change_id,minute,change_kind,ident,np,nd,resdep,ordep,destdep,poids,orhor,desthor,modp_h7
    1,44640,delete,2,1,1,,,,,,,
    2,44640,upsert,2,1,1,92,92,92,5,540,555,A7_Marche
    3,44639,delete,1,1,2,,,,,,,
    4,0,upsert,1,1,2,75,92,75,99,450,465,A1_TC
    5,99999,DELETE,1,1,1,,,,,,,
"""

HOUSEHOLDS_2010 = """
    nquest,resdep,rescomm,poidsm,nb_velo,nb_vd,nb_2rm,revenu,mnp
    1,75,75101,10,2,1,1,3,2
    2,75,75102,30,0,0,0,11,2
    3,60,60001,5,0,0,0,1,1
"""

# By zero-based row index: person 0 is employed, person 1 is a student and person 2 makes no trips.
# Person 3 leaves the study area and person 4 lives outside it.
PERSONS_2010 = """
    nquest,np,resdep,poidsp,sexe,age,permvp,abontc,occp,nbdepl
    1,1,75,10,1,35,1,1,1,3
    1,2,75,30,2,17,,2,3,2
    2,1,75,20,,65,,,7,0
    2,2,75,20,1,40,1,1,1,1
    3,1,60,5,2,18,1,1,1,
"""

TRIPS_2010 = """
    nquest,np,nd,ordep,destdep,orcomm,destcomm,orh,orm,desth,destm,dportee,modp_h7,ormot_h9,destmot_h9
    1,1,1,75,92,75101,92012,8,0,9,0,6.0,2,1,2
    1,1,2,92,75,92012,75101,17,0,17,30,6.0,1,2,1
    1,1,3,75,75,75101,75102,20,0,20,30,,7,1,8
    1,2,1,75,75,75101,75102,8,10,8,30,2.0,3,1,4
    2,2,1,75,60,75102,99999,8,0,9,0,,9,1,
    8,1,1,75,75,75101,75101,8,0,9,0,1.0,3,1,1
"""

FILES = {
    "b/survey_2018.xlsx": b"one",
    "a/survey_2018.xlsx": b"one",
    "c/survey_2018.xlsx": b"two",
    "c/notes.txt": b"one",
    "d/survey_2018.xlsx": b"",
    "e/survey_2018.xlsx": b"",
}

JANUARY = date(2018, 1, 1)
FEBRUARY = date(2018, 2, 1)
SIXTH, THIRD = 100 / 6, 100 / 3


def at(minute: int):
    return BASE_TIMESTAMP + timedelta(minutes=minute)


EXPECTED = {
    "intermodal_trips": [
        (0, 1, 1, 10, "carpt", "car_pt", "carpt", "car_pt"),
        (1, 1, 2, 10, "ptptcar", "pt_car", "ptptcar", "pt_car"),
        (2, 2, 1, 20, None, "walk", None, "walk"),
        (3, 2, 1, 20, None, "walk", None, "walk"),
        (4, 3, 1, None, "carptcar", "pt_car", "pt", "2RM"),
    ],
    "extended_intermodal": [
        (4, "2RM", "2r_pt_2r", None),
        (4, "car_passenger", "pt_carp", None),
    ],
    "main_mode_agreement": [
        ("pt", "pt", 2, 20),
        ("walk", "none", 2, 40),
        ("2RM", "pt", 1, 0),
    ],
    "transit_access_egress": [
        ("car", "none", 1, 1, 10, 50),
        ("none", "car", 1, 2, 10, 50),
        ("2RM", "2RM", 1, 1, 0, 0),
    ],
    "top_leg_sequences": [
        ("pt", 1, "car>walk>pt", 1, 10),
        ("pt", 2, "pt>car", 1, 10),
        ("walk", 1, "none", 2, 40),
        ("2RM", 1, "2RM>pt>2RM>car_passenger", 1, 0),
    ],
    "leg_transfers": [
        ("car", "pt", 1, 10, THIRD),
        ("pt", "pt", 1, 10, THIRD),
        ("pt", "car", 1, 10, THIRD),
        ("2RM", "pt", 1, 0, 0),
        ("pt", "2RM", 1, 0, 0),
        ("2RM", "car_passenger", 1, 0, 0),
    ],
    "park_and_ride_pairs": [(0, 1, 10, 1, 0)],
    "mode_totals": [
        ("mode_5", "pt", 2, 2, 1, 20),
        ("mode_5", "car", 1, 0, 1, 0),
        ("mode_7", "pt", 2, 2, 1, 20),
        ("mode_7", "2RM", 1, 0, 1, 0),
        ("intermode_5", "car_pt", 1, 1, 1, 10),
        ("intermode_5", "pt_car", 2, 1, 2, 10),
        ("intermode_7", "car_pt", 1, 1, 1, 10),
        ("intermode_7", "pt_car", 1, 1, 1, 10),
        ("intermode_7", "2RM", 1, 0, 1, 0),
        *(
            (scheme, "walk", 2, 2, 1, 40)
            for scheme in ("mode_5", "mode_7", "intermode_5", "intermode_7")
        ),
    ],
    "modal_share_cube": [
        ("75", "5_20km", "am_peak", "car_pt", 1, 10, 50, 100, 100),
        ("75", "1_5km", "am_peak", "pt_car", 1, 10, 10, 100, 100),
        ("75", "under_1km", "off_peak", "pt_car", 1, 0, 0, None, None),
        ("92", "unknown", "off_peak", "walk", 2, 40, 0, 100, None),
        ("all", "all", "all", "car_pt", 1, 10, 50, SIXTH, 5 * SIXTH),
        ("all", "all", "all", "pt_car", 2, 10, 10, SIXTH, SIXTH),
        ("all", "all", "all", "walk", 2, 40, 0, 4 * SIXTH, 0),
    ],
    "modal_share_by_area": [
        ("75", "pt_car", 1, 0, None),
        ("92", "walk", 2, 40, 100),
        ("inner", "car_pt", 1, 10, SIXTH),
        ("inner", "pt_car", 2, 10, SIXTH),
        ("inner", "walk", 2, 40, 4 * SIXTH),
    ],
    "modal_share_by_group": [
        *(("age_band", "35_64", mode, 1, 10, THIRD) for mode in ("car", "pt", "walk")),
        *(
            ("has_license", "true", mode, 1, 10, THIRD)
            for mode in ("car", "pt", "walk")
        ),
        *(("income_class", "2", mode, 1, 10, SIXTH) for mode in ("car", "pt", "walk")),
        ("age_band", "under_18", "car_passenger", 1, 30, 100),
        ("has_license", "false", "car_passenger", 1, 30, 100),
        ("income_class", "2", "car_passenger", 1, 30, 50),
    ],
    "modal_shift": [
        ("75", "car", 10, 0, SIXTH, 0, -SIXTH),
        ("75", "car_passenger", 30, 0, 50, 0, -50),
        ("75", "pt", 10, 20, SIXTH, 100, 5 * SIXTH),
        ("75", "walk", 10, 0, SIXTH, 0, -SIXTH),
        ("92", "walk", 0, 40, None, 100, None),
        ("all", "car", 10, 0, SIXTH, 0, -SIXTH),
        ("all", "car_passenger", 30, 0, 50, 0, -50),
        ("all", "pt", 10, 20, SIXTH, THIRD, SIXTH),
        ("all", "walk", 10, 40, SIXTH, 2 * THIRD, 50),
    ],
    "exclusion_bias": [
        ("raw", "pt", 4, 3, 60, 30),
        ("raw", "walk", 3, 2, 140, 70),
        ("cleaned", "pt", 4, 3, 60, 60),
        ("cleaned", "walk", 2, 1, 40, 40),
        ("filtered", "pt", 2, 1, 20, THIRD),
        ("filtered", "walk", 2, 1, 40, 2 * THIRD),
        *((stage, "car", 1, 1, 0, 0) for stage in ("raw", "cleaned", "filtered")),
    ],
    "od_matrix": [
        ("75", "75", "car", 1, 0, None, None),
        ("75", "92", "pt", 1, 10, 100, 5000),
        ("92", "75", "pt", 1, 10, 100, 1000),
        ("92", "92", "walk", 2, 40, 100, None),
        ("75", "75", "all", 1, 0, 0, None),
        ("75", "92", "all", 1, 10, 100, 5000),
        ("92", "75", "all", 1, 10, 20, 1000),
        ("92", "92", "all", 2, 40, 80, None),
    ],
    "balance_commune_flows": [
        ("75101", "92012", 10, 50),
        ("75101", "75102", 40, 8),
        ("92012", "75101", 10, 2),
    ],
    "distance_quantiles": [
        (area, "pt", 2, 1000, 1000, 5000, 5000) for area in ("75", "all")
    ],
    "trips_under_way": [
        (25200, "pt", 1, 10),
        (26100, "pt", 1, 10),
        (27000, "pt", 1, 10),
        (32400, "walk", 2, 40),
    ],
    "trip_rates": [
        ("75", "employed", 1, 3, 120, 12, 100),
        ("75", "student", 1, 1, 20, 2, 100),
        ("75", "other", 1, 0, 0, 0, 0),
    ],
    "home_tours": [
        (0, 1, 2, 28800, 63000, True, "work", "car", 12000),
        (0, 2, 1, 72000, 73800, False, "leisure", "walk", 0),
        (1, 1, 1, 29400, 30600, False, "education", "car_passenger", 2000),
    ],
    "stranded_vehicles": [(0, 1, "car", 10, "pt", True, 0, "92", "work", 32400)],
    "export_day_plans": [
        (0, 0, "home", "75", "75101", None, 28800, "car"),
        (0, 1, "work", "92", "92012", 32400, 61200, "pt"),
        (0, 2, "home", "75", "75101", 63000, 72000, "walk"),
        (0, 3, "leisure", "75", "75102", 73800, None, None),
        (1, 0, "home", "75", "75101", None, 29400, "car_passenger"),
        (1, 1, "education", "75", "75102", 30600, None, None),
        (2, 0, "home", "75", None, None, None, None),
    ],
    # Match distances to the worker and the student are 9 and 5 for person 1, and 8 and 6 for person 3.
    # No 2010 respondent lives in department 92.
    "match_survey_persons": [
        (1, "75", 1, 5, 1, 17, "female", False, True, False),
        (2, "92", 0, *[None] * 7),
        (3, "75", 1, 6, 1, 17, "female", False, True, False),
    ],
    "activity_patterns": [
        ("home", 1, 20, THIRD, 1),
        ("home>education", 1, 30, 50, 2),
        ("home>work>home>leisure", 1, 10, SIXTH, 3),
    ],
    "presence_by_hour": [
        (7, "75", "home", 3, 60),
        (8, "75", "home", 2, 50),
        (8, "75", "travel", 1, 10),
        (9, "92", "work", 1, 10),
        (27, "75", "leisure", 1, 10),
        *((hour, "75", "education", 1, 30) for hour in (9, 27)),
        *((hour, "75", "home", 1, 20) for hour in (9, 27)),
    ],
    "household_equipment": [
        ("75", "2", 1, 10, 2, 2, 100),
        ("75", "-1", 1, 30, 0, 0, 0),
        ("75", "all", 2, 40, 0.5, 0.5, 25),
        ("all", "all", 2, 40, 0.5, 0.5, 25),
    ],
    "shared_car_trips": [(3, 0, 0, 0, 600)],
    "rake_person_weights": [(0, 10, 30), (1, 30, 30), (2, 20, 20)],
    "effective_sample_sizes": [
        (area, 3, 60, 3600 / 1400, 7 / 6) for area in ("75", "all")
    ],
    "check_trip_counts": [(1, 2, 1)],
    "excluded_persons": [
        (2018, 4, 1, False),
        (2018, 6, 0, True),
        (2010, 3, 1, False),
        (2010, 4, 0, True),
    ],
    "key_audit": [
        ("raw18_trips", 9, 1, 1, 0, 0),
        ("raw18_legs", 11, 0, 1, 1, 1),
        ("raw10_households", 3, 0, 0, 0, 0),
        ("raw10_persons", 5, 0, 0, 0, 0),
        ("raw10_trips", 6, 0, 0, 0, 1),
    ],
    "unknown_codes": [
        ("raw18_trips.modp_h7", "bus", 1, 7),
        ("raw18_legs.moyen", "b11", 1, 10),
        ("raw10_trips.modp_h7", "9", 1, 4),
        ("raw10_trips.destmot_h9", None, 1, 4),
    ],
    "unknown_zones": [
        ("raw18_trips.resdep", "#V", 1),
        ("raw10_trips.destcomm", "99999", 1),
    ],
    "suspect_trips": [
        (3, 2, False, False, False, True, False),
        (5, 4, False, False, True, False, False),
        (7, 6, True, True, False, False, False),
    ],
    "resent_files": [("b/survey_2018.xlsx", "a/survey_2018.xlsx", 3)],
    "merge_trip_corrections": [
        (0, None, 1, 10),
        (None, 2, 2, 5),
        (4, None, 3, None),
        (5, None, 4, 40),
        (6, None, 5, 100),
        (7, None, 6, 0),
    ],
    "refresh_modal_share": [
        (JANUARY, "pt", 1, 10, 20),
        (JANUARY, "walk", 2, 40, 80),
        (JANUARY, "car", 1, 0, 0),
        (FEBRUARY, "pt", 1, 10, 2 * THIRD),
        (FEBRUARY, "walk", 1, 5, THIRD),
        (FEBRUARY, "car", 1, 0, 0),
    ],
    "stream_intermodal_trips": [
        (0, 1, 1, 1, "car_pt", 3),
        (1, 1, 1, 2, "pt_car", 3),
        (4, 3, 1, 1, "pt_car", 4),
    ],
    "stream_daily_intake": [
        (JANUARY, "75", 5, 0, 1),
        (JANUARY, "92", 1, 1, 0),
        (JANUARY, "#V", 1, 0, 0),
        (date(2018, 1, 2), "75", 1, 0, 0),
    ],
    "stream_unmatched_legs": [(1, 1, 1, 1, at(61)), (10, 9, 1, 1, at(0))],
    "stream_interview_sessions": [
        (1, at(0), at(30), 2, 1),
        (1, at(61), at(61), 1, 0),
        (2, at(0), at(0), 2, 1),
    ],
}

# For large results, these queries select the rows and columns that have hand-computed expected values.
EXCERPT_QUERIES = {
    "modal_share_cube": """FROM result WHERE 'all' NOT IN (departement_id, distance_band, day_period)
        OR (departement_id = 'all' AND distance_band = 'all' AND day_period = 'all')""",
    "modal_share_by_group": "FROM result WHERE dimension IN ('age_band', 'has_license', 'income_class')",
    "presence_by_hour": "FROM result WHERE at_hour IN (7, 8, 9, 27)",
    "merge_trip_corrections": "SELECT src_row, change_id, ident, poids FROM result",
    "stream_interview_sessions": "FROM result WHERE ident <= 2",
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def parse_timestamped_rows(csv_text: str, timestamp_col: str) -> list[dict]:
        return [
            row | {timestamp_col: at(row["minute"])} for row in parse_rows(csv_text)
        ]

    tables = {
        "raw_zones": parse_rows(ZONES),
        "raw18_trips": parse_timestamped_rows(TRIPS_2018, "entered_at"),
        "raw18_legs": parse_timestamped_rows(LEGS_2018, "entered_at"),
        "trip_corrections": parse_timestamped_rows(CORRECTIONS, "changed_at"),
        "raw10_households": parse_rows(HOUSEHOLDS_2010),
        "raw10_persons": parse_rows(PERSONS_2010),
        "raw10_trips": parse_rows(TRIPS_2010),
        "survey_files": build_survey_file_rows(FILES),
    }
    return run_jobs(
        spark, write_tables(tmp_path_factory.mktemp("worked"), tables), EXPECTED
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_hand_computed_result(results, name):
    result = results[name].result()
    if name in EXCERPT_QUERIES:
        result = duckdb.sql(EXCERPT_QUERIES[name]).to_arrow_table()
    expected = [
        dict(zip(result.column_names, row, strict=True)) for row in EXPECTED[name]
    ]
    assert_same_rows(result, pa.Table.from_pylist(expected, result.schema))
