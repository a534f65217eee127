"""Tests on a synthetic 2018 survey that is small enough to verify by hand."""

import itertools
import logging

import pytest

from tests.support.compare import assert_same_rows, tuples
from tests.support.tables import create_df, parse_rows, create_raw_df, write_tables
from tripweave.errors import DataQualityError
from tripweave.operators import checks, intermodal, shares, survey_2018
from tripweave.plans.inputs import Inputs
from tripweave.plans.quality.jobs import check_region
from tripweave.plans.shares.jobs import modal_share_report
from tripweave.plans.survey_2018 import jobs
from tripweave.settings import Settings
from tripweave.sources.store import StoredTable

ZONES = """
    code_iris,depcom,dep,reg
    751130101,75113,75,11
    751130102,75113,75,11
    920120101,92012,92,11
    600570101,60057,60,32
    2A0040101,2A004,2A,94
"""
TRIPS = """
    ident,np,nd,resdep,poids,ordep,destdep,orhor,desthor,dportee,modp_h7
    9,1,1,75113,10,75.0,92,480,510,5.5,A1_TC
    9,1,2,75113,10,92,75,1450,1480,5.5,A1_TC
    2,1,1,92,99,92,92,,600,1,A5_Vélo
    2,1,2,92,99,92,92,700,720,1,A7_Marche
    1,1,1,92,20,92,75,500,540,8,A4_2RM
    1,1,2,92,20,75,92,900,930,8,A6_Autres
    1,2,1,92,20,92,92,420,450,3,A3_Voiture passger
    1,2,2,92,20,92,92,1000,1030,,A7_Marche
    3,1,1,75,7,75,#VALUE,600,700,,A5_Vélo
    4,1,1,60,7,75,92,600,620,4,A2_Voiture conducteur
    9,1,,60,7,75,92,,,4,A1_TC
"""
LEGS = """
    ident,np,nd,nt,moyen
    9,1,1,1,B21
    9,1,1,2,"B616,SKATEBOARD"
    9,1,1,3,B11
    9,1,2,1,B21
    9,1,2,2,B12
    9,1,2,3,B21
    9,1,9,1,B11
    2,1,1,1,B40
    1,1,1,1,B31
    1,1,1,2,B14
    1,1,2,2,B512
    1,1,2,1,B21
    1,2,1,1,B22
    1,2,1,2,B11
    3,1,1,1,B521
    4,1,1,1,
    8,1,1,1,B11
"""
EXPECTED_REPORT = {
    "MS_mode_5": {"bike": 0, "car": 20, "car_passenger": 20, "pt": 40, "walk": 20},
    "MS_intermode_5": {"car_passenger": 20, "car_pt": 30, "pt_car": 30, "walk": 20},
    "MS_mode_7": {
        "2RM": 20,
        "bike": 0,
        "car": 0,
        "car_passenger": 20,
        "other": 20,
        "pt": 20,
        "walk": 20,
    },
    "MS_intermode_7": {
        "2RM": 20,
        "car_passenger": 20,
        "car_pt": 10,
        "other": 20,
        "pt_car": 10,
        "walk": 20,
    },
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    csv_by_table = {"raw_zones": ZONES, "raw18_trips": TRIPS, "raw18_legs": LEGS}
    return write_tables(
        tmp_path_factory.mktemp("small"),
        {name: parse_rows(text) for name, text in csv_by_table.items()},
    )


def test_cleaning_and_filtering_drop_all_rows_of_excluded_persons(spark, data_dir):
    inputs = Inputs(spark, data_dir)
    cleaned = survey_2018.Survey2018._make(
        df.checkpoint() for df in survey_2018.clean(inputs.trips_2018, inputs.legs_2018)
    )
    assert tuples(cleaned.persons) == [
        ("1_1", 3),
        ("1_2", 4),
        ("3_1", 5),
        ("4_1", 6),
        ("9_1", 1),
    ]
    assert (cleaned.trips.count(), cleaned.legs.count()) == (8, 15)

    published = survey_2018.restrict(cleaned, inputs.area)
    assert tuples(published.persons, "person_id") == [(1,), (3,), (4,)]
    assert (published.trips.count(), published.legs.count()) == (6, 13)
    for filtered_df, refiltered_df in zip(
        published, survey_2018.restrict(published, inputs.area)
    ):
        assert_same_rows(refiltered_df, filtered_df)


def test_report_is_in_display_order_and_includes_modes_of_dropped_trips(
    spark, data_dir
):
    rows = [
        (name, mode, weight, weight)
        for name, modes in EXPECTED_REPORT.items()
        for mode, weight in modes.items()
    ]
    expected = [(*row, rank) for rank, row in enumerate(rows, start=1)]
    assert [
        tuple(row) for row in modal_share_report(spark, data_dir).collect()
    ] == expected


def test_shares_within_groups(spark, data_dir):
    by_department = shares.modal_share(
        Inputs(spark, data_dir).study_trips_2018, "mode_5", "departement_id"
    )
    expected_dept_92 = [
        ("92", mode, 1, 20, 25) for mode in ("car", "car_passenger", "pt", "walk")
    ]
    assert tuples(by_department) == [("75", "pt", 2, 20, 100), *expected_dept_92]


def test_report_for_empty_area_has_null_percentages(spark, data_dir):
    report = modal_share_report(spark, data_dir, Settings(departments=("99",)))
    rows = set(tuples(report, "modal_share_id", "nb_trips_W", "percentage"))
    assert rows == {("MS_mode_5", 0, None), ("MS_mode_7", 0, None)}


def test_intermodal_classification_matches_mode_chain_for_all_short_sequences(spark):
    mode_by_code = {"B21": "car", "B11": "pt", "B611": ""}
    sequences = [
        codes
        for length in range(7)
        for codes in itertools.product(mode_by_code, repeat=length)
    ]
    keys = [{"ident": 1, "np": 1, "nd": nd} for nd in range(len(sequences))]
    trips = create_raw_df(
        spark, "raw18_trips", [key | {"modp_h7": "A5_Vélo"} for key in keys]
    )
    legs = [
        key | {"src_row": key["nd"] * 10 + n, "moyen": code}
        for key in keys
        for n, code in enumerate(sequences[key["nd"]])
    ]
    classified = intermodal.classify_trips(
        survey_2018.decode_trips(trips),
        survey_2018.decode_legs(create_raw_df(spark, "raw18_legs", legs)),
    )

    chains = ("".join(mode_by_code[code] for code in codes) for codes in sequences)
    expected = [
        "pt_car" if "ptcar" in chain else "car_pt" if "carpt" in chain else "bike"
        for chain in chains
    ]
    assert tuples(classified, "survey_trip_id", "intermode_7") == list(
        enumerate(expected)
    )


def test_legs_can_be_ordered_by_leg_number(spark, data_dir):
    inputs = Inputs(spark, data_dir)
    trip = inputs.trips_2018.filter("src_row = 5")
    assert (
        intermodal.classify_trips(trip, inputs.legs_2018).first().intermode_5
        == "pt_car"
    )
    assert (
        intermodal.classify_trips(trip, inputs.legs_2018, "survey_route_id")
        .first()
        .intermode_5
        == "car_pt"
    )


def test_department_filter_restricts_area_and_preserves_ids(spark, data_dir):
    assert tuples(
        jobs.filter_2018_persons(
            spark, data_dir, Settings(regions=(), departments=("92",))
        )
    ) == [("1_2", 4)]


@pytest.mark.parametrize("regions", [(11, 32), ()])
def test_out_of_region_zones_fail_job(spark, data_dir, regions):
    with pytest.raises(DataQualityError, match="outside region 11: .*60"):
        jobs.filter_2018_legs(spark, data_dir, Settings(regions=regions))
    with pytest.raises(DataQualityError, match="600570101"):
        check_region(spark, data_dir, Settings(regions=regions, strict=True))


def test_rejected_rows_are_quarantined_and_drop_counts_logged(
    spark, data_dir, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "tripweave"):
        jobs.clean_2018_persons(spark, data_dir, Settings(output_dir=str(tmp_path)))
    assert "Dropped 1 of 6 persons" in caplog.text
    quarantined = StoredTable(spark, f"{tmp_path}/2018/quarantine/trips").read()
    assert tuples(quarantined, "src_row", "reason") == [(10, "missing nd")]
    assert StoredTable(spark, f"{tmp_path}/2018/cleaned/persons").read().count() == 5


@pytest.mark.parametrize(
    ("job", "problem", "table"),
    [
        (jobs.clean_2018_persons, "Rejected trips of 2018: 1", "cleaned/persons"),
        (jobs.filter_2018_trips, "without a distance: 1", "published/trips"),
    ],
)
def test_strict_mode_fails_before_committing_output(
    spark, data_dir, tmp_path, job, problem, table
):
    with pytest.raises(DataQualityError, match=problem):
        job(spark, data_dir, Settings(output_dir=str(tmp_path), strict=True))
    assert not StoredTable(spark, f"{tmp_path}/2018/{table}").exists()


def test_column_and_distance_checks(spark):
    rows = [(1, 0.0, 5.0), (2, float("nan"), 5.0), (3, -1.0, None)]
    trips = create_df(
        spark, rows, "id int, euclidean_distance double, routed_distance double"
    )
    assert tuples(checks.missing_distances(trips), "id") == [(2,), (3,)]
    assert tuples(checks.missing_distances(trips.drop("euclidean_distance")), "id") == [
        (3,)
    ]
    with pytest.raises(DataQualityError, match="distance column"):
        checks.missing_distances(trips.select("id"))
    with pytest.raises(DataQualityError, match="Missing columns: mode_5, mode_7"):
        checks.require_columns(trips, ["mode_5", "id", "mode_7"])
