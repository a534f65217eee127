"""Tests on a synthetic 2010 survey that is small enough to verify by hand."""

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.support.compare import assert_same_rows, configured, tuples
from tests.support.tables import create_df, parse_rows, write_tables
from tripweave.errors import DataQualityError
from tripweave.operators import survey_2010
from tripweave.operators.diaries import repair_times
from tripweave.operators.ordered_groups import OrderedGroups
from tripweave.operators.skew import SLICE_ROWS_SETTING
from tripweave.operators.zones import StudyArea
from tripweave.plans.inputs import Inputs
from tripweave.plans.quality.jobs import check_household_size
from tripweave.plans.survey_2010.jobs import clean_2010_households, link_2010_ids
from tripweave.settings import Settings

HOUSEHOLDS = """
    nquest,resdep,poidsm,nb_velo,nb_vd,nb_2rm,revenu,mnp
    30,75,100,2,1,1,4,3
    10,92,80,0,0,0,11,1
    20,60,50,1,1,0,,2
"""
PERSONS = """
    nquest,np,resdep,poidsp,sexe,age,permvp,perm2rm,abontc,occp,nbdepl,cs8
    30,1,75,110,1,40,1,2,1,1,2,3
    30,2,75,120,2,14,2,1,2,4,1,
    30,3,75,130,,13,,,,,,
    99,1,75,10,1,50,1,2,1,1,0,3
    10,1,92,80,2,70,1,2,1,7,1,7
    20,1,60,50,1,30,1,2,1,2,0,5
    20,2,60,50,1,,1,2,1,2,0,5
"""
TRIPS = """
    nquest,np,nd,ordep,destdep,orh,orm,desth,destm,dportee,modp_h7,ormot_h9,destmot_h9
    30,1,1,75,92,8,0,8,30,5.5,4,1,2
    30,1,2,92,60,8,10,8,20,1,3,2,5
    30,1,3,92,75,24,10,24,40,5.5,6,5,1
    30,2,1,75,75,9,0,9,15,1,3,1,9
    10,1,1,92,92,10,,10,20,1,7,1,5
"""
HOUR, DAY = 3600, 86400


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    csv_by_table = {
        "raw10_households": HOUSEHOLDS,
        "raw10_persons": PERSONS,
        "raw10_trips": TRIPS,
    }
    return write_tables(
        tmp_path_factory.mktemp("small"),
        {name: parse_rows(text) for name, text in csv_by_table.items()},
    )


@pytest.fixture(scope="module")
def cleaned(spark, data_dir):
    linked = survey_2010.LinkedSurvey(Inputs(spark, data_dir).raw_2010)
    return survey_2010.clean(linked.persons.checkpoint(), linked.trips.checkpoint())


def test_households(cleaned):
    assert tuples(cleaned.households) == [
        (0, 30, 100, 3, "75", 2, 2, 3, 1.8),
        (2, 20, 50, 2, "60", 1, 1, -1, 1.0),
    ]


def test_persons(cleaned):
    assert tuples(cleaned.persons) == [
        (
            0,
            0,
            30,
            1,
            110,
            110,
            40,
            "male",
            "75",
            True,
            False,
            True,
            False,
            2,
            3,
            False,
        ),
        (
            1,
            0,
            30,
            2,
            120,
            120,
            14,
            "female",
            "75",
            False,
            True,
            True,
            True,
            1,
            8,
            True,
        ),
        (
            2,
            0,
            30,
            3,
            130,
            130,
            13,
            None,
            "75",
            False,
            False,
            False,
            False,
            0,
            8,
            False,
        ),
        (4, 2, 20, 1, 50, 50, 30, "male", "60", True, False, True, False, 0, 5, False),
    ]


def test_cleaning_drops_trip_fully_overlapped_by_earlier_trip(cleaned):
    assert tuples(cleaned.trips) == [
        (
            0,
            0,
            0,
            30,
            1,
            1,
            110,
            "car",
            "home",
            "work",
            "75",
            "92",
            5500,
            28800,
            30600,
            1800,
            56400,
            True,
            False,
        ),
        (
            2,
            0,
            0,
            30,
            1,
            3,
            110,
            "pt",
            "work",
            "home",
            "92",
            "75",
            5500,
            87000,
            88800,
            1800,
            None,
            False,
            True,
        ),
        (
            3,
            1,
            0,
            30,
            2,
            1,
            120,
            "car_passenger",
            "home",
            "other",
            "75",
            "75",
            1000,
            32400,
            33300,
            900,
            None,
            1,
            1,
        ),
    ]


def test_area_filter_keeps_residents_without_trips_and_is_idempotent(cleaned):
    area = StudyArea(("75", "92"))
    published = survey_2010.restrict_to_area(cleaned, area)
    assert [tuples(df, df.columns[0]) for df in published] == [
        [(0,)],
        [(0,), (1,), (2,)],
        [(0,), (2,), (3,)],
    ]
    for filtered_df, refiltered_df in zip(
        published, survey_2010.restrict_to_area(published, area)
    ):
        assert_same_rows(refiltered_df, filtered_df)


@pytest.mark.parametrize(
    ("job", "problem"),
    [
        (link_2010_ids, "Rejected persons of 2010: 1"),
        (clean_2010_households, "another size than reported: 1"),
        (check_household_size, "another size than reported: 2 20 2 1"),
    ],
)
def test_strict_mode(spark, data_dir, job, problem):
    with pytest.raises(DataQualityError, match=problem):
        job(spark, data_dir, Settings(strict=True))


def compute_reference_repair(diary: list[tuple]) -> list[tuple]:
    """Return (trip number, departure, arrival) for each trip retained after time repair."""
    if any(None in trip for trip in diary):
        return [(number, *trip) for number, trip in enumerate(diary)]
    raw_times = [time for trip in diary for time in trip]
    times = [
        time + DAY * sum(raw_times[i] - raw_times[i + 1] > 12 * HOUR for i in range(n))
        for n, time in enumerate(raw_times)
    ]
    repaired, latest_arrival = [], float("-inf")
    for number in range(len(diary)):
        departure, arrival = sorted(times[2 * number : 2 * number + 2])
        if arrival >= latest_arrival:
            repaired.append((number, max(departure, latest_arrival), arrival))
            latest_arrival = arrival
    return repaired


clock_times = st.integers(0, 28).map(lambda hour: hour * HOUR)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    diaries=st.lists(
        st.lists(st.tuples(clock_times, clock_times), min_size=1, max_size=30),
        min_size=20,
        max_size=40,
    )
)
@example(
    diaries=[
        [(85800, 600), (1200, 1800)],
        [(900, 600), (700, 800), (850, 1200)],
        [(13 * HOUR, HOUR), (13 * HOUR + 1, HOUR)],
        [(900, 600), (None, 100)],
    ]
)
def test_time_repair_matches_reference_implementation(spark, diaries):
    rows = [
        (person, number, *trip)
        for person, diary in enumerate(diaries)
        for number, trip in enumerate(diary)
    ]
    trips = create_df(
        spark,
        rows,
        "person int, number int, departure_time double, arrival_time double",
    )
    with configured(spark, {SLICE_ROWS_SETTING: "4"}):
        repaired = repair_times(trips, OrderedGroups.of(trips, ["person"], ["number"]))
    expected = [
        (person, *trip)
        for person, diary in enumerate(diaries)
        for trip in compute_reference_repair(diary)
    ]
    assert tuples(repaired.filter("NOT is_swallowed"), *trips.columns) == expected
