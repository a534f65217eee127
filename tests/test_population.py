"""Tests for traffic simulation inputs: person matching, population synthesis and day plans."""

import math
from collections import Counter
from xml.etree import ElementTree

import numpy as np
import pandas as pd
import pytest

from tests.support.compare import (
    assert_same_rows,
    configured,
    run_reference_query,
    tuples,
)
from tests.support.reads import rows_read
from tests.support.tables import create_df
from tripweave.codebooks import MODES_5
from tripweave.models import matching
from tripweave.operators.skew import SLICE_ROWS_SETTING
from tripweave.operators.synthesis import with_household_copy_counts
from tripweave.plans.days.jobs import export_day_plans
from tripweave.plans.households.jobs import synthesize_population
from tripweave.plans.inputs import Inputs
from tripweave.plans.models.jobs import match_survey_persons
from tripweave.settings import Settings
from tripweave.sources.store import StoredTable

LARGE_DATA_CONF = {
    SLICE_ROWS_SETTING: "50",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def build_person_profiles(trips: pd.DataFrame, mode_col: str) -> pd.DataFrame:
    metres = trips.euclidean_distance
    hours = trips.departure_time / 3600
    distance_bands = np.where(
        metres.isna(), 4, np.digitize(metres, [1000, 5000, 20_000])
    )
    periods = hours.between(7, 9, "left") + 2 * hours.between(16, 19, "left")
    one_hot = [
        trips[mode_col].to_numpy()[:, None] == MODES_5,
        np.eye(5)[distance_bands],
        np.eye(3)[periods],
    ]
    return pd.DataFrame(np.hstack(one_hot), trips.person_id).groupby("person_id").sum()


def test_tied_donors_are_sampled_by_weight_regardless_of_partitioning(spark):
    shared_cols = "0D AS euclidean_distance", "0D AS departure_time"
    department_expr = "if(id = 0, '92', '75') AS departement_id"
    recipients = spark.range(4001).selectExpr(
        "id AS person_id",
        "id AS src_row",
        department_expr,
        "'walk' AS mode_5",
        *shared_cols,
    )
    donor_rows = [
        (1, "car", 1.0),
        (2, "car", 3.0),
        (3, "pt", 4.0),
        (4, "walk", 0.0),
        (5, "walk", math.inf),
    ]
    donors = create_df(
        spark, donor_rows, "person_id bigint, mode string, person_weight double"
    ).selectExpr(
        "*",
        "'75' AS departement_id",
        *shared_cols,
        *(f"person_id AS {name}" for name in matching.DEMOGRAPHICS),
    )
    matches = matching.match_persons(recipients, donors, seed=1).toArrow()
    counts = Counter(
        tuples(matches, "nearest_donors", "match_distance", "donor_person_id")
    )
    assert counts == pytest.approx(
        {(3, 2, 1): 500, (3, 2, 2): 1500, (3, 2, 3): 2000, (0, None, None): 1}, abs=100
    )
    with configured(spark, LARGE_DATA_CONF):
        assert_same_rows(
            matching.match_persons(recipients.repartition(3), donors, seed=1), matches
        )


def test_matching_handles_nulls_duplicate_ids_long_diaries_and_empty_input(spark):
    def build_trips(diaries: list[tuple], mode_col: str):
        df = create_df(
            spark,
            diaries,
            f"person_id bigint, departement_id string, {mode_col} string, trips int",
        )
        null_cols = (
            "double(NULL) AS euclidean_distance",
            "double(NULL) AS departure_time",
        )
        return df.selectExpr("*", "explode(sequence(1, trips)) AS src_row", *null_cols)

    recipient_rows = [
        (1, "75", "car", 1000),
        (2, "75", "car", 998),
        (3, "75", None, 1),
        (4, None, "car", 1),
        (5, "", "pt", 1),
    ]
    donor_rows = [
        (1, "75", "car", 1000),
        (2, "75", "pt", 1),
        (2, "75", "pt", 2),
        (3, None, "car", 1),
        (4, "", "pt", 1),
    ]
    demographic_cols = (f"nullif(trips, 1) AS {name}" for name in matching.DEMOGRAPHICS)
    recipients = build_trips(recipient_rows, "mode_5")
    donors = build_trips(donor_rows, "mode").selectExpr(
        "*", "1D AS person_weight", *demographic_cols
    )
    columns = "person_id", "nearest_donors", "match_distance", "donor_person_id"
    expected = [
        (1, 1, 0, 1),
        (2, 1, 6, 1),
        (3, 1, 7, 2),
        (4, 0, None, None),
        (5, 1, 0, 4),
    ]
    assert (
        tuples(matching.match_persons(recipients, donors, seed=1), *columns) == expected
    )
    assert (
        tuples(
            matching.match_persons(recipients, donors.limit(0), seed=1), *columns[1:]
        )
        == [(0, None, None)] * 5
    )
    assert matching.match_persons(recipients.limit(0), donors, seed=1).isEmpty()


def test_matching_job_equals_match_persons_with_default_arguments(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    expected = matching.match_persons(
        inputs.published_trips_2018, inputs.person_numbered_2010.published_trips, seed=1
    )
    assert_same_rows(
        match_survey_persons(spark, awkward_dir, Settings(seed=1)), expected
    )


def test_copy_counts_round_expected_values_and_preserve_department_totals(spark):
    department_expr = "if(id % 3 = 0, NULL, '75') AS departement_id"
    households = spark.range(3001).selectExpr(
        "id AS household_id", department_expr, "(id % 10) * 250D AS household_weight"
    )
    copy_counts = with_household_copy_counts(households, 0.001, seed=1).toArrow()
    counts_pdf = copy_counts.to_pandas().assign(
        expected=lambda pdf: pdf.household_weight / 1000
    )
    assert (abs(counts_pdf.copies - counts_pdf.expected) < 1).all()
    totals = counts_pdf.groupby("departement_id")[["copies", "expected"]].sum()
    assert (
        totals.index.tolist() == ["75", "unknown"]
        and (totals.copies == np.floor(totals.expected + 0.5)).all()
    )
    assert counts_pdf.groupby("expected").copies.mean().to_numpy() == pytest.approx(
        np.arange(1, 10) / 4, abs=0.1
    )
    with configured(spark, LARGE_DATA_CONF):
        assert_same_rows(
            with_household_copy_counts(households.repartition(5), 0.001, seed=1),
            copy_counts,
        )
    midpoint_df = create_df(
        spark,
        [(1, "75", 2500.0)],
        "household_id bigint, departement_id string, household_weight double",
    )
    assert tuples(with_household_copy_counts(midpoint_df, 0.001, seed=1), "copies") == [
        (3,)
    ]


def test_every_synthetic_household_has_its_own_persons_and_trips(
    spark, awkward_dir, tmp_path
):
    settings = Settings(output_dir=str(tmp_path), sampling_rate=0.1)
    households = (
        synthesize_population(spark, awkward_dir, settings)
        .toPandas()
        .sort_values("synthetic_household_id")
    )
    assert (
        households.synthetic_household_id.tolist() == list(range(len(households)))
        and households.household_id.duplicated().any()
    )
    assert households.set_index(
        ["departement_id", "household_id"]
    ).index.is_monotonic_increasing

    parent_keys = households[["synthetic_household_id", "household_id"]]
    for name, entity in (("persons", "person"), ("trips", "trip")):
        source_counts = Counter(
            run_reference_query(awkward_dir, f"filter_2010_{name}")[
                "household_id"
            ].to_pylist()
        )
        assert households[name].tolist() == [
            source_counts[household_id] for household_id in households.household_id
        ]
        pdf = StoredTable(spark, f"{tmp_path}/2010/synthetic/{name}").read().toPandas()
        assert (
            pdf[f"synthetic_{entity}_id"].is_unique
            and len(pdf.merge(parent_keys)) == len(pdf) == households[name].sum()
        )
        parent_keys = pdf[
            [*parent_keys.columns, f"synthetic_{entity}_id", f"{entity}_id"]
        ]


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF], ids=["even", "skewed"])
def test_day_plan_export_of_dirty_diaries_adds_no_trip_scans(
    spark, awkward_dir, settings
):
    def collect_with_scan_count(build_df) -> tuple:
        with rows_read(spark, "raw10_trips", "desth") as scans:
            result = build_df().toArrow()
        return result, len(scans)

    with configured(spark, settings):
        survey = Inputs(spark, awkward_dir).person_numbered_2010
        _, publish_scans = collect_with_scan_count(lambda: survey.published_trips)
        plans, export_scans = collect_with_scan_count(
            lambda: export_day_plans(spark, awkward_dir)
        )
    assert_same_rows(plans, run_reference_query(awkward_dir, "export_day_plans"))
    assert export_scans == publish_scans > 0
    assert survey.is_skewed == bool(settings)


def test_plan_files_are_well_formed_and_contain_each_plan_once(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        export_day_plans(spark, awkward_dir, Settings(output_dir=str(tmp_path)))
    plans = [
        plan
        for file in (tmp_path / "2010/exports").rglob("*.xml")
        for plan in ElementTree.parse(file).getroot()
    ]
    expected = (
        run_reference_query(awkward_dir, "export_day_plans")
        .to_pandas()
        .sort_values("activity_no")
        .groupby("person_id")
    )
    assert sorted(int(plan.get("person_id")) for plan in plans) == list(expected.groups)
    for plan in plans:
        activities = expected.get_group(int(plan.get("person_id")))
        assert [element.tag for element in plan] == ["activity", "trip"] * (
            len(activities) - 1
        ) + ["activity"]
        assert [
            element.get("purpose") for element in plan[0::2]
        ] == activities.purpose.tolist()
        assert [
            element.get("mode") for element in plan[1::2]
        ] == activities.next_mode.tolist()[:-1]
