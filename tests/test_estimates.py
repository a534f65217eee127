"""Tests that sketch, sampling and bootstrap estimates are within their error bounds of the exact values."""

import math

import numpy as np
import pytest

from tests.support.compare import assert_same_rows, query, run_reference_query, tuples
from tests.support.running import run_jobs
from tests.support.tables import create_df
from tripweave.codebooks import INTERMODES_5
from tripweave.operators.households import sample_households
from tripweave.operators.uncertainty import compute_bootstrap_intervals
from tripweave.plans.households.jobs import household_sample
from tripweave.plans.statements import build_statement
from tripweave.settings import Settings
from tripweave.sources.store import StoredTable

ESTIMATE_JOBS = [
    "approx_travellers",
    "approx_duration_quantiles",
    "frequent_commune_pairs",
    "bootstrap_share_intervals",
]


@pytest.fixture(scope="module", params=["given", "awkward"])
def folder(request, data_root, awkward_dir):
    return data_root / "sf0.01" if request.param == "given" else awkward_dir


@pytest.fixture(scope="module")
def results(spark, folder):
    return run_jobs(spark, folder, ESTIMATE_JOBS)


def test_duration_quantiles_are_within_rank_error(results, folder):
    valid_durations_sql = "FROM raw18_trips WHERE NOT isnan(desthor - orhor)"
    walk_durations = np.sort(
        query(
            folder,
            f"SELECT desthor - orhor {valid_durations_sql} AND modp_h7 = 'A7_Marche'",
        )[0].to_numpy()
    )
    stats_by_mode = {
        row[0]: row[1:] for row in tuples(results["approx_duration_quantiles"].result())
    }
    assert sum(row[0] for row in stats_by_mode.values()) == len(
        query(folder, valid_durations_sql)
    )
    assert stats_by_mode["walk"][0] == len(walk_durations)
    for quantile, value in zip([0.05, 0.5, 0.95, 0.99], stats_by_mode["walk"][1:]):
        assert (
            np.abs(
                np.flatnonzero(walk_durations == value)
                + 1
                - quantile * len(walk_durations)
            ).min()
            <= 0.002 * len(walk_durations) + 1
        )


def test_frequent_pairs_match_exact_counts(results, folder):
    exact_sql = """SELECT orcomm, destcomm, count(*) AS trips FROM raw10_trips
               WHERE orcomm IS NOT NULL AND destcomm IS NOT NULL
               GROUP BY orcomm, destcomm QUALIFY 500 * trips >= sum(trips) OVER ()"""
    assert_same_rows(
        results["frequent_commune_pairs"].result(), query(folder, exact_sql)
    )


def test_bootstrap_depends_on_seed_but_not_partitioning(spark):
    rows = [
        ("75", household_id, INTERMODES_5[household_id % 3], household_id / 4)
        for household_id in range(200)
    ]
    rows += [("92", 1, "car", None), ("93", 1, "car", 2.0)]
    trips_df = create_df(
        spark,
        rows,
        "departement_id string, survey_household_id bigint, mode string, trip_weight double",
    )
    baseline = compute_bootstrap_intervals(
        trips_df, "mode", INTERMODES_5, seed=1
    ).toArrow()
    assert_same_rows(
        compute_bootstrap_intervals(
            trips_df.repartition(5), "mode", INTERMODES_5, seed=1
        ),
        baseline,
    )
    assert tuples(
        compute_bootstrap_intervals(trips_df, "mode", INTERMODES_5, seed=2)
    ) != tuples(baseline)
    assert tuples(baseline)[-2:] == [
        ("92", "car", 1, None, None, None, None),
        ("93", "car", 1, 100, 0, 100, 100),
    ]


def test_stratified_sample_has_exact_size_and_is_uniform_and_reproducible(spark):
    stratum_sizes = {"75": 70_000, "92": 100, "93": 101, None: 1}
    departments = [
        department for department, size in stratum_sizes.items() for _ in range(size)
    ]
    rows = [
        (household_id, department, 2.0)
        for household_id, department in enumerate(departments)
    ]
    households_df = create_df(
        spark,
        rows,
        "household_id bigint, departement_id string, household_weight double",
    )
    sample = sample_households(households_df, 0.07, seed=1).toArrow()
    strata = sample.to_pandas().groupby("departement_id")
    expected_counts = {"75": 4900, "92": 7, "93": 8, "unknown": 1}
    assert strata.draw_no.apply(sorted).to_dict() == {
        name: list(range(1, n + 1)) for name, n in expected_counts.items()
    }
    assert strata.sample_weight.sum().tolist() == pytest.approx(
        [2 * size for size in stratum_sizes.values()]
    )
    assert np.histogram(strata.get_group("75").household_id, 7, (0, 70_000))[
        0
    ] == pytest.approx(700, abs=100)
    assert_same_rows(
        sample_households(households_df.repartition(3), 0.07, seed=1), sample
    )
    assert tuples(sample_households(households_df, 0.07, seed=2)) != tuples(sample)


def test_sample_contains_complete_households(spark, awkward_dir, tmp_path):
    sample = household_sample(
        spark, awkward_dir, Settings(output_dir=str(tmp_path), sampling_rate=0.25)
    ).toPandas()
    stratum_sizes = (
        run_reference_query(awkward_dir, "filter_2010_households")
        .to_pandas()
        .departement_id.fillna("unknown")
        .value_counts()
    )
    assert sample.departement_id.value_counts().to_dict() == {
        stratum: math.ceil(size / 4) for stratum, size in stratum_sizes.items()
    }
    for name in ("households", "persons", "trips"):
        expected = query(
            awkward_dir,
            f"FROM ({build_statement(f'filter_2010_{name}')}) WHERE household_id IN {sample.household_id.tolist()}",
        )
        assert_same_rows(
            StoredTable(spark, f"{tmp_path}/2010/sample/{name}")
            .read()
            .drop("expansion"),
            expected,
        )
