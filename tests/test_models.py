"""Tests that models beat naive baselines on held-out households and score every row validly, including edge cases."""

import random
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from tests.support.awkward_survey import generate_edge_case_tables
from tests.support.compare import assert_same_rows, run_reference_query, tuples
from tests.support.running import run_jobs
from tests.support.tables import create_df, write_tables
from tripweave.codebooks import MODES_5
from tripweave.models import gravity
from tripweave.models.alignment import unmatched_minutes
from tripweave.models.features import piecewise_linear
from tripweave.models.households import car_ownership, impute_income_class
from tripweave.models.trips import impute_distance, mode_choice
from tripweave.operators.survey_2010 import LinkedSurvey
from tripweave.plans.catalog import all_jobs, jobs_by_topic
from tripweave.plans.inputs import Inputs

MODEL_JOBS = list(jobs_by_topic()["models"])


class ModelResults:
    """Results of all model jobs for one input folder. Other job names fall back to their reference query."""

    def __init__(self, spark, folder):
        self.folder = folder
        self._results = run_jobs(spark, folder, MODEL_JOBS)

    def __getitem__(self, name: str) -> pd.DataFrame:
        table = (
            self._results[name].result()
            if name in MODEL_JOBS
            else run_reference_query(self.folder, name)
        )
        return table.to_pandas()


@pytest.fixture(scope="module")
def given(spark, data_root):
    return ModelResults(spark, data_root / "sf0.01")


@pytest.fixture(scope="module")
def awkward(spark, awkward_dir):
    return ModelResults(spark, awkward_dir)


@pytest.fixture(params=["given", "awkward"])
def either(request):
    return request.getfixturevalue(request.param)


def test_piecewise_features_handle_extreme_and_null_values(spark):
    ages_df = create_df(spark, [(-(2**31),), (15,), (2**31 - 1,), (None,)], "age int")
    features = (
        ages_df.select(piecewise_linear("age", (1, 10, 20)).values)
        .toArrow()[0]
        .to_pylist()
    )
    assert features == [[0, 0], [1, 0.5], [1, 1], [0, 0]]


def test_mode_choice_scores_every_trip(either):
    scored = either["mode_choice_model"]
    probabilities = scored[[f"p_{mode}" for mode in MODES_5]]
    assert sorted(scored.trip_id) == sorted(either["filter_2010_trips"].trip_id)
    assert np.allclose(probabilities.sum(axis=1, skipna=False), 1)
    assert (probabilities.idxmax(axis=1) == "p_" + scored.predicted_mode).all()


def test_mode_choice_beats_frequency_baseline(given):
    scored = given["mode_choice_model"]
    held_out = scored[scored.is_held_out]
    frequencies = scored[~scored.is_held_out]["mode"].value_counts(normalize=True)
    log_loss = -np.mean(
        [np.log(getattr(trip, f"p_{trip.mode}")) for trip in held_out.itertuples()]
    )
    assert log_loss < 0.7 * -np.log(held_out["mode"].map(frequencies)).mean()


def test_household_models_score_every_household(either):
    ownership = either["car_ownership_model"]
    incomes = either["impute_income_class"]
    expected_ids = sorted(either["filter_2010_households"].household_id)
    assert (
        sorted(ownership.household_id) == sorted(incomes.household_id) == expected_ids
    )
    assert ownership.probability.between(0, 1).all()
    assert incomes.predicted_class.between(0, 9).all()
    assert (incomes.is_imputed != incomes.income_class.between(0, 9)).all()
    assert (
        incomes.final_class
        == incomes.predicted_class.where(incomes.is_imputed, incomes.income_class)
    ).all()


def test_car_ownership_auc_exceeds_threshold(given):
    held_out = given["car_ownership_model"].query("is_held_out")
    n_owners = held_out.has_vehicle.sum()
    n_non_owners = (~held_out.has_vehicle).sum()
    assert (
        held_out.probability.rank()[held_out.has_vehicle].sum()
        - n_owners * (n_owners + 1) / 2
    ) / n_owners / n_non_owners > 0.8


def test_income_imputation_beats_median_baseline(given):
    observed = given["impute_income_class"].query("not is_imputed")
    held_out = observed[observed.is_held_out]
    median = observed[~observed.is_held_out].income_class.median()
    model_mae, baseline_mae = (
        (prediction - held_out.income_class).abs().mean()
        for prediction in (held_out.predicted_class, median)
    )
    assert model_mae < 0.6 * baseline_mae


def test_held_out_labels_do_not_leak_into_distance_model(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    perturbed_df = inputs.study_trips_2018.withColumn(
        "euclidean_distance",
        expr("if(survey_household_id % 5 = 0, 77, euclidean_distance)"),
    )
    predictions = (
        impute_distance(trips_df, inputs.area).select("src_row", "predicted_distance")
        for trips_df in (inputs.study_trips_2018, perturbed_df)
    )
    assert_same_rows(*predictions, tolerance=1e-6)


@pytest.mark.parametrize(
    ("model", "table", "answer", "other_answer", "predictions"),
    [
        (
            mode_choice,
            "published_trips",
            "mode",
            "'bike'",
            ["trip_id", "p_bike", "p_car"],
        ),
        (
            car_ownership,
            "persons",
            "number_of_vehicles",
            "0",
            ["household_id", "probability"],
        ),
        (
            impute_income_class,
            "persons",
            "income_class",
            "9",
            ["household_id", "predicted_class"],
        ),
    ],
)
def test_held_out_labels_do_not_leak_into_2010_models(
    spark, awkward_dir, model, table, answer, other_answer, predictions
):
    inputs = Inputs(spark, awkward_dir)
    original_df = getattr(
        LinkedSurvey(inputs.raw_2010, inputs.area, wide_trips=True), table
    )
    perturbed_df = original_df.withColumn(
        answer, expr(f"if(survey_household_id % 5 = 0, {other_answer}, {answer})")
    )
    assert_same_rows(
        *(
            model(df, inputs.area).select(predictions)
            for df in (original_df, perturbed_df)
        ),
        tolerance=1e-6,
    )


def test_gravity_matches_numpy_least_squares(either):
    trips = either["commune_trips"].query(
        "trip_weight > 0 and euclidean_distance > 0 and orcomm != destcomm"
    )
    expected = {}
    for mode, mode_trips in trips.groupby("mode"):
        pairs = mode_trips.groupby(["orcomm", "destcomm"]).agg(
            flow=("trip_weight", "sum"), metres=("euclidean_distance", "mean")
        )
        if len(pairs) >= 30:
            marginal_flows = [
                pairs.flow.groupby(column).transform("sum")
                for column in ("orcomm", "destcomm")
            ]
            design_matrix = np.column_stack(
                [np.ones(len(pairs)), *np.log([*marginal_flows, pairs.metres])]
            )
            coefficients, (residual_ss,), *_ = np.linalg.lstsq(
                design_matrix, np.log(pairs.flow)
            )
            expected[mode] = pytest.approx(
                [
                    len(pairs),
                    *coefficients,
                    1 - residual_ss / np.log(pairs.flow).var(ddof=0) / len(pairs),
                ],
                rel=1e-8,
            )
    assert expected
    assert {
        mode: list(fit)
        for mode, *fit in either["gravity_model"].itertuples(index=False)
    } == expected


def test_gravity_excludes_modes_without_a_unique_solution(spark):
    rng = random.Random(1)
    points = [(rng.random(), rng.random(), rng.random()) for _ in range(30)]
    rows = [("level", 0.1, a, b, c) for a, b, c in points] + [
        ("few", a, a, b, c) for a, b, c in points[1:]
    ]
    rows += [("collinear", c, a, b, 0.3 * a - b) for a, b, c in points]
    rows += [("one origin", a, 0.1, b, c) for a, b, c in points]
    fits_df = gravity.fit_gravity(
        create_df(
            spark,
            rows,
            "mode string, flow double, origin double, destination double, distance double",
        )
    )
    assert tuples(fits_df, "mode", "intercept", "r_squared") == [
        ("level", pytest.approx(0.1), None)
    ]


def compute_profiles_and_centroids(results: ModelResults):
    trips = results["filter_2010_trips"]
    persons = results["traveller_segments"].set_index("person_id").sort_index()
    profiles = (
        pd.get_dummies(trips[["mode", "following_purpose"]])
        .groupby(trips.person_id)
        .mean()
    )
    assert persons.trips.to_dict() == trips.person_id.value_counts().to_dict()
    return persons, profiles, profiles.groupby(persons.segment).mean()


def test_segments_report_distance_to_centroid(either):
    persons, profiles, centroids = compute_profiles_and_centroids(either)
    assert np.allclose(
        persons.centre_distance,
        np.linalg.norm(profiles.values - centroids.loc[persons.segment].values, axis=1),
    )
    assert persons.segment.groupby(profiles.apply(tuple, axis=1)).nunique().max() == 1


def test_segments_have_low_within_cluster_variance(given):
    persons, profiles, centroids = compute_profiles_and_centroids(given)
    nearest_segments = np.linalg.norm(
        profiles.values[:, None] - centroids.values, axis=2
    ).argmin(axis=1)
    assert list(centroids.index) == list(range(6))
    assert (nearest_segments == persons.segment).mean() > 0.98
    assert (persons.centre_distance**2).sum() < 0.38 * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()


def parse_spells(timeline: str) -> list[tuple[str, int]]:
    return [
        (activity, int(minutes))
        for activity, minutes in (spell.split(":") for spell in timeline.split(">"))
    ]


def sum_activity_minutes(timelines: pd.Series, activity: str) -> pd.Series:
    return timelines.map(
        lambda timeline: sum(
            minutes for name, minutes in parse_spells(timeline) if name == activity
        )
    )


@cache
def edit_cost(one: tuple, other: tuple) -> int:
    """Return the edit distance in minutes, where an edit deletes a spell or resizes it to match one of the same activity."""
    if not one or not other:
        return sum(minutes for _, minutes in one + other)
    costs = [
        one[0][1] + edit_cost(one[1:], other),
        other[0][1] + edit_cost(one, other[1:]),
    ]
    if one[0][0] == other[0][0]:
        costs.append(abs(one[0][1] - other[0][1]) + edit_cost(one[1:], other[1:]))
    return min(costs)


def test_alignment_matches_reference_edit_distance():
    rng = random.Random(1)
    days = [
        tuple(
            (rng.choice("hwt"), rng.randint(1, 600)) for _ in range(rng.randint(1, 12))
        )
        for _ in range(30)
    ]
    timelines = [
        ">".join(f"{activity}:{minutes}" for activity, minutes in day) for day in days
    ]
    expected = [[edit_cost(left, right) for right in days] for left in days]
    assert unmatched_minutes(pa.array(timelines), timelines).tolist() == expected


def test_short_trips_long_days_and_pooled_diaries_are_not_truncated(spark, tmp_path):
    def make_trip(
        person: int, departure_minute: int, arrival_minute: int, purpose: int
    ) -> dict:
        times = dict(
            zip(
                ("orh", "orm", "desth", "destm"),
                divmod(departure_minute, 60) + divmod(arrival_minute, 60),
            )
        )
        return {
            "nquest": 1,
            "np": person,
            "nd": 1,
            "ordep": "75",
            "destdep": "75",
            "destmot_h9": purpose,
            **times,
        }

    trips = [
        make_trip(2, 601, 606, 1),
        make_trip(3, 480, 510, 2),
        make_trip(3, 2370, 2400, 1),
    ]
    trips += [
        make_trip(4, 10 * step, 10 * step + 3, 1 + step % 2) for step in range(20_000)
    ]
    tables = {
        "raw10_households": [
            {"nquest": 1, "mnp": 4, "nb_vd": 0, "nb_2rm": 0, "nb_velo": 0}
        ],
        "raw10_persons": [
            {"nquest": 1, "np": person, "resdep": "75", "age": 30}
            for person in (1, 2, 3, 4)
        ],
        "raw10_trips": [row | {"ormot_h9": 1} for row in trips],
        "raw_zones": [
            {"code_iris": "751010101", "depcom": "75101", "dep": "75", "reg": 11}
        ],
    }
    indexed_tables = {
        name: [row | {"src_row": index} for index, row in enumerate(rows)]
        for name, rows in tables.items()
    }
    days = (
        all_jobs()["day_sequence_typology"](
            spark, write_tables(tmp_path, indexed_tables)
        )
        .toArrow()
        .sort_by("person_id")
    )
    at_home, short_trip, long_day, pooled = days["timeline"].to_pylist()
    assert (at_home, short_trip) == ("home:1440", "home:601>travel:5>home:834")
    assert long_day == "home:480>travel:30>work:1860>travel:30>home:1"
    assert pooled.count("travel:3>") == 20_000
    assert unmatched_minutes(
        pa.array([short_trip]), [short_trip, "home:601>home:834"]
    ).tolist() == [[0, 5]]
    assert (
        days["distance"].to_pylist()[:3] == [0, 0, 0]
        and days["distance"][3].as_py() > 190_000
    )


def test_each_person_is_assigned_day_type_of_nearest_representative(either):
    days = either["day_sequence_typology"].set_index("person_id", verify_integrity=True)
    assert sorted(days.index) == sorted(either["filter_2010_persons"].person_id)

    day_types = days.groupby("day_type").first()
    assert (
        days.loc[day_types.representative_person_id].timeline.tolist()
        == day_types.representative_timeline.tolist()
    )
    distances = unmatched_minutes(
        pa.array(days.timeline), day_types.representative_timeline.tolist()
    )
    assert (days.day_type == distances.argmin(axis=1)).all()
    assert (days.distance == distances.min(axis=1)).all()

    trips = either["filter_2010_trips"].set_index("person_id")
    last_purposes = trips[trips.is_last_trip].following_purpose
    assert [
        parse_spells(timeline)[-1][0] for timeline in days.timeline[last_purposes.index]
    ] == last_purposes.tolist()
    travel_minutes = trips.trip_duration.groupby("person_id").sum() / 60
    assert (
        sum_activity_minutes(days.timeline, "travel")[travel_minutes.index]
        == travel_minutes
    ).all()


def test_day_types_separate_work_days_from_school_days(given):
    days = given["day_sequence_typology"].merge(given["filter_2010_persons"])
    representatives = days.representative_timeline.unique().tolist()
    single_cluster_distance = (
        unmatched_minutes(pa.array(days.timeline), representatives).mean(axis=0).min()
    )
    assert days.day_type.nunique() == 8
    assert days.distance.mean() < 0.45 * single_cluster_distance
    assert (
        days[
            sum_activity_minutes(days.representative_timeline, "work") > 300
        ].employed.mean()
        > 0.9
    )
    assert (
        days[
            sum_activity_minutes(days.representative_timeline, "education") > 300
        ].studies.mean()
        > 0.9
    )


def test_models_return_empty_results_for_empty_input(spark, tmp_path):
    tables = {
        name: rows if name == "raw_zones" else []
        for name, rows in generate_edge_case_tables(seed=1).items()
    }
    results = ModelResults(spark, write_tables(tmp_path, tables))
    assert all(results[name].empty for name in MODEL_JOBS)
