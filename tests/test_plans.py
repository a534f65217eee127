"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from tests.support.compare import configured
from tests.support.reads import rows_read
from tripweave.models import matching
from tripweave.operators import survey_2018
from tripweave.operators.skew import SLICE_ROWS_SETTING
from tripweave.plans.catalog import all_jobs
from tripweave.plans.inputs import Inputs
from tripweave.session import checkpointed


@pytest.fixture
def folder(spark, data_root):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield str(data_root / "sf0.001")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "modal_share_report",
        "intermodal_trips",
        "key_audit",
        "home_tours",
        "presence_by_hour",
    ],
)
def test_jobs_avoid_python_udfs_cross_joins_and_forced_broadcasts(spark, folder, name):
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop|Broadcast",
        plan(all_jobs()[name](spark, folder)),
    )


def test_modal_share_report_pushes_down_filters_and_prunes_columns(spark, folder):
    scans = re.findall(
        r"PushedFilters: \[(.*?)\], ReadSchema: (\S+)",
        plan(all_jobs()["modal_share_report"](spark, folder)),
    )
    assert scans
    for filters, columns in scans:
        assert "IsNotNull(nd)" in filters
        assert not re.search("entered_at|dportee|interne_idf", columns)


def test_unused_ids_add_no_window_or_join(spark, folder):
    persons_df = survey_2018.number_persons(Inputs(spark, folder).trips_2018).persons
    assert not re.search("Window|Join", plan(persons_df.drop("person_id")))


def test_diaries_are_shuffled_and_sorted_once(spark, folder):
    physical_plan = plan(Inputs(spark, folder).unnumbered_2010.published_trips)
    trips_plan = physical_plan[: physical_plan.index("raw10_trips")]
    assert (
        trips_plan.count("Exchange"),
        len(re.findall(r"Sort \[.*trip_row", trips_plan)),
    ) == (1, 1)


def test_donor_profiles_need_no_extra_shuffle_and_are_stored_as_strings(
    spark, folder, monkeypatch
):
    checkpoints = []

    def record_checkpoint(df):
        checkpoints.append((dict(df.dtypes), plan(df)))
        return checkpointed(df)

    monkeypatch.setattr(matching, "checkpointed", record_checkpoint)
    all_jobs()["match_survey_persons"](spark, folder)
    (profiling_plan,) = (
        physical_plan
        for _, physical_plan in checkpoints
        if "raw10_trips" in physical_plan
    )
    assert not re.search(
        "Exchange|Sort", profiling_plan[: profiling_plan.index("SortMergeJoin")]
    )
    assert {dtypes["profile"] for dtypes, _ in checkpoints if "profile" in dtypes} == {
        "string"
    }


def count_table_scans(spark, folder: str, job_name: str, *scan_markers: str) -> int:
    """Count a job's scans of a table, including those from actions run before the job returns."""
    with rows_read(spark, *scan_markers) as row_counts:
        all_jobs()[job_name](spark, folder).toArrow()
    return len(row_counts)


@pytest.mark.parametrize("broadcast", ["-1", "10m"])
@pytest.mark.parametrize(
    "name", ["modal_share_report", "intermodal_trips", "filter_2018_trips"]
)
def test_2018_trips_are_scanned_twice(spark, folder, name, broadcast):
    with configured(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": broadcast, SLICE_ROWS_SETTING: "100"},
    ):
        assert count_table_scans(spark, folder, name, "raw18_trips") == 2


@pytest.mark.parametrize(
    "name", ["run_modal_share", "run_survey_2010", "load_2018_legs", "load_2010_trips"]
)
def test_survey_file_bytes_are_scanned_twice(spark, folder, name):
    assert count_table_scans(spark, folder, name, "survey_files", "file_bytes") == 2


@pytest.mark.parametrize("table", ["raw10_persons", "raw10_trips"])
def test_2010_child_tables_are_scanned_once_to_sample_and_once_to_join(
    spark, folder, table
):
    assert count_table_scans(spark, folder, "filter_2010_trips", table) == 2
