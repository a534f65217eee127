"""Streaming job tests with out-of-order input across several runs and a simulated mid-batch crash."""

import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.awkward_survey import generate_edge_case_tables
from tests.support.compare import assert_same_rows, configured, tuples
from tests.support.files import build_delivery_files, write_files
from tests.support.reads import rows_read
from tests.support.running import run_in_parallel
from tests.support.tables import BASE_TIMESTAMP, write_tables
from tripweave.plans.ingest.jobs import load_2018_legs, load_2018_trips
from tripweave.plans.streams import jobs
from tripweave.settings import Settings
from tripweave.sources import store
from tripweave.sources.store import StoredTable
from tripweave.sources.tables import stream_table
from tripweave.streaming.interviews import InterviewSessions

# Each job crashes right after writing to this table, before Spark commits the micro-batch.
CRASH_TABLES_BY_JOB = {
    "stream_modal_share": "totals",
    "stream_intermodal_trips": "leg_summaries",
    "stream_daily_intake": "daily_counts",
    "stream_unmatched_legs": "alerts",
    "stream_interview_sessions": "sessions",
    "stream_trip_corrections": "decisions",
}


def inject_crash_after_second_write(monkeypatch, *table_suffixes: str) -> None:
    original_commit = StoredTable._commit

    def commit_then_crash(table, version):
        original_commit(table, version)
        if version.number == 2 and table.path.endswith(table_suffixes):
            raise OSError("killed")

    monkeypatch.setattr(StoredTable, "_commit", commit_then_crash)


@pytest.fixture(scope="module")
def final_results(spark, tmp_path_factory):
    tables = generate_edge_case_tables(seed=7)
    root = tmp_path_factory.mktemp("streams")

    def run_batches(job_name: str):
        job = getattr(jobs, job_name)
        rng = random.Random(job_name)
        job_dir = root / job_name
        settings = Settings(output_dir=f"{job_dir}/out")
        sources = "raw18_trips", "raw18_legs", "trip_corrections"
        trips, legs, corrections = (
            rng.sample(tables[table], len(tables[table])) for table in sources
        )
        write_tables(job_dir, {"raw_zones": tables["raw_zones"]})
        for batch_id, batch_trips in enumerate(
            [trips[0::3], trips[1::3], trips[2::3], []]
        ):
            write_tables(
                job_dir,
                dict(
                    zip(
                        sources,
                        [batch_trips, legs[batch_id::4], corrections[batch_id::4]],
                    )
                ),
                f"part-{batch_id}",
            )
            if batch_id == 1:
                with pytest.raises(StreamingQueryException, match="killed"):
                    job(spark, str(job_dir), settings)
            else:
                job(spark, str(job_dir), settings)
        return job(spark, str(job_dir), settings).toArrow()

    with pytest.MonkeyPatch.context() as patch, configured(
        spark, {"spark.sql.shuffle.partitions": "3"}
    ):
        patch.setattr(store, "MAX_PARTS", 2)
        inject_crash_after_second_write(patch, *CRASH_TABLES_BY_JOB.values())
        return run_in_parallel(run_batches, CRASH_TABLES_BY_JOB)


def test_workbooks_are_ingested_exactly_once(spark, tmp_path, monkeypatch):
    files = build_delivery_files(generate_edge_case_tables(seed=2), ["a", "b"])
    workbook_a = files["a/survey_2018.xlsx"]
    workbook_b = files["b/survey_2018.xlsx"]
    settings = Settings(output_dir=f"{tmp_path}/out")
    inject_crash_after_second_write(monkeypatch, "workbook_intake/trips")

    input_dir = write_files(
        tmp_path / "in",
        {"b/survey_2018.xlsx": workbook_b, "cut/survey_2018.xlsx": workbook_a[:500]},
    )
    jobs.stream_workbook_intake(spark, input_dir, settings)
    write_files(
        tmp_path / "in",
        {
            "a/survey_2018.xlsx": workbook_a,
            "resent/survey_2018.xlsx": workbook_a,
            "a/notes.txt": b"?",
        },
    )
    with pytest.raises(StreamingQueryException, match="killed"):
        jobs.stream_workbook_intake(spark, input_dir, settings)
    result = {
        row[0].split("/")[0]: row[1:]
        for row in tuples(jobs.stream_workbook_intake(spark, input_dir, settings))
    }

    batch_dfs = {
        "trips": load_2018_trips(spark, input_dir),
        "legs": load_2018_legs(spark, input_dir),
    }
    for name, df in batch_dfs.items():
        assert_same_rows(
            StoredTable(
                spark, f"{tmp_path}/out/2018/streams/workbook_intake/{name}"
            ).read(),
            df,
        )
    trips, legs = (
        df.where("file_path LIKE 'a/%'").toPandas() for df in batch_dfs.values()
    )
    assert result.keys() == {"a", "b", "cut", "resent"}
    assert (
        result["a"]
        == result["resent"]
        == (True, len(trips), len(legs), trips.poids.sum())
    )
    assert result["cut"] == (False, 0, 0, 0)


def test_invalidated_persons_are_fully_retracted_from_modal_share(spark, tmp_path):
    trip = {
        "np": 1,
        "nd": 1,
        "resdep": "75",
        "ordep": "75",
        "destdep": "75",
        "orhor": 1.0,
        "desthor": 2.0,
    }
    initial_trips = [
        trip | {"ident": 1, "poids": 0.1},
        trip | {"ident": 2, "poids": 1e300},
        trip | {"ident": 10**9},
    ]
    late_trips = [
        trip | {"ident": 2, "destdep": "60"},
        trip | {"ident": 10**9, "orhor": None},
    ]
    input_dir = write_tables(
        tmp_path,
        {
            "raw_zones": generate_edge_case_tables(seed=1)["raw_zones"],
            "raw18_trips": initial_trips,
        },
    )
    settings = Settings(output_dir=f"{tmp_path}/out")
    assert tuples(jobs.stream_modal_share(spark, input_dir, settings)) == [
        ("other", 3, 1e300, 100)
    ]
    write_tables(tmp_path, {"raw18_trips": late_trips}, "late")
    assert tuples(jobs.stream_modal_share(spark, input_dir, settings)) == [
        ("other", 1, 0.1, 100)
    ]


def test_late_event_merges_two_sessions_in_running_query(spark, tmp_path):
    def write_batch(part_name: str, *minutes: int) -> str:
        rows = [
            {
                "ident": 1,
                "np": minute,
                "entered_at": BASE_TIMESTAMP + timedelta(minutes=minute),
            }
            for minute in minutes
        ]
        write_tables(tmp_path, {"raw18_trips": rows}, f"_{part_name}")
        staging_path = tmp_path / "raw18_trips.parquet" / f"_{part_name}.parquet"
        staging_path.rename(staging_path.with_stem(part_name))
        return str(tmp_path)

    job = InterviewSessions(spark, f"{tmp_path}/out")
    assert job.catch_up(
        stream_table(spark, write_batch("nothing"), "raw18_trips")
    ).isEmpty()
    query = job.start(stream_table(spark, write_batch("early", 0, 60), "raw18_trips"))
    try:
        query.processAllAvailable()
        assert tuples(job.result(), "trips", "persons") == [(1, 1), (1, 1)]
        write_batch("late", 30)
        query.processAllAvailable()
        assert tuples(job.result(), "trips", "persons") == [(3, 3)]
    finally:
        query.stop()


def test_leg_matching_does_not_reread_trips_from_same_batch(spark, tmp_path):
    base_row = {"np": 1, "nd": 1, "entered_at": BASE_TIMESTAMP}
    settings = Settings(output_dir=f"{tmp_path}/out")
    for start_id in (0, 10**6):
        legs = [
            base_row | {"src_row": i, "ident": i} for i in range(start_id, start_id + 9)
        ]
        input_dir = write_tables(
            tmp_path, {"raw18_trips": legs[1:], "raw18_legs": legs}, f"from-{start_id}"
        )
        with rows_read(spark, "trip_cover") as scans:
            alerts = jobs.stream_unmatched_legs(spark, input_dir, settings)
        assert sum(scans) == 0
    assert tuples(alerts, "src_row") == [(0,), (10**6,)]


def test_edge_case_leg_matching_recovers_from_crash_between_trip_and_alert_writes(
    spark, tmp_path, monkeypatch
):
    def build_rows(batch_id: int, *events: tuple) -> list[dict]:
        timestamps = [
            None if minute is None else BASE_TIMESTAMP + timedelta(minutes=minute)
            for _, minute in events
        ]
        return [
            {
                "src_row": 10 * batch_id + i,
                "ident": ident,
                "np": 1,
                "nd": 1,
                "entered_at": timestamps[i],
            }
            for i, (ident, _) in enumerate(events)
        ]

    def run_batch(batch_id: int, trips: list[tuple], legs: list[tuple]) -> list[int]:
        tables = {
            "raw18_trips": build_rows(batch_id, *trips),
            "raw18_legs": build_rows(batch_id, *legs),
        }
        input_dir = write_tables(tmp_path, tables, f"part-{batch_id}")
        alerts = jobs.stream_unmatched_legs(
            spark, input_dir, Settings(output_dir=f"{tmp_path}/out")
        )
        return [src_row for (src_row,) in tuples(alerts, "src_row")]

    inject_crash_after_second_write(monkeypatch, "trip_cover")
    trips = [(1, 0), (1, 0), (None, 0), (3, None)]
    legs = [(1, 60), (1, 61), (1, 61), (None, 0), (1, None), (3, 0)]
    assert run_batch(0, trips, legs) == [1, 2, 4, 5]
    with pytest.raises(StreamingQueryException, match="killed"):
        run_batch(1, [(1, 121)], [(2, 0)])
    assert run_batch(2, [], [(1, -60), (1, -61)]) == [4, 5, 10, 21]
    assert run_batch(3, [(2, 60), (3, 61)], []) == [4, 5, 21]


def make_daily_trips(day: int) -> list[dict]:
    """Return trips for new households and the pooled diary (a hot key), plus a late row for the very first trip."""
    events = [(10**6 + 5000 * day + i, 1, day) for i in range(300)]
    events += [(10**11, 100 * day + i, day) for i in range(100)] + [(10**6, 1, 0)]
    return [
        {
            "src_row": 1000 * day + i,
            "ident": ident,
            "np": 1,
            "nd": nd,
            "entered_at": BASE_TIMESTAMP + timedelta(days),
        }
        for i, (ident, nd, days) in enumerate(events)
    ]


@pytest.fixture(scope="module")
def rows_read_per_batch(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("history")

    def measure_rows_read(job_name: str) -> list[int]:
        job_dir, row_counts = root / job_name, []
        sources = (
            ["trip_corrections"]
            if job_name == "stream_trip_corrections"
            else ["raw18_trips", "raw18_legs"]
        )
        write_tables(
            job_dir,
            {
                "raw_zones": generate_edge_case_tables(seed=1)["raw_zones"],
                "raw18_trips": [],
            },
        )
        for day in range(0, 12, 2):
            rows = [
                row | {"change_id": row["src_row"], "change_kind": "upsert"}
                for row in make_daily_trips(day)
            ]
            write_tables(job_dir, dict.fromkeys(sources, rows), f"day-{day}")
            with rows_read(spark, f"{job_dir}/out") as scans:
                getattr(jobs, job_name)(
                    spark, str(job_dir), Settings(output_dir=f"{job_dir}/out")
                )
            row_counts.append(sum(scans))
        return row_counts

    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        return run_in_parallel(measure_rows_read, CRASH_TABLES_BY_JOB)


@pytest.mark.parametrize("name", CRASH_TABLES_BY_JOB)
def test_rows_read_per_batch_do_not_grow_with_history(rows_read_per_batch, name):
    row_counts = rows_read_per_batch[name].result()
    # Rescanning the history would add at least 400 rows per batch. Only the modal share subtotals should grow.
    assert 0 < row_counts[-1] < row_counts[1] + 50
