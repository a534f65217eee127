import random
from datetime import date

import pytest

from tests.support.awkward_survey import generate_edge_case_tables
from tests.support.compare import assert_same_rows, run_reference_query, tuples
from tests.support.tables import create_raw_df
from tripweave.plans.corrections.jobs import merge_trip_corrections, refresh_modal_share
from tripweave.settings import Settings
from tripweave.sources.corrected_trips import CorrectedTrips
from tripweave.sources.store import StoredTable
from tripweave.sources.tables import read_table


def test_merge_handles_out_of_order_replayed_and_failed_batches(
    spark, awkward_dir, tmp_path, monkeypatch
):
    changes = generate_edge_case_tables(seed=7)["trip_corrections"]
    random.Random(1).shuffle(changes)
    batches = [
        create_raw_df(spark, "trip_corrections", changes[start::3])
        for start in range(3)
    ]
    table = CorrectedTrips(spark, str(tmp_path))
    table.load(read_table(spark, awkward_dir, "raw18_trips"))
    assert table.read().filter("change_id IS NOT NULL").isEmpty()

    table.merge(batches[2])
    snapshot_before_failure = table.read().toArrow()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StoredTable, "_commit", lambda *_: 1 / 0)
        table.merge(batches[0])
    assert_same_rows(table.read(), snapshot_before_failure)

    for batch_df in batches:
        table.merge(batch_df)
    assert_same_rows(
        table.read(), run_reference_query(awkward_dir, "merge_trip_corrections")
    )
    invalid_ids = {
        (row["change_id"],)
        for row in changes
        if row["nd"] is None or row["change_kind"] in (None, "DELETE")
    }
    assert tuples(table.quarantined(), "change_id") == sorted(invalid_ids)


def test_rerunning_a_month_overwrites_only_that_month(spark, awkward_dir, tmp_path):
    settings = Settings(output_dir=str(tmp_path))
    february = date(2018, 2, 1)
    all_months_df = refresh_modal_share(spark, awkward_dir, settings)
    assert not all_months_df.filter(all_months_df.as_of_month == february).isEmpty()

    no_match_settings = Settings(output_dir=str(tmp_path), departments=("99",))
    assert_same_rows(
        refresh_modal_share(spark, awkward_dir, no_match_settings, [february]),
        all_months_df.filter(all_months_df.as_of_month != february),
    )
    assert_same_rows(
        refresh_modal_share(spark, awkward_dir, settings, [february]), all_months_df
    )


def test_rerun_writes_no_new_files_and_keeps_one_decision_per_trip(
    spark, awkward_dir, tmp_path
):
    settings = Settings(output_dir=str(tmp_path))
    first_result = merge_trip_corrections(spark, awkward_dir, settings).toArrow()
    written_paths = set(tmp_path.rglob("*"))
    assert_same_rows(
        merge_trip_corrections(spark, awkward_dir, settings, batches=2), first_result
    )
    assert set(tmp_path.rglob("*")) == written_paths
    change_ids = tuples(
        StoredTable(spark, f"{tmp_path}/2018/corrected/decisions").read(), "change_id"
    )
    assert len(change_ids) == len(set(change_ids))
