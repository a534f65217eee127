"""End-to-end tests on delivery files built from the synthetic edge-case tables."""

from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pytest

from tests.support.awkward_survey import generate_edge_case_tables
from tests.support.compare import tuples
from tests.support.files import (
    build_csv,
    build_delivery_files,
    build_sheet_rows,
    build_registry_workbook,
    write_files,
)
from tripweave.errors import DataQualityError
from tripweave.plans.runs.jobs import run_modal_share, run_survey_2010, run_survey_2018
from tripweave.plans.shares.jobs import modal_share_by_group, mode_totals
from tripweave.schemas import PUBLISHED_2010, PUBLISHED_2018, ZONE_REGISTRY
from tripweave.settings import Settings

RUNS = {
    2018: (run_survey_2018, PUBLISHED_2018),
    2010: (run_survey_2010, PUBLISHED_2010),
}
ANALYSES = {2018: mode_totals, 2010: modal_share_by_group}


class SimulatedFailure(Exception):
    pass


def write_delivery_files(directory: Path) -> str:
    tables = generate_edge_case_tables(seed=7)
    files = build_delivery_files(tables, ["lot_10", "lot_9", "Lot_z"]) | {
        "lot_5/survey_2018.xlsx": b"cut off"
    }
    return write_files(
        directory,
        files | {"codes_2017/zones.xlsx": build_registry_workbook(tables["raw_zones"])},
    )


@pytest.fixture(scope="module")
def input_dir(tmp_path_factory):
    return write_delivery_files(tmp_path_factory.mktemp("deliveries"))


def count_table_versions(root) -> dict[str, int]:
    return {
        str(log_dir.parent.relative_to(root)): len(list(log_dir.glob("*.json")))
        for log_dir in Path(root).rglob("_versions")
    }


def drop_position_columns(table: pa.Table) -> pa.Table:
    return table.select(
        [
            name
            for name in table.column_names
            if name not in ("src_row", "file_path", "sheet_row")
        ]
    )


def test_report_is_empty_with_csv_registry_and_no_readable_workbook(spark, tmp_path):
    files = {
        "lot/survey_2018.xlsx": b"cut off",
        "codes_2017/zones.csv": build_csv(
            build_sheet_rows(ZONE_REGISTRY, generate_edge_case_tables(1)["raw_zones"])
        ),
    }
    assert run_modal_share(spark, write_files(tmp_path, files)).isEmpty()


def test_out_of_region_zones_fail_run_before_survey_load(spark, input_dir, tmp_path):
    with pytest.raises(DataQualityError, match="outside region 11: 60"):
        run_survey_2010(
            spark, input_dir, Settings(regions=(11, 32), output_dir=str(tmp_path))
        )
    assert list(count_table_versions(tmp_path)) == ["zones/2017"]
