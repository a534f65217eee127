"""Tests for loading delivered files. All test files, including the corrupt ones, are synthetic."""

import codecs
import csv
import io
import random
import re
import zipfile

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.awkward_survey import generate_edge_case_tables
from tests.support.compare import configured, tuples
from tests.support.files import (
    RawCell,
    build_csv,
    build_delivery_files,
    build_survey_file_rows,
    build_sheet_rows,
    build_registry_workbook,
    workbook,
    write_files,
)
from tests.support.running import run_jobs
from tests.support.tables import create_raw_df, write_tables
from tripweave.errors import DataQualityError, SourceError
from tripweave.plans.ingest import jobs
from tripweave.schemas import (
    HOUSEHOLDS_2010,
    LEGS_2018,
    PERSONS_2010,
    SURVEY_LAYOUTS,
    TRIPS_2010,
    TRIPS_2018,
    ZONE_REGISTRY,
)
from tripweave.settings import Settings
from tripweave.sources import deliveries
from tripweave.sources.file_formats import read_sheet_headers
from tripweave.sources.store import StoredTable

SHEETS = {
    "2_traj": [LEGS_2018.headers, [1, 1, 1, 1, "B11"]],
    "2_depl": [TRIPS_2018.headers, [1, 1, 1]],
}
ZONES = [
    {"code_iris": "751130101", "depcom": "75113", "dep": "75", "reg": 11},
    {"code_iris": "920120101", "depcom": "92012", "dep": "92", "reg": "11"},
    {"code_iris": "020010000", "depcom": "02001", "dep": "02", "reg": "01"},
]
NON_EMPTY_ROW_PATTERN = r'<row r="(\d+)">(?:<c [^>]*/>)*<c [^>/]*>'
LAYOUTS_BY_LOAD_JOB = {
    f"load_{layout.year}_{layout.table}": layout for layout in SURVEY_LAYOUTS
}


def load_single_file(spark, layout, content: bytes) -> list[tuple]:
    files_df = create_raw_df(
        spark,
        "survey_files",
        build_survey_file_rows({f"lot/{layout.file_name}": content}),
    )
    return tuples(deliveries.load(files_df, layout).drop("file_path"))


def test_tables_round_trip_through_files_on_disk(spark, tmp_path):
    tables = generate_edge_case_tables(seed=3)
    results = run_jobs(
        spark,
        write_files(
            tmp_path / "in [2018]", build_delivery_files(tables, ["b", "a 1", "Z%20"])
        ),
        LAYOUTS_BY_LOAD_JOB,
    )
    for name, layout in LAYOUTS_BY_LOAD_JOB.items():
        rows = sorted(tables[layout.raw_table], key=lambda row: row["src_row"])
        expected = [
            tuple(None if value == "" else value for value in reversed(row[1:]))
            for row in build_sheet_rows(layout, rows)[1:]
        ]
        assert [row[2:] for row in tuples(results[name].result())] == expected


@pytest.mark.parametrize("addressed", [True, False])
def test_parses_all_cell_types(spark, addressed):
    rich_text_cell = RawCell(
        't="inlineStr"><is><r><t>B</t></r><r><rPr/><t>21 &amp; _x005F_x000D_</t></r><rPh><t>?</t></rPh></is>'
    )
    rows = [
        [2**63 - 1, "12.9", -2.9, "3,5", " a\r\nb 🚲 "],
        [RawCell("><v>1.8E+11</v>"), 2**31, RawCell('t="e"><v>#N/A</v>'), "NaN", 75.0],
        [],
        [None, "word", None, None, ""],
        [None, None, None, RawCell('t="b"><v>1</v>'), 1e-7],
        [RawCell('t="str"><f>A1</f><v>7</v>'), None, None, None, rich_text_cell],
        [0, None, None, None, RawCell("><v>02</v>")],
    ]
    sheet = [[None] * 24 + row + ["remark"] for row in [LEGS_2018.headers, *rows]]
    assert load_single_file(
        spark, LEGS_2018, workbook({"2_traj": sheet}, addressed=addressed)
    ) == [
        (2, 2**63 - 1, 12, -2, None, " a\r\nb 🚲 "),
        (3, 180_000_000_000, None, None, None, "75"),
        (6, None, None, None, None, "0.0000001"),
        (7, 7, None, None, None, "B21 & _x000D_"),
        (8, 0, None, None, None, "2"),
    ]


def load_in_splits(spark, folder, layout, split_bytes: int) -> list[tuple]:
    """Load every file through the large-file path, using small input splits and Arrow batches."""
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
    }
    with pytest.MonkeyPatch.context() as patch, configured(spark, small_split_conf):
        patch.setattr(deliveries, "LARGE_CSV_BYTES", 0)
        chunks_df = deliveries.split_large_files(
            deliveries.read_deliveries(spark, folder), [layout]
        )
    assert chunks_df.where("records_before > 0").count() > 0
    return tuples(deliveries.load(chunks_df, layout))


@pytest.mark.parametrize("is_cut", [False, True], ids=["whole", "in pieces"])
def test_parses_csv_edge_cases(spark, tmp_path, is_cut):
    lines = [
        "",
        '"NQUEST",RESDEP,"NO\nTE",RESCOMM,POIDSM,NB_VELO,NB_VD,NB_2RM,REVENU,MNP\r',
        '1,02,"a, ""b""\r\n\r\nc",Étranger ,12.5,3.0,refusé,"",,4\r',
        "\r",
        f'2,"7\n5\x85",{"x" * 200_000}',
        ",,",
    ]
    content = "\n".join(lines).encode("latin-1")
    if is_cut:
        folder = write_files(tmp_path, {f"lot/{HOUSEHOLDS_2010.file_name}": content})
        rows = [
            row[1:] for row in load_in_splits(spark, folder, HOUSEHOLDS_2010, 30_000)
        ]
    else:
        rows = load_single_file(spark, HOUSEHOLDS_2010, content)
    assert rows == [
        (1, 1, "02", "Étranger ", 12.5, 3, None, None, None, 4),
        (2, 2, "7\n5\x85", *[None] * 7),
        (3, *[None] * 9),
    ]


def test_splitting_malformed_files_preserves_records(spark, tmp_path):
    rng = random.Random(1)
    header = f"NOTE,{','.join(HOUSEHOLDS_2010.headers)}\n".encode()
    tokens = [b'"', b',"', b",", b",", b"\n", b"\n", b"\r\n", b"\r", b"7", b"\xe9"]
    affixes = [
        (b"", b""),
        (b"\n\n\n", b"\n"),
        (codecs.BOM_UTF8 + b'"', b'"\n,,"open'),
        (codecs.BOM_UTF8, b'\n,,"open'),
    ]
    files = {
        f"lot {index}%/{HOUSEHOLDS_2010.file_name}": prefix
        + header
        + b"".join(rng.choices(tokens, k=250))
        + suffix
        for index, (prefix, suffix) in enumerate(affixes)
    }
    folder = write_files(tmp_path / "in [x]", files)
    unsplit_rows = tuples(
        deliveries.load(deliveries.read_deliveries(spark, folder), HOUSEHOLDS_2010)
    )
    assert load_in_splits(spark, folder, HOUSEHOLDS_2010, 90) == unsplit_rows


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(place=st.integers(0, len(workbook(SHEETS)) - 1), byte=st.integers(0, 255))
def test_reading_corrupt_workbook_headers_does_not_raise(place, byte):
    content = bytearray(workbook(SHEETS))
    content[place] = byte
    assert read_sheet_headers(bytes(content), ["2_traj"], 1) in (
        None,
        [LEGS_2018.headers],
    )


@pytest.fixture(scope="module")
def damaged_dir(tmp_path_factory):
    valid_csv_files = {
        layout.file_name: build_csv([layout.headers, [1]])
        for layout in (HOUSEHOLDS_2010, PERSONS_2010, TRIPS_2010)
    }
    workbooks = {
        "good": workbook(SHEETS),
        "cut": workbook(SHEETS)[:-40],
        "empty": b"",
        "garbled": workbook(
            SHEETS | {"2_traj": [*SHEETS["2_traj"] * 999, [RawCell("><v>")]]}
        ),
        "no_column": workbook(SHEETS | {"2_traj": [["IDENT", "np", "ND", "NT "]]}),
        "no_header": workbook(SHEETS | {"2_traj": [[], *SHEETS["2_traj"]]}),
        "no_sheet": workbook({"2_depl": SHEETS["2_depl"]}),
    }
    files = {
        f"{delivery}/survey_2018.xlsx": content
        for delivery, content in workbooks.items()
    }
    files |= {
        f"{delivery}/{name}": content
        for delivery in ("good", "cut", "empty", "no_column")
        for name, content in valid_csv_files.items()
    }
    files |= {
        "empty/Personnes_semaine.csv": b"",
        "stray/SURVEY_2018.xlsx": workbook(SHEETS),
    }
    files["no_column/Deplacements_semaine.csv"] = build_csv([TRIPS_2010.headers[1:]])
    return write_tables(
        tmp_path_factory.mktemp("damaged"),
        {"survey_files": build_survey_file_rows(files)},
    )


def test_unusable_workbooks_are_reported_and_skipped(spark, damaged_dir, tmp_path):
    loaded_df = jobs.load_2018_trips(
        spark, damaged_dir, Settings(output_dir=str(tmp_path))
    )
    assert tuples(loaded_df, "file_path") == [("good/survey_2018.xlsx",)]
    assert tuples(
        StoredTable(spark, f"{tmp_path}/2018/reports/unusable_sources").read(),
        "delivery",
        "reason",
    ) == [
        ("cut", "2_depl: unreadable"),
        ("cut", "2_traj: unreadable"),
        ("empty", "missing_file"),
        ("garbled", "2_depl: unreadable"),
        ("garbled", "2_traj: unreadable"),
        ("no_column", "2_traj: missing_column: NP, NT, MOYEN"),
        ("no_header", "2_traj: missing_column: IDENT, NP, ND, NT, MOYEN"),
        ("no_sheet", "2_traj: missing_sheet"),
        ("stray", "missing_file"),
    ]


def test_one_invalid_csv_file_excludes_its_delivery(spark, damaged_dir):
    loaded_df = jobs.load_2010_households(spark, damaged_dir)
    assert tuples(loaded_df, "file_path") == [
        ("cut/Menages_semaine.csv",),
        ("good/Menages_semaine.csv",),
    ]


def test_source_check_reports_status_per_column(spark, damaged_dir):
    status = {
        row[:3]: row[3] for row in tuples(jobs.check_source_columns(spark, damaged_dir))
    }
    assert len(status) == 6 * (12 + 5) + 4 * (9 + 12 + 15) - 12
    assert status["cut/survey_2018.xlsx", "2_depl", "POIDS"] == "unreadable"
    assert status["no_sheet/survey_2018.xlsx", "2_traj", "NT"] == "missing_sheet"
    assert status["no_sheet/survey_2018.xlsx", "2_depl", "ND"] == "ok"
    assert (
        status["no_column/Deplacements_semaine.csv", "trips", "NQUEST"]
        == "missing_column"
    )
    assert status["no_column/Deplacements_semaine.csv", "trips", "NP"] == "ok"


def test_strict_checks_raise_descriptive_errors(spark, damaged_dir):
    with pytest.raises(
        DataQualityError,
        match="Missing files: empty/Personnes_semaine.csv; empty/survey_2018.xlsx",
    ):
        jobs.source_manifest(spark, damaged_dir, Settings(strict=True))
    with pytest.raises(
        DataQualityError, match="cut/survey_2018.xlsx 2_depl DESTDEP unreadable"
    ):
        jobs.check_source_columns(spark, damaged_dir, Settings(strict=True))


def test_workbook_name_is_configurable(spark, damaged_dir):
    loaded_df = jobs.load_2018_legs(
        spark, damaged_dir, Settings(workbook_name="SURVEY_2018.xlsx")
    )
    assert tuples(loaded_df, "file_path") == [("stray/SURVEY_2018.xlsx",)]


def test_unrelated_files_are_never_opened(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {"lot/enquête 20+18.xlsx": workbook(SHEETS), "lot/video.bin": bytes(100_000)},
    )
    settings = Settings(workbook_name="enquête 20+18.xlsx")
    with configured(spark, {"spark.sql.sources.binaryFile.maxLength": "50000"}):
        assert jobs.load_2018_legs(spark, folder, settings).count() == 1
        deliveries.build_file_catalogue(
            deliveries.read_deliveries(spark, folder), SURVEY_LAYOUTS
        )


def test_folder_without_deliveries_raises_source_error(spark, tmp_path):
    with pytest.raises(SourceError, match="nor any delivery"):
        jobs.source_manifest(spark, str(tmp_path))


def test_registry_filters_by_edition_region_and_department(spark, tmp_path):
    folder = write_files(
        tmp_path, {"codes_2016/zones.xlsx": build_registry_workbook(ZONES)}
    )

    def load_zones(**overrides) -> list[tuple]:
        return tuples(
            jobs.load_zone_registry(spark, folder, Settings(edition=2016, **overrides))
        )

    assert load_zones() == [
        ("751130101", "75113", "75", 11),
        ("920120101", "92012", "92", 11),
    ]
    assert load_zones(regions=(), departments=("02",)) == [
        ("020010000", "02001", "02", 1)
    ]
    with pytest.raises(SourceError, match="codes_2017"):
        jobs.load_zone_registry(spark, folder)


@pytest.mark.parametrize(
    ("edition", "content", "problem"),
    [
        (2016, build_registry_workbook(ZONES), "is missing"),
        (2017, workbook(SHEETS), "missing_sheet"),
        (
            2017,
            workbook({ZONE_REGISTRY.sheet: [*[[]] * 5, ["DEP", "REG"]]}),
            "missing_column: CODE_IRIS, DEPCOM",
        ),
    ],
    ids=["file", "sheet", "column"],
)
def test_invalid_registry_raises_source_error(
    spark, tmp_path, edition, content, problem
):
    folder = write_tables(
        tmp_path,
        {
            "zone_files": [
                {"edition": edition, "file_path": "zones.xlsx", "file_bytes": content}
            ]
        },
    )
    with pytest.raises(SourceError, match=problem):
        jobs.load_zone_registry(spark, folder)


def test_loads_registry_from_csv(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {"codes_2017/zones.csv": build_csv(build_sheet_rows(ZONE_REGISTRY, ZONES))},
    )
    assert tuples(jobs.load_zone_registry(spark, folder, Settings(regions=())))[0] == (
        "020010000",
        "02001",
        "02",
        1,
    )


def test_csv_registry_preserves_text_and_flags_study_area(spark, tmp_path):
    text = '\ufeffREG,NOM,DEP,DEPCOM,CODE_IRIS\n01,"a,\n""b""", 2A,,é🚲\r\n11,,75,75113,1\n11,,92,92012,2\n'
    path = f"{write_files(tmp_path, {'zones [1].txt': text.encode()})}/zones [1].txt"
    assert tuples(
        jobs.load_csv_registry(spark, path, Settings(departments=("75", " 2A")))
    ) == [
        ("1", "75113", "75", 11, True),
        ("2", "92012", "92", 11, False),
        ("é🚲", "", " 2A", 1, False),
    ]


def test_trip_loader_rejects_invalid_files_and_is_independent_of_size_threshold(
    spark, tmp_path, monkeypatch
):
    rows = [
        {"nquest": household_id, "orcomm": 'É,"\n', "dportee": 1e-7}
        for household_id in range(300)
    ]
    files = {
        "trips.csv": build_csv(build_sheet_rows(TRIPS_2010, rows)),
        "persons.csv": build_csv([PERSONS_2010.headers]),
        "no": b"",
    }
    folder = write_files(tmp_path, files)
    for name, expected_error in {
        "persons.csv": "missing_column: ND",
        "no": "is missing",
        "none": "is missing",
    }.items():
        with pytest.raises(SourceError, match=expected_error):
            jobs.load_large_trip_file(spark, f"{folder}/{name}")
    for max_bytes in (10**6, 1000):
        monkeypatch.setattr(deliveries, "LARGE_CSV_BYTES", max_bytes)
        with configured(
            spark, {"spark.sql.sources.binaryFile.maxLength": str(max_bytes)}
        ):
            loaded = tuples(
                jobs.load_large_trip_file(spark, f"{folder}/trips.csv"),
                "record_no",
                *rows[0],
            )
        assert loaded == [
            (record_no, *row.values()) for record_no, row in enumerate(rows, 1)
        ]


def test_large_csv_files_preserve_record_order_across_splits(
    spark, tmp_path, monkeypatch
):
    rows = [
        {
            "nquest": index * 7919 % 5003,
            "resdep": "02",
            "rescomm": 'É,"\n',
            "mnp": "3.0",
        }
        for index in range(5000)
    ]
    files = {
        f"{delivery}/{layout.file_name}": build_csv([layout.headers])
        for delivery in "abc"
        for layout in SURVEY_LAYOUTS[3:]
    }
    files["a/Menages_semaine.csv"] = build_csv(
        build_sheet_rows(HOUSEHOLDS_2010, rows[:4900])
    )
    files["b/Menages_semaine.csv"] = build_csv(
        build_sheet_rows(HOUSEHOLDS_2010, rows[4900:])
    )
    files["c/Menages_semaine.csv"] = build_csv(build_sheet_rows(PERSONS_2010, rows))
    monkeypatch.setattr(deliveries, "LARGE_CSV_BYTES", 10_000)
    size_limits = {
        "spark.sql.files.maxPartitionBytes": "20000",
        "spark.sql.sources.binaryFile.maxLength": "10000",
    }
    with configured(spark, size_limits):
        loaded = jobs.load_2010_households(spark, write_files(tmp_path, files))
    loaded = tuples(
        loaded, "file_path", "record_no", "nquest", "resdep", "rescomm", "mnp"
    )
    assert [row[2:] for row in loaded] == [
        (row["nquest"], "02", 'É,"\n', 3) for row in rows
    ]
    assert [row[1] for row in loaded] == [*range(1, 4901), *range(1, 101)]


def test_registry_folder_is_not_treated_as_a_delivery(spark, tmp_path):
    files = build_delivery_files(generate_edge_case_tables(seed=3), ["lot"]) | {
        "codes_2017/zones.xlsx": build_registry_workbook(ZONES)
    }
    folder = write_files(tmp_path / "in", files)
    settings = Settings(output_dir=f"{tmp_path}/out", strict=True)
    assert (
        tuples(jobs.source_manifest(spark, folder, settings), "delivery", "is_present")
        == [("lot", True)] * 4
    )
    jobs.load_2018_legs(spark, folder, settings)
    assert (
        StoredTable(spark, f"{tmp_path}/out/2018/reports/unusable_sources")
        .read()
        .isEmpty()
    )


def test_loaded_rows_match_provided_delivery_files(spark, data_root):
    folder = data_root / "sf0.01"
    contents = dict(
        tuples(
            pq.read_table(folder / "survey_files.parquet"), "file_path", "file_bytes"
        )
    )
    loaded = {
        name: result.result().to_pandas()
        for name, result in run_jobs(spark, folder, LAYOUTS_BY_LOAD_JOB).items()
    }

    for path, rows in loaded["load_2010_trips"].groupby("file_path"):
        records = csv.DictReader(
            io.StringIO(contents[path].decode("latin-1"), newline="")
        )
        assert list(rows.sort_values("record_no").destcomm) == [
            record["DESTCOMM"] or None for record in records
        ]

    for path, trips in loaded["load_2018_trips"].groupby("file_path"):
        archive = zipfile.ZipFile(io.BytesIO(contents[path]))
        non_empty_row_numbers = [
            [
                int(row_number)
                for row_number in re.findall(
                    NON_EMPTY_ROW_PATTERN, archive.read(part).decode()
                )
            ]
            for part in archive.namelist()
        ]
        assert [1, *sorted(trips.sheet_row)] in non_empty_row_numbers
