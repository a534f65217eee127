import csv

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from tests.support.compare import tuples
from tests.support.tables import create_df
from tripweave.errors import SourceError
from tripweave.sources import locality, store
from tripweave.sources.exports import export_csv
from tripweave.sources.filesystem import escape_glob
from tripweave.sources.store import StoredTable

SCHEMA = "key int, value string"


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(SourceError, match="No table"):
        StoredTable(spark, f"{tmp_path}/table").read()


def test_replace_preserves_unrelated_files_and_earlier_snapshots(spark, tmp_path):
    table_dir = tmp_path / "odd [name]"
    table_dir.mkdir()
    (table_dir / "notes.txt").write_text("mine")
    table = StoredTable(spark, str(table_dir))
    old_snapshot = table.replace(create_df(spark, [(1, "old")], SCHEMA))
    table.replace(create_df(spark, [(2, "new")], SCHEMA))
    assert (tuples(old_snapshot), tuples(table.read())) == ([(1, "old")], [(2, "new")])
    assert (table_dir / "notes.txt").read_text() == "mine"
    assert tuples(spark.read.parquet(*map(escape_glob, table.superseded()))) == [
        (1, "old")
    ]


def test_failed_write_preserves_last_committed_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    failing_df = spark.range(100, numPartitions=4).select(
        expr("if(id = 99, raise_error('lost'), id) AS id")
    )
    for write in (table.replace, table.append):
        with pytest.raises(PySparkException):
            write(failing_df)
    table.append(spark.range(2, 3))
    assert tuples(table.read()) == [(0,), (1,), (2,)]


def test_concurrent_write_conflict_raises(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        table.replace(
            spark.range(5),
            audit=lambda _: StoredTable(spark, str(tmp_path)).replace(spark.range(1)),
        )
    assert table.read().count() == 1


def test_append_skips_replayed_batches_and_upserts_by_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MAX_PARTS", 2)
    unkeyed = StoredTable(spark, f"{tmp_path}/plain")
    keyed = StoredTable(spark, f"{tmp_path}/keyed", key=["key"])
    bulk_rows = [(key, str(key**7)) for key in range(10, 3000)]
    batches = [
        [(1, "a"), (1, "b"), (None, "c"), *bulk_rows],
        [(1, "d"), (2, "e")],
        [(None, "f")],
        [(2, "g"), (2, "h")],
    ]
    for batch_id in (0, 1, 1, 2, 0, 3, 3):
        for table in (unkeyed, keyed):
            table.append(create_df(spark, batches[batch_id], SCHEMA), batch_id)
    assert unkeyed.read().count() == sum(map(len, batches))
    assert tuples(keyed.read()) == [
        (None, "f"),
        (1, "d"),
        (2, "g"),
        (2, "h"),
        *bulk_rows,
    ]
    assert [part.split("-")[0] for part in keyed.version().parts] == ["v1", "v4"]


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    # Synthetic strings chosen to exercise CSV edge cases.
    tokens = [
        '"',
        ";",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "🚲",
        "\x00",
        "\ufeff",
        "null",
    ]
    values = [
        *tokens,
        *(prefix + suffix for prefix in tokens for suffix in tokens),
        "long " * 100_000,
        None,
    ]
    rows = list(enumerate(values))
    assert (
        tuples(
            export_csv(
                create_df(spark, rows, SCHEMA).coalesce(1), str(tmp_path), "texts"
            )
        )
        == rows
    )
    assert (
        next(tmp_path.glob("exports/texts/*.csv"))
        .read_text(encoding="utf-8")
        .startswith("key;value\n")
    )


def test_csv_export_replaces_and_archives_previous_export(spark, tmp_path):
    def read_csv_rows(subdir: str) -> list[list[str]]:
        files = (tmp_path / subdir).rglob("*.csv")
        return sorted(
            row
            for file in files
            for row in csv.reader(file.read_text().splitlines()[1:], delimiter=";")
        )

    for rows in ([(1, "old")], [(1, "new"), (2, "new")]):
        export_csv(create_df(spark, rows, SCHEMA), str(tmp_path), "values")
    assert (read_csv_rows("exports"), read_csv_rows("earlier_exports")) == (
        [["1", "new"], ["2", "new"]],
        [["1", "old"]],
    )


def test_bounding_boxes_split_at_widest_gaps_and_cover_all_rows(spark, monkeypatch):
    keys = [
        (5, 1),
        (9000, 2),
        (9100, 7),
        (10**11, 50_000),
        (10**11, 50_010),
        (10**11, 3),
    ]
    df = create_df(spark, keys, "ident bigint, nd int")
    assert [
        (*box["ident"], *box["nd"])
        for box in locality.compute_bounding_boxes(df, locality.TRIP_CELL_BITS)
    ] == [
        (5, 5, 1, 1),
        (9000, 9100, 2, 7),
        (10**11, 10**11, 3, 3),
        (10**11, 10**11, 50_000, 50_010),
    ]
    monkeypatch.setattr(locality, "MAX_CELLS", 2)
    boxes = locality.compute_bounding_boxes(df, locality.TRIP_CELL_BITS)
    assert len(boxes) == 2 and df.filter(locality.inside(*boxes)).count() == len(keys)
