"""Helpers for building small synthetic corpora and running DuckDB reference queries on them."""

import random
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tripweave.llm.jobs import get_reference_sql

SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wé zü".split()


def words(count: int, seed: object) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def sentences(count: int, seed: object, length: int = 10) -> list[str]:
    return [
        " ".join(words(length, f"{seed}/{i}")).capitalize() + "." for i in range(count)
    ]


def make_prose(n_sentences: int, seed: object) -> str:
    """Generate text made of `n_sentences` ten-word sentences."""
    return " ".join(sentences(n_sentences, seed))


def table(name: str, rows) -> pa.Table:
    """Build an Arrow table with the named schema, filling omitted trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def create_corpus_df(spark, name: str, rows):
    return spark.createDataFrame(table(name, rows))


def documents(spark, *texts: str | None):
    """Create a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    return create_corpus_df(spark, "documents", enumerate(texts))


def collect_sorted_by_id(df, column: str, id_column: str = "doc_id") -> list:
    return [
        row[column]
        for row in sorted(
            df.collect(), key=lambda row: (row[id_column] is None, row[id_column])
        )
    ]


def write_corpus(folder: Path, **tables) -> str:
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def run_reference_query(folder, query_name: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for view in SCHEMAS:
            conn.execute(f"CREATE VIEW {view} AS FROM '{folder}/{view}.parquet'")
        return conn.sql(get_reference_sql(query_name)).to_arrow_table()


# Covers nulls in every column, empty and very long texts, special characters, a duplicate row and a duplicate ID.
EDGE_CASE_DOCUMENTS = [
    *((doc_id, make_prose(8, doc_id), "ab"[doc_id % 2]) for doc_id in range(12)),
    (20, None, "a"),
    (21, "", None),
    (22, " \t\n\v\f\r ", "b"),
    (None, make_prose(7, "no id"), "a"),
    (None, None, None),
    (23, make_prose(6, "twice"), None),
    (23, make_prose(6, "twice"), None),
    (24, make_prose(6, "one of two"), "b"),
    (24, make_prose(6, "the other"), "b"),
    (25, make_prose(3000, "long"), "é"),
    (26, "x" * 50_000, "a"),
    (27, "ÉCOLE École\u00a0a\u2028b \x00 🙂🙂 İ 中文。\r\nsame\nsame\n\n\nsame", "a"),
    (-(2**63), "one", "b"),
    (2**63 - 1, "no no no no no " * 20, "b"),
]
EDGE_CASE_BENCHMARK = [
    (1, sentences(8, 3)[2] + " " + sentences(8, 3)[3]),
    (10, "ONE!"),
    (2, "one"),
    (2, "no, no"),
    (None, "école"),
    (3, None),
    (4, "?!"),
]
EDGE_CASE_LABELS = [(doc_id, 1) for doc_id in range(12)]
EDGE_CASE_LABELS += [(26, 0), (27, 0), (27, 1), (20, 0), (None, 1), (24, None), (99, 0)]
EDGE_CASE_PAGES = [
    (1, "http://a.example/1", "<p>First page</p>"),
    (1, "http://a.example/1", "<p>First page</p>"),
    (2, "http://a.example/2", None),
    (3, None, "<article>No address</article>"),
    (None, "", ""),
    (4, "http://b.example/" + "x" * 100_000, f"<p>{make_prose(3000, 'page')}"),
    (None, None, None),
]
