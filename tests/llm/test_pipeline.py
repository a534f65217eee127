from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_corpus_df,
    make_prose,
    table,
    write_corpus,
)
from tripweave.sources.store import StoredTable


def test_each_stage_drops_expected_documents(spark, tmp_path):
    clean_texts = [make_prose(12, i) for i in range(8)]
    passage = make_prose(6, "passage")
    question = make_prose(2, "question")
    texts = [
        *clean_texts,
        "Too short.",
        clean_texts[0],
        clean_texts[1] + " Almost the same.",
        f"{make_prose(9, 'first')} {passage}",
        f"{passage} {make_prose(9, 'second')}",
        passage,
        f"{make_prose(9, 'leak')} {question}",
    ]
    corpus_dir = write_corpus(tmp_path, benchmark=[(1, question)])
    docs = table(
        "documents", [(doc_id, text, "a") for doc_id, text in enumerate(texts)]
    )
    pq.write_table(
        docs.append_column("n_chars", pa.array(map(len, texts))),
        f"{corpus_dir}/documents.parquet",
    )

    mixed_rows = corpus_pipeline.run_pipeline(
        spark, corpus_dir, f"{corpus_dir}/out"
    ).collect()

    stage_outputs = [
        StoredTable(spark, f"{corpus_dir}/out/{name}").read().collect()
        for name, _ in corpus_pipeline.STAGES
    ]
    ids_by_stage = [
        set(range(len(texts))),
        *({row.doc_id for row in rows} for rows in stage_outputs),
    ]
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [{8}, {9, 10}, {13}, {14}, set()]
    assert {row.doc_id: row.text for row in mixed_rows} == {
        **dict(enumerate(clean_texts)),
        11: texts[11],
        12: make_prose(9, "second"),
    }
    assert all(row.n_chars == len(row.text) for row in mixed_rows)
    words_per_epoch = Counter()
    for row in mixed_rows:
        words_per_epoch[row.epoch] += len(row.text.split())
    assert (
        set(words_per_epoch) == {1, 2}
        and abs(words_per_epoch[2] - words_per_epoch[1] / 2) <= 75
    )


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("quality_rules", [20, 21, 22, None, 26, 27, -(2**63), 2**63 - 1]),
        ("near_dedup", [21, 22, None, 23]),
        ("substring_dedup", []),
        ("decontamination", [3, -(2**63), 2**63 - 1]),
        ("mixing", []),
    ],
)
def test_stages_handle_edge_case_rows_and_preserve_extra_columns(
    spark, odd_corpus, name, dropped
):
    extra_columns = ["kept", "n_words", "size", "hits", "others", "row_key", "a.b"]
    docs = create_corpus_df(spark, "documents", EDGE_CASE_DOCUMENTS).selectExpr(
        "*", *(f"'mine' AS `{column}`" for column in extra_columns)
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, odd_corpus)
    assert result_df.columns == docs.columns + ["epoch"] * (name == "mixing")
    rows = [row for row in result_df.collect() if row.asDict().get("epoch", 1) == 1]
    assert Counter(row.doc_id for row in rows) + Counter(dropped) == Counter(
        row[0] for row in EDGE_CASE_DOCUMENTS
    )
    assert {row[column] for row in rows for column in extra_columns} == {"mine"}


def test_empty_corpus_produces_empty_mix(spark, empty_corpus):
    assert corpus_pipeline.run_pipeline(spark, empty_corpus).collect() == []
