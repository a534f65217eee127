from tests.llm.corpus import (
    EDGE_CASE_BENCHMARK,
    EDGE_CASE_DOCUMENTS,
    collect_sorted_by_id,
    documents,
    create_corpus_df,
    run_reference_query,
    words,
)
from tests.support.compare import assert_same_rows
from tripweave.llm import jobs
from tripweave.llm.decontamination import find_contamination


def test_job_matches_reference_query(spark, any_corpus):
    assert_same_rows(
        jobs.benchmark_contamination(spark, any_corpus),
        run_reference_query(any_corpus, "benchmark_contamination"),
    )


def test_hit_offsets_refer_to_original_text(spark):
    benchmark_df = spark.createDataFrame(
        [("q", "Where is the café today?", "By the sea")], ["item_id", "q", "a"]
    )
    text = (
        "🙂 é: WHERE, is\nthe   café?! Nowhere is the café... by-the-sea, today by the"
    )
    result = find_contamination(
        documents(spark, text), benchmark_df, ["q", "a"], window=4
    ).first()
    assert [text[hit.start : hit.end] for hit in result.hits] == [
        "WHERE, is\nthe   café",
        "by-the-sea",
    ]
    assert (result.n_hit, result.item_ids) == (7, ["q"])


def test_matches_respect_document_and_word_boundaries(spark):
    docs = documents(
        spark, "one two", "three", "one two threes", "one two three"
    ).coalesce(1)
    result_df = find_contamination(
        docs, create_corpus_df(spark, "benchmark", [(1, "one two three")])
    )
    assert collect_sorted_by_id(result_df, "n_hit") == [0, 0, 0, 3]


def test_chunking_benchmark_does_not_change_result(spark):
    docs = create_corpus_df(spark, "documents", EDGE_CASE_DOCUMENTS)
    benchmark_df = create_corpus_df(spark, "benchmark", EDGE_CASE_BENCHMARK)
    unchunked_df, chunked_df = (
        find_contamination(docs, benchmark_df, automaton_text_bytes=size)
        for size in (10**6, 50)
    )
    assert chunked_df.collect() == unchunked_df.collect()


def test_empty_benchmark_flags_no_documents(spark):
    assert collect_sorted_by_id(
        find_contamination(
            documents(spark, "a b"), create_corpus_df(spark, "benchmark", [])
        ),
        "contaminated",
    ) == [False]


def test_long_item_matches_every_full_window_but_no_partial_window(spark):
    item_words = words(2003, "long item")
    docs = documents(
        spark, *(" ".join(item_words[start : start + 10]) for start in range(2000))
    )
    result_df = find_contamination(
        docs,
        create_corpus_df(spark, "benchmark", [(1, " ".join(item_words))]),
        automaton_text_bytes=8000,
    )
    assert collect_sorted_by_id(result_df, "n_hit") == [10] * 1994 + [0] * 6
