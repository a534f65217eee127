"""Contract tests shared by all operators: empty input, passthrough columns and query plans."""

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_BENCHMARK,
    EDGE_CASE_PAGES,
    create_corpus_df,
    make_prose,
)
from tests.support.compare import configured
from tripweave.llm import jobs, quality_ranker
from tripweave.llm.__main__ import main
from tripweave.llm.decontamination import find_contamination
from tripweave.llm.html_extraction import extract_main_text
from tripweave.llm.language_model import score_documents, train_language_model
from tripweave.llm.mixing import mix_sources
from tripweave.llm.near_duplicates import near_duplicate_classes
from tripweave.llm.quality_rules import apply_policy, evaluate_rules
from tripweave.llm.repeated_spans import remove_repeated_spans
from tripweave.llm.token_counts import Vocabulary, count_tokens
from tripweave.llm.url_filter import judge_urls


def _decontaminate(docs):
    return find_contamination(
        docs, create_corpus_df(docs.sparkSession, "benchmark", EDGE_CASE_BENCHMARK)
    )


def _rank(docs):
    ranked_df = quality_ranker.with_strengths(
        quality_ranker.with_features(docs), [0.5] * quality_ranker.N_FEATURES
    )
    return quality_ranker.with_verdicts(ranked_df, threshold=1.0)


OPERATORS = {
    "token_counts": lambda docs: count_tokens(
        docs, Vocabulary({"ba": -1.0, "▁": -2.0})
    ),
    "language_model_scores": lambda docs: score_documents(
        docs, train_language_model(docs)
    ),
    "quality_scores": _rank,
    "benchmark_contamination": _decontaminate,
    "near_duplicates": near_duplicate_classes,
    "main_texts": extract_main_text,
    "deduplicated_texts": remove_repeated_spans,
    "source_mix": lambda docs: mix_sources(docs, [1], lit(1), 1.5),
    "url_verdicts": judge_urls,
    "rule_verdicts": lambda docs: apply_policy(evaluate_rules(docs)),
}
NON_PASSTHROUGH_OPERATORS = {"language_model_scores", "near_duplicates", "main_texts"}

INTERNAL_COLUMN_NAMES = (
    "fields scan parts windows measured document spans span row row_key node group bucket count source_key "
    "source_fields plan slice offset shard blocks word weight _route _salt _root dotted.name"
).split()
OUTPUT_COLUMN_NAMES = "n_tokens n_words score features hits item_ids class_id size target host verdict KEPT".split()


@pytest.fixture(scope="module")
def docs(spark):
    df = create_corpus_df(
        spark,
        "documents",
        [(doc_id, make_prose(6, doc_id % 3), "a") for doc_id in range(5)],
    )
    return df.selectExpr(
        "*",
        "doc_id AS page_id",
        "'http://a.example/' || doc_id AS url",
        "'<p>' || text AS html",
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, empty_corpus, name):
    assert getattr(jobs, name)(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("name", ["rule_verdicts", "source_mix"])
def test_native_operators_use_no_python_udfs(docs, name):
    plan = OPERATORS[name](docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(
    "name", ["token_counts", "benchmark_contamination", "url_verdicts"]
)
def test_row_wise_jobs_prune_columns_and_run_udf_once_without_shuffle(
    spark, sample_corpus, name
):
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        plan = (
            getattr(jobs, name)(spark, sample_corpus)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert "source#" not in plan and "html#" not in plan


def test_cli_writes_job_output(spark, odd_corpus, tmp_path):
    main(["url_verdicts", odd_corpus, f"{tmp_path}/verdicts"])
    assert spark.read.parquet(f"{tmp_path}/verdicts").count() == len(EDGE_CASE_PAGES)
