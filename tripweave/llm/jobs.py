"""Corpus processing jobs. Each applies one operator to the full tables in a folder and returns per-row results.

The input tables are `documents` (doc_id, text, source), `labels` (doc_id, quality), `benchmark` (item_id, text) and
`pages` (page_id, url, html), each stored as `<name>.parquet`.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from tripweave.functions.columns import alias_columns
from tripweave.llm import language_model, mixing, quality_ranker, quality_rules
from tripweave.llm.decontamination import find_contamination
from tripweave.llm.html_extraction import extract_main_text
from tripweave.llm.near_duplicates import near_duplicate_classes
from tripweave.llm.repeated_spans import remove_repeated_spans
from tripweave.llm.token_counts import Vocabulary, count_tokens
from tripweave.llm.url_filter import Rule, judge_urls
from tripweave.session import checkpointed, new_scratch_path, repartition_across_cores
from tripweave.sources.filesystem import escape_glob

# One in N documents is held out from training, selected by a checksum of its id.
LANGUAGE_MODEL_FOLDS, RANKER_FOLDS = 10, 5
PASS_MARK = 0.3

MIX_PARAMS = {"weights": (5, 2, 1), "budget_share": 1.5, "max_epochs": 2}

URL_RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{escape_glob(folder)}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_across_cores(
        read_corpus_table(spark, folder, "documents"), "doc_id"
    )


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference query for a job's result, or for the part that can be expressed in SQL."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def _is_holdout(n_folds: int) -> Column:
    """Flag holdout documents. A null id yields null, which excludes the document from both training and testing."""
    return crc32(col("doc_id").cast("string")) % n_folds == 0


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the unigram tokens in each document."""
    docs_df = read_documents(spark, folder)
    return count_tokens(docs_df, Vocabulary.read()).select("doc_id", "n_tokens")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under a recurrent model and under the unigram baseline."""
    docs_df = read_documents(spark, folder)
    is_holdout = _is_holdout(LANGUAGE_MODEL_FOLDS)
    model = language_model.train_language_model(docs_df.filter(~is_holdout))
    return (
        language_model.score_documents(docs_df, model)
        .withColumns(
            {"held_out": is_holdout, "train_tokens": lit(model.tokens).cast("bigint")}
        )
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
            "perplexity",
        )
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a pairwise ranker trained on labelled documents."""
    is_holdout = _is_holdout(RANKER_FOLDS)
    docs_df = read_documents(spark, folder)
    labels_df = read_corpus_table(spark, folder, "labels").filter(~is_holdout)
    features_df = checkpointed(
        quality_ranker.with_features(docs_df).select("doc_id", "features")
    )
    preferences_df = quality_ranker.preferences_from_grades(
        labels_df.selectExpr("doc_id", "quality AS grade")
    )
    ranked_df = quality_ranker.with_strengths(
        features_df, quality_ranker.fit_ranker(features_df, preferences_df)
    )
    quantiles = quality_ranker.StrengthQuantiles.of(ranked_df)
    best_fraction = quantiles.best_share(
        ranked_df, labels_df.selectExpr("doc_id", "quality = 1 AS is_good")
    )
    classified_df = quality_ranker.with_verdicts(
        ranked_df, quantiles.threshold(best_fraction), PASS_MARK
    )
    predicted = col("kept").cast("int").alias("predicted")
    return classified_df.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted, "strength"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that match the benchmark, and hash the matching item ids."""
    docs_df = read_documents(spark, folder)
    benchmark_df = read_corpus_table(spark, folder, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    item_cols = {
        "n_items": size("item_ids").cast("bigint"),
        "items_sha256": sha2(item_ids_csv, 256),
    }
    return find_contamination(docs_df, benchmark_df).select(
        "doc_id", "n_words", "n_hit", *alias_columns(item_cols), "contaminated"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicate_classes(read_documents(spark, folder)).drop("row_key")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    extracted_df = extract_main_text(read_corpus_table(spark, folder, "pages"))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted_df.select(
        "page_id", "url", "text", n_chars, "n_repeated_words", "n_disowned_words"
    )


def deduplicated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate text spans, keeping the first occurrence, and report how much was removed from each document."""
    return remove_repeated_spans(read_documents(spark, folder).select("doc_id", "text"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix 1.5 times the size of the corpus."""
    keyed_df = mixing.with_sampling_keys(
        read_documents(spark, folder), mixing.plain_text_quality()
    )
    keyed_df = checkpointed(keyed_df.select("doc_id", "source", "size", "sampling_key"))
    mixed_df = mixing.with_copies(keyed_df, mixing.plan_mix(keyed_df, **MIX_PARAMS))
    return mixed_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL."""
    classified_df = judge_urls(read_corpus_table(spark, folder, "pages"), URL_RULES)
    term_cols = {name: array_join(name, ",") for name in ("strict_terms", "soft_terms")}
    return classified_df.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        *alias_columns(term_cols),
        "soft_weight",
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report which quality rules each document fails and whether it passes the web text policy."""
    rule_results = quality_rules.write_rule_results(
        read_documents(spark, folder), new_scratch_path(spark)
    )
    base_metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_failed = quality_rules.BASE_POLICY.rejects().alias("base_failed")
    return quality_rules.apply_policy(rule_results).select(
        "doc_id", *base_metric_cols, base_failed, "kept", "failed_bits", "policy"
    )


JOBS = (
    main_texts,
    url_verdicts,
    rule_verdicts,
    quality_scores,
    language_model_scores,
    near_duplicates,
    deduplicated_texts,
    benchmark_contamination,
    token_counts,
    source_mix,
)
