"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source mixing.

Each stage takes a SparkSession, the previous stage's output DataFrame, and the input table directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tripweave.llm.columns import apply_with_passthrough
from tripweave.llm.decontamination import find_contamination
from tripweave.llm.jobs import MIX_PARAMS, read_corpus_table, read_documents
from tripweave.llm.mixing import mix_sources, plain_text_quality
from tripweave.llm.near_duplicates import drop_near_duplicates
from tripweave.llm.quality_rules import apply_policy, evaluate_rules
from tripweave.llm.repeated_spans import remove_repeated_spans
from tripweave.session import build_session, new_scratch_path
from tripweave.sources.store import StoredTable


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the web text quality policy, including those with null or empty text.

    Each row is evaluated independently on its full text, so duplicate rows are all kept or all dropped.
    """
    return apply_with_passthrough(
        docs, lambda df: apply_policy(evaluate_rules(df)).filter("kept")
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID (nulls last) in each near-duplicate cluster.

    Identical rows collapse to one row. Null and empty texts are treated as duplicates of each other.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen spans, drop documents that lose all their words, and update `n_chars`.

    Null and empty texts pass through. Rows with the same ID are not deduplicated against each other.
    """
    has_words_left = "n_removed_words = 0 OR n_removed_words < n_words"
    deduped_df = apply_with_passthrough(
        docs, lambda df: remove_repeated_spans(df).filter(has_words_left)
    )
    return (
        deduped_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage anywhere in their text.

    Each row is evaluated independently. Null and empty texts are kept.
    """
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return apply_with_passthrough(
        docs, lambda df: find_contamination(df, benchmark_df).filter("NOT contaminated")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents into the training mix, returning one row per sampled copy with its `epoch`.

    A null source forms its own group, null and empty texts have size zero, and duplicate rows are sampled together.
    """
    return apply_with_passthrough(
        docs,
        lambda df: mix_sources(df, quality=plain_text_quality(), **MIX_PARAMS),
        also=["epoch"],
    )


STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_dedup", keep_one_of_each_class),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing each output as Parquet for the next stage to read.

    Every stage accepts empty input and passes extra columns through unchanged, regardless of their names or
    values. `output_dir` defaults to a new directory under the session's checkpoint directory.
    """
    docs = read_documents(spark, sf_dir)
    output_root = output_dir or new_scratch_path(spark)
    for name, stage in STAGES:
        docs = StoredTable(spark, f"{output_root}/{name}").replace(
            stage(spark, docs, sf_dir)
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "folder", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder for the table of each stage")
    arguments = parser.parse_args()
    run_pipeline(build_session(), arguments.folder, arguments.output)
