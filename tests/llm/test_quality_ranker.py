import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_LABELS,
    collect_sorted_by_id,
    write_corpus,
)
from tests.support.compare import assert_same_rows
from tripweave.llm import jobs
from tripweave.llm.quality_ranker import (
    StrengthQuantiles,
    fit_ranker,
    preferences_from_grades,
    with_strengths,
    with_verdicts,
)


def make_ranked_df(spark, *strengths):
    rows = [(doc_id, [float(strength)]) for doc_id, strength in enumerate(strengths)]
    return with_strengths(
        spark.createDataFrame(rows, "doc_id bigint, features array<float>"), [1.0]
    )


def test_held_out_accuracy(spark, sample_corpus):
    labels_pdf = pq.read_table(f"{sample_corpus}/labels.parquet").to_pandas()
    scores_pdf = jobs.quality_scores(spark, sample_corpus).toPandas()
    assert (
        scores_pdf.score.between(0, 1).all()
        and (scores_pdf.predicted == (scores_pdf.score >= 0.3)).all()
    )
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(labels_pdf)
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() >= 0.9


def test_scores_edge_case_rows_without_leaking_held_out_labels(
    spark, odd_corpus, tmp_path
):
    def is_held_out(doc_id) -> bool:
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0

    flipped_labels = [
        (doc_id, int(not label) if is_held_out(doc_id) else label)
        for doc_id, label in EDGE_CASE_LABELS
    ]
    assert flipped_labels != EDGE_CASE_LABELS
    scores = jobs.quality_scores(spark, odd_corpus).toArrow()
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score <= 1 for score in scores["score"].to_pylist()
    )
    flipped_corpus = write_corpus(
        tmp_path, documents=EDGE_CASE_DOCUMENTS, labels=flipped_labels
    )
    assert_same_rows(jobs.quality_scores(spark, flipped_corpus), scores, tolerance=1e-6)


def test_recovers_weights_from_noisy_preferences(spark):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, 3))
    true_weights = np.array([1.5, -0.7, 0.0])
    left_ids, right_ids = rng.integers(0, 300, (2, 6000))
    left_wins = rng.random(6000) < 1 / (
        1 + np.exp(-(features[left_ids] - features[right_ids]) @ true_weights)
    )
    pairs = np.where(
        left_wins, [left_ids, right_ids], [right_ids, left_ids]
    ).T.tolist() + [[None, 1], [1, 999]]
    features_df = spark.createDataFrame(
        list(enumerate(features.tolist())), "doc_id bigint, features array<float>"
    )
    fitted_weights = fit_ranker(
        features_df, spark.createDataFrame(pairs, "winner bigint, loser bigint")
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.12)


def test_preference_pairs_respect_grade_order_and_scale_linearly(spark):
    grades_df = spark.range(600).selectExpr("id AS doc_id", "id % 3 AS grade")
    pairs = preferences_from_grades(grades_df, heats=2).collect()
    assert all(winner % 3 > loser % 3 for winner, loser in pairs)
    assert 2000 < len(pairs) <= 600 * 2 * 2


@pytest.mark.parametrize(
    "share, dropped", [(0, 0), (0.2, 1), (0.5, 1), (0.6, 3), (0.99, 4), (1, 5)]
)
def test_quantile_threshold_drops_at_most_requested_share_without_splitting_ties(
    spark, share, dropped
):
    docs = make_ranked_df(spark, -3, 1, 1, 2, 8)
    result_df = with_verdicts(
        docs, StrengthQuantiles.of(docs).threshold(share), pass_mark=0.3
    )
    assert collect_sorted_by_id(result_df, "kept") == [False] * dropped + [True] * (
        5 - dropped
    )


def test_best_share_includes_unlabelled_documents(spark):
    docs = make_ranked_df(spark, *range(10))
    labels_df = spark.createDataFrame(
        [(2, False), (3, True), (4, None)], "doc_id bigint, is_good boolean"
    )
    assert StrengthQuantiles.of(docs).best_share(docs, labels_df) == 0.3
