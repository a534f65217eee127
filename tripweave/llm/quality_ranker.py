"""Document quality ranking with a Bradley-Terry model (Bradley and Terry, 1952).

A document's strength is a linear function of its text features, and the probability that one document is preferred
over another is the logistic function of their difference in strength. The model is trained only on pairwise
preferences. These define no absolute quality scale, so the corpus is filtered at a strength quantile.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
    zip_with,
)

from tripweave.functions.columns import array_literal
from tripweave.llm.columns import BatchResults, make_text_udf, with_struct_fields
from tripweave.llm.words import WordBatch, group_sums
from tripweave.operators.skew import with_shuffle_hint, skew_join
from tripweave.session import checkpointed

BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops": b".,",
    "emphasis": b"!?",
    "symbols": b"#$%&*+<=>@^_`|~\\{}[]",
    "other_punctuation": b"\"'()-/:;",
    "line_feeds": b"\n",
    "non_ascii": bytes(range(128, 256)),
}
REPETITION_FEATURES = (
    "repeated_words",
    "doubled_words",
    "repeated_phrases",
    "repeated_lines",
)

# Each ratio also gets a square-root feature, and word count and mean word length are encoded piecewise linearly
# between these knots. This lets a linear model favor mid-range values.
WORD_COUNT_KNOTS = (0, 5, 20, 50, 200, 1000, 10_000)
WORD_LENGTH_KNOTS = (0, 3, 4, 6, 9, 12, 30)
N_FEATURES = (
    2 * (len(BYTE_CLASSES) + len(REPETITION_FEATURES))
    + len(WORD_COUNT_KNOTS)
    + len(WORD_LENGTH_KNOTS)
    - 2
)

# Quantiles are exact over strengths binned at this step and clipped to this range, giving at most 200,001 bins.
STRENGTH_STEP, MAX_STRENGTH = 0.001, 100.0


def _encode_piecewise_linear(values: np.ndarray, knots: tuple[int, ...]) -> np.ndarray:
    return np.clip((values[:, None] - knots[:-1]) / np.diff(knots), 0, 1)


def _count_repetitions(words: WordBatch) -> np.ndarray:
    """Count the words involved in each of the `REPETITION_FEATURES`, per text."""

    def count_duplicates(
        text_ids: np.ndarray, hashes: np.ndarray, sizes: np.ndarray | int = 1
    ) -> np.ndarray:
        return np.bincount(
            text_ids,
            pd.Index(hashes + text_ids.view(np.uint64)).duplicated() * sizes,
            len(words.counts),
        )

    line_offsets = np.flatnonzero(np.r_[True, words.ends_line()])
    is_doubled = (
        np.diff(words.hashes + words.owners.view(np.uint64), prepend=np.uint64(0)) == 0
    )
    counts = [
        count_duplicates(words.owners, words.hashes),
        group_sums(is_doubled, words.offsets),
        count_duplicates(*words.shingles(3)),
        count_duplicates(
            words.owners[line_offsets[:-1]],
            words.run_hashes(line_offsets[:-1], line_offsets[1:]),
            np.diff(line_offsets),
        ),
    ]
    return np.column_stack(counts)


def _features(texts: pa.Array) -> BatchResults:
    words = WordBatch(texts)
    sizes = np.diff(words.text_offsets)
    bin_indices = np.repeat(np.arange(len(texts)) * 256, sizes) + words.original
    histograms = np.bincount(bin_indices, minlength=len(texts) * 256).reshape(-1, 256)
    byte_counts = np.column_stack(
        [
            histograms[:, list(byte_class)].sum(axis=1)
            for byte_class in BYTE_CLASSES.values()
        ]
    )
    per_word = 1 / np.maximum(words.counts, 1)
    ratios = np.column_stack(
        [byte_counts / sizes[:, None], _count_repetitions(words) * per_word[:, None]]
    )
    mean_word_lengths = group_sums(words.ends - words.starts, words.offsets) * per_word
    encodings = _encode_piecewise_linear(
        words.counts, WORD_COUNT_KNOTS
    ), _encode_piecewise_linear(mean_word_lengths, WORD_LENGTH_KNOTS)
    features = np.column_stack([ratios, np.sqrt(ratios), *encodings]).astype(np.float32)
    return {"features": pa.FixedSizeListArray.from_arrays(features.ravel(), N_FEATURES)}


def with_features(docs: DataFrame) -> DataFrame:
    """Add `features` computed over the full `text`: character class ratios, repetition ratios and length features.

    Features depend only on the text, with null treated as empty, so identical texts get identical features and
    strengths.
    """
    return with_struct_fields(
        docs, make_text_udf("features array<float>", lambda: _features)("text")
    )


def preferences_from_grades(
    grades: DataFrame, heats: int = 2, seed: int = 0
) -> DataFrame:
    """Build (`winner`, `loser`) preference pairs from rows with a `doc_id` and a low-cardinality `grade`.

    In each of `heats` sampling rounds, documents are hashed into buckets and paired with their bucket's representative
    of every other grade. The number of pairs therefore grows linearly rather than quadratically with the number of
    documents. Rows with a null ID or grade are dropped.
    """
    graded = grades.select("doc_id", "grade").dropna()
    min_grade_count = (
        graded.groupBy("grade").count().agg(F.min("count")).first()[0] or 0
    )
    sampling_hash = xxhash64(lit(seed), "heat", "doc_id")
    # Aim for about five documents of the rarest grade per bucket, so that few buckets are missing a grade.
    bucketed = graded.withColumn(
        "heat", explode(sequence(lit(1), lit(heats)))
    ).withColumns(
        {
            "pool": pmod(sampling_hash, max(min_grade_count // 5, 1)),
            "draw": sampling_hash,
        }
    )
    representatives = bucketed.groupBy(
        "heat", "pool", col("grade").alias("champion_grade")
    ).agg(min_by("doc_id", "draw").alias("champion"))
    pairs = skew_join(
        bucketed, with_shuffle_hint(representatives), ["heat", "pool"]
    ).where("grade != champion_grade")
    return pairs.selectExpr(
        "IF(grade > champion_grade, doc_id, champion) AS winner",
        "IF(grade > champion_grade, champion, doc_id) AS loser",
    )


def fit_ranker(
    features_df: DataFrame, preferences: DataFrame, regularisation: float = 1e-3
) -> list[float]:
    """Fit feature weights that minimize logistic loss on the feature differences between each `winner` and `loser`.

    Pairs with a null or unknown ID are dropped. If an ID has multiple texts, its lexicographically smallest feature
    vector is used. If no pairs remain, all weights are 0.
    """
    doc_ids = preferences.select(explode(array("winner", "loser")).alias("doc_id"))
    features = (
        features_df.join(with_shuffle_hint(doc_ids.distinct()), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.min("features"))
    )
    pairs = preferences.select("winner", "loser")
    for side in ("winner", "loser"):
        pairs = skew_join(
            pairs, with_shuffle_hint(features.toDF(side, f"{side}_features")), [side]
        )
    # Emit each pair in both orders so the solver sees both labels. This leaves the loss unchanged.
    examples = pairs.withColumn("label", explode(array(lit(0.0), lit(1.0))))
    difference = zip_with(
        "winner_features",
        "loser_features",
        lambda a, b: (a - b) * (2 * col("label") - 1),
    )
    examples = examples.select("label", array_to_vector(difference).alias("features"))
    examples = checkpointed(
        examples.repartition(features_df.sparkSession.sparkContext.defaultParallelism)
    )
    if examples.isEmpty():
        return [0.0] * N_FEATURES
    solver = LogisticRegression(fitIntercept=False, regParam=regularisation, tol=1e-5)
    return solver.fit(examples).coefficients.toArray().tolist()


def with_strengths(features_df: DataFrame, weights: list[float]) -> DataFrame:
    """Add each document's `strength` and the `strength_bin` used to compute quantiles."""
    terms = zip_with(
        "features",
        array_literal(weights, "array<double>"),
        lambda feature, weight: feature * weight,
    )
    ranked = features_df.withColumn(
        "strength", aggregate(terms, lit(0.0), lambda total, term: total + term)
    )
    clipped = least(greatest("strength", lit(-MAX_STRENGTH)), lit(MAX_STRENGTH))
    return ranked.withColumn("strength_bin", floor(clipped / STRENGTH_STEP))


@dataclass(frozen=True)
class StrengthQuantiles:
    """The non-empty strength bins of a corpus in ascending order, with the fraction of documents below each bin."""

    bins: np.ndarray
    shares_below: np.ndarray

    @classmethod
    def of(cls, ranked: DataFrame) -> "StrengthQuantiles":
        histogram = (
            ranked.groupBy("strength_bin").count().toArrow().sort_by("strength_bin")
        )
        counts = histogram["count"].to_numpy()
        return cls(
            histogram["strength_bin"].to_numpy(),
            np.r_[0, np.cumsum(counts)] / max(counts.sum(), 1),
        )

    def threshold(self, fraction: float) -> float:
        """Return the strength cutoff that drops the most documents without exceeding `fraction` or splitting ties."""
        if not len(self.bins):
            return 0.0
        midpoints = np.r_[
            self.bins[0] - 1,
            (self.bins[:-1] + 1 + self.bins[1:]) / 2,
            self.bins[-1] + 1,
        ]
        return float(
            midpoints[np.searchsorted(self.shares_below, fraction, side="right") - 1]
            * STRENGTH_STEP
        )

    def best_share(self, ranked: DataFrame, labels: DataFrame) -> float:
        """Return the fraction of the corpus to drop that minimizes errors against `labels` (`doc_id`, `is_good`).

        Ties are broken by taking the middle fraction. Returns 0 if there are no labeled documents.
        """
        labeled = skew_join(
            ranked.select("doc_id", "strength_bin"),
            with_shuffle_hint(labels),
            ["doc_id"],
        ).dropna()
        error_delta = F.sum(when(col("is_good"), 1).otherwise(-1)).alias("balance")
        error_deltas = labeled.groupBy("strength_bin").agg(error_delta).toArrow()
        if not len(error_deltas):
            return 0.0
        cutoff_indices = (
            np.searchsorted(self.bins, error_deltas["strength_bin"].to_numpy()) + 1
        )
        errors = np.cumsum(
            np.bincount(
                cutoff_indices,
                error_deltas["balance"].to_numpy(),
                len(self.shares_below),
            )
        )
        best_indices = np.flatnonzero(errors == errors.min())
        return float(self.shares_below[best_indices[len(best_indices) // 2]])


def with_verdicts(
    ranked: DataFrame, threshold: float, pass_mark: float = 0.5
) -> DataFrame:
    """Add a `score` between 0 and 1 that increases with strength, and a `kept` flag for scores of at least `pass_mark`.

    The score is the probability of being preferred over a fixed reference document, calibrated so that a strength of
    `threshold` scores exactly `pass_mark`. Every row is scored, including those with a null ID or text. Empty input
    produces empty output.
    """
    reference_strength = threshold - math.log(pass_mark / (1 - pass_mark))
    score = 1 / (1 + exp(reference_strength - col("strength")))
    return ranked.withColumns({"score": score, "kept": score >= pass_mark})
