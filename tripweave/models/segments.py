"""Traveller segmentation by mode and purpose shares."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, broadcast, expr

from tripweave.codebooks import MODES_5, PURPOSES
from tripweave.functions.aggregates import row_count
from tripweave.operators.survey_2010 import LINKED_PERSON_COLUMNS
from tripweave.session import checkpointed, run_concurrently

PROFILE_FEATURES = {
    **{f"by_{mode}": f"mode = '{mode}'" for mode in MODES_5},
    **{f"to_{purpose}": f"following_purpose = '{purpose}'" for purpose in PURPOSES},
}


def traveller_segments(
    trips: DataFrame, *, seed: int, segments: int = 6, starts: int = 3
) -> DataFrame:
    """Cluster the travellers of published `LinkedSurvey.trips` by k-means on their mode and purpose shares.

    Most profiles are shared by many persons, so k-means runs on the distinct profiles, weighted by person count.
    It can converge to a poor local optimum, so the lowest-cost model of `starts` initialisations is used.
    """
    fractions = (
        expr(f"count_if({condition}) / count(*) AS {name}")
        for name, condition in PROFILE_FEATURES.items()
    )
    persons = checkpointed(
        trips.groupBy(*LINKED_PERSON_COLUMNS, "person_id")
        .agg(row_count().alias("trips"), *fractions)
        .drop(*LINKED_PERSON_COLUMNS)
    )
    vector = array_to_vector(array(*PROFILE_FEATURES))
    profiles = checkpointed(
        persons.groupBy(*PROFILE_FEATURES)
        .count()
        .select(vector.alias("features"), "count")
    )
    if profiles.isEmpty():
        return persons.selectExpr(
            "person_id", "trips", "0 AS segment", "0D AS centre_distance"
        )

    def fit_kmeans(run_index: int) -> KMeansModel:
        estimator = KMeans(
            k=segments,
            seed=seed + run_index,
            weightCol="count",
            predictionCol="segment",
            maxIter=50,
        )
        return estimator.fit(profiles)

    models = run_concurrently(
        trips.sparkSession,
        *(partial(fit_kmeans, run_index) for run_index in range(starts)),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    clustered = best_model.transform(persons.withColumn("features", vector))

    centroids = clustered.groupBy("segment").agg(
        *(avg(name).alias(f"centre_{name}") for name in PROFILE_FEATURES)
    )
    squared_distance = " + ".join(
        f"pow({name} - centre_{name}, 2)" for name in PROFILE_FEATURES
    )
    # Safe to broadcast: there is only one row per segment.
    return clustered.join(broadcast(centroids), "segment").selectExpr(
        "person_id", "trips", "segment", f"sqrt({squared_distance}) AS centre_distance"
    )
