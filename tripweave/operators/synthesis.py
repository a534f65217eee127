"""Expansion of the weighted 2010 survey into an unweighted synthetic population."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, lit, sequence, xxhash64

from tripweave.functions.columns import is_positive_and_finite, fill_null
from tripweave.operators.lookups import Lookup
from tripweave.operators.ordered_groups import OrderedGroups, sum_before
from tripweave.operators.survey_2010 import Survey2010
from tripweave.session import checkpointed

SYNTHETIC_IDS = ("synthetic_household_id", "synthetic_person_id", "synthetic_trip_id")


def _with_prefix_sum(
    df: DataFrame,
    name: str,
    value_column: str,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    df = checkpointed(df)
    return (
        OrderedGroups.of(df, keys, order_by)
        .annotate(df, **{name: sum_before(value_column)})
        .select(name, *df.columns)
    )


def with_household_copy_counts(
    households: DataFrame, rate: float, seed: int
) -> DataFrame:
    """Keep households with a positive, finite weight and add `copies`: the weight times `rate`, rounded down or up.

    Uses systematic sampling (Madow, 1949): households are randomly ordered within each department, and the running
    total of their expected counts is rounded, so a department's copies add up to its rounded total. The sums use
    decimals, so they are exact in any order.
    """
    if not 0 < rate <= 1:
        raise ValueError(f"The sampling rate must be above 0 and at most 1, not {rate}")
    sampling_frame = households.filter(
        is_positive_and_finite("household_weight")
    ).withColumns(
        {
            "departement_id": fill_null("departement_id", "unknown"),
            "expected": (col("household_weight") * rate).cast("decimal(24, 12)"),
            "ticket": xxhash64(lit(seed), "household_id"),
        }
    )
    cumulative = _with_prefix_sum(
        sampling_frame,
        "before",
        "expected",
        ["departement_id"],
        ["ticket", "household_id"],
    )
    return cumulative.selectExpr(
        *households.columns,
        "bigint(round(before + expected) - round(before)) AS copies",
    )


def synthesize(survey: Survey2010, rate: float, seed: int) -> Survey2010:
    """Replicate households with their persons and trips, according to `with_household_copy_counts`.

    The resulting tables have no weights and are linked by `SYNTHETIC_IDS`. Copies of a row get consecutive ids,
    so only the first id is computed and joined before the rows are exploded.
    """
    household_id, person_id, trip_id = SYNTHETIC_IDS

    def assign_start_ids(df: DataFrame, id_column: str, *order_by: str) -> DataFrame:
        return _with_prefix_sum(df, id_column, "copies", [], order_by)

    def join_parents(
        df: DataFrame, row_id: str, parents: DataFrame, join_key: str
    ) -> DataFrame:
        parent_columns = [
            name
            for name in parents.columns
            if name in (join_key, "copies", *SYNTHETIC_IDS)
        ]
        return Lookup(parents.select(parent_columns), [join_key]).join_to(
            df, "inner", row_id
        )

    def replicate_rows(df: DataFrame) -> DataFrame:
        ids = {
            name: col(name) + col("copy")
            for name in SYNTHETIC_IDS
            if name in df.columns
        }
        exploded = df.withColumn(
            "copy", explode(sequence(lit(0), col("copies") - 1))
        ).withColumns(ids)
        return exploded.drop(
            "copy", "copies", "household_weight", "person_weight", "trip_weight"
        )

    sampled_households = with_household_copy_counts(
        survey.households, rate, seed
    ).filter("copies > 0")
    households = assign_start_ids(
        sampled_households, household_id, "departement_id", "household_id"
    )
    persons = assign_start_ids(
        join_parents(survey.persons, "person_id", households, "household_id"),
        person_id,
        "person_id",
    )
    trips = assign_start_ids(
        join_parents(survey.trips, "trip_id", persons, "person_id"), trip_id, "trip_id"
    )
    return Survey2010._make(map(replicate_rows, (households, persons, trips)))


def household_sizes(population: Survey2010) -> DataFrame:
    """Return each synthetic household with its source household id and its person and trip counts."""
    sizes = population.households.select(
        SYNTHETIC_IDS[0], "departement_id", "household_id"
    )
    for name in ("persons", "trips"):
        counts = (
            getattr(population, name)
            .groupBy(SYNTHETIC_IDS[0])
            .agg(count("*").alias(name))
        )
        sizes = sizes.join(counts, SYNTHETIC_IDS[0], "left").fillna(0, name)
    return sizes
