"""Origin-destination trip flows at department and commune level."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    try_divide,
    when,
    xxhash64,
)

from tripweave.functions.aggregates import or_all, percent_within, row_count, total
from tripweave.functions.codes import department_of
from tripweave.functions.columns import alias_columns, fill_null
from tripweave.operators.weighting import fit_margins
from tripweave.operators.zones import filter_flows_to_known_communes
from tripweave.schemas import PERSON_KEY
from tripweave.session import checkpointed, run_concurrently

DEPARTMENT_PAIR = ("origin_departement_id", "destination_departement_id")
COMMUNE_PAIR = ("origin_commune_id", "destination_commune_id")

# 2**15 registers give a HyperLogLog sketch a standard error of about 0.6%.
SKETCH_BITS = 15


def od_matrix(trips: DataFrame, mode_col: str) -> DataFrame:
    """Compute weighted flows and mean distances between departments, per mode and for 'all'."""
    distance_weight = when(
        expr("trip_weight > 0 AND euclidean_distance IS NOT NULL"), col("trip_weight")
    )
    metrics = {
        "trips": row_count(),
        "nb_trips_W": total("trip_weight"),
        "measured": F.sum(distance_weight),
        "metres": F.sum(distance_weight * col("euclidean_distance")),
    }
    cells = trips.groupBy(*DEPARTMENT_PAIR, col(mode_col).alias("mode")).agg(
        *alias_columns(metrics)
    )
    return (
        cells.groupingSets(
            [[*DEPARTMENT_PAIR, "mode"], DEPARTMENT_PAIR], *DEPARTMENT_PAIR, "mode"
        )
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .select(
            *DEPARTMENT_PAIR,
            or_all("mode"),
            "trips",
            "nb_trips_W",
            percent_within("nb_trips_W", "origin_departement_id", "mode").alias(
                "origin_percentage"
            ),
            try_divide("metres", "measured").alias("mean_distance"),
        )
    )


def estimate_travellers_per_flow(trips: DataFrame, mode_col: str) -> DataFrame:
    """Count trips and approximate distinct travellers over a cube of origin, destination and mode.

    HyperLogLog sketches are built once at the finest grain, then merged for subtotals.
    """
    dimensions = [*DEPARTMENT_PAIR, mode_col]
    sketch = hll_sketch_agg(xxhash64(*PERSON_KEY), SKETCH_BITS)
    return (
        trips.groupBy(*dimensions)
        .agg(row_count().alias("trips"), sketch.alias("sketch"))
        .cube(*dimensions)
        .agg(
            F.sum("trips").alias("trips"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("travellers"),
        )
        .select(*map(or_all, dimensions), "trips", "travellers")
    )


def frequent_commune_pairs(raw_trips: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return raw 2010 commune pairs that account for at least `min_share` of the trips with both codes present.

    Pair cardinality is low relative to the trip count, so exact counts shuffle no more data than a sketch would.
    """
    located_trips = raw_trips.filter("orcomm IS NOT NULL AND destcomm IS NOT NULL")
    pairs = located_trips.groupBy("orcomm", "destcomm").agg(row_count().alias("trips"))
    return pairs.filter(col("trips") / pairs.agg(F.sum("trips")).scalar() >= min_share)


def aggregate_commune_flows(
    trips: DataFrame, zones: DataFrame, *metrics: Column, by: tuple[str, ...] = ()
) -> DataFrame:
    """Aggregate 2010 trips per pair of communes in `zones`. The registry bounds the output size at any trip volume."""
    return filter_flows_to_known_communes(
        trips.groupBy(*COMMUNE_PAIR, *by).agg(*metrics), zones
    )


def is_inter_commune() -> Column:
    return expr("origin_commune_id != destination_commune_id")


def _compute_commune_targets(
    seed_flows: DataFrame, target_flows: DataFrame, endpoint: str
) -> DataFrame:
    """Allocate each department's origin or destination target to its communes in proportion to their seed weights."""
    targets = target_flows.groupBy(
        col(f"{endpoint}_departement_id").alias("department")
    ).agg(F.sum("weight").alias("later"))
    communes = seed_flows.groupBy(f"{endpoint}_commune_id").agg(
        F.sum("seed_weight").alias("own")
    )
    share = col("own") / F.sum("own").over(Window.partitionBy("department"))
    return (
        communes.withColumn("department", department_of(f"{endpoint}_commune_id"))
        .join(targets, "department", "left")
        .select(
            f"{endpoint}_commune_id",
            (fill_null("later", 0.0) * share).alias(f"{endpoint}_target"),
        )
    )


def balance_commune_flows(
    trips_2010: DataFrame, trips_2018: DataFrame, zones: DataFrame, iterations: int = 20
) -> DataFrame:
    """Scale 2010 commune flows to the 2018 departure and arrival totals, which are only available per department."""
    total_weight = F.sum("trip_weight")
    has_positive_weight = col("trip_weight") > 0
    seed_flows, target_flows = run_concurrently(
        zones.sparkSession,
        lambda: checkpointed(
            aggregate_commune_flows(
                trips_2010.filter(has_positive_weight),
                zones,
                total_weight.alias("seed_weight"),
            )
        ),
        lambda: checkpointed(
            trips_2018.filter(has_positive_weight)
            .groupBy(*DEPARTMENT_PAIR)
            .agg(total_weight.alias("weight"))
        ),
    )
    cells = seed_flows.withColumn("balanced_weight", col("seed_weight"))
    margins = {}
    for endpoint in ("origin", "destination"):
        cells = cells.join(
            _compute_commune_targets(seed_flows, target_flows, endpoint),
            f"{endpoint}_commune_id",
        )
        margins[f"{endpoint}_commune_id"] = f"{endpoint}_target"
    balanced = fit_margins(cells, "balanced_weight", margins, iterations)
    return balanced.select(*COMMUNE_PAIR, "seed_weight", "balanced_weight")
