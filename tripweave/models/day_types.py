"""Clustering of daily activity sequences by optimal matching of their spells (Studer and Ritschard, 2016).

Unlike a minute-by-minute comparison, sequence alignment treats a day shifted by an hour as the same type of day.
Timelines are aligned only with a few medoids rather than pairwise with each other, so the cost is linear in the
number of spells.
"""

from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    concat_ws,
    greatest,
    lit,
    log,
    regexp_count,
    row_number,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tripweave.functions import units
from tripweave.functions.aggregates import row_count
from tripweave.functions.columns import array_literal
from tripweave.models import alignment
from tripweave.operators.activities import spells
from tripweave.operators.numbering import position_block_id
from tripweave.operators.ordered_groups import concatenate
from tripweave.session import checkpointed, repartition_across_cores

cloudpickle.register_pickle_by_value(alignment)

CANDIDATES_PER_TYPE = 8

# The search has converged once an iteration reduces the total distance by less than this fraction.
TOLERANCE = 1e-3

# A diary with more spells combines many persons' days. It is still assigned a type, but isn't eligible as a medoid.
MAX_REPRESENTATIVE_SPELLS = 256


def build_timelines(trips: DataFrame, homebound: DataFrame) -> DataFrame:
    """Encode each person's spells and their minutes, as in home:480>travel:25>work:500>travel:30>home:405.

    A day runs from midnight to midnight, or to its last arrival if later. Every spell lasts at least a minute.
    """
    starts, ends = col("starts"), col("ends")
    start_time = when(starts == float("-inf"), 0).otherwise(starts)
    end_time = when(ends == float("inf"), units.DAY).otherwise(ends)
    spell = concat_ws(
        ":", "activity", greatest(ceil((end_time - start_time) / units.MINUTE), lit(1))
    )
    spells_df = spells(
        trips, homebound.withColumn("trip_row", lit(0)), "person_id", "trip_row"
    )
    return concatenate(
        spells_df,
        ["person_id"],
        "starts",
        {"timeline": spell},
        ">",
        position_block_id("trip_row"),
    )


def _assign_nearest_medoid(timelines: DataFrame, medoids: Sequence[Row]) -> DataFrame:
    """Add the nearest medoid's index as `day_type` and the `distance` to it. Ties go to the lowest index."""
    align = alignment.unmatched_minutes
    medoid_timelines = [medoid.timeline for medoid in medoids]

    @arrow_udf("day_type int, distance bigint")
    def find_nearest(timeline: pa.Array) -> pa.Array:
        distances = align(timeline, medoid_timelines)
        closest = [distances.argmin(axis=1).astype(np.int32), distances.min(axis=1)]
        return pa.StructArray.from_arrays(closest, ["day_type", "distance"])

    return timelines.withColumn("nearest", find_nearest("timeline")).select(
        *timelines.columns, "nearest.*"
    )


def _weighted_sample_order(*seeds: int) -> list[Column]:
    """Return sort keys for weighted sampling without replacement (Efraimidis and Spirakis, 2006).

    The weights favour frequent timelines with few spells.
    """
    uniform = (
        shiftrightunsigned(xxhash64(*map(lit, seeds), "timeline"), 11) + 1
    ) / 2.0**53
    return [-log(uniform) * F.pow("spells", 2) / col("persons"), col("timeline")]


def _sample_candidates(
    eligible: DataFrame, medoids: Sequence[Row], *seeds: int
) -> list[Row]:
    """Sample up to `CANDIDATES_PER_TYPE` new medoid candidates from each current cluster."""
    members = _assign_nearest_medoid(
        eligible.filter(~col("person_id").isin([row.person_id for row in medoids])),
        medoids,
    )
    ranked = members.withColumn(
        "turn",
        row_number().over(
            Window.partitionBy("day_type").orderBy(*_weighted_sample_order(*seeds))
        ),
    )
    return sorted(
        ranked.filter(col("turn") <= CANDIDATES_PER_TYPE)
        .select("person_id", "timeline")
        .collect()
    )


def _sum_medoid_costs(
    timelines: DataFrame, centres: Sequence[str], num_types: int
) -> np.ndarray:
    """Sum `alignment.medoid_costs` over all timelines."""
    medoid_costs = alignment.medoid_costs

    def compute_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            costs = medoid_costs(
                batch["timeline"], batch["persons"].to_numpy(), centres, num_types
            ).ravel()
            yield pa.record_batch({"cell": np.arange(len(costs)), "cost": costs})

    totals = (
        timelines.mapInArrow(compute_costs, "cell bigint, cost bigint")
        .groupBy("cell")
        .agg(F.sum("cost"))
        .collect()
    )
    return np.reshape(
        [cost for _, cost in sorted(totals)], (3, num_types, len(centres))
    )


def _find_medoids(persons: DataFrame, num_types: int, seed: int) -> list[Row]:
    """Find medoids by randomised search (Ng and Han, 2002), evaluating every update on all persons.

    Each iteration samples candidates from every cluster and applies whichever update lowers the total distance more:
    recentring every cluster on its best candidate, or swapping one medoid and reassigning all persons.
    """
    distinct = persons.groupBy("timeline").agg(
        row_count().alias("persons"), F.min("person_id").alias("person_id")
    )
    distinct = checkpointed(
        distinct.withColumn("spells", regexp_count("timeline", lit(":")))
    )
    timelines = checkpointed(repartition_across_cores(distinct, "timeline"))
    min_spells = timelines.agg(F.min("spells")).first()[0] or 0
    eligible = timelines.filter(
        col("spells") <= max(MAX_REPRESENTATIVE_SPELLS, min_spells)
    )
    medoids = (
        eligible.orderBy(*_weighted_sample_order(seed))
        .select("person_id", "timeline")
        .take(num_types)
    )
    if len(medoids) < num_types:
        return medoids

    for iteration in count():
        candidates = medoids + _sample_candidates(eligible, medoids, seed, iteration)
        move_costs, add_costs, replace_costs = _sum_medoid_costs(
            timelines, [row.timeline for row in candidates], num_types
        )
        swap_costs = add_costs.sum(axis=0) - add_costs + replace_costs
        recentre_cost = move_costs.min(axis=1).sum()
        if (
            recentre_cost <= swap_costs.min()
            and len(set(move_costs.argmin(axis=1))) == num_types
        ):
            medoids = [candidates[index] for index in move_costs.argmin(axis=1)]
            cost = recentre_cost
        else:
            medoid_index, candidate_index = np.unravel_index(
                swap_costs.argmin(), swap_costs.shape
            )
            medoids[medoid_index], cost = candidates[candidate_index], swap_costs.min()
        if cost >= (1 - TOLERANCE) * move_costs.trace():
            return medoids


def day_sequence_typology(
    trips: DataFrame, homebound: DataFrame, *, seed: int, types: int = 8
) -> DataFrame:
    """Assign each person the `day_type` whose medoid aligns best with their full `timeline`.

    There are at most `types` clusters. `distance` is the number of unmatched minutes across the two timelines.
    """
    persons = checkpointed(build_timelines(trips, homebound))
    medoids = _find_medoids(persons, types, seed)
    medoid_array = array_literal(
        [row.asDict() for row in medoids],
        "array<struct<person_id bigint, timeline string>>",
    )
    medoid_columns = {
        f"representative_{name}": medoid_array[col("day_type")][name]
        for name in ("person_id", "timeline")
    }
    return _assign_nearest_medoid(persons, medoids).withColumns(medoid_columns)
