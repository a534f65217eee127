"""Statistical matching: impute 2018 demographics from 2010 donors with the nearest travel profile in the department.

Persons with the same profile have the same nearest donors, so the search runs on distinct profiles, which are far
fewer than persons. Most have an exact match, found by a join. The rest use a nearest-neighbour search over tiles of
bounded size. Each recipient is only ever paired with their one sampled donor, which avoids join fan-out.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    first,
    greatest,
    isnull,
    lit,
    log,
    min_by,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from tripweave.codebooks import MODES_5
from tripweave.functions.aggregates import row_count
from tripweave.functions.columns import is_positive_and_finite, alias_columns, fill_null
from tripweave.models import nearest
from tripweave.operators import shares
from tripweave.operators.lookups import Lookup
from tripweave.operators.ordered_groups import OrderedGroups, previous, sum_before
from tripweave.session import checkpointed, run_concurrently

cloudpickle.register_pickle_by_value(nearest)

DEMOGRAPHICS = ("age", "sex", "employed", "studies", "has_license")
DONOR_COLUMNS = ("departement_id", "person_weight", *DEMOGRAPHICS)
PROFILE_KEY = ["departement_id", "profile"]
PROFILES_PER_TILE = 2048

# Sampling slots for a profile's highest-weight donor. Integers keep the sums independent of aggregation order.
MAX_SAMPLING_SLOTS = 1 << 24


def _build_profiles(
    trips: DataFrame, mode: str, *attributes: Column, shared: Sequence[str] = ()
) -> DataFrame:
    """Count each traveller's trips per mode, per distance band and per period of the day.

    `profile` is a comma-separated string because most shuffles include it and an array would be three times the size.
    """
    dimensions = [
        (col(mode), MODES_5),
        (shares.distance_band(), shares.DISTANCE_BAND_NAMES),
        (shares.day_period(), shares.DAY_PERIODS),
    ]
    counts = concat_ws(
        ",",
        *(
            count_if(column == value)
            for column, values in dimensions
            for value in values
        )
    )
    return checkpointed(
        trips.groupBy("person_id", *shared).agg(counts.alias("profile"), *attributes)
    )


def _allocate_sampling_slots(donors: DataFrame) -> DataFrame:
    """Assign donors to one `pool` per profile key and allocate sampling slots (`tickets`) in proportion to weight."""
    pools = donors.groupBy(PROFILE_KEY).agg(
        F.min("person_id").alias("pool"), F.max("person_weight").alias("heaviest")
    )
    num_slots = greatest(
        F.round(col("person_weight") / col("heaviest") * MAX_SAMPLING_SLOTS).cast(
            "bigint"
        ),
        lit(1),
    )
    donor_slots = (
        Lookup(pools, PROFILE_KEY)
        .join_to(donors, "inner", "person_id")
        .withColumn("tickets", num_slots)
    )
    return checkpointed(
        donor_slots.select(
            *PROFILE_KEY, "pool", "heaviest", "tickets", "person_id", *DEMOGRAPHICS
        )
    )


def _build_slot_ranges(donor_slots: DataFrame) -> DataFrame:
    """Return each `donor` with the start of their slot range (`ticket`). Ranges are contiguous within a pool."""
    ranges = OrderedGroups.of(donor_slots, ["pool"], ["person_id"]).annotate(
        donor_slots, ticket=sum_before("tickets")
    )
    donor = struct(col("person_id").alias("donor_person_id"), *DEMOGRAPHICS).alias(
        "donor"
    )
    return ranges.select("pool", "ticket", "person_id", donor)


def _search_nearest_profiles(queries: DataFrame, pools: DataFrame) -> DataFrame:
    """Return the `pool` and `match_distance` of each query's nearest donor profiles in the same department."""
    nearest_pairs = nearest.nearest_pairs

    def search_tile(query_pdf: pd.DataFrame, pool_pdf: pd.DataFrame) -> pd.DataFrame:
        if query_pdf.empty or pool_pdf.empty:
            return pd.DataFrame()
        counts = (
            np.loadtxt(pdf.profile, np.int64, delimiter=",", ndmin=2)
            for pdf in (query_pdf, pool_pdf)
        )
        rows, columns, distances = nearest_pairs(*counts)
        return (
            query_pdf[PROFILE_KEY]
            .iloc[rows]
            .assign(pool=pool_pdf.pool.to_numpy()[columns], match_distance=distances)
        )

    def count_blocks(profiles: DataFrame, axis: str) -> DataFrame:
        return profiles.groupBy("departement_id").agg(
            ceil(row_count() / PROFILES_PER_TILE).alias(axis)
        )

    def group_by_tile(profiles: DataFrame, hash_axis: str, replica_axis: str):
        bucketed = grid.join_to(profiles, "inner", "profile").withColumn(
            hash_axis, pmod(xxhash64("profile"), hash_axis)
        )
        replicated = bucketed.withColumn(
            replica_axis, explode(sequence(lit(0), col(replica_axis) - 1))
        )
        return replicated.groupBy("departement_id", "rows", "columns")

    grid = Lookup(
        count_blocks(queries, "rows").join(
            count_blocks(pools, "columns"), "departement_id"
        ),
        ["departement_id"],
    )
    tiles = group_by_tile(queries, "rows", "columns").cogroup(
        group_by_tile(pools, "columns", "rows")
    )
    matches = tiles.applyInPandas(
        search_tile,
        "departement_id string, profile string, pool long, match_distance long",
    )
    rank = F.rank().over(Window.partitionBy(PROFILE_KEY).orderBy("match_distance"))
    return matches.withColumn("rank", rank).where("rank = 1").drop("rank")


def _find_nearest_pools(recipients: DataFrame, donor_slots: DataFrame) -> DataFrame:
    """Return each recipient profile's nearest `pools`, their `match_distance` and donor count (`nearest_donors`)."""
    aggregates = {"donors": row_count(), "tickets": F.sum("tickets")}
    pools = checkpointed(
        donor_slots.groupBy(*PROFILE_KEY, "pool", "heaviest").agg(
            *alias_columns(aggregates)
        )
    )
    donor_profiles = pools.select(*PROFILE_KEY, "pool")
    queries = checkpointed(
        recipients.select(PROFILE_KEY).distinct().join(pools, PROFILE_KEY, "left")
    )
    pool_struct = struct("pool", "heaviest", "tickets")
    exact_match = {
        "match_distance": lit(0),
        "nearest_donors": col("donors"),
        "pools": array(pool_struct),
    }
    return (
        _search_nearest_profiles(
            queries.where("pool IS NULL").select(PROFILE_KEY), donor_profiles
        )
        .join(pools.drop(*PROFILE_KEY), "pool")
        .groupBy(*PROFILE_KEY, "match_distance")
        .agg(
            F.sum("donors").alias("nearest_donors"),
            collect_list(pool_struct).alias("pools"),
        )
        .unionByName(
            queries.where("pool IS NOT NULL").select(
                *PROFILE_KEY, *alias_columns(exact_match)
            )
        )
    )


def match_persons(
    trips_2018: DataFrame, trips_2010: DataFrame, seed: int, shared: Sequence[str] = ()
) -> DataFrame:
    """Match each 2018 traveller to one of the nearest 2010 donors in their department, if any, sampled by weight.

    Args:
        shared: Columns known to be constant across a 2010 person's trips. Including all `DONOR_COLUMNS` avoids a
            sort when counting trips; including the trips' partitioning columns avoids a shuffle.
    """
    weighted_trips = trips_2010.where(is_positive_and_finite("person_weight"))
    donor_attributes = (
        first(name).alias(name) for name in DONOR_COLUMNS if name not in shared
    )
    recipients, donor_slots = run_concurrently(
        trips_2018.sparkSession,
        lambda: _build_profiles(
            trips_2018,
            "mode_5",
            min_by("departement_id", "src_row").alias("departement_id"),
        ),
        lambda: _allocate_sampling_slots(
            _build_profiles(weighted_trips, "mode", *donor_attributes, shared=shared)
        ),
    )

    def add_sampling_key(pool: Column) -> Column:
        """Pair a pool with an exponential key, so that taking the minimum samples pools in proportion to weight."""
        uniform = (
            shiftrightunsigned(xxhash64(lit(seed), "person_id", pool["pool"]), 12) + 0.5
        ) / 2.0**52
        return struct(
            log(-log(uniform) / pool["tickets"]) - log(pool["heaviest"]),
            pool.alias("winner"),
        )

    sampled_pool = array_min(transform("pools", add_sampling_key))["winner"]
    sample_columns = {
        "pool": sampled_pool["pool"],
        "ticket": pmod(xxhash64(lit(seed), "person_id"), sampled_pool["tickets"]),
    }
    matched = Lookup(_find_nearest_pools(recipients, donor_slots), PROFILE_KEY).join_to(
        recipients, "left", "person_id"
    )
    samples = matched.withColumns(
        {name: fill_null(value, -1) for name, value in sample_columns.items()}
    ).drop("pools", "profile")

    # As-of join: sorted by slot within a pool, each sample follows the donor whose range contains its slot.
    ranges = _build_slot_ranges(donor_slots)
    combined = checkpointed(
        samples.unionByName(ranges, allowMissingColumns=True).withColumn(
            "is_draw", isnull("donor")
        )
    )
    paired = OrderedGroups.of(
        combined, ["pool"], ["ticket", "is_draw", "person_id"]
    ).annotate(combined, won=previous("donor"))
    columns = "person_id", "departement_id", "nearest_donors", "match_distance", "won.*"
    return paired.where("is_draw").select(*columns).fillna(0, "nearest_donors")
