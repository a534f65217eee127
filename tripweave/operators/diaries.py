"""Travel diary cleaning: repair trip times, then build consistent activity chains."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, isnull, least, nvl, struct, when

from tripweave.functions import units
from tripweave.functions.columns import is_true
from tripweave.operators.ordered_groups import (
    OrderedGroups,
    Scan,
    following,
    group_max,
    max_before,
    previous,
    sum_before,
)

# Maximum plausible straight-line speed for urban transport, in metres per second.
MAX_SPEED = 50

# SQL predicates on a trip, where `before` refers to the previous trip.
ANOMALY_RULES = {
    "runs_backwards": "duration < 0",
    "bad_distance": "euclidean_distance <= 0",
    "too_fast": f"duration > 0 AND euclidean_distance > {MAX_SPEED} * duration",
    "overlaps_previous": "departure_time < before.arrival_time",
    "jumps_department": "origin_departement_id != before.destination_departement_id",
}


def _midnight_rollover_flag(previous_time: Column, current_time: Column) -> Column:
    """Return 1 if the time decreases by over half a day, else 0. Smaller decreases are treated as reporting errors."""
    return is_true(previous_time - current_time > units.DAY / 2).cast("int")


def repair_times(trips: DataFrame, diaries: OrderedGroups) -> DataFrame:
    """Make `departure_time` and `arrival_time` chronological within each diary.

    Times that roll over at midnight are extended past 24 hours, reversed times are swapped, and a departure that
    overlaps an earlier trip is moved to that trip's arrival. A trip that also ends before that arrival is flagged
    `is_swallowed`; it is retained because it still consumes a trip id. A diary with a missing time is flagged
    `is_incomplete` and left unchanged. `is_repaired` flags trips whose times changed.
    """
    departure = col("departure_time")
    arrival = col("arrival_time")
    is_incomplete = col("is_incomplete")
    trips = diaries.annotate(
        trips,
        is_incomplete=group_max(units.lacks_time()),
        _last_clock=previous(arrival),
    )

    departure_rollovers = _midnight_rollover_flag(col("_last_clock"), departure)
    arrival_rollovers = departure_rollovers + _midnight_rollover_flag(
        departure, arrival
    )
    trips = diaries.annotate(trips, _days=sum_before(arrival_rollovers))

    shifted_departure = departure + (col("_days") + departure_rollovers) * units.DAY
    shifted_arrival = arrival + (col("_days") + arrival_rollovers) * units.DAY
    trips = trips.withColumns(
        {
            "_start": least(shifted_departure, shifted_arrival),
            "_end": greatest(shifted_departure, shifted_arrival),
        }
    )
    trips = diaries.annotate(trips, _busy_until=max_before("_end"))

    start = greatest("_start", "_busy_until")
    end = col("_end")
    repaired_cols = {
        "is_swallowed": ~is_incomplete & is_true(end < col("_busy_until")),
        "is_repaired": ~is_incomplete & ((start != departure) | (end != arrival)),
        "departure_time": when(is_incomplete, departure).otherwise(start),
        "arrival_time": when(is_incomplete, arrival).otherwise(end),
    }
    return trips.withColumns(repaired_cols).drop(
        "_last_clock", "_days", "_start", "_end", "_busy_until"
    )


def chain_activities(
    trips: DataFrame, diaries: OrderedGroups, **extra_scans: Scan
) -> DataFrame:
    """Link repaired trips into activity chains, skipping those flagged `is_swallowed`.

    Each trip starts at the activity where the previous one ended. Adds trip and activity durations, first and last
    trip flags, the day's `last_arrival_time`, and `tour_no`, which increments after each return home.
    `extra_scans` are evaluated in the same pass.
    """
    is_in_chain = ~col("is_swallowed")
    purpose = col("following_purpose")
    trips = diaries.annotate(
        trips,
        _came_from=previous(when(is_in_chain, purpose)),
        _next_departure=following(when(is_in_chain, col("departure_time"))),
        _returns=sum_before((is_in_chain & (purpose == "home")).cast("int")),
        last_arrival_time=group_max("arrival_time"),
        **extra_scans,
    )
    chain_cols = {
        "preceding_purpose": nvl("_came_from", "preceding_purpose"),
        "trip_duration": units.trip_duration(),
        "activity_duration": col("_next_departure") - col("arrival_time"),
        "is_first_trip": isnull("_came_from"),
        "is_last_trip": is_in_chain & isnull("_next_departure"),
        "tour_no": col("_returns") + 1,
    }
    return trips.withColumns(chain_cols).drop(
        "_came_from", "_next_departure", "_returns"
    )


def suspect_trips(trips: DataFrame, diaries: OrderedGroups) -> DataFrame:
    """Return trips that match any of the `ANOMALY_RULES`, with their diary keys and one flag per rule."""
    return (
        diaries.annotate(
            trips, before=previous(struct("arrival_time", "destination_departement_id"))
        )
        .withColumn("duration", units.trip_duration())
        .selectExpr(
            *diaries.keys,
            "src_row",
            *(f"({rule}) IS TRUE AS {name}" for name, rule in ANOMALY_RULES.items()),
        )
        .filter(" OR ".join(ANOMALY_RULES))
    )
