"""Unit conversions. Distances are in metres, and times are in seconds since midnight at the start of the diary day."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    date_from_unix_date,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    unix_micros,
)

from tripweave.functions.columns import ColumnOrName, as_column, nan_to_null

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def km_to_metres(kilometres: ColumnOrName) -> Column:
    return nan_to_null(kilometres) * 1000.0


def minutes_to_seconds(minutes: ColumnOrName) -> Column:
    """Convert minutes to seconds. Times past midnight do not wrap around at 24 hours."""
    return nan_to_null(minutes) * float(MINUTE)


def clock_to_seconds(hour: ColumnOrName, minute: ColumnOrName) -> Column:
    return as_column(hour) * float(HOUR) + as_column(minute) * float(MINUTE)


def trip_duration(
    departure: ColumnOrName = "departure_time", arrival: ColumnOrName = "arrival_time"
) -> Column:
    return as_column(arrival) - as_column(departure)


def lacks_time(
    departure: ColumnOrName = "departure_time", arrival: ColumnOrName = "arrival_time"
) -> Column:
    return isnull(departure) | isnull(arrival)


def next_tick_index(
    seconds: ColumnOrName, step: float | Column, num_ticks: int
) -> Column:
    """Return the index of the first tick (0, step, 2 * step, ...) at or after `seconds`, capped at `num_ticks`."""
    return ceil(
        least(greatest(as_column(seconds) / step, lit(0)), lit(num_ticks))
    ).cast("int")


def round_down(value: ColumnOrName, step: int) -> Column:
    """Round an integer down to a multiple of `step`, avoiding the precision loss of floating-point division."""
    return as_column(value) - pmod(value, lit(step))


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros_per_day = DAY * MICROS_PER_SECOND
    return date_from_unix_date(
        (round_down(unix_micros(instant), micros_per_day) / micros_per_day).cast("int")
    )
