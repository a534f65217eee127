"""Streaming jobs that match trips with their legs when they arrive on separate streams.

A stream-stream join would need a watermark to emit unmatched rows, and would pair every duplicate of a trip
with every leg. These jobs store small aggregates instead, and recompute only the trips affected by each batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, unix_micros

from tripweave.functions import codes, units
from tripweave.functions.aggregates import row_count
from tripweave.functions.columns import is_true
from tripweave.operators.checks import filter_complete_rows
from tripweave.operators.intermodal import car_and_transit_positions, intermodal_class
from tripweave.operators.lookups import Lookup
from tripweave.operators.skew import HotKeys, with_shuffle_hint
from tripweave.operators.survey_2018 import RAW_TRIP_KEY
from tripweave.session import checkpointed, run_concurrently
from tripweave.sources.locality import TRIP_CELL_BITS
from tripweave.streaming.base import StreamJob, get_affected_rows


def _union_trips_and_legs(
    trips: DataFrame, legs: DataFrame, *columns: str
) -> DataFrame:
    combined = trips.withColumn("is_leg", lit(False)).unionByName(
        legs.withColumn("is_leg", lit(True)), allowMissingColumns=True
    )
    return filter_complete_rows(combined, RAW_TRIP_KEY).select(
        "src_row", *RAW_TRIP_KEY, *columns, "is_leg"
    )


class IntermodalTrips(StreamJob):
    """Identify trips that combine driving and transit. A late-arriving leg updates its trip's row."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.trips = self.table("trips", cell_bits=TRIP_CELL_BITS)
        self.leg_summaries = self.table("leg_summaries", cell_bits=TRIP_CELL_BITS)
        self.classed = self.table("classed_trips", key=["src_row"])

    def prepare(self, raw_trips: DataFrame, raw_legs: DataFrame) -> DataFrame:
        return _union_trips_and_legs(
            raw_trips, raw_legs.withColumn("mode", codes.leg_mode_5("moyen")), "mode"
        )

    def absorb(self, batch: DataFrame, batch_id: int | None) -> None:
        first_transit, last_car = car_and_transit_positions("mode")
        trips = batch.filter("NOT is_leg").select("src_row", *RAW_TRIP_KEY)
        summaries = (
            batch.filter("is_leg")
            .groupBy(*RAW_TRIP_KEY)
            .agg(
                first_transit.alias("first_transit"),
                last_car.alias("last_car"),
                row_count().alias("legs"),
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.trips.append(trips, batch_id),
            lambda: self.leg_summaries.append(summaries, batch_id),
        )

        class_expr = intermodal_class(F.min("first_transit"), F.max("last_car"))
        trip_classes = (
            get_affected_rows(self.leg_summaries, batch, RAW_TRIP_KEY)
            .groupBy(*RAW_TRIP_KEY)
            .agg(class_expr.alias("intermode_5"), F.sum("legs").alias("legs"))
            .filter("intermode_5 IS NOT NULL")
        )
        affected_trips = get_affected_rows(self.trips, batch, RAW_TRIP_KEY)
        updated_trips = Lookup(trip_classes, RAW_TRIP_KEY).join_to(
            affected_trips, "inner", "src_row"
        )
        self.classed.append(
            updated_trips.select("src_row", *RAW_TRIP_KEY, "intermode_5", "legs"),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.classed.read()


class UnmatchedLegs(StreamJob):
    """Flag legs with no matching trip entered within `tolerance` seconds. A late-arriving match clears the alert."""

    def __init__(self, spark: SparkSession, folder: str, tolerance: int = units.HOUR):
        super().__init__(spark, folder)
        self.reach = tolerance * units.MICROS_PER_SECOND
        self.cover = self.table("trip_cover", cell_bits=TRIP_CELL_BITS)
        self.alerts = self.table("alerts", key=["src_row"], cell_bits=TRIP_CELL_BITS)

    def prepare(self, raw_trips: DataFrame, raw_legs: DataFrame) -> DataFrame:
        return _union_trips_and_legs(raw_trips, raw_legs, "entered_at")

    def absorb(self, batch: DataFrame, batch_id: int | None) -> None:
        trips = batch.filter("NOT is_leg")
        legs = batch.filter("is_leg").drop("is_leg").withColumn("is_open", lit(False))
        coverage = new_coverage = checkpointed(self._cover_of(trips))
        if self.cover.exists():
            # Only new legs need the stored coverage: open alerts have already failed to match all earlier trips.
            coverage = self._merged(
                new_coverage.unionByName(
                    get_affected_rows(self.cover, legs, RAW_TRIP_KEY, is_stored=False)
                )
            )
        self.cover.append(new_coverage, batch_id, origin=trips)

        if self.alerts.exists():
            legs = legs.unionByName(
                get_affected_rows(self.alerts, trips, RAW_TRIP_KEY).filter("is_open")
            )
        entered_us = unix_micros("entered_at")
        binned = legs.withColumn("period", units.round_down(entered_us, 2 * self.reach))
        joined = HotKeys.of(binned, [*RAW_TRIP_KEY, "period"]).join(
            binned, with_shuffle_hint(coverage), "left", "src_row"
        )
        is_unmatched = ~is_true(
            (entered_us >= col("covered_from")) | (entered_us <= col("covered_until"))
        )
        changed_alerts = joined.filter(is_unmatched != col("is_open")).withColumn(
            "is_open", is_unmatched
        )
        self.alerts.append(changed_alerts.select(*legs.columns), batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read().filter("is_open").drop("is_open")

    def _cover_of(self, trips: DataFrame) -> DataFrame:
        """Compute the time ranges that trips match, binned into periods of twice the tolerance.

        A trip's tolerance window covers the end of one period and the start of the next. Two bounds per period
        therefore describe its coverage regardless of the number of duplicates, so each leg joins at most one row.
        """
        entered_us = unix_micros("entered_at")
        null_bound = lit(None).cast("bigint")
        earliest = entered_us - self.reach
        latest = entered_us + self.reach
        intervals = (
            struct(
                units.round_down(bound, 2 * self.reach).alias("period"),
                start.alias("covered_from"),
                end.alias("covered_until"),
            )
            for bound, start, end in [
                (earliest, earliest, null_bound),
                (latest, null_bound, latest),
            ]
        )
        return self._merged(trips.select(*RAW_TRIP_KEY, inline(array(*intervals))))

    @staticmethod
    def _merged(coverage: DataFrame) -> DataFrame:
        bounds = F.min("covered_from").alias("covered_from"), F.max(
            "covered_until"
        ).alias("covered_until")
        return coverage.groupBy(*RAW_TRIP_KEY, "period").agg(*bounds)
