"""Streaming modal share for the persons currently eligible for publication."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count_if,
    inline,
    lit,
    shiftright,
    struct,
    when,
)

from tripweave.codebooks import MODES_7
from tripweave.operators.shares import compute_shares_from_cells, sum_cells
from tripweave.operators.survey_2018 import decode_trips, is_disqualifying_trip
from tripweave.operators.zones import StudyArea
from tripweave.schemas import PERSON_KEY
from tripweave.streaming.base import StreamJob, get_affected_rows

# Subtotals are stored per block of 2**12 consecutive household IDs.
BLOCK_BITS = 12


class RunningModalShare(StreamJob):
    """Maintain the modal share from a stateful aggregation of each person's totals per mode.

    A person's totals become null once a trip disqualifies them. Each batch re-aggregates only the affected
    household blocks, and the report then reads one row per block. Totals are never updated by subtraction, so even
    an extreme weight leaves no residual error when its person is excluded. The study area must not change between
    runs that use the same folder.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, area: StudyArea):
        super().__init__(spark, folder)
        self.area = area
        self.persons = self.table(
            "persons", key=["block", *PERSON_KEY], cell_bits={"block": 0}
        )
        self.totals = self.table("totals", key=["block"])
        self.report = self.table("report")

    def prepare(self, raw_trips: DataFrame) -> DataFrame:
        is_eligible = ~bool_or(is_disqualifying_trip(self.area))

        def aggregate_mode(mode: str) -> Column:
            matches_mode = col("mode_7") == mode
            return struct(
                lit(mode).alias("mode"),
                when(is_eligible, count_if(matches_mode)).alias("trips"),
                when(is_eligible, F.sum(when(matches_mode, col("trip_weight")))).alias(
                    "nb_trips_W"
                ),
            )

        persons = (
            decode_trips(raw_trips)
            .groupBy(*PERSON_KEY)
            .agg(array(*map(aggregate_mode, MODES_7)).alias("modes"))
        )
        return persons.withColumn(
            "block", shiftright("survey_household_id", BLOCK_BITS)
        )

    def absorb(self, batch: DataFrame, batch_id: int | None) -> None:
        self.persons.append(batch, batch_id)
        cells = get_affected_rows(self.persons, batch, ["block"]).select(
            "block", inline("modes")
        )
        modes = collect_list(struct("mode", "trips", "nb_trips_W")).alias("modes")
        self.totals.append(
            sum_cells(cells, "block", "mode").groupBy("block").agg(modes), batch_id
        )
        self.report.replace(
            compute_shares_from_cells(
                self.totals.read().select(inline("modes")).filter("trips > 0")
            )
        )

    def result(self) -> DataFrame:
        return self.report.read()
