"""Streaming job that applies corrections to the 2018 trips."""

from pyspark.sql import DataFrame, SparkSession

from tripweave.sources.corrected_trips import CorrectedTrips
from tripweave.streaming.base import StreamJob


class TripCorrections(StreamJob):
    """Merges each batch into `trips`, which must be loaded first. Merges are idempotent, so no batch ID is needed."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.trips = CorrectedTrips(spark, folder)

    def prepare(self, corrections: DataFrame) -> DataFrame:
        return corrections

    def absorb(self, batch: DataFrame, batch_id: int | None) -> None:
        self.trips.merge(batch)

    def result(self) -> DataFrame:
        return self.trips.read()
