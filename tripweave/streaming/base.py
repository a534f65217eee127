"""Base class and helpers for streaming jobs that maintain a folder of tables and resume from a checkpoint."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripweave.operators.skew import skew_join
from tripweave.sources.store import StoredTable


class StreamJob(ABC):
    """Incrementally updates the tables under `folder` from one or more streams.

    On restart, Spark replays the unfinished micro-batch with the same ID and rows. Tables skip batches they have
    already committed, which gives exactly-once semantics.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `absorb`."""

    @abstractmethod
    def absorb(self, batch: DataFrame, batch_id: int | None) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for all rows processed so far."""

    def start(self, *streams: DataFrame, **trigger: object) -> StreamingQuery:
        """Start or resume the job with a Spark trigger such as `processingTime="5 minutes"`."""
        return self._start(self.prepare(*streams), trigger)

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        prepared = self.prepare(*streams)
        self._start(prepared, {"availableNow": True}).awaitTermination()
        if not self.has_result():
            self.absorb(self.spark.createDataFrame([], prepared.schema), None)
        return self.result()

    def has_result(self) -> bool:
        return all(
            table.exists()
            for table in vars(self).values()
            if isinstance(table, StoredTable)
        )

    def table(
        self,
        name: str,
        key: Sequence[str] = (),
        cell_bits: Mapping[str, int] | None = None,
    ) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}", key, cell_bits)

    def _start(self, prepared: DataFrame, trigger: dict) -> StreamingQuery:
        writer = prepared.writeStream.outputMode(self.output_mode).foreachBatch(
            self._on_batch
        )
        return (writer.trigger(**trigger) if trigger else writer).start(
            checkpointLocation=f"{self.folder}/checkpoint"
        )

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            # count() evaluates every partition, which commits Spark's state store even if all tables skip the batch.
            if batch.count():
                self.absorb(batch, batch_id)
        finally:
            batch.unpersist()


def get_affected_rows(
    table: StoredTable, batch: DataFrame, keys: Sequence[str], *, is_stored: bool = True
) -> DataFrame:
    """Return the stored rows whose key appears in the batch, since only their results can change.

    A table with a single batch is returned unfiltered, as reprocessing extra rows is harmless. This shortcut only
    helps when `is_stored` is true; otherwise the table holds a different batch, which may be an entire backlog.
    """
    if is_stored and table.version().number == 1:
        return table.read()
    return skew_join(
        table.read_near(batch), batch.select(*keys).distinct(), keys, "left_semi"
    )
