"""Storage for the 2018 trips and their corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct

from tripweave.operators import corrections
from tripweave.operators.skew import with_shuffle_hint
from tripweave.operators.survey_2018 import RAW_TRIP_KEY
from tripweave.session import checkpointed, run_concurrently
from tripweave.sources.locality import TRIP_CELL_BITS
from tripweave.sources.store import StoredTable


def _append_if_nonempty(table: StoredTable, df: DataFrame) -> None:
    """Append `df`, skipping the write if it is empty and the table already exists."""
    df = checkpointed(df)
    if not table.exists() or not df.isEmpty():
        table.append(df)


class CorrectedTrips:
    """A merge-on-read trips table: merges store the latest correction per trip, and reads apply them to the base trips.

    Merge cost therefore scales with the batch size, not the table size. Each trip has at most one current
    correction. Deletes are kept as tombstones, so a late-arriving older upsert can't restore a deleted trip.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._trips = StoredTable(spark, f"{folder}/trips")
        self._decisions = StoredTable(
            spark, f"{folder}/decisions", key=RAW_TRIP_KEY, cell_bits=TRIP_CELL_BITS
        )
        self._quarantine = StoredTable(
            spark, f"{folder}/quarantine", cell_bits={"change_id": 12}
        )

    def load(self, raw_trips: DataFrame, fingerprint: str | None = None) -> None:
        """Overwrite the base trips unless `fingerprint` matches the stored version. Earlier corrections still apply."""
        if fingerprint is None or self._trips.version().stamp != fingerprint:
            self._trips.replace(
                corrections.get_correctable_trips(raw_trips), fingerprint
            )

    def merge(self, batch: DataFrame) -> None:
        """Merge a batch's valid corrections atomically and quarantine the rest. Replaying a batch writes nothing."""
        run_concurrently(
            self._spark, lambda: self._decide(batch), lambda: self._set_aside(batch)
        )

    def _decide(self, batch: DataFrame) -> None:
        valid = corrections.get_valid_corrections(batch)
        latest = corrections.get_latest_corrections(valid)
        version = struct("changed_at", "change_id")
        if self._decisions.exists():
            stored_versions = self._decisions.read_near(valid).select(
                *RAW_TRIP_KEY, version.alias("standing")
            )
            joined = latest.join(
                with_shuffle_hint(stored_versions), list(RAW_TRIP_KEY), "left"
            )
            latest = joined.filter(
                isnull("standing") | (version > col("standing"))
            ).select(latest.columns)
        _append_if_nonempty(self._decisions, latest)

    def _set_aside(self, batch: DataFrame) -> None:
        invalid = corrections.get_invalid_corrections(batch).distinct()
        if self._quarantine.exists():
            invalid = invalid.subtract(self._quarantine.read_near(invalid))
        _append_if_nonempty(self._quarantine, invalid)

    def read(self) -> DataFrame:
        trips = self._trips.read()
        if not self._decisions.exists():
            return trips.selectExpr(
                "src_row", "bigint(NULL) AS change_id", "* EXCEPT (src_row)"
            )
        return corrections.apply_corrections(trips, self._decisions.read())

    def quarantined(self) -> DataFrame:
        """Return the invalid corrections with their rejection reasons."""
        return self._quarantine.read()
