"""Streaming ingestion of delivered workbooks and newly entered trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count_if,
    isnull,
    sha2,
    struct,
    to_json,
    unhex,
    unix_micros,
)

from tripweave.functions import codes, units
from tripweave.functions.aggregates import total
from tripweave.functions.columns import fill_null
from tripweave.operators.checks import replace_nan_with_null
from tripweave.operators.skew import with_shuffle_hint
from tripweave.schemas import WORKBOOK_NAME
from tripweave.session import checkpointed, run_concurrently
from tripweave.sources import deliveries
from tripweave.sources.locality import TIME_CELL_BITS
from tripweave.streaming.base import StreamJob

DAY_KEY = ["entry_day", "departement_id"]


class WorkbookIntake(StreamJob):
    """Appends the trips and legs of each delivered workbook to stored tables, and records unusable workbooks."""

    def __init__(
        self, spark: SparkSession, folder: str, workbook_name: str = WORKBOOK_NAME
    ):
        super().__init__(spark, folder)
        self.layouts = deliveries.survey_layouts(2018, workbook_name)
        self.trips = self.table("trips")
        self.legs = self.table("legs")
        self.unusable = self.table("unusable")
        self.workbooks = self.table("workbooks")

    def prepare(self, files: DataFrame) -> DataFrame:
        return deliveries.filter_layout_files(files, self.layouts)

    def absorb(self, batch: DataFrame, batch_id: int | None) -> None:
        damaged_files = deliveries.find_damaged_files(
            deliveries.build_file_catalogue(batch, self.layouts), self.layouts
        )
        self.unusable.append(damaged_files, batch_id)
        usable_files = deliveries.filter_usable_files(
            batch, self.layouts[0], damaged_files
        )
        trips, legs = (deliveries.load(usable_files, layout) for layout in self.layouts)
        run_concurrently(
            self.spark,
            lambda: self.trips.append(trips, batch_id),
            lambda: self.legs.append(legs, batch_id),
        )
        # Write this table last, so that a workbook is listed only after all its rows are committed.
        self.workbooks.append(batch.select("file_path", "modified_at"), batch_id)

    def result(self) -> DataFrame:
        """Return one row per workbook with its usability flag, trip and leg counts, and total weight."""
        entries = (
            self.workbooks.read()
            .selectExpr("file_path", "'workbook' AS kind", "double(NULL) AS poids")
            .union(self.unusable.read().selectExpr("file_path", "'fault'", "NULL"))
            .union(self.trips.read().selectExpr("file_path", "'trip'", "poids"))
            .union(self.legs.read().selectExpr("file_path", "'leg'", "NULL"))
        )
        kind = col("kind")
        summary = entries.groupBy("file_path").agg(
            bool_or(kind == "workbook").alias("is_listed"),
            bool_and(kind != "fault").alias("is_usable"),
            count_if(kind == "trip").alias("trips"),
            count_if(kind == "leg").alias("legs"),
            total("poids").alias("total_weight"),
        )
        return summary.filter("is_listed").drop("is_listed")


class DailyIntake(StreamJob):
    """Counts distinct entries, resent duplicates and entries with missing times, per entry day and home department.

    Deduplication uses a stored table of row digests instead of Spark's state store. A resent row keeps its original
    entry timestamp, so each batch only reads the digests in its own time ranges.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = self.table("daily_counts", key=DAY_KEY)
        self.digests = self.table("digests", cell_bits={"entered": TIME_CELL_BITS})

    def prepare(self, raw_trips: DataFrame) -> DataFrame:
        trips = replace_nan_with_null(raw_trips.drop("src_row"))
        entered_micros = unix_micros("entered_at")
        # Normalize before hashing: JSON would truncate timestamps to milliseconds and distinguish -0.0 from 0.0.
        normalizers = {"timestamp": unix_micros, "double": lambda name: col(name) + 0.0}
        normalized_row = struct(
            *(
                normalizers.get(dtype, col)(name).alias(name)
                for name, dtype in trips.dtypes
            )
        )
        return trips.select(
            units.utc_date("entered_at").alias("entry_day"),
            fill_null(codes.department_of("resdep"), "unknown").alias("departement_id"),
            units.lacks_time("orhor", "desthor").alias("is_untimed"),
            fill_null(entered_micros, 0).alias("entered"),
            unhex(sha2(to_json(normalized_row), 256)).alias("digest"),
        )

    def absorb(self, batch: DataFrame, batch_id: int | None) -> None:
        new_entries = batch.distinct()
        if self.digests.exists():
            new_entries = new_entries.join(
                with_shuffle_hint(self.digests.read_near(batch)), "digest", "left_anti"
            )
        new_entries = checkpointed(new_entries)
        deltas = batch.selectExpr(
            *DAY_KEY, "0 AS entries", "1 AS resent_rows", "0 AS untimed_entries"
        ).union(new_entries.selectExpr(*DAY_KEY, "1", "-1", "int(is_untimed)"))
        if self.counts.exists():
            # Safe to collect: there is at most one row per calendar day.
            days = [
                day for (day,) in batch.select("entry_day").distinct().collect() if day
            ]
            deltas = deltas.unionByName(
                self.counts.read(col("entry_day").isin(days) | isnull("entry_day"))
            )
        totals = deltas.groupBy(*DAY_KEY).agg(
            *(F.sum(name).alias(name) for name in deltas.columns[len(DAY_KEY) :])
        )
        # Write digests last, so that a batch replayed before its counts are committed still treats its entries as new.
        self.counts.append(totals, batch_id)
        self.digests.append(new_entries.select("entered", "digest"), batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()
