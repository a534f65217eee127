"""Jobs that apply late-arriving corrections to the 2018 trips."""

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tripweave.operators import corrections
from tripweave.plans.inputs import Inputs
from tripweave.plans.outputs import Outputs
from tripweave.settings import DEFAULT_SETTINGS, Settings
from tripweave.sources.corrected_trips import CorrectedTrips
from tripweave.sources.tables import fingerprint_input_files


def _split_by_change_id(changes: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Split the corrections into batches covering consecutive `change_id` ranges."""
    min_id, max_id = changes.agg(F.min("change_id"), F.max("change_id")).first()
    if min_id is not None:
        range_size = (max_id - min_id) // batches + 1
        for start in range(min_id, max_id + 1, range_size):
            yield changes.filter(
                col("change_id").between(start, min(start + range_size - 1, max_id))
            )


def merge_trip_corrections(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    batches: int = 3,
) -> DataFrame:
    """Load the raw trips into the target table, merge all upserts and deletes in batches, and return the result."""
    inputs = Inputs(spark, data_dir, settings)
    table = CorrectedTrips(spark, f"{Outputs(spark, settings).folder}/2018/corrected")
    raw_trips = inputs.table("raw18_trips")
    table.load(raw_trips, fingerprint_input_files(raw_trips))
    for batch in _split_by_change_id(inputs.table("trip_corrections"), batches):
        table.merge(batch)
    return table.read()


def refresh_modal_share(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Write a month-end snapshot of the modal share for each month with corrections, and return all snapshots.

    If `months` is given, only the snapshots for those months are replaced.
    """
    inputs = Inputs(spark, data_dir, settings)
    valid_corrections = corrections.get_valid_corrections(
        inputs.table("trip_corrections")
    )
    trips = corrections.get_correctable_trips(inputs.table("raw18_trips"))
    history = corrections.build_trip_history(trips, valid_corrections)
    snapshots = Outputs(spark, settings).table(
        "2018/reports/modal_share_by_month", key=["as_of_month"]
    )
    if months is None:
        all_months = corrections.collect_correction_months(valid_corrections)
        return snapshots.replace(
            corrections.compute_monthly_modal_shares(
                history, inputs.area, all_months, origin=trips
            )
        )

    month_starts = [month.replace(day=1) for month in months]
    report = corrections.compute_monthly_modal_shares(
        history, inputs.area, month_starts, origin=trips
    )
    # A placeholder row with a null mode supersedes a month's old snapshot even if the new one has no trips.
    placeholders = spark.createDataFrame(
        [(day,) for day in month_starts], "as_of_month date"
    )
    snapshots.append(report.unionByName(placeholders, allowMissingColumns=True))
    return snapshots.read().filter("mode IS NOT NULL")
