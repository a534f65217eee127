"""Output table writing and data quality violation handling for jobs."""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripweave import __version__
from tripweave.errors import DataQualityError
from tripweave.operators import checks
from tripweave.session import run_concurrently, new_scratch_path
from tripweave.settings import Settings
from tripweave.sources.store import StoredTable

log = logging.getLogger("tripweave")

Rows = DataFrame | Callable[[], DataFrame]


class Outputs:
    """Tables are named by survey year, stage and content, as in `2018/published/trips`."""

    def __init__(
        self, spark: SparkSession, settings: Settings, stamp: str | None = None
    ):
        self.folder = (settings.output_dir or new_scratch_path(spark)).removesuffix("/")
        self.strict = settings.strict
        self.stamp = stamp
        self._spark = spark

    def stamped(self, *fingerprints: str) -> "Outputs":
        """Return an `Outputs` for the same folder that reuses tables written with the same input `fingerprints`."""
        stamp = json.dumps([__version__, *fingerprints])
        return Outputs(
            self._spark, Settings(output_dir=self.folder, strict=self.strict), stamp
        )

    def table(self, name: str, **table_options) -> StoredTable:
        return StoredTable(self._spark, f"{self.folder}/{name}", **table_options)

    def is_current(self, name: str) -> bool:
        return self.stamp is not None and self.table(name).version().stamp == self.stamp

    def write(
        self, name: str, data: Rows, audit: Callable[[DataFrame], object] | None = None
    ) -> DataFrame:
        """Write a table unless it is up to date, and return it. Pass a callable if `data` is expensive to plan."""
        table = self.table(name)
        if not self.is_current(name):
            return table.replace(
                data if isinstance(data, DataFrame) else data(), self.stamp, audit
            )
        log.info("Reusing %s", table.path)
        stored_df = table.read()
        if audit is not None:
            audit(stored_df)
        return stored_df

    def write_all(
        self, folder: str, tables: Mapping[str, Rows], *extra_actions: Callable
    ) -> dict[str, DataFrame]:
        """Write multiple tables and run any `extra_actions`, all concurrently."""
        writes = (
            partial(self.write, f"{folder}/{name}", data)
            for name, data in tables.items()
        )
        return dict(zip(tables, run_concurrently(self._spark, *writes, *extra_actions)))

    def report(
        self, name: str, violations: Rows, description: str, *, fatal: bool = False
    ) -> DataFrame:
        """Write a violations report. If it is non-empty, log the count, or raise `DataQualityError` if `fatal`."""
        stored_df = self.write(name, violations)
        if count := stored_df.count():
            message = f"{description}: {count}, listed in {self.folder}/{name}"
            if fatal:
                raise DataQualityError(message)
            log.warning(message)
        return stored_df

    def enforce(self, name: str, violations: Rows, description: str) -> None:
        """Report violations, raising in strict mode if there are any."""
        self.report(name, violations, description, fatal=self.strict)

    def report_unusable(self, year: int, source_errors: Rows) -> DataFrame:
        return self.report(
            f"{year}/reports/unusable_sources",
            source_errors,
            f"Faults in the deliveries of {year}",
        )

    def quarantine(
        self, year: int, name: str, raw_df: DataFrame, required_columns: Sequence[str]
    ) -> None:
        self.enforce(
            f"{year}/quarantine/{name}",
            checks.get_rejected_rows(raw_df, required_columns),
            f"Rejected {name} of {year}",
        )

    def report_dropped(self, year: int, persons: DataFrame) -> None:
        counts = self.write(
            f"{year}/reports/dropped_persons", checks.dropped_persons(persons, year)
        ).first()
        log.info(
            "Dropped %d of %d persons of %d for missing times",
            counts.dropped_persons,
            counts.total_persons,
            year,
        )

    def check_household_sizes(self, mismatches: Rows) -> None:
        self.enforce(
            "2010/reports/household_sizes",
            mismatches,
            "Households of another size than reported",
        )

    def publish_trips(self, year: int, trips: DataFrame) -> DataFrame:
        """Write the published trips. In strict mode, a missing distance raises and the previous version is kept."""

        def audit_distances(stored_df: DataFrame) -> None:
            violations = checks.missing_distances(stored_df)
            self.enforce(
                f"{year}/reports/missing_distances",
                violations,
                f"Trips of {year} without a distance",
            )

        return self.write(f"{year}/published/trips", trips, audit_distances)
