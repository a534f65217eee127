"""Pipeline stages: load, clean, publish.

Each stage's output is stamped with a fingerprint of its inputs and reused while the stamp matches. Loaded and
cleaned tables depend only on the source files; published tables also depend on the zone registry and study area.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cached_property, partial
from typing import Generic, TypeVar

from pyspark.sql import DataFrame, SparkSession

from tripweave.operators import survey_2010, survey_2018
from tripweave.operators.survey_2010 import LinkedSurvey, Survey2010
from tripweave.operators.survey_2018 import Survey2018
from tripweave.operators.zones import StudyArea, select_zones, build_study_area
from tripweave.plans.outputs import Outputs
from tripweave.session import run_concurrently, repartition_across_cores
from tripweave.settings import Settings
from tripweave.sources import deliveries
from tripweave.sources.registry import Registry

Survey = TypeVar("Survey", Survey2018, Survey2010)


def _load_area(
    spark: SparkSession, data_dir: str, settings: Settings, outputs: Outputs
) -> StudyArea:
    registry = Registry.find(spark, data_dir, settings.edition)
    zones = outputs.stamped(registry.fingerprint()).write(
        f"zones/{settings.edition}", registry.zones
    )
    return build_study_area(select_zones(zones, settings.regions, settings.departments))


class Run(ABC, Generic[Survey]):
    """Base pipeline that writes and reuses stage outputs. Subclasses define each year's cleaning and area filter."""

    year: int
    tables: type[Survey]

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings):
        self._spark = spark
        self._layouts = deliveries.survey_layouts(self.year, settings.workbook_name)
        self._files = deliveries.split_large_files(
            deliveries.read_deliveries(spark, data_dir), self._layouts
        )
        outputs = Outputs(spark, settings)
        (fingerprint, self._faults, self._usable), self.area = run_concurrently(
            spark, self._inspect, lambda: _load_area(spark, data_dir, settings, outputs)
        )
        self._intake = outputs.stamped(fingerprint.listing, fingerprint.contents)
        self._stages = outputs.stamped(fingerprint.contents)
        self.results = outputs.stamped(fingerprint.contents, *self.area.departments)

    def _inspect(self) -> tuple[deliveries.Fingerprint, DataFrame, DataFrame]:
        """Return the deliveries' fingerprint, their validation errors and their usable files with file numbers."""
        catalogue = deliveries.build_file_catalogue(self._files, self._layouts)
        source_errors = deliveries.unusable_sources(catalogue, self._layouts)
        fingerprint, usable_files, file_order = run_concurrently(
            self._spark,
            lambda: deliveries.fingerprint(catalogue),
            lambda: deliveries.filter_usable_files(
                deliveries.filter_layout_files(self._files, self._layouts),
                self._layouts[0],
                source_errors,
            ),
            lambda: deliveries.build_file_order(catalogue, self._layouts),
        )
        return (
            fingerprint,
            source_errors,
            deliveries.with_file_numbers(
                repartition_across_cores(usable_files, "file_path"), file_order
            ),
        )

    @cached_property
    def loaded(self) -> dict[str, DataFrame]:
        """Typed rows from all usable deliveries, in the raw table format."""
        decode = partial(deliveries.decode, self._usable, self._layouts)
        write_report = partial(self._intake.report_unusable, self.year, self._faults)
        stored = self._stages.write_all(
            f"{self.year}/loaded", {"rows": decode}, write_report
        )
        return {
            layout.table: deliveries.extract_dataset_rows(stored["rows"], layout)
            for layout in self._layouts
        }

    def clean(self) -> Survey:
        """Build or reuse the cleaned tables.

        Checks run even on reuse, so a strict run never accepts invalid output from an earlier non-strict run.
        """
        linked = self._stages.write_all(
            f"{self.year}/linked", {"persons": self._persons}, *self._checks()
        )
        survey = self._stored(self._stages, "cleaned") or self._clean(linked["persons"])
        write_report = partial(
            self._stages.report_dropped, self.year, linked["persons"]
        )
        return self.tables(
            **self._stages.write_all(
                f"{self.year}/cleaned", survey._asdict(), write_report
            )
        )

    def publish(self) -> Survey:
        """Build or reuse the published tables.

        In strict mode, trips are written first so that nothing is published if they fail validation.
        """
        cleaned = self.clean()
        tables = (
            self._stored(self.results, "published") or self._restrict(cleaned)
        )._asdict()
        writes = (
            partial(self.results.publish_trips, self.year, tables.pop("trips")),
            partial(self.results.write_all, f"{self.year}/published", tables),
        )
        trips, other_tables = (
            [write() for write in writes]
            if self.results.strict
            else run_concurrently(self._spark, *writes)
        )
        return self.tables(trips=trips, **other_tables)

    def _stored(self, outputs: Outputs, stage: str) -> Survey | None:
        table_names = [f"{self.year}/{stage}/{name}" for name in self.tables._fields]
        if not all(map(outputs.is_current, table_names)):
            return None
        return self.tables._make(outputs.table(name).read() for name in table_names)

    def _quarantine(self, name: str, required_columns: tuple[str, ...]) -> Callable:
        return partial(
            self._stages.quarantine,
            self.year,
            name,
            self.loaded[name],
            required_columns,
        )

    @abstractmethod
    def _checks(self) -> list[Callable]:
        """Return the data quality checks to run on the loaded rows."""

    @abstractmethod
    def _persons(self) -> DataFrame:
        """Return all persons with assigned IDs and the `is_incomplete` flag."""

    @abstractmethod
    def _clean(self, persons: DataFrame) -> Survey:
        """Build the cleaned tables using the stored persons table."""

    @abstractmethod
    def _restrict(self, cleaned: Survey) -> Survey:
        """Filter the stored cleaned tables to the study area for publishing."""


class Run2018(Run[Survey2018]):
    year = 2018
    tables = Survey2018

    @cached_property
    def decoded_trips(self) -> DataFrame:
        return survey_2018.decode_trips(self.loaded["trips"])

    def _checks(self) -> list[Callable]:
        return [
            self._quarantine(name, survey_2018.RAW_TRIP_KEY) for name in self.loaded
        ]

    def _persons(self) -> DataFrame:
        return survey_2018.number_persons(self.decoded_trips).persons

    def _clean(self, persons: DataFrame) -> Survey2018:
        legs = survey_2018.decode_legs(self.loaded["legs"])
        return survey_2018.clean(
            self.decoded_trips, legs, persons, keep=["file_path", "sheet_row"]
        )

    def _restrict(self, cleaned: Survey2018) -> Survey2018:
        return survey_2018.restrict(cleaned, self.area)


class Run2010(Run[Survey2010]):
    year = 2010
    tables = Survey2010

    @cached_property
    def _linked(self) -> LinkedSurvey:
        return LinkedSurvey(Survey2010(**self.loaded))

    def _checks(self) -> list[Callable]:
        quarantine_actions = (
            self._quarantine(name, columns)
            for name, columns in survey_2010.REQUIRED_NON_NULL_COLUMNS.items()
        )
        return [
            *quarantine_actions,
            partial(self._stages.check_household_sizes, self._linked.size_mismatches),
        ]

    def _persons(self) -> DataFrame:
        return self._linked.persons

    def _clean(self, persons: DataFrame) -> Survey2010:
        return survey_2010.clean(persons, self._linked.trips)

    def _restrict(self, cleaned: Survey2010) -> Survey2010:
        return survey_2010.restrict_to_area(cleaned, self.area)
