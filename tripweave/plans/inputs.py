"""Lazily built input tables for jobs."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tripweave.errors import SourceError
from tripweave.operators import intermodal, survey_2018
from tripweave.operators.survey_2010 import LinkedSurvey, Survey2010
from tripweave.operators.zones import StudyArea, select_zones, build_study_area
from tripweave.schemas import SURVEY_LAYOUTS
from tripweave.session import run_concurrently
from tripweave.settings import DEFAULT_SETTINGS, Settings
from tripweave.sources.deliveries import extract_dataset_rows
from tripweave.sources.store import StoredTable
from tripweave.sources.tables import has_table, read_table


class Inputs:
    """Provides the raw tables and commonly used derived datasets.

    `data_dir` holds either raw Parquet tables or the output of a pipeline run, whose load stage is read instead.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._settings = settings

    def table(self, name: str) -> DataFrame:
        if has_table(self._spark, self._data_dir, name):
            return read_table(self._spark, self._data_dir, name)
        layout = next(
            (layout for layout in SURVEY_LAYOUTS if layout.raw_table == name), None
        )
        stage_paths = {"raw_zones": f"zones/{self._settings.edition}"}
        path = f"{layout.year}/loaded/rows" if layout else stage_paths.get(name, name)
        stage = StoredTable(self._spark, f"{self._data_dir}/{path}")
        if not stage.exists():
            raise SourceError(
                f"{self._data_dir} has neither {name}.parquet nor a run that has loaded it"
            )
        return (
            extract_dataset_rows(stage.read(), layout).drop(
                "file_path", layout.position
            )
            if layout
            else stage.read()
        )

    @cached_property
    def zones(self) -> DataFrame:
        return select_zones(
            self.table("raw_zones"), self._settings.regions, self._settings.departments
        )

    @cached_property
    def area(self) -> StudyArea:
        return build_study_area(self.zones)

    @cached_property
    def trips_2018(self) -> DataFrame:
        """All decoded trips, before any persons are filtered out."""
        return survey_2018.decode_trips(self.table("raw18_trips"))

    @cached_property
    def legs_2018(self) -> DataFrame:
        """All decoded legs. Joining to published trips excludes the legs of dropped persons."""
        return survey_2018.decode_legs(self.table("raw18_legs"))

    @cached_property
    def travellers_2018(self) -> survey_2018.Travellers:
        """All persons, with assigned IDs and exclusion flags."""
        return survey_2018.number_persons(self.trips_2018, self.area)

    @cached_property
    def screened_2018(self) -> survey_2018.ScreeningResult:
        return survey_2018.screen_trips(self.trips_2018, self.area)

    @cached_property
    def study_trips_2018(self) -> DataFrame:
        return self.screened_2018.study_trips

    @cached_property
    def classified_trips_2018(self) -> DataFrame:
        screened, intermodal_lookup = run_concurrently(
            self._spark,
            lambda: self.screened_2018,
            lambda: intermodal.build_intermodal_lookup(self.legs_2018),
        )
        return intermodal.with_intermodal_classes(
            screened.study_trips, intermodal_lookup, screened.trip_sample
        )

    @cached_property
    def cleaned_persons_2018(self) -> DataFrame:
        return survey_2018.number_persons(self.trips_2018).persons.filter(
            "NOT is_incomplete"
        )

    @cached_property
    def published_persons_2018(self) -> DataFrame:
        return self.travellers_2018.persons.filter("is_published")

    @cached_property
    def published_trips_2018(self) -> DataFrame:
        """The same rows as `study_trips_2018`, with `person_id` added."""
        return survey_2018.filter_by_persons(
            self.trips_2018,
            self.published_persons_2018,
            self.travellers_2018.trip_sample,
        )

    @cached_property
    def raw_2010(self) -> Survey2010:
        return Survey2010._make(
            self.table(f"raw10_{name}") for name in Survey2010._fields
        )

    @cached_property
    def numbered_2010(self) -> LinkedSurvey:
        return LinkedSurvey(self.raw_2010, self.area)

    @cached_property
    def person_numbered_2010(self) -> LinkedSurvey:
        """The linked 2010 survey, for outputs that only need person IDs."""
        return LinkedSurvey(self.raw_2010, self.area, ids=["person_id"])

    @cached_property
    def unnumbered_2010(self) -> LinkedSurvey:
        """The linked 2010 survey, for outputs that need no IDs."""
        return LinkedSurvey(self.raw_2010, self.area, ids=[])
