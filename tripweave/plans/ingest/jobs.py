"""Jobs that ingest source workbooks and CSV files into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from tripweave.operators.checks import require_no_violations
from tripweave.operators.zones import mark_zones, select_zones
from tripweave.plans.outputs import Outputs
from tripweave.schemas import TRIPS_2010, ZONE_REGISTRY_CSV
from tripweave.session import run_concurrently
from tripweave.settings import DEFAULT_SETTINGS, Settings
from tripweave.sources import deliveries
from tripweave.sources.registry import Registry
from tripweave.sources.required_files import RequiredFiles, read_single_file


def source_manifest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the presence and size of each delivery's required files. Strict mode raises if any are missing."""
    files = deliveries.read_deliveries(spark, data_dir)
    manifest = deliveries.build_manifest(
        files, deliveries.all_layouts(settings.workbook_name)
    )
    if settings.strict:
        require_no_violations(
            manifest.filter("NOT is_present").selectExpr(
                "concat(delivery, '/', file_name) AS path"
            ),
            "Missing files",
        )
    return manifest


def check_source_columns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validate that each source file has the required sheets and columns. Strict mode raises on violations."""
    layouts = deliveries.all_layouts(settings.workbook_name)
    files = deliveries.split_large_files(
        deliveries.read_deliveries(spark, data_dir), layouts
    )
    status = deliveries.check_required_columns(
        deliveries.build_file_catalogue(files, layouts), layouts
    )
    if settings.strict:
        require_no_violations(status.filter("status != 'ok'"), "Unusable columns")
    return status


def resent_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find duplicate survey files, whose rows a pipeline run would double-count."""
    files = deliveries.read_deliveries(spark, data_dir)
    return deliveries.resent_files(
        files, deliveries.all_layouts(settings.workbook_name)
    )


def load_zone_registry(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the study area's zones from the configured edition of the registry."""
    registry_zones = Registry.find(spark, data_dir, settings.edition).zones()
    return select_zones(registry_zones, settings.regions, settings.departments)


def load_csv_registry(
    spark: SparkSession, path: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load all zones from a single registry CSV file and flag those in the study area."""
    registry_zones = Registry(read_single_file(spark, path), ZONE_REGISTRY_CSV).zones()
    return mark_zones(registry_zones, settings.regions, settings.departments)


def _load_survey_table(
    spark: SparkSession, data_dir: str, settings: Settings, year: int, name: str
) -> DataFrame:
    layouts = deliveries.survey_layouts(year, settings.workbook_name)
    outputs = Outputs(spark, settings)
    files = deliveries.split_large_files(
        deliveries.read_deliveries(spark, data_dir), layouts
    )
    source_errors = deliveries.unusable_sources(
        deliveries.build_file_catalogue(files, layouts), layouts
    )
    (layout,) = (layout for layout in layouts if layout.table == name)

    def write_table() -> DataFrame:
        typed_df = deliveries.load(
            deliveries.filter_usable_files(files, layout, source_errors), layout
        )
        return outputs.write(f"{year}/typed/{name}", typed_df)

    return run_concurrently(
        spark, write_table, lambda: outputs.report_unusable(year, source_errors)
    )[0]


def load_2018_trips(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the trip sheets of all usable workbooks to one typed table and report unusable workbooks."""
    return _load_survey_table(spark, data_dir, settings, 2018, "trips")


def load_2018_legs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the leg sheets of all usable workbooks to one typed table and report unusable workbooks."""
    return _load_survey_table(spark, data_dir, settings, 2018, "legs")


def load_2010_households(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the household files of all usable deliveries to one typed table and report unusable deliveries."""
    return _load_survey_table(spark, data_dir, settings, 2010, "households")


def load_2010_persons(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the person files of all usable deliveries to one typed table and report unusable deliveries."""
    return _load_survey_table(spark, data_dir, settings, 2010, "persons")


def load_2010_trips(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the trip files of all usable deliveries to one typed table and report unusable deliveries."""
    return _load_survey_table(spark, data_dir, settings, 2010, "trips")


def load_large_trip_file(
    spark: SparkSession, path: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the 2010 trips from a single CSV file of any size to a typed table, including record numbers."""
    trips = RequiredFiles(read_single_file(spark, path), TRIPS_2010, "trip file").load()
    return Outputs(spark, settings).write("2010/typed/trip_file", trips)
