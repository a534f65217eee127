"""Selection of the study area from the registry of zones, communes, departments and regions."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from tripweave.codebooks import SURVEYED_REGION
from tripweave.errors import DataQualityError
from tripweave.functions.aggregates import row_count
from tripweave.functions.columns import ColumnOrName, as_column, is_true

# Department codes have up to three digits or uppercase letters; more distinct values than that indicates a wrong column.
MAX_DEPARTMENTS = 36**3


@dataclass(frozen=True)
class StudyArea:
    """A set of departments, small enough to filter with a literal `isin` list instead of a join."""

    departments: tuple[str, ...]

    def contains(self, department: ColumnOrName) -> Column:
        """Whether the department code is in the area, by exact string match. False for null codes."""
        return is_true(as_column(department).isin(list(self.departments)))

    def is_home(self) -> Column:
        return self.contains("departement_id")

    def covers_trip(self) -> Column:
        return self.contains("origin_departement_id") & self.contains(
            "destination_departement_id"
        )


def mark_zones(
    registry: DataFrame, regions: Iterable[int] = (), departments: Iterable[str] = ()
) -> DataFrame:
    """Return the registry's zones, with `is_selected` flagging those that match the region and department filters."""
    zones = registry.selectExpr(
        "code_iris AS iris_id",
        "depcom AS commune_id",
        "dep AS departement_id",
        "reg AS region_id",
    )
    filters = {
        "region_id": [int(code) for code in regions],
        "departement_id": [str(code) for code in departments],
    }
    is_selected = lit(True)
    for level, codes in filters.items():
        if codes:
            is_selected &= col(level).isin(codes) & isnotnull(level)
    return zones.withColumn("is_selected", is_selected)


def select_zones(
    registry: DataFrame, regions: Iterable[int] = (), departments: Iterable[str] = ()
) -> DataFrame:
    """Keep the registry's zones that are in the given regions and departments; an empty list doesn't filter."""
    return (
        mark_zones(registry, regions, departments)
        .filter("is_selected")
        .drop("is_selected")
    )


def get_unsurveyed_zones(zones: DataFrame) -> DataFrame:
    """Return the zones outside the surveyed region, including those with a null region."""
    return zones.filter(~col("region_id").eqNullSafe(SURVEYED_REGION))


def build_study_area(zones: DataFrame) -> StudyArea:
    """Build a study area from the departments of the selected zones, all of which must lie in the surveyed region."""
    department_rows = (
        zones.select("departement_id", "region_id").distinct().take(MAX_DEPARTMENTS + 1)
    )
    if len(department_rows) > MAX_DEPARTMENTS:
        raise DataQualityError(
            f"The zone registry names more than {MAX_DEPARTMENTS} departments."
        )
    unsurveyed = sorted(
        str(department)
        for department, region in department_rows
        if region != SURVEYED_REGION
    )
    if unsurveyed:
        raise DataQualityError(
            f"Selected departments lie outside region {SURVEYED_REGION}: {', '.join(unsurveyed)}"
        )
    return StudyArea(
        tuple(
            sorted(
                department
                for department, _ in department_rows
                if department is not None
            )
        )
    )


def zone_domains(zones: DataFrame) -> DataFrame:
    """Return the distinct codes at each geographic level, with the zone count for each."""
    levels = zones.selectExpr(
        "iris_id AS iris", "commune_id AS commune", "departement_id AS departement"
    )
    return (
        levels.unpivot([], None, "zone_level", "code")
        .groupBy("zone_level", "code")
        .agg(row_count().alias("zones"))
    )


def filter_flows_to_known_communes(flows: DataFrame, zones: DataFrame) -> DataFrame:
    """Keep the flows whose origin and destination communes both appear in `zones`.

    Aggregate the flows first to avoid a skewed join, as a few communes are hot keys.
    """
    for join_key in ("origin_commune_id", "destination_commune_id"):
        flows = flows.join(
            zones.select(col("commune_id").alias(join_key)), join_key, "left_semi"
        )
    return flows
