"""Survey weights: calibration to known totals (raking) and the design effect of unequal weighting."""

import math
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, try_divide, when

from tripweave.errors import DataQualityError
from tripweave.functions import demographics
from tripweave.functions.aggregates import or_all, row_count
from tripweave.functions.columns import (
    array_literal,
    alias_columns,
    nan_to_null,
    fill_null,
)
from tripweave.session import checkpointed

# A margin has one fitted factor per group, and all are sent to every task. A national registry has fewer zones than this.
MAX_MARGIN_GROUPS = 200_000


def _index_margin_groups(cells: DataFrame, margin: str, index_column: str) -> DataFrame:
    """Assign a zero-based index to each group of a margin, checking that there are few enough to broadcast."""
    groups = cells.select(margin).distinct().limit(MAX_MARGIN_GROUPS + 1).toArrow()
    if len(groups) > MAX_MARGIN_GROUPS:
        raise DataQualityError(
            f"The margin {margin} has more than {MAX_MARGIN_GROUPS} groups"
        )
    indices = pa.array(range(len(groups)), pa.int32())
    return broadcast(
        cells.sparkSession.createDataFrame(groups.append_column(index_column, indices))
    )


def fit_margins(
    cells: DataFrame, weight: str, margins: Mapping[str, str], iterations: int
) -> DataFrame:
    """Scale `weight` to each margin's target totals by iterative proportional fitting (Deming and Stephan, 1940).

    A fitted weight is the initial weight times one factor per margin, so the cells are checkpointed up front and never
    shuffled: each step is a partial aggregation that yields one margin's new factors. A null or NaN weight becomes null.

    Args:
        margins: Maps each grouping column, in fitting order, to its target column. Group keys must not be null.
        iterations: Number of passes over all margins. A group whose weights sum to 0 stays at 0.
    """
    index_columns = {margin: f"_group_{i}" for i, margin in enumerate(margins)}
    initial_cells = indexed_cells = checkpointed(
        cells.withColumn(weight, nan_to_null(weight))
    )
    factors: dict[str, Column] = {}
    for margin, index_column in index_columns.items():
        indexed_cells = indexed_cells.join(
            _index_margin_groups(initial_cells, margin, index_column), margin
        )
    indexed_cells = checkpointed(indexed_cells)

    for _ in range(iterations):
        for margin, target in margins.items():
            factors.pop(margin, None)
            factor = try_divide(
                F.max(target), F.sum(math.prod(factors.values(), start=col(weight)))
            )
            factor_rows = sorted(
                indexed_cells.groupBy(index_columns[margin])
                .agg(fill_null(factor, 0.0))
                .collect()
            )
            factors[margin] = array_literal(
                [value for _, value in factor_rows], "array<double>"
            )[col(index_columns[margin])]
    return indexed_cells.withColumn(
        weight, math.prod(factors.values(), start=col(weight))
    ).select(cells.columns)


def rake_person_weights(persons: DataFrame, iterations: int = 20) -> DataFrame:
    """Reweight the published `LinkedSurvey.persons` to match all residents' totals by department, sex and age band.

    Persons with the same values for all three share a factor, so the fit runs on cell totals.
    """
    margins = {name: f"{name}_target" for name in ("departement_id", "sex", "age_band")}
    residents = checkpointed(
        persons.filter("NOT is_non_resident AND person_weight > 0")
        .withColumns(
            {
                "sex": fill_null("sex", "unknown"),
                "age_band": demographics.age_band("age"),
            }
        )
        .select("person_id", "person_weight", "is_published", *margins)
    )
    published_weight = F.sum(when(col("is_published"), col("person_weight")))
    cells = (
        residents.groupBy(*margins)
        .agg(
            F.sum("person_weight").alias("resident"),
            published_weight.alias("published"),
            published_weight.alias("fitted"),
        )
        .withColumns(
            {
                target: F.sum("resident").over(Window.partitionBy(name))
                for name, target in margins.items()
            }
        )
        .filter("published IS NOT NULL")
    )
    # Safe to broadcast: at most twelve cells per department, and the study area's size is validated when it is built.
    factors = broadcast(fit_margins(cells, "fitted", margins, iterations))
    raked = residents.filter("is_published").join(factors, list(margins))
    return raked.selectExpr(
        "person_id",
        "person_weight",
        "person_weight * (fitted / published) AS raked_weight",
    )


def effective_sample_sizes(
    persons: DataFrame, weight: str = "person_weight"
) -> DataFrame:
    """Compute the effective sample size and design effect (Kish, 1965), per department and overall."""
    effective_size = F.pow(F.sum(weight), 2) / F.sum(F.pow(weight, 2))
    metrics = {
        "persons": row_count(),
        "total_weight": F.sum(weight),
        "effective_persons": effective_size,
        "design_effect": row_count() / effective_size,
    }
    summary = (
        persons.filter(col(weight) > 0)
        .rollup("departement_id")
        .agg(*alias_columns(metrics))
    )
    return summary.select(or_all("departement_id"), *metrics)
