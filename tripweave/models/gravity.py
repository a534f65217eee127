"""Gravity model: flows between communes increase with the communes' total traffic and decrease with distance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, log

from tripweave.operators.flows import aggregate_commune_flows, is_inter_commune

MIN_PAIRS = 30
TERMS = ("origin", "destination", "distance")

# Log variances and correlation matrix determinants below these thresholds are floating-point noise.
MIN_VARIANCE = 1e-20
MIN_DETERMINANT = 1e-12


def _covariance_column_name(left: str, right: str) -> str:
    return "_".join(["cov", *sorted([left, right])])


def _determinant_sql(columns: list[str]) -> str:
    """Return SQL for the determinant of the covariance matrix between the three terms and the given columns."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [_covariance_column_name(term, column) for column in columns] for term in TERMS
    )
    return f"({a} * ({e} * {i} - {f} * {h}) - {b} * ({d} * {i} - {f} * {g}) + {c} * ({d} * {h} - {e} * {g}))"


def compute_log_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the log of the flow, origin total, destination total and mean distance per mode and commune pair."""
    valid_trips = trips.filter(
        is_inter_commune() & expr("trip_weight > 0 AND euclidean_distance > 0")
    )
    pairs = aggregate_commune_flows(
        valid_trips,
        zones,
        F.sum("trip_weight").alias("weight"),
        avg("euclidean_distance").alias("metres"),
        by=("mode",),
    )
    log_totals = (
        log(
            F.sum("weight").over(Window.partitionBy("mode", f"{end}_commune_id"))
        ).alias(end)
        for end in TERMS[:2]
    )
    return pairs.select(
        "mode",
        log("weight").alias("flow"),
        *log_totals,
        log("metres").alias("distance"),
    )


def fit_gravity(observations: DataFrame) -> DataFrame:
    """Fit ordinary least squares to `compute_log_flows` output, for each mode with enough pairs and a unique solution.

    One aggregation computes all modes' means and covariances, and Cramer's rule solves the three normal equations.
    """
    variables = [*TERMS, "flow"]
    covariances = {
        _covariance_column_name(x, y): f"covar_pop({x}, {y})"
        for x in variables
        for y in variables
    }
    moments = {
        "pairs": "count(*)",
        **{f"mean_{name}": f"avg({name})" for name in variables},
        **covariances,
    }

    determinant = _determinant_sql(list(TERMS))
    variances = [_covariance_column_name(term, term) for term in TERMS]
    has_variance = f"least({', '.join(variances)}) > {MIN_VARIANCE}"
    is_full_rank = f"{determinant} > {MIN_DETERMINANT} * {' * '.join(variances)}"
    numerators = {
        term: _determinant_sql(["flow" if name == term else name for name in TERMS])
        for term in TERMS
    }
    exponents = [
        f"try_divide({numerator}, {determinant}) AS {term}_power"
        for term, numerator in numerators.items()
    ]
    fitted_mean = " + ".join(f"{term}_power * mean_{term}" for term in TERMS)
    explained_variance = " + ".join(
        f"{term}_power * {_covariance_column_name(term, 'flow')}" for term in TERMS
    )
    return (
        observations.groupBy("mode")
        .agg(*(expr(f"{moment} AS {name}") for name, moment in moments.items()))
        .filter(f"pairs >= {MIN_PAIRS} AND {has_variance} AND {is_full_rank}")
        .selectExpr("*", *exponents)
        .selectExpr(
            "mode",
            "pairs",
            f"mean_flow - ({fitted_mean}) AS intercept",
            *(f"{term}_power" for term in TERMS),
            f"if(cov_flow_flow > {MIN_VARIANCE}, ({explained_variance}) / cov_flow_flow, NULL) AS r_squared",
        )
    )
