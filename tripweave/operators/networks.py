"""Graph algorithms on the commune network built from the 2010 trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, expr, nvl

from tripweave.functions.aggregates import row_count
from tripweave.functions.codes import department_of
from tripweave.operators.distributions import compute_weighted_quantiles
from tripweave.operators.flows import (
    COMMUNE_PAIR,
    aggregate_commune_flows,
    is_inter_commune,
)
from tripweave.operators.lookups import fits_broadcast
from tripweave.session import checkpointed

JUMPS_PER_CHECKPOINT = 2
LINKS_PER_CHECKPOINT = 4


def _broadcast_if_small(df: DataFrame, num_rows: int) -> DataFrame:
    """Add a broadcast hint if `num_rows` is small enough. Spark can't estimate the size of an iterative result."""
    return broadcast(df) if fits_broadcast(df.sparkSession, num_rows) else df


def _label_connected_components(successors: DataFrame) -> DataFrame:
    """Label the connected components of a graph in which each `commune_id` has exactly one `successor`.

    All walks in such a component reach the same cycle. Pointer jumping doubles the walk length at each iteration
    and labels a commune with the minimum id in the second half of its walk. The labels converge when every commune
    has the same label as its successor, after a number of iterations logarithmic in the longest chain.
    """
    walks = checkpointed(
        successors.withColumns({"ahead": col("successor"), "lowest": col("successor")})
    )
    num_nodes = walks.count()
    input_cols = successors.columns
    while True:
        for _ in range(JUMPS_PER_CHECKPOINT):
            jump_targets = walks.selectExpr(
                "commune_id AS ahead", "ahead AS further", "lowest AS component"
            )
            walks = (
                walks.drop("component")
                .join(_broadcast_if_small(jump_targets, num_nodes), "ahead")
                .selectExpr(
                    *input_cols,
                    "further AS ahead",
                    "least(lowest, component) AS lowest",
                    "component",
                )
            )
        walks = checkpointed(walks)
        labels = walks.selectExpr("commune_id AS successor", "component")
        if walks.join(
            _broadcast_if_small(labels, num_nodes),
            ["successor", "component"],
            "left_anti",
        ).isEmpty():
            return walks.select(*input_cols, "component")


def find_travel_basins(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Link each commune to its top destination for trips from home, and return the connected components as basins."""
    trips_from_home = trips.filter(
        is_inter_commune() & expr("preceding_purpose = 'home'")
    )
    flows = aggregate_commune_flows(trips_from_home, zones, row_count().alias("trips"))
    main_destinations = flows.groupBy(col("origin_commune_id").alias("commune_id")).agg(
        expr(
            "min_by(destination_commune_id, (-trips, destination_commune_id)) AS main_destination"
        )
    )
    communes = (
        zones.select("commune_id")
        .distinct()
        .join(main_destinations, "commune_id", "left")
    )
    labelled = _label_connected_components(
        communes.withColumn("successor", nvl("main_destination", "commune_id"))
    )
    basins = labelled.groupBy("component").agg(
        F.min("commune_id").alias("basin_id"), row_count().alias("basin_size")
    )
    return labelled.join(basins, "component").select(
        "commune_id", "main_destination", "basin_id", "basin_size"
    )


def compute_shortest_paths(links: DataFrame, hubs: DataFrame) -> DataFrame:
    """Return the minimum `travel_seconds` from each `hub_commune_id` to each commune, breaking ties by fewest `links`.

    Runs Bellman-Ford over directed links whose `seconds` must be positive. A zero-cost self-loop at every commune
    lets a single join both retain and extend the known paths. If iteration n improves any path, some path has
    exactly n links, so the search stops once no path is that long.
    """
    communes = (
        links.select(explode(array(*COMMUNE_PAIR)).alias("commune_id"))
        .union(hubs)
        .distinct()
    )
    link_edges = links.selectExpr(*COMMUNE_PAIR, "seconds", "1").toDF(
        "commune_id", "onward", "seconds", "hops"
    )
    edges = checkpointed(
        link_edges.union(communes.selectExpr("commune_id", "commune_id", "0D", "0"))
    )
    edges = _broadcast_if_small(edges, edges.count())

    zero_cost = "struct(0D AS travel_seconds, 0 AS links)"
    extended_cost = "struct(cost.travel_seconds + seconds AS travel_seconds, cost.links + hops AS links)"
    paths = hubs.selectExpr(
        "hub_commune_id", "hub_commune_id AS commune_id", f"{zero_cost} AS cost"
    )
    iterations = 0
    while (
        iterations == 0 or not paths.filter(col("cost.links") == iterations).isEmpty()
    ):
        for _ in range(LINKS_PER_CHECKPOINT):
            paths = (
                paths.join(edges, "commune_id")
                .groupBy("hub_commune_id", col("onward").alias("commune_id"))
                .agg(expr(f"min({extended_cost}) AS cost"))
            )
        paths = checkpointed(paths)
        iterations += LINKS_PER_CHECKPOINT
    return paths.select("hub_commune_id", "commune_id", "cost.*")


def compute_transit_travel_times(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute shortest transit times from each department's busiest commune, using median reported trip durations."""
    transit_trips = trips.filter(
        is_inter_commune() & expr("mode = 'pt' AND trip_duration > 0")
    )
    count_exprs = row_count().alias("trips"), row_count().alias("weight")
    durations = aggregate_commune_flows(
        transit_trips, zones, *count_exprs, by=("trip_duration",)
    )
    links = checkpointed(
        compute_weighted_quantiles(
            durations, COMMUNE_PAIR, "trip_duration", {"seconds": 0.5}, slack=0.0
        )
    )
    hubs = (
        links.groupBy("origin_commune_id")
        .agg(F.sum("trips").alias("trips"))
        .groupBy(department_of("origin_commune_id"))
        .agg(
            expr(
                "min_by(origin_commune_id, (-trips, origin_commune_id)) AS hub_commune_id"
            )
        )
    )
    return compute_shortest_paths(links, hubs.select("hub_commune_id"))
