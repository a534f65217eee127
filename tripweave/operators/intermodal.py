"""Intermodal classification and analysis of 2018 trips based on their legs.

Legs are taken in file order unless `order_col` names another column, such as `survey_route_id`. Duplicate trips
share their legs. Where possible, legs are aggregated to a few positions per trip instead of a list, which allows
partial aggregation before the shuffle. If `trips` is expensive to compute, pass its source table, or a sample
of that table, as `origin` for hot key detection.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_if,
    desc,
    element_at,
    expr,
    lit,
    max_by,
    min_by,
    nullif,
    nvl,
    regexp_replace,
    row_number,
    struct,
    when,
)

from tripweave.functions.aggregates import percent_within, row_count
from tripweave.functions.columns import (
    array_literal,
    alias_columns,
    nan_to_null,
    fill_null,
)
from tripweave.operators.checks import filter_complete_rows
from tripweave.operators.lookups import Lookup
from tripweave.operators.ordered_groups import (
    OrderedGroups,
    concatenate,
    following,
    previous,
)
from tripweave.operators.shares import sum_cells, aggregate_weighted_trips
from tripweave.operators.skew import HotKeys, SampleSource, with_shuffle_hint
from tripweave.operators.survey_2018 import RAW_TRIP_KEY
from tripweave.schemas import LEGS_2018, PERSON_KEY, TRIP_KEY, TRIPS_2018, Layout
from tripweave.session import checkpointed

MODE_SCHEMES = (5, 7)

# Modes in priority order. The first that occurs among a trip's legs is its implied main mode.
MODE_HIERARCHY = ["pt", "car", "car_passenger", "2RM", "bike", "other", "walk"]

# Feeder mode -> (predicate on a transit leg's position, class if any leg matches, class otherwise).
FEEDER_CLASSES = {
    "car_passenger": ("transit < last_feeder", "pt_carp", "carp_pt"),
    "2RM": (
        "first_feeder < transit AND transit < last_feeder",
        "2r_pt_2r",
        "2r_pt_OR_pt_2r",
    ),
    "bike": (
        "first_feeder < transit AND transit < last_feeder",
        "bicycle_pt_bicycle",
        "bicycle_pt_OR_pt_bicycle",
    ),
}

# Matches consecutive duplicate modes in a sequence such as walk>pt>pt>walk.
REPEATED_MODE_PATTERN = r"\b(\w+)(?:>\1\b)++"


def car_and_transit_positions(
    mode_col: str, order_col: str = "src_row"
) -> tuple[Column, Column]:
    """Return aggregate expressions for the positions of a trip's first transit leg and last car leg."""
    mode, position = col(mode_col), col(order_col)
    return F.min(when(mode == "pt", position)), F.max(when(mode == "car", position))


def intermodal_class(first_transit: Column, last_car: Column) -> Column:
    """Return 'pt_car' if a car leg follows any transit leg, else 'car_pt'; null unless the trip has both modes."""
    return when(first_transit < last_car, "pt_car").when(
        first_transit >= last_car, "car_pt"
    )


def build_intermodal_lookup(legs: DataFrame, order_col: str = "src_row") -> Lookup:
    """Build a lookup of intermodal classes for the small subset of trips that combine driving and transit."""
    positions = {
        n: car_and_transit_positions(f"mode_route_{n}", order_col) for n in MODE_SCHEMES
    }
    classes = {f"intermode_{n}": intermodal_class(*positions[n]) for n in MODE_SCHEMES}
    intermodal_trips = (
        # The five-class car and pt include the seven-class ones, so these filters apply to both schemes.
        legs.filter("mode_route_5 IN ('car', 'pt')")
        .groupBy(*TRIP_KEY)
        .agg(*alias_columns(classes))
        .filter("intermode_5 IS NOT NULL")
    )
    return Lookup(intermodal_trips, TRIP_KEY)


def with_intermodal_classes(
    trips: DataFrame, lookup: Lookup, origin: SampleSource | None = None
) -> DataFrame:
    joined = lookup.join_to(trips, "left", "src_row", origin)
    return joined.withColumns(
        {f"intermode_{n}": nvl(f"intermode_{n}", f"mode_{n}") for n in MODE_SCHEMES}
    )


def classify_trips(
    trips: DataFrame,
    legs: DataFrame,
    order_col: str = "src_row",
    origin: SampleSource | None = None,
) -> DataFrame:
    """Add `intermode_5` and `intermode_7`: the intermodal class for car and transit trips, otherwise the main mode."""
    return with_intermodal_classes(
        trips, build_intermodal_lookup(legs, order_col), origin
    )


def _concatenate_legs(
    legs: DataFrame,
    order_col: str,
    string_cols: dict[str, Column],
    separator: str,
    **options,
) -> DataFrame:
    trip_groups = OrderedGroups.of(legs, TRIP_KEY, [order_col])
    if trip_groups.cuts:
        legs, options["slice_number"] = trip_groups.with_slices(legs), col(
            trip_groups.slice_column
        )
    return concatenate(legs, TRIP_KEY, order_col, string_cols, separator, **options)


def _join_legs_to_summaries(legs: DataFrame, summaries: DataFrame) -> DataFrame:
    """Inner join legs to their trip-level summaries for a second aggregation pass."""
    return HotKeys.of(legs, TRIP_KEY).join(
        legs, with_shuffle_hint(summaries), "inner", "src_row"
    )


def _join_weighted_trips_to_summaries(
    trips: DataFrame, summaries: DataFrame, how: str, *by: str
) -> DataFrame:
    """Join leg summaries to `aggregate_weighted_trips` output. Pre-aggregating duplicate trips removes key skew."""
    return aggregate_weighted_trips(trips, *TRIP_KEY, *by).join(
        with_shuffle_hint(summaries), list(TRIP_KEY), how
    )


def classify_trips_with_chains(
    trips: DataFrame,
    legs: DataFrame,
    order_col: str = "src_row",
    origin: SampleSource | None = None,
) -> DataFrame:
    """Classify trips like `classify_trips`, also adding `chain_5` and `chain_7`.

    Each chain concatenates the trip's car and transit leg modes, and is null for trips without legs.
    """
    masked_modes = {
        f"chain_{n}": expr(f"if(mode_route_{n} IN ('car', 'pt'), mode_route_{n}, NULL)")
        for n in MODE_SCHEMES
    }

    def classify_chain(scheme: int) -> Column:
        chain = col(f"chain_{scheme}")
        intermode = when(chain.contains("ptcar"), "pt_car").when(
            chain.contains("carpt"), "car_pt"
        )
        return nvl(intermode, f"mode_{scheme}")

    chains = with_shuffle_hint(_concatenate_legs(legs, order_col, masked_modes, ""))
    joined = HotKeys.of(trips if origin is None else origin, TRIP_KEY).join(
        trips, chains, "left", "src_row"
    )
    return joined.withColumns(
        {f"intermode_{n}": classify_chain(n) for n in MODE_SCHEMES}
    )


def classify_feeder_modes(
    trips: DataFrame,
    legs: DataFrame,
    order_col: str = "src_row",
    origin: SampleSource | None = None,
) -> DataFrame:
    """Classify transit trips by feeder mode (car passenger, motorcycle or bike), with one row per trip and feeder."""
    feeder_positions = (
        legs.filter(col("mode_route_7").isin(*FEEDER_CLASSES))
        .groupBy(*TRIP_KEY, col("mode_route_7").alias("feeder"))
        .agg(
            F.min(order_col).alias("first_feeder"),
            F.max(order_col).alias("last_feeder"),
        )
    )
    when_clauses = " ".join(
        f"WHEN '{feeder}' THEN if(bool_or({predicate}), '{matched_class}', '{default_class}')"
        for feeder, (predicate, matched_class, default_class) in FEEDER_CLASSES.items()
    )
    classes = (
        _join_legs_to_summaries(
            legs.filter("mode_route_7 = 'pt'").withColumn("transit", col(order_col)),
            feeder_positions,
        )
        .groupBy(*TRIP_KEY, "feeder")
        .agg(expr(f"CASE feeder {when_clauses} END AS intermode"))
    )
    feeder_trips = Lookup(classes, TRIP_KEY).join_to(trips, "inner", "src_row", origin)
    return feeder_trips.select("src_row", "feeder", "intermode", "trip_weight")


def main_mode_agreement(trips: DataFrame, legs: DataFrame) -> DataFrame:
    """Cross-tabulate the reported main mode against the mode implied by the legs ('none' for trips without legs)."""
    hierarchy = array_literal(MODE_HIERARCHY, "array<string>")
    rank = array_position(
        hierarchy, expr("if(mode_route_7 = 'outside', 'other', mode_route_7)")
    ).cast("int")
    implied_modes = legs.groupBy(*TRIP_KEY).agg(
        element_at(hierarchy, F.min(rank)).alias("implied_mode")
    )
    modes = {
        "reported_mode": col("mode_7"),
        "implied_mode": fill_null("implied_mode", "none"),
    }
    return sum_cells(
        _join_weighted_trips_to_summaries(trips, implied_modes, "left", "mode_7"),
        *alias_columns(modes),
    )


def transit_access_egress(
    trips: DataFrame, legs: DataFrame, order_col: str = "src_row"
) -> DataFrame:
    """Count transit trips by access mode (before the first boarding) and egress mode (after the last alighting).

    Each side uses the vehicle leg closest to transit, falling back to walking only if it has no other leg.
    """
    mode = col("mode_route_7")
    position = col(order_col)
    transit_positions = (
        legs.filter(mode == "pt")
        .groupBy(*TRIP_KEY)
        .agg(F.min(order_col).alias("boards"), F.max(order_col).alias("alights"))
    )
    access = max_by(
        mode, when(position < col("boards"), struct(mode != "walk", position))
    )
    egress = min_by(
        mode, when(position > col("alights"), struct(mode == "walk", position))
    )
    modes = {
        "access_mode": fill_null(access, "none"),
        "egress_mode": fill_null(egress, "none"),
    }
    summaries = (
        _join_legs_to_summaries(legs, transit_positions)
        .groupBy(*TRIP_KEY)
        .agg(*alias_columns(modes), count_if(mode == "pt").alias("rides"))
    )
    metrics = {
        "trips": F.sum("trips"),
        "boardings": expr("sum(trips * rides)"),
        "nb_trips_W": F.sum("nb_trips_W"),
    }
    pairs = (
        _join_weighted_trips_to_summaries(trips, summaries, "inner")
        .groupBy(*modes)
        .agg(*alias_columns(metrics))
    )
    return pairs.withColumn("percentage", percent_within("nb_trips_W"))


def top_leg_sequences(
    trips: DataFrame, legs: DataFrame, top_n: int = 10, order_col: str = "src_row"
) -> DataFrame:
    """Return the most frequent leg mode sequences per reported main mode, collapsing consecutive duplicates."""
    modes = {"chain": col("mode_route_7")}
    chains = _concatenate_legs(
        legs,
        order_col,
        modes,
        ">",
        squeeze=lambda chain: regexp_replace(chain, REPEATED_MODE_PATTERN, "$1"),
    )
    sequence = fill_null("chain", "none")
    rank = row_number().over(
        Window.partitionBy("mode_7").orderBy(desc("trips"), "leg_sequence")
    )
    return (
        sum_cells(
            _join_weighted_trips_to_summaries(trips, chains, "left", "mode_7"),
            "mode_7",
            sequence.alias("leg_sequence"),
        )
        .select(
            "mode_7", rank.alias("sequence_rank"), "leg_sequence", "trips", "nb_trips_W"
        )
        .filter(col("sequence_rank") <= top_n)
    )


def transfers(
    trips: DataFrame, legs: DataFrame, order_col: str = "src_row"
) -> DataFrame:
    """Count transfers between consecutive vehicle legs of a trip by mode pair, ignoring walking legs."""
    vehicle_legs = legs.filter("mode_route_7 != 'walk'")
    transfer_counts = (
        OrderedGroups.of(vehicle_legs, TRIP_KEY, [order_col])
        .annotate(vehicle_legs, from_mode=previous("mode_route_7"))
        .filter("from_mode IS NOT NULL")
        .groupBy(*TRIP_KEY, "from_mode", col("mode_route_7").alias("to_mode"))
        .agg(row_count().alias("changes"))
    )
    metrics = {
        "transfers": expr("sum(changes * trips)"),
        "weighted_transfers": expr("sum(changes * nb_trips_W)"),
    }
    pairs = (
        _join_weighted_trips_to_summaries(trips, transfer_counts, "inner")
        .groupBy("from_mode", "to_mode")
        .agg(*alias_columns(metrics))
    )
    return pairs.withColumn("percentage", percent_within("weighted_transfers"))


def park_and_ride_pairs(classified_trips: DataFrame) -> DataFrame:
    """Pair each 'car_pt' trip with the traveller's next intermodal trip, if that is a 'pt_car' return trip."""
    order_cols = ["survey_trip_id", "src_row"]
    value_cols = ["intermode_7", "departure_time", "arrival_time", "trip_weight"]
    intermodal_trips = checkpointed(
        classified_trips.filter("intermode_7 IN ('car_pt', 'pt_car')").select(
            *PERSON_KEY, *order_cols, *value_cols
        )
    )
    return_condition = (
        "back.intermode_7 = 'pt_car' AND back.departure_time >= arrival_time"
    )
    return (
        OrderedGroups.of(intermodal_trips, PERSON_KEY, order_cols)
        .annotate(
            intermodal_trips,
            back=following(struct("src_row", "intermode_7", "departure_time")),
        )
        .filter("intermode_7 = 'car_pt'")
        .selectExpr(
            *PERSON_KEY,
            "src_row",
            "trip_weight",
            f"if({return_condition}, back.src_row, NULL) AS return_row",
            f"if({return_condition}, back.departure_time - arrival_time, NULL) AS away_seconds",
        )
    )


def join_legs_to_trips(raw_trips: DataFrame, raw_legs: DataFrame) -> DataFrame:
    """Left join the raw legs of known travellers to their raw trips. Trip columns are null for unmatched legs."""

    def normalise_nulls(
        raw_df: DataFrame, layout: Layout, row_id_col: str
    ) -> DataFrame:
        normalisers = {
            "string": lambda name: nullif(name, lit("")),
            "double": nan_to_null,
        }
        columns = (
            normalisers.get(dtype, col)(name).alias(name)
            for name, dtype in layout.types.items()
        )
        return filter_complete_rows(raw_df, RAW_TRIP_KEY).select(
            col("src_row").alias(row_id_col), *columns
        )

    trips = normalise_nulls(raw_trips, TRIPS_2018, "trip_row")
    legs = normalise_nulls(raw_legs, LEGS_2018, "leg_row")
    traveller_key = RAW_TRIP_KEY[:2]
    matched_legs = HotKeys.of(legs, traveller_key).join(
        legs, trips.select(*traveller_key).distinct(), "left_semi", "leg_row"
    )
    joined = HotKeys.of(legs, RAW_TRIP_KEY).join(
        matched_legs, with_shuffle_hint(trips), "left", "leg_row"
    )
    return joined.select("leg_row", "trip_row", *(LEGS_2018.types | TRIPS_2018.types))
