"""Daily activity analysis of the 2010 persons: trip rates, tours and locations between trips.

`trips` are published `LinkedSurvey.trips`, and `homebound` are the published persons with no trips.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnotnull, lit, struct, when

from tripweave.functions import codes, units
from tripweave.functions.aggregates import percent, row_count, total
from tripweave.functions.columns import is_true
from tripweave.operators.checks import require_columns
from tripweave.operators.distributions import explode_ticks
from tripweave.operators.lookups import Lookup
from tripweave.operators.numbering import position_block_id
from tripweave.operators.ordered_groups import (
    OrderedGroups,
    concatenate,
    following,
    group_sum,
    sum_before,
)
from tripweave.operators.survey_2010 import LINKED_PERSON_COLUMNS
from tripweave.session import checkpointed

# Diaries run from 04:00 to 04:00 the next day.
DIARY_HOURS = 28

OWN_VEHICLES = ("car", "bike")

# The trip columns needed to build a day plan.
PLANNED_TRIP_COLUMNS = (
    "person_id",
    "trip_row",
    "mode",
    "departure_time",
    "arrival_time",
    "trip_duration",
    "preceding_purpose",
    "following_purpose",
    "origin_departement_id",
    "destination_departement_id",
    "origin_commune_id",
    "destination_commune_id",
)


def decode_detailed_purposes(raw_trips: DataFrame) -> DataFrame:
    """Decode origin and destination purposes with the detailed codebook, and flag whether the short codes agree."""
    origin = codes.detailed_purpose("ormot")
    destination = codes.detailed_purpose("destmot")
    is_consistent = (origin == codes.purpose("ormot_h9")) & (
        destination == codes.purpose("destmot_h9")
    )
    return require_columns(
        raw_trips, ["src_row", "ormot", "destmot", "ormot_h9", "destmot_h9"]
    ).select(
        "src_row",
        origin.alias("preceding_purpose"),
        destination.alias("following_purpose"),
        is_consistent.alias("is_consistent"),
    )


def trip_rates(trips: DataFrame, homebound: DataFrame) -> DataFrame:
    """Compute weighted daily trips, minutes and kilometres per person, by home department and status.

    Each traveller is counted on their first trip, which avoids grouping the trips by person.
    """
    diary_rows = trips.unionByName(homebound, allowMissingColumns=True).filter(
        "person_weight > 0"
    )
    weight = col("person_weight")
    is_trip = isnotnull("trip_row")
    is_first_row = ~is_trip | col("is_first_trip")

    def average_per_person(amount: Column) -> Column:
        return total(weight * amount) / F.sum(when(is_first_row, weight))

    status = expr(
        "CASE WHEN employed THEN 'employed' WHEN studies THEN 'student' ELSE 'other' END AS status"
    )
    return diary_rows.groupBy("departement_id", status).agg(
        count_if(is_first_row).alias("persons"),
        average_per_person(is_trip.cast("int")).alias("trips_per_person"),
        average_per_person(col("trip_duration") / units.MINUTE).alias(
            "minutes_per_person"
        ),
        average_per_person(col("euclidean_distance") / 1000).alias("km_per_person"),
        average_per_person(when(col("is_first_trip"), 100)).alias("mobile_percentage"),
    )


def home_tours(trips: DataFrame) -> DataFrame:
    """Return one row per tour, a sequence of trips that ends at home or at the end of the day.

    The longest activity away from home determines the main purpose, and the longest trip the main mode. Null
    durations and distances rank lowest, and ties go to the earlier trip.
    """
    aggregates = {
        "trips": "count(*)",
        "start_time": "min(departure_time)",
        "end_time": "max(arrival_time)",
        "is_closed": "min_by(preceding_purpose = 'home', trip_row) AND bool_or(goes_home)",
        "main_purpose": "max_by(following_purpose, (activity_duration, ~trip_row)) FILTER (WHERE NOT goes_home)",
        "main_mode": "max_by(mode, (euclidean_distance, ~trip_row))",
        "distance": "coalesce(sum(euclidean_distance), 0)",
    }
    flagged_trips = trips.withColumn("goes_home", col("following_purpose") == "home")
    tours = flagged_trips.groupBy(
        *LINKED_PERSON_COLUMNS, "person_id", col("tour_no").cast("int").alias("tour_no")
    )
    return tours.agg(*(expr(sql).alias(name) for name, sql in aggregates.items())).drop(
        *LINKED_PERSON_COLUMNS
    )


def stranded_vehicles(trips: DataFrame) -> DataFrame:
    """Return the tours that leave home by car or bike, and where the vehicle was left if the return mode differs."""
    stop = (
        "struct(trip_id AS left_trip_id, destination_departement_id AS left_departement_id, "
        "following_purpose AS left_purpose, arrival_time AS left_time)"
    )
    last_stops = ", ".join(
        f"'{mode}', max({stop}) FILTER (WHERE mode = '{mode}')" for mode in OWN_VEHICLES
    )
    aggregates = (
        "min_by((preceding_purpose, mode, trip_weight), trip_id) AS outward",
        # Only a tour's last trip can end at home.
        "max(mode) FILTER (WHERE following_purpose = 'home') AS return_mode",
        f"map({last_stops}) AS last_stops",
    )
    vehicle = col("outward.mode").alias("vehicle")
    return (
        trips.groupBy("person_id", col("tour_no").cast("int").alias("tour_no"))
        .agg(*map(expr, aggregates))
        .filter(
            (col("outward.preceding_purpose") == "home") & vehicle.isin(*OWN_VEHICLES)
        )
        .withColumn("is_stranded", is_true(col("return_mode") != vehicle))
        .withColumn("stop", expr("if(is_stranded, last_stops[outward.mode], NULL)"))
        .select(
            "person_id",
            "tour_no",
            vehicle,
            "outward.trip_weight",
            "return_mode",
            "is_stranded",
            "stop.*",
        )
    )


def build_planned_activities(
    trips: DataFrame,
    homebound: DataFrame,
    communes: DataFrame,
    *,
    may_be_skewed: bool = True,
) -> DataFrame:
    """Return each person's activities, numbered from 0, with their location, times and outgoing trip.

    Communes missing from `communes`, a table of `commune_id`, are set to null. Detecting and splitting oversized
    diaries takes several passes, so trips are checkpointed first if `may_be_skewed`. Either way they are computed once.
    """
    if may_be_skewed:
        trips = checkpointed(trips.select(*PLANNED_TRIP_COLUMNS))
    trips = OrderedGroups.of(
        trips, ["person_id"], ["trip_row"], may_be_skewed=may_be_skewed
    ).annotate(
        trips,
        done=sum_before(lit(1)),
        onward=following(struct("departure_time", "mode", "trip_duration")),
    )
    # SQL per output column for three kinds of activity: before the first trip, after any trip, and all day at home.
    columns = {
        "activity_no": ("0", "int(done + 1)", "0"),
        "purpose": ("preceding_purpose", "following_purpose", "'home'"),
        "departement_id": (
            "origin_departement_id",
            "destination_departement_id",
            "departement_id",
        ),
        "commune_id": ("origin_commune_id", "destination_commune_id", "NULL"),
        "start_time": ("NULL", "arrival_time", "NULL"),
        "end_time": ("departure_time", "onward.departure_time", "NULL"),
        "next_mode": ("mode", "onward.mode", "NULL"),
        "next_duration": ("trip_duration", "onward.trip_duration", "NULL"),
    }
    field_lists = (
        ", ".join(f"{exprs[kind]} AS {name}" for name, exprs in columns.items())
        for kind in range(3)
    )
    before, after, at_home = (f"struct({fields})" for fields in field_lists)
    trip_activities = trips.selectExpr(
        "person_id", f"inline(if(done = 0, array({before}, {after}), array({after})))"
    )
    activities = trip_activities.union(
        homebound.selectExpr("person_id", f"inline(array({at_home}))")
    )
    commune_lookup = Lookup(
        communes.distinct().withColumn("known_id", col("commune_id")), ["commune_id"]
    )
    joined = commune_lookup.join_to(activities, "left", "start_time").withColumn(
        "commune_id", col("known_id")
    )
    return joined.select("person_id", *columns)


def activity_patterns(trips: DataFrame, homebound: DataFrame) -> DataFrame:
    """Rank the distinct daily activity chains, such as home>work>home, by person count."""
    step = expr(
        "concat_ws('>', if(is_first_trip, preceding_purpose, NULL), following_purpose)"
    )
    chains = concatenate(
        trips,
        [*LINKED_PERSON_COLUMNS, "person_weight"],
        "trip_row",
        {"activity_chain": step},
        ">",
        position_block_id("trip_row"),
    )
    patterns = checkpointed(
        chains.select("activity_chain", "person_weight")
        .union(homebound.select(lit("home"), "person_weight"))
        .groupBy("activity_chain")
        .agg(
            row_count().alias("persons"),
            (-row_count()).alias("rarity"),
            total("person_weight").alias("total_weight"),
        )
    )
    ranking = OrderedGroups.of(patterns, [], ["rarity", "activity_chain"])
    return ranking.annotate(
        patterns, ahead=sum_before(lit(1)), everyone=group_sum("total_weight")
    ).select(
        "activity_chain",
        "persons",
        "total_weight",
        percent("total_weight", "everyone").alias("percentage"),
        (col("ahead") + 1).alias("chain_rank"),
    )


def spells(trips: DataFrame, homebound: DataFrame, *keep_columns: str) -> DataFrame:
    """Split each person's day into spells of one `activity` in one `departement_id`, from `starts` until `ends`.

    A trip is the activity 'travel' in its origin department. A day's first and last spells are unbounded.
    """
    neg_inf = "double('-infinity')"
    pos_inf = "double('infinity')"
    day_start = f"if(is_first_trip, {neg_inf}, departure_time)"
    next_departure = f"nvl(arrival_time + activity_duration, {pos_inf})"

    def build_spell_sql(activity: str, department: str, starts: str, ends: str) -> str:
        return f"struct({activity} AS activity, {department} AS departement_id, {starts} AS starts, {ends} AS ends)"

    before = build_spell_sql(
        "preceding_purpose", "origin_departement_id", day_start, "departure_time"
    )
    during = build_spell_sql(
        "'travel'", "origin_departement_id", "departure_time", "arrival_time"
    )
    after = build_spell_sql(
        "following_purpose",
        "destination_departement_id",
        "arrival_time",
        next_departure,
    )
    all_day = build_spell_sql("'home'", "departement_id", neg_inf, pos_inf)
    trip_spells = trips.selectExpr(
        *keep_columns, f"inline(array({before}, {during}, {after}))"
    ).filter("starts < ends")
    return trip_spells.unionByName(
        homebound.selectExpr(*keep_columns, f"inline(array({all_day}))")
    )


def presence_by_hour(
    trips: DataFrame, homebound: DataFrame, hours: int = DIARY_HOURS
) -> DataFrame:
    """Count the persons in each department and activity at the start of each hour."""
    intervals = (
        spells(trips, homebound, "person_weight")
        .groupBy(
            "departement_id",
            "activity",
            units.next_tick_index("starts", units.HOUR, hours).alias("first_tick"),
            units.next_tick_index("ends", units.HOUR, hours).alias("end_tick"),
        )
        .agg(row_count().alias("persons"), total("person_weight").alias("total_weight"))
    )
    return (
        explode_ticks(intervals, "at_hour")
        .groupBy("at_hour", "departement_id", "activity")
        .agg(
            F.sum("persons").alias("persons"),
            F.sum("total_weight").alias("total_weight"),
        )
    )
