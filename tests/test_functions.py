from datetime import UTC, date, datetime

import pytest

from tests.support.compare import configured, tuples
from tests.support.tables import create_df
from tripweave import codebooks
from tripweave.functions import codes, demographics, units
from tripweave.functions.aggregates import percent_within, total, weighted_mean

NAN, INFINITY = float("nan"), float("inf")
LEG_MODE_CODES = ["B616,SKATEBOARD", "B32", "B512", "B521", "B999", "b21", None]
TRIP_MODE_LABELS = [
    "A4_2RM",
    "A5_Vélo",
    "A5_Ve\u0301lo",
    "A6_Autres",
    "A3_Voiture passager",
    None,
]

CASES = [
    (
        codes.department_of,
        "string",
        ["75113", "92", "971", "", None],
        ["75", "92", "97", "", None],
    ),
    (
        codes.without_decimals,
        "string",
        ["75.0", "2A", "#VALUE", " 75", None],
        ["75", "2A", "#VALUE", " 75", None],
    ),
    (
        codes.leg_mode_7,
        "string",
        LEG_MODE_CODES,
        ["walk", "2RM", "other", "outside", "other", "other", "other"],
    ),
    (
        codes.leg_mode_5,
        "string",
        LEG_MODE_CODES,
        ["walk", "car", "pt", "outside", "pt", "pt", "pt"],
    ),
    (
        codes.trip_mode_7,
        "string",
        TRIP_MODE_LABELS,
        ["2RM", "bike", "other", "other", "other", "other"],
    ),
    (
        codes.trip_mode_5,
        "string",
        TRIP_MODE_LABELS,
        ["car", "bike", "pt", "pt", "pt", "pt"],
    ),
    (
        codes.trip_mode_2010,
        "int",
        [2, 3, 4, 6, 7, 0, None],
        ["car", "car_passenger", "car", "pt", "walk", "pt", "pt"],
    ),
    (
        codes.purpose,
        "int",
        [1, 3, 8, 9, None],
        ["home", "work", "leisure", "other", "other"],
    ),
    (
        codes.detailed_purpose,
        "int",
        [34, 14, 15, 47, 48, None],
        ["home", "work", "leisure", "leisure", "other", "other"],
    ),
    (demographics.sex, "int", [1, 2, 9, None], ["male", "female", None, None]),
    (
        demographics.age_band,
        "int",
        [17, 18, 35, 65],
        ["under_18", "18_34", "35_64", "65_plus"],
    ),
    (demographics.is_employed, "int", [2, 3, None], [True, False, False]),
    (
        demographics.is_studying,
        "int",
        [2, 3, 5, 6, None],
        [False, True, True, False, False],
    ),
    (demographics.has_pt_subscription, "int", [1, 2, None], [False, True, False]),
    (
        demographics.income_class,
        "int",
        [1, 10, 11, 12, 13, None],
        [0, 9, -1, -1, 12, -1],
    ),
    (
        demographics.income_bucket,
        "double",
        [-5, 800, 800.01, 5500, 1e6, 1e6 + 1, NAN, None],
        [0, 0, 1, 8, 9, 10, 10, 10],
    ),
    (units.km_to_metres, "double", [5.5, NAN, None], [5500, None, None]),
    (units.minutes_to_seconds, "double", [1450, NAN], [87000, None]),
    (
        units.utc_date,
        "timestamp",
        [
            datetime(2018, 3, 1, 23, 59, 59, 999999, UTC),
            datetime(1969, 12, 31, 23, tzinfo=UTC),
        ],
        [date(2018, 3, 1), date(1969, 12, 31)],
    ),
]


def evaluate(spark, expression, rows, schema):
    return create_df(spark, rows, schema).select(expression).toArrow()[0].to_pylist()


@pytest.mark.parametrize(
    ("function", "kind", "values", "expected"),
    CASES,
    ids=[case[0].__name__ for case in CASES],
)
@pytest.mark.parametrize("ansi", ["true", "false"], ids=["ansi", "legacy"])
def test_single_column_functions(spark, ansi, function, kind, values, expected):
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            evaluate(spark, function("x"), [(value,) for value in values], f"x {kind}")
            == expected
        )


def test_two_column_functions(spark):
    rows = [(24, 1), (1, None), (None, None), (2**31 - 1, 2)]
    schema = "a int, b int"
    max_seconds = (2**31 - 1) * 3600 + 120
    assert evaluate(spark, units.clock_to_seconds("a", "b"), rows, schema) == [
        86460,
        None,
        None,
        max_seconds,
    ]
    assert evaluate(spark, demographics.has_license("a", "b"), rows, schema) == [
        True,
        True,
        False,
        False,
    ]
    assert evaluate(spark, demographics.vehicle_count("a", "b"), rows, schema) == [
        25,
        None,
        None,
        None,
    ]
    assert evaluate(spark, codes.person_key("a", "b"), rows[:2], schema) == [
        "24_1",
        None,
    ]


def test_income_bucket_handles_zero_consumption_units(spark):
    bucket = demographics.income_bucket(demographics.income_per_unit("income", "units"))
    rows = [(1440.0, 1.8), (-1.0, 0.0), (1.0, 0.0), (0.0, 0.0), (NAN, 1.0)]
    assert evaluate(spark, bucket, rows, "income double, units double") == [
        0,
        0,
        10,
        10,
        10,
    ]


def test_next_tick_index_is_clamped_to_range(spark):
    times = [
        (-INFINITY,),
        (-1.0,),
        (0.0,),
        (900.0,),
        (900.0000001,),
        (1e300,),
        (INFINITY,),
    ]
    assert evaluate(spark, units.next_tick_index("x", 900, 10), times, "x double") == [
        0,
        0,
        0,
        1,
        2,
        10,
        10,
    ]


def test_consumption_units_count_the_oldest_member_as_one(spark):
    members_df = create_df(
        spark,
        [(1, 40), (1, 14), (1, 13), (2, 9), (2, 9), (3, 70)],
        "household int, age int",
    )
    households_df = members_df.groupBy("household").agg(
        demographics.consumption_units("age")
    )
    assert tuples(households_df) == [(1, 1.8), (2, 1.3), (3, 1.0)]


def test_aggregates_handle_nulls_and_zero_weights(spark):
    df = create_df(
        spark,
        [(1, None, 5.0), (2, 0.0, 5.0), (3, 1.0, 2.0), (3, 3.0, 6.0), (3, 9.0, None)],
        "g int, w double, x double",
    )
    aggregated_df = df.groupBy("g").agg(total("w").alias("w"), weighted_mean("x", "w"))
    shares_df = aggregated_df.withColumn("percentage", percent_within("w", "g"))
    assert tuples(shares_df) == [
        (1, 0, None, None),
        (2, 0, None, None),
        (3, 13, 5, 100),
    ]


def test_codebooks_are_complete():
    assert len(codebooks.invert_codebook(codebooks.LEG_CODES)) == 32
    assert len(codebooks.invert_codebook(codebooks.DETAILED_PURPOSE_CODES)) == 40
