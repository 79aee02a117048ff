"""Column helpers on small rows, including malformed and boundary values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.config import configure_session
from fleetlens.functions import (
    boundaries_between,
    clean_text,
    discount,
    iso_to_local,
    parse_document,
    round_half_away,
    scalar_text,
    to_bigint,
    to_boolean,
    to_date_strict,
    to_double,
    to_eur,
    week_start,
)


def _one(spark, expr, value, schema="v string"):
    configure_session(spark)
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("  Active\t\n", "active"),
        ("　Banned ", "banned"),
        ("   ", None),
        ("", None),
        (None, None),
        ("Émile 🚗 ", "émile 🚗"),
    ],
)
def test_clean_text_trims_unicode_space_and_lowercases(spark, text, expected):
    assert _one(spark, clean_text(F.col("v")), text) == expected


def test_trim_keeps_case(spark):
    assert _one(spark, clean_text(F.col("v"), lower=False), " Berlin Mitte ") == "Berlin Mitte"


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-07-01T08:00:00Z", dt.datetime(2024, 7, 1, 10, 0)),
        ("2024-01-15T08:00:00.123Z", dt.datetime(2024, 1, 15, 9, 0, 0, 123000)),
        ("2024-10-27T00:45:00.123456Z", dt.datetime(2024, 10, 27, 2, 45, 0, 123456)),
        ("2024-07-01T10:00:00+02:00", None),
        ("2024-07-01", None),
        ("2024-13-01T00:00:00Z", None),
        ("2024-07-01 10:00:00Z", None),
        ("", None),
    ],
)
def test_iso_to_local_reads_utc_and_returns_berlin_wall_clock(spark, text, expected):
    assert _one(spark, iso_to_local(F.col("v"), "Europe/Berlin"), text) == expected


@pytest.mark.parametrize(
    "text, expected", [("4", 4), ("-3", -3), ("4.0", None), ("4.5", None), ("4e0", None), ("high", None)]
)
def test_to_bigint_accepts_only_whole_numbers(spark, text, expected):
    assert _one(spark, to_bigint(F.col("v")), text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("12.5", 12.5), ("-1.5", -1.5), ("1e2", 100.0), ("n/a", None), ("12,50", None), ("-", None), ("1d", None)],
)
def test_to_double_accepts_numeric_text(spark, text, expected):
    assert _one(spark, to_double(F.col("v")), text) == expected


@pytest.mark.parametrize(
    "text, expected", [("true", True), ("TRUE", True), ("False", False), ("yes", None), ("1", None)]
)
def test_to_boolean_accepts_true_false_in_any_case(spark, text, expected):
    assert _one(spark, to_boolean(F.col("v")), text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("2024-07-01", dt.date(2024, 7, 1)), ("2024", None), ("2024-02-30", None), ("2024-07-01T00:00:00Z", None)],
)
def test_to_date_requires_year_month_day(spark, text, expected):
    assert _one(spark, to_date_strict(F.col("v")), text) == expected


def test_scalar_text_nulls_nested_values_but_keeps_brace_strings(spark):
    configure_session(spark)
    # Made-up payloads: an object, an array, a string that starts with a brace, a number.
    rows = [
        ('{"a": {"x": 1}, "b": [1, 2], "c": "{not an object", "d": 4.0, "e": null}',),
        ("[1, 2]",),
        ("{broken",),
        (None,),
    ]
    df = spark.createDataFrame(rows, "data string")
    keys = ["a", "b", "c", "d", "e"]
    parsed = df.select(parse_document(F.col("data"), keys).alias("_doc"), "data")
    out = parsed.select(*[scalar_text(F.col("_doc"), F.col("data"), k).alias(k) for k in keys]).collect()
    assert out[0].asDict() == {"a": None, "b": None, "c": "{not an object", "d": "4.0", "e": None}
    for row in out[1:]:
        assert all(v is None for v in row)


def test_boundaries_count_unit_changes_not_elapsed_time(spark):
    configure_session(spark)
    rows = [
        (dt.datetime(2024, 7, 1, 10, 59), dt.datetime(2024, 7, 1, 11, 1)),
        (dt.datetime(2024, 7, 1, 23, 50, 50), dt.datetime(2024, 7, 2, 0, 20, 10)),
        (dt.datetime(2024, 7, 1, 11, 0), dt.datetime(2024, 7, 1, 10, 0)),
    ]
    df = spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz")
    out = df.select(
        boundaries_between(F.col("s"), F.col("e"), "hour").alias("h"),
        boundaries_between(F.col("s"), F.col("e"), "minute").alias("m"),
    ).collect()
    assert [(r.h, r.m) for r in out] == [(1, 2), (1, 30), (-1, -60)]


def test_durations_use_berlin_wall_clock_across_daylight_saving(spark):
    configure_session(spark)
    # 2024-10-27 00:45Z -> 01:15Z is 02:45 -> 02:15 Berlin; 2025-03-30 00:30Z -> 01:30Z is 01:30 -> 03:30.
    df = spark.createDataFrame(
        [("2024-10-27T00:45:00Z", "2024-10-27T01:15:00Z"), ("2025-03-30T00:30:00Z", "2025-03-30T01:30:00Z")],
        "s string, e string",
    )
    local = df.select(
        iso_to_local(F.col("s"), "Europe/Berlin").alias("s"), iso_to_local(F.col("e"), "Europe/Berlin").alias("e")
    )
    mins = [r.m for r in local.select(boundaries_between(F.col("s"), F.col("e"), "minute").alias("m")).collect()]
    assert mins == [-30, 120]


def test_weeks_start_on_sunday(spark):
    configure_session(spark)
    df = spark.createDataFrame(
        [(dt.date(2024, 7, 6),), (dt.date(2024, 7, 7),), (dt.date(2024, 7, 8),)], "d date"
    )
    assert [r.w for r in df.select(week_start(F.col("d")).alias("w")).collect()] == [
        dt.date(2024, 6, 30),
        dt.date(2024, 7, 7),
        dt.date(2024, 7, 7),
    ]


@pytest.mark.parametrize(
    "value, places, expected",
    [(83.295, 2, 83.3), (666.36 / 8, 2, 83.3), (-2.5, 0, -3.0), (1.005, 2, 1.01), (0.12345, 4, 0.1235), (None, 2, None)],
)
def test_round_half_away_from_zero(spark, value, places, expected):
    assert _one(spark, round_half_away(F.col("v"), places), value, "v double") == expected


def test_discount_and_euro_conversion(spark):
    configure_session(spark)
    df = spark.createDataFrame(
        [("fixed", 15.0, 10.0, None), ("percentage", 10.0, 100.0, 0.8), ("other", 5.0, 10.0, 0.5)],
        "kind string, amount double, base double, rate double",
    )
    out = df.select(
        to_eur(discount(F.col("kind"), F.col("amount"), F.col("base")), F.col("rate")).alias("eur")
    ).collect()
    assert [r.eur for r in out] == [15.0, 8.0, 0.0]
