"""Dimensions: the calendar, cities, and current copies of promotions, users, vehicles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions import period_start
from fleetlens.operators.tables import date_spine


def dates_dim(spark: SparkSession, start: dt.date, end_exclusive: dt.date) -> DataFrame:
    """One row per calendar day with calendar numbers, period starts and names.

    Weeks start on Sunday; ``iso_week``/``iso_year`` follow ISO-8601.
    """
    d = F.col("date")
    return date_spine(spark, start, end_exclusive).select(
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.weekofyear(d).alias("iso_week"),
        F.extract(F.lit("YEAROFWEEK"), d).alias("iso_year"),
        period_start(d, "week").alias("week_start_date"),
        period_start(d, "month").alias("month_start_date"),
        period_start(d, "quarter").alias("quarter_start_date"),
        period_start(d, "year").alias("year_start_date"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def cities_dim(cities: DataFrame, countries: DataFrame, markets: DataFrame) -> DataFrame:
    """The city dimension from staged cities, countries and markets (left joins)."""
    country = countries.select(
        F.col("country_id").alias("k_country_id"),
        F.col("market_id").alias("k_market_id"),
        F.col("country_name").alias("country"),
        "iso_code",
    )
    market = markets.select(F.col("market_id").alias("m_market_id"), F.col("market_name").alias("market"))
    joined = cities.join(country, cities["country_id"] == country["k_country_id"], "left").join(
        market, F.col("k_market_id") == F.col("m_market_id"), "left"
    )
    return joined.select(
        "city_id",
        "city_name",
        "country",
        "iso_code",
        "market",
        "created_at",
        F.to_date("created_at").alias("created_date"),
        "updated_at",
        "ingestion_timestamp",
    )
