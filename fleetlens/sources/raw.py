"""Readers for the raw inputs, each with a declared schema (nothing inferred)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns of every change-record table: one captured document version per row.
CHANGE_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("document_id", T.StringType()),
        T.StructField("operation", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("data", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
)

# Change-record tables that hold several entities carry an `entity` column first.
MULTI_ENTITY_SCHEMA = T.StructType(
    [T.StructField("entity", T.StringType())] + CHANGE_RECORD_SCHEMA.fields
)

# Weekly EUR quotes: units of to_currency per euro, dated the Monday of the week.
FX_QUOTE_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("from_currency", T.StringType()),
        T.StructField("to_currency", T.StringType()),
        T.StructField("rate", T.DoubleType()),
    ]
)

MULTI_ENTITY_TABLES = frozenset({"raw_catalog", "raw_support"})

RAW_TABLES = (
    "raw_catalog",
    "raw_user",
    "raw_vehicle",
    "raw_rental",
    "raw_reservation",
    "raw_payment",
    "raw_refund",
    "raw_rental_rating",
    "raw_incident",
    "raw_support",
    "raw_user_promotion",
)


def table_path(raw_dir: str, name: str) -> str:
    """Location of one input table below ``raw_dir``."""
    return os.path.join(raw_dir, f"{name}.parquet")


def raw_schema(name: str) -> T.StructType:
    return MULTI_ENTITY_SCHEMA if name in MULTI_ENTITY_TABLES else CHANGE_RECORD_SCHEMA


def read_raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Scan one change-record table with its declared schema."""
    return spark.read.schema(raw_schema(name)).parquet(table_path(raw_dir, name))


def read_fx_quotes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Scan the weekly exchange-rate quotes with their declared schema."""
    return spark.read.schema(FX_QUOTE_SCHEMA).parquet(table_path(raw_dir, "fx_quotes"))
