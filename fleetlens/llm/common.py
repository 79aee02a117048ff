"""What several corpus operators share: table access, stored steps, ranking."""

from __future__ import annotations

import math
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlens.sources.sinks import new_run_dir

# White space that separates words: space, tab, line feed, vertical tab, form
# feed and carriage return. bytes.split() separates at the same characters.
WORD_GAP = r"[ \t-\r]+"
GAP_CHARACTERS = " \t\n\x0b\f\r"
# Bytes that a row of a broadcast table takes besides its values.
ROW_OVERHEAD = 56


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder.

    Also lets Python workers on this machine import the package from where the
    session's own process has it; a cluster's nodes need it installed.
    """
    root = str(Path(__file__).resolve().parents[2])
    spark.sparkContext.environment.setdefault("PYTHONPATH", root)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a step to the session's shared folder and read it back.

    Later steps then start from files that every executor reaches, so a lost
    executor costs a read and not the work before it.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, upper, lower))


def folding_table(kept: str) -> bytes:
    """A table for ``bytes.translate`` that lower-cases A-Z in UTF-8 text.

    ASCII characters outside ``kept`` become spaces; all others stay.
    """
    folded = [chr(c).lower() for c in range(128)]
    return bytes(ord(c) if c in kept else 32 for c in folded) + bytes(range(128, 256))


def running_total(df: DataFrame, key: str, order: list[str], size: str, name: str, rows: int) -> DataFrame:
    """Add the total ``size`` of the rows that precede each row within its key.

    A key may hold most of the rows, so no key is ranked in one task. Rows fall
    into ranges of a hash of ``order``; totals per key and range are summed up
    first, and each range then ranks its own rows. ``rows`` is the row count,
    which sets the number of ranges. The key must not be null.
    """
    bits = max(6, math.ceil(math.log2(max(rows, 1) / 4000 + 1)))
    spread = df.withColumn("order_hash", F.xxhash64(*order)).withColumn("hash_range", F.shiftright("order_hash", 64 - bits))
    earlier = Window.partitionBy(key).orderBy("hash_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = spread.groupBy(key, "hash_range").agg(F.sum(size).alias("total"))
    starts = totals.select(key, "hash_range", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("range_start"))
    within = Window.partitionBy(key, "hash_range").orderBy("order_hash", *order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = spread.join(starts, [key, "hash_range"])
    before = F.col("range_start") + F.coalesce(F.sum(size).over(within), F.lit(0))
    return ranked.withColumn(name, before).select(*df.columns, name)


def ranked(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number all rows from 1 in the given order, without sorting them in one task.

    Rows are dealt out by ranges of the order. Each range numbers its own rows
    and adds the sizes of the ranges before it.
    """
    ranges = stored(df.repartitionByRange(*order).withColumn("range_id", F.spark_partition_id()), "ranges")
    earlier = Window.orderBy("range_id").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("range_id").agg(F.count("*").alias("rows"))
    starts = sizes.select("range_id", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"))
    within = F.row_number().over(Window.partitionBy("range_id").orderBy(*order))
    return ranges.join(small_side(starts, 12), "range_id").withColumn(name, F.col("rows_before") + within).select(*df.columns, name)


def small_side(df: DataFrame, row_bytes: int | Column, limit: int = 32 << 20) -> DataFrame:
    """Hint a stored table for broadcast if it is small; else leave it to a shuffle.

    ``row_bytes`` is the size of a row's values, or an expression for it where
    rows differ in length.
    """
    size = df.agg(F.sum(F.lit(row_bytes) + F.lit(ROW_OVERHEAD))).first()[0] or 0
    return F.broadcast(df) if size <= limit else df
