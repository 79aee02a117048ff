"""Exact duplicates: one document of each group of equal texts stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlens.llm.common import lower_ascii, read_table, stored


def _grouped(members: DataFrame, key: str) -> DataFrame:
    return members.groupBy(key).agg(
        F.max("doc_id").alias("keep_id"),
        F.count("*").alias("group_size"),
        (F.min("body") != F.max("body")).alias("collided"),
    )


def group_equal_texts(docs: DataFrame, hash_digits: int = 32) -> DataFrame:
    """Return each row's group of equal texts and whether the row stays.

    Texts are equal when they are identical after lower-casing A-Z. Rows are
    grouped by a content hash of ``hash_digits`` hexadecimal digits, 128 bits
    by default. The aggregate also carries the smallest and the largest text of
    each hash: where they differ, texts have collided, and those rows are
    grouped by the text itself. Copies are combined before the shuffle, so a
    group that holds most of the table reaches it as one row per task.

    Columns: ``doc_id``, ``keep_id`` (largest id of the group), ``group_size``
    (rows), ``kept``, ``text_sha256`` of the lower-cased text. A null text
    counts as empty. Rows that repeat an id together with its text are the
    same document and get the same result. A row without an id stays only where
    no row of its group has one. An empty table gives an empty result.
    """
    body = lower_ascii(F.coalesce(F.col("text"), F.lit("")))
    members = docs.select("doc_id", body.alias("body")).withColumn("text_sha256", F.sha2("body", 256))
    members = members.withColumn("content_hash", F.substring("text_sha256", 1, hash_digits))
    groups = stored(_grouped(members, "content_hash"), "equal-texts")
    found = members.drop("body").join(groups.where(~F.col("collided")), "content_hash")
    collided = groups.where("collided").select("content_hash")
    if not collided.isEmpty():
        rest = members.join(collided, "content_hash")
        found = found.drop("content_hash").unionByName(rest.join(_grouped(rest, "body"), "body").drop("body", "content_hash"))
    return found.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_equal_texts(docs: DataFrame) -> DataFrame:
    """Keep one row of each group of equal texts, with all its columns.

    The row with the largest id stays; of rows that repeat that id and text,
    one stays. Rows are matched on id and text, so ids may repeat.
    """
    staying = group_equal_texts(docs).where("kept").select("doc_id", "text_sha256").distinct()
    rows = docs.select(
        F.struct(*docs.columns).alias("row"),
        F.sha2(lower_ascii(F.coalesce(F.col("text"), F.lit(""))), 256).alias("sha"),
    )
    repeats = Window.partitionBy("sha", "row.doc_id").orderBy(F.lit(0))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("sha") == F.col("text_sha256"))
    matched = rows.join(staying, same).withColumn("copy", F.row_number().over(repeats))
    return matched.where("copy = 1").select("row.*")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies, and which copy stays."""
    return group_equal_texts(read_table(spark, folder, "documents"))
