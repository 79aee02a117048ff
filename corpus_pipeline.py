"""Corpus preparation from raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes (spark, docs, folder) and
returns the documents that go on, with their columns; the last returns the
pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm.common import read_table, stored
from fleetlens.llm.exact_dedup import drop_equal_texts
from fleetlens.llm.jaccard_join import drop_near_duplicates
from fleetlens.llm.mixing import mix_sources
from fleetlens.llm.packing import pack_pieces
from fleetlens.llm.quality_rules import drop_poor_documents


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality policy rejects."""
    return drop_poor_documents(docs)


def exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_equal_texts(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents in an order that interleaves the sources by weight."""
    return mix_sources(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences, in the order they are stored in."""
    return pack_pieces(docs, as_stored=True)


STAGES = [
    ("quality rules", quality),
    ("exact duplicates", exact_duplicates),
    ("near duplicates", near_duplicates),
    ("source mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the documents of a folder, storing each result."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
