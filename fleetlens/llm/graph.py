"""Connected components of links between documents, found by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import stored


def _point_to_smallest(links: DataFrame, among: DataFrame) -> DataFrame:
    """Replace each link's end by the smallest neighbour of its start.

    The minimum is aggregated before the join, so a node with very many links
    is neither grouped nor sorted in one task.
    """
    least = among.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least.withColumn("least", F.least("a", "least")), "a")


def _are_stars(links: DataFrame) -> bool:
    """Whether every node has one smaller neighbour or none but larger ones."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("smaller"), F.lit(1).alias("larger"))
    )
    counts = ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return counts.where("smaller + larger > 1").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that links reach.

    ``links`` has columns ``a`` and ``b``. Alternates two steps until every
    component is a star around its smallest node: every node hands its larger
    neighbours, and then its smaller ones, to the smallest neighbour it knows.
    The number of rounds grows with the logarithm of the longest chain. Returns
    ``node`` and ``component``.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    ordered = stored(ordered, "links")
    while not _are_stars(ordered):
        both = ordered.unionByName(ordered.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _point_to_smallest(both.where("b > a"), both).select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a != b").distinct()
        smaller = _point_to_smallest(larger, larger)
        smaller = smaller.select("a", F.col("least").alias("b")).unionByName(
            smaller.select(F.col("b").alias("a"), F.col("least").alias("b"))
        )
        ordered = stored(smaller.where("a != b").distinct(), "links")
    roots = ordered.select(F.col("b").alias("node")).distinct()
    return ordered.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )
