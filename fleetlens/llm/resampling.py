"""Draw the documents that look most like a target collection.

Importance resampling compares how often features occur in the target and in
the corpus. A feature is a word or a pair of neighbouring words, hashed into a
fixed number of buckets, so the whole comparison is one array of gains that
every task holds. A document's weight is the mean gain of its features. Random
noise of a Gumbel distribution turns the highest scores into a weighted draw
without replacement.

The lowest score that is still drawn is found without sorting the corpus: some
rows serve as pivots, counts around them tell between which two it lies, and
only rows between those are looked at again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import folding_table, ranked, read_table, stored

BUCKETS = 10_000
PIVOTS = 16
_WORDS = folding_table("abcdefghijklmnopqrstuvwxyz0123456789")


def feature_buckets(text: bytes | None) -> np.ndarray:
    """The bucket of every word and of every pair of neighbouring words."""
    words = (text or b"").translate(_WORDS).split()
    singles = list(map(crc32, words))
    # A checksum can be continued, so a pair needs no text of its own.
    pairs = map(crc32, words[1:], map(crc32, repeat(b" "), singles))
    return np.fromiter([*singles, *pairs], np.uint32, max(2 * len(words) - 1, 0)) % BUCKETS


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch.column("text"):
            found = feature_buckets(text.as_py())
            if len(found) * 8 > BUCKETS:
                counts += np.bincount(found, minlength=BUCKETS)
            else:
                np.add.at(counts, found, 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used])], ["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    counted = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(_count_buckets, "bucket int, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much likelier the target has each bucket."""
    corpus_size, target_size = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = [(t + 1.0) * corpus_size / ((s + 1.0) * target_size) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(1000 * math.log(x)) for x in ratios], np.int64)


def _weigher(gains: np.ndarray):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, weights = [], []
            for text in batch.column("text"):
                found = feature_buckets(text.as_py())
                sizes.append(len(found))
                weights.append(int(gains[found].sum()) // max(len(found), 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(weights, pa.int64())], ["doc_id", "n_features", "weight"]
            )

    return weigh


def _literal(row: Row, like: DataFrame) -> Column:
    """A key that was read from ``like``, as a constant of the same type."""
    fields = like.schema["key"].dataType.fields
    return F.struct(*(F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in fields))


def kth_key(rows: DataFrame, k: int) -> Row:
    """The ``k``-th smallest value (from 1) of the column ``key``, a unique struct.

    Each round takes a few random rows of those still in question as pivots and
    counts the rows below each. A pivot with k - 1 rows below it is the answer;
    otherwise the search goes on between its two neighbours.
    """
    inside, below = rows, 0
    while True:
        pivots = [r["key"] for r in inside.orderBy(F.xxhash64("key", F.lit(below))).limit(PIVOTS).collect()]
        counts = inside.agg(*(F.count_if(F.col("key") < _literal(p, rows)).alias(f"p{n}") for n, p in enumerate(pivots))).first()
        ranks = sorted((below + counts[n] + 1, n) for n in range(len(pivots)))
        low = max((r for r in ranks if r[0] <= k), default=None)
        high = min((r for r in ranks if r[0] > k), default=None)
        if low and low[0] == k:
            return pivots[low[1]]
        if low:
            inside, below = inside.where(F.col("key") > _literal(pivots[low[1]], rows)), low[0]
        if high:
            inside = inside.where(F.col("key") < _literal(pivots[high[1]], rows))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7, least_words: int = 20) -> DataFrame:
    """Draw ``percent`` of the documents by their likeness to the target's texts.

    Both tables need a column ``text``. Words are runs of letters, digits and
    characters beyond ASCII, with A-Z lower-cased. Only documents of at least
    ``least_words`` words can be drawn, and the percentage is one of their
    number. Columns: ``doc_id``, ``n_features``, ``weight`` and ``score`` (both
    thousandths of a natural logarithm) and ``rank``, which counts drawn
    documents from the highest score and is null for others. Equal scores go by
    the smaller id, rows without an id last.

    A null or empty text has no features and weight 0. Rows that repeat an id
    are drawn separately. An empty corpus gives an empty result; an empty target
    makes rare features the likelier ones.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    kind = docs.schema["doc_id"].dataType.simpleString()
    weighed = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        _weigher(gains), f"doc_id {kind}, n_features long, weight long"
    )
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(draw)))
    scored = weighed.withColumn("score", score).withColumn("row", F.monotonically_increasing_id())
    # The stored row number keeps keys apart that are otherwise equal.
    scored = stored(scored, "scored-documents")
    key = F.struct((-F.col("score")).alias("worse"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    able = F.col("n_features") >= 2 * least_words - 1
    able_rows = scored.where(able).select(key.alias("key"))
    drawn = able_rows.count() * percent // 100
    result = ["doc_id", "n_features", "weight", "score"]
    if not drawn:
        return scored.select(*result, F.lit(None).cast("long").alias("rank"))
    wins = able & (key <= _literal(kth_key(able_rows, drawn), able_rows))
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("row")]
    winners = ranked(scored.where(wins), order).select(*result, F.col("rank").cast("long"))
    return winners.unionByName(scored.where(~wins).select(*result, F.lit(None).cast("long").alias("rank")))


def drawn_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by likeness to the benchmark's texts."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
