"""How far each source's vocabulary departs from other sources of its language.

Every pair of sources is compared over all terms, but most terms share few
counts: thousands occur once in a source, thousands twice. So terms are kept as
bit sets, one for each source and count. The terms that occur c times in one
source and d times in another are the common bits of two sets, and one
multiplication weighs them all. Terms that a source lacks need no set: their
number is what the sets leave over.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlens.llm.common import folding_table, read_table, small_side, stored

SCALE = 1_000_000_000
LEAST_DOCS = 3
TOP_TERMS = 200
# Terms of one language that are compared in one step, on average.
BLOCK_TERMS = 512
# Distinct terms that a task counts before it hands them on.
HELD_TERMS = 500_000
_LETTERS = folding_table("abcdefghijklmnopqrstuvwxyz")
_COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term; a row without a term names a group."""
    words: dict[tuple[str, str], Counter] = defaultdict(Counter)
    holders: dict[tuple[str, str], Counter] = defaultdict(Counter)

    def found() -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in words.items():
            terms = [None, *counts]
            docs = [0, *map(holders[lang, source].__getitem__, counts)]
            columns = [[lang] * len(terms), [source] * len(terms), terms, [0, *counts.values()], docs]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _COUNTS, strict=True)], schema=_COUNTS)
        words.clear()
        holders.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text")), strict=True):
            terms = text.translate(_LETTERS).split()
            words[lang, source].update(terms)
            holders[lang, source].update(set(terms))
        if sum(map(len, words.values())) > HELD_TERMS:
            yield from found()
    yield from found()


def _share(count: str, total: str, terms: str) -> Column:
    """A term's smoothed share in billionths; null where no term is kept."""
    exact = f"1 + (cast({SCALE} as decimal(10, 0)) * ({count} + 1)) div ({total} + {terms})"
    return F.expr(f"if({terms} > 0, {exact}, null)")


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _joint_terms(block: pa.Table) -> pa.Table:
    """What the terms that two sources share add to the pair's distance.

    The sum over all terms counts a shared term as if either source lacked it;
    the result corrects that.
    """
    names, source = np.unique(block["source"].to_numpy(), return_inverse=True)
    share, word = block["share"].to_numpy(), block["word"].to_numpy()
    absent = np.zeros(len(names), np.int64)
    absent[source] = block["absent"].to_numpy()
    levels, level = np.unique(np.stack([source, share]), axis=1, return_inverse=True)
    sets = np.zeros((levels.shape[1], int(word.max()) + 1), np.uint64)
    np.bitwise_or.at(sets, (level.ravel(), word), block["bits"].to_numpy().view(np.uint64))
    starts = np.searchsorted(levels[0], np.arange(len(names)))
    q, q_absent = levels[1], absent[levels[0]]

    def f(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    rows: list[np.ndarray] = []
    for own, first in enumerate(starts):
        last = starts[own + 1] if own + 1 < len(names) else len(q)
        both = np.zeros((last - first, len(q)), np.int64)
        for k in range(sets.shape[1]):
            both += np.bitwise_count(sets[first:last, k, None] & sets[None, :, k])
        p = levels[1][first:last, None]
        change = f(p, q) - f(p, q_absent) - f(absent[own], q) + f(absent[own], q_absent)
        rows.append(np.add.reduceat((both * change).sum(axis=0), starts))
    own, item = np.divmod(np.arange(len(names) ** 2), len(names))
    lang = pa.repeat(block["lang"][0], len(own))
    pairs = pa.table({"lang": lang, "source": pa.array(names[own], pa.string()), "item": pa.array(names[item], pa.string()), "value": np.concatenate(rows)})
    return pairs.filter(pa.array(own != item))


def source_divergence(docs: DataFrame) -> DataFrame:
    """Compare every source with the others of its language, and list its own terms.

    Terms are runs of letters and of characters beyond ASCII, with A-Z
    lower-cased; a language keeps those that at least three of its documents
    hold. With p and q as smoothed shares in billionths, a term's distance is
    (p - q)^2 / q, rounded down.

    Rows of part ``pair`` have another source as ``item`` and the sum over all
    kept terms as ``value``. Rows of part ``term`` have one of the 200 terms
    that set the source apart most from its whole language. ``rank`` counts from
    1 in each part, ties in order of ``item``.

    Null texts, languages and sources count as empty ones. Repeated rows are
    separate documents. A source without terms is compared too; a language
    without kept terms has distances of 0. An empty table gives an empty result.
    """
    texts = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    parts = texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    counts = stored(parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")

    held = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"))
    held = held.where(F.col("docs") >= LEAST_DOCS).drop("docs")
    blocks = 1 << max(0, math.ceil(math.log2(max(held.count(), 1) / BLOCK_TERMS)))
    place = F.row_number().over(Window.partitionBy("lang", "block").orderBy("term")) - 1
    held = stored(held.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks))).withColumn("place", place), "kept-terms")
    kept = stored(counts.select("lang", "source", "term", "n").join(held, ["lang", "term"]), "kept-counts")

    langs = held.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.na.fill(0, ["total", "terms", "lang_total"]).withColumn("absent", _share("0", "total", "terms"))
    groups = stored(groups, "source-sizes")
    sizes = small_side(groups, 40 + 2 * F.octet_length("source"))

    shares = kept.join(sizes, ["lang", "source"]).withColumn("share", _share("n", "total", "terms"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("place") % 64).cast("int"))
    word = F.floor(F.col("place") / 64).cast("int").alias("word")
    sets = stored(shares.groupBy("lang", "block", "source", "share", "absent", word).agg(F.bit_or(bit).alias("bits")), "term-sets")
    joint = sets.groupBy("lang", "block").applyInArrow(_joint_terms, "lang string, source string, item string, value long")

    # Every term as if only one source of the pair had it, or none.
    other = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("item_absent"))
    levels = sets.groupBy("lang", "source", "share", "absent").agg(F.sum(F.bit_count("bits")).alias("n"))
    levels = levels.join(small_side(other, 40 + F.octet_length("item")), "lang").where("source != item")
    p, absent, item_absent = F.col("share"), F.col("absent"), F.col("item_absent")
    single = levels.select(
        "lang",
        F.inline(
            F.array(
                F.struct("source", "item", (F.col("n") * (_distance(p, item_absent) - _distance(absent, item_absent))).alias("value")),
                F.struct(
                    F.col("item").alias("source"),
                    F.col("source").alias("item"),
                    (F.col("n") * (_distance(item_absent, p) - _distance(item_absent, absent))).alias("value"),
                ),
            )
        ),
    )
    base = groups.join(other, "lang").where("source != item").select("lang", "source", "item", (F.col("terms") * _distance(absent, item_absent)).alias("value"))
    pairs = joint.unionByName(single).unionByName(base).groupBy("lang", "source", "item").agg(F.coalesce(F.sum("value"), F.lit(0)).alias("value"))

    q = _share("lang_n", "lang_total", "terms")
    own = shares.withColumn("q", q).where("share > q").select("lang", "source", F.col("term").alias("item"), _distance(p, F.col("q")).alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    names = ["lang", "source", "part", "item", "value", "rank"]
    pairs = pairs.withColumns({"part": F.lit("pair"), "rank": place}).select(names)
    return pairs.unionByName(own.withColumns({"part": F.lit("term"), "rank": place}).where(F.col("rank") <= TOP_TERMS).select(names))


def audited_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The distances between all sources of each language, and their own terms."""
    return source_divergence(read_table(spark, folder, "documents"))
