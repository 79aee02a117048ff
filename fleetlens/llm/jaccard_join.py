"""Join near duplicates: documents whose shingle sets have high Jaccard similarity.

Jaccard distance is a metric, so distances to a few pivot documents bound all
others. Pivots alone cannot divide a whole corpus, though: unrelated texts
share no shingle, lie at distance 1 from every pivot, and would all be copied
to every region. Min-hash buckets therefore form the outer regions. Large ones are
divided around pivots: each pivot's cell takes the documents that link with it and
those that the triangle inequality leaves within reach, and the rest divides by the
shingles that few of the pivots have. Regions that are small enough are compared
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import read_table, small_side, stored
from fleetlens.llm.graph import connected_components

SHINGLE_WORDS = 5
PERCENT = 80
# Forty buckets of five min-hashes each: two documents at the threshold meet in
# none of them with a probability of 1 in 10 million, similar ones still less.
BANDS, ROWS = 40, 5
# Documents that one task compares; larger regions are divided around pivots.
REGION_DOCS = 1000
PIVOTS = 16
# The largest distance of a link, with room for rounding.
REACH = 1 - PERCENT / 100 + 1e-9
# A new region larger than this part of the one it comes from isn't divided again.
LEAST_SHRINKAGE = 0.8


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct five-word shingles of a text.

    A-Z count as a-z, and words end at ASCII white space. Fewer than five words
    make one shingle; no words make none.
    """
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    if not size:
        return hashes
    combined = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        combined = (combined ^ hashes[k : k + len(combined)]) * np.uint64(0x9E3779B97F4A7C15)
        combined ^= combined >> np.uint64(29)
    return np.unique(combined)


def buckets(found: np.ndarray) -> np.ndarray:
    """One key per band of min-hashes of a non-empty shingle set."""
    draw = np.random.default_rng(7).integers(0, 1 << 32, (2, BANDS * ROWS, 1), np.uint64).astype(np.uint32)
    folded = (found ^ (found >> np.uint64(32))).astype(np.uint32)
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(folded), 1024):
        mixed = (folded[None, at : at + 1024] ^ draw[0]) * (draw[1] | np.uint32(1))
        mixed ^= mixed >> np.uint32(15)
        np.minimum(least, (mixed * np.uint32(0x2C1B3C6D)).min(axis=1), out=least)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in least.reshape(BANDS, ROWS).T.astype(np.uint64):
        keys = (keys ^ column) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sets, keys = [], [], []
        for text in batch.column("text"):
            found = shingles(text.as_py())
            sizes.append(len(found))
            sets.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            keys.append(buckets(found) if len(found) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_hash", "keys"],
        )


def region_links(sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that connect exactly the documents of a region that belong together.

    Each pivot is compared with the whole region at once. A document needs no
    turn as pivot if it is in the largest group, or if its distances to earlier
    pivots put every document of another group out of reach.
    """
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.cumsum(sizes) - sizes
    group, done = np.arange(len(sets)), np.zeros(len(sets), bool)
    reach, distances, links = 1 - percent / 100 + 1e-9, [], []
    while True:
        counts = np.bincount(group, minlength=len(sets))
        open_docs = np.flatnonzero(~done & (group != counts.argmax()))
        if counts.max() == len(sets) or (not len(open_docs) and distances):
            return links
        pivot = open_docs[0] if len(open_docs) else 0
        done[pivot] = True
        near = group != group[pivot]
        for row in distances[:16]:
            near &= np.abs(row - row[pivot]) <= reach
        if not near.any():
            continue
        marked = np.zeros(codes.max() + 1, np.int64)
        marked[codes[starts[pivot] : starts[pivot] + sizes[pivot]]] = 1
        shared = np.add.reduceat(marked[codes], starts)
        union = sizes + sizes[pivot] - shared
        distances.append(1 - shared / union)
        for other in np.flatnonzero((100 * shared >= percent * union) & (group != group[pivot])):
            if group[other] != group[pivot]:
                links.append((int(pivot), int(other)))
                group[group == group[other]] = group[pivot]


def _join_region(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("node")
    nodes = rows.column("node").to_pylist()
    links = region_links([shingles(t) for t in rows.column("text").to_pylist()])
    return pa.table({"a": pa.array([nodes[i] for i, _ in links], pa.int64()), "b": pa.array([nodes[j] for _, j in links], pa.int64())})


def _families(sets: list[np.ndarray]) -> np.ndarray:
    """Number the groups that links form among a few documents."""
    family = np.arange(len(sets))
    for a, b in region_links(sets) if len(sets) > 1 else []:
        family[family == family[b]] = family[a]
    return family


def _meet_pivots(docs: pa.Table, pivots: pa.Table) -> pa.Table:
    """Compare some documents of a region with all its pivots.

    ``near`` lists the pivots that a document links with, and those at most two
    link distances away whose links may reach it. A document that links with no
    pivot gets its ``rare`` shingles: the first fifth of its set, and one more,
    in an order that puts shingles of many pivots last. Two sets that link share
    one of these, whatever the order is, as long as it is the same for both.
    """
    pivots = pivots.sort_by("pivot")
    names, tried = pivots.column("pivot").to_pylist(), [shingles(t) for t in pivots.column("text").to_pylist()]
    family = _families(tried)
    sets = [shingles(t) for t in docs.column("text").to_pylist()]
    sizes = np.array([len(s) for s in sets], np.int64)
    flat = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    starts, common = np.cumsum(sizes) - sizes, np.zeros(len(flat), np.int64)
    linked, distance = np.zeros((len(tried), len(sets)), bool), np.ones((len(tried), len(sets)))
    for row, pivot in enumerate(tried):
        held = pivot[np.minimum(np.searchsorted(pivot, flat), len(pivot) - 1)] == flat
        common += held
        shared = np.add.reduceat(held.astype(np.int64), starts)
        union = sizes + len(pivot) - shared
        linked[row], distance[row] = 100 * shared >= PERCENT * union, 1 - shared / union
    near, rare = [], []
    for k, found in enumerate(sets):
        own = linked[:, k]
        reached = own | ((distance[:, k] <= 2 * REACH) & ~np.isin(family, family[own]))
        home = np.where(own, distance[:, k], 2).argmin() if own.any() else -1
        near.append(
            [{"pivot": names[p], "distance": distance[p, k], "linked": own[p], "home": p == home} for p in np.flatnonzero(reached)]
        )
        order = np.lexsort((found, common[starts[k] : starts[k] + sizes[k]]))
        prefix = len(found) + PERCENT * len(found) // -100 + 1
        rare.append([] if own.any() else found[order[:prefix]].view(np.int64))
    pivot_type = pa.struct([("pivot", pa.int64()), ("distance", pa.float64()), ("linked", pa.bool_()), ("home", pa.bool_())])
    return pa.table(
        {
            "node": docs.column("node"),
            "region": docs.column("region"),
            "near": pa.array(near, pa.list_(pivot_type)),
            "rare": pa.array(rare, pa.list_(pa.int64())),
        }
    )


def _blocks(first: DataFrame, second: DataFrame) -> DataFrame:
    """Deal two sides of each region to blocks in which all pairs between them meet.

    Both have ``node`` and ``region``. Regions without a second side are left out.
    """
    half = max(1, REGION_DOCS // 2)
    parts = lambda rows, name: rows.groupBy("region").agg(F.ceil(F.count("*") / half).alias(name))
    sizes = parts(first, "rows").join(parts(second, "columns"), "region")
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    across = first.join(sizes, "region").select("node", "region", own("rows").alias("i"), every("columns").alias("j"))
    down = second.join(sizes, "region").select("node", "region", every("rows").alias("i"), own("columns").alias("j"))
    return across.unionByName(down)


def _divide(large: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Divide regions (node, region, count) around pivots.

    A document that links with a pivot belongs to the cell of the nearest one.
    By the triangle inequality, its other partners lie within the cell's radius
    and one link distance of that pivot, so those documents visit the cell. All
    others form new regions by the rare shingles they share. Returns links with
    pivots, blocks of cells with visitors, and the new regions (node, region,
    parent: the size of the region they come from).
    """
    chunks = F.ceil(F.col("count") / REGION_DOCS)
    chosen = F.array_distinct(F.array(*(F.min_by("node", F.xxhash64("node", F.lit(k))) for k in range(PIVOTS))))
    pivots = large.groupBy("region", "count").agg(chosen.alias("pivots")).select("region", "count", F.explode("pivots").alias("node"))
    pivots = texts.join(pivots, "node").select(
        "region", F.col("node").alias("pivot"), "text", F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)).alias("chunk")
    )
    pivots = stored(pivots, "pivots")
    docs = texts.join(large, "node").select("node", "region", "text", F.pmod(F.xxhash64("node"), chunks).alias("chunk"))
    met = docs.groupBy("region", "chunk").cogroup(pivots.groupBy("region", "chunk")).applyInArrow(
        _meet_pivots,
        "node long, region long, near array<struct<pivot: long, distance: double, linked: boolean, home: boolean>>, rare array<long>",
    )
    met = stored(met, "pivot-distances")
    near = met.select("node", F.explode("near").alias("at")).select("node", "at.*")
    stars = near.where("linked").select(F.col("node").alias("a"), F.col("pivot").alias("b"))
    cells = near.where("home").select("node", F.col("pivot").alias("region"), "distance")
    radius = cells.groupBy("region").agg(F.max("distance").alias("radius"))
    visits = near.where("not linked").withColumnRenamed("pivot", "region").join(radius, "region")
    visitors = visits.where(F.col("distance") <= F.col("radius") + REACH).select("node", "region")
    keys = met.select("node", F.explode("rare").alias("shingle"), "region").select("node", F.xxhash64("region", "shingle").alias("key"))
    parents = large.select("node", F.col("count").alias("parent"))
    chains = _chains(keys).withColumnRenamed("component", "region").join(parents, "node")
    return stars, _blocks(cells.drop("distance"), visitors), chains


def _chains(met: DataFrame) -> DataFrame:
    """Components of nodes that share a ``key``, directly or through others."""
    shared = met.groupBy("key").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
    return connected_components(met.join(shared, "key").select(F.col("node").alias("a"), "b"))


def _links(docs: DataFrame, regions: DataFrame) -> DataFrame:
    """Exact links within the given regions (node, region).

    Small regions are compared as a whole, large ones divided again and again.
    Two kinds are compared block by block instead: those of so few blocks that a
    division would cost more, and those that hardly shrink, because their documents
    are all nearly similar enough.
    """
    every_text = docs.select(F.col("doc_id").alias("node"), "text")
    members, texts, stars, tasks = regions.withColumn("parent", F.lit(None).cast("long")), None, [], []
    while True:
        placed = stored(members.join(members.groupBy("region").count(), "region"), "regions")
        # Regions of different steps may have the same number, so the step is part of the key.
        step, corner = F.lit(len(stars)).alias("step"), [F.lit(0).cast("long").alias(c) for c in "ij"]
        tasks.append(placed.where(F.col("count") <= REGION_DOCS).select("node", "region", *corner, step))
        shrinks = F.coalesce(F.col("count") <= LEAST_SHRINKAGE * F.col("parent"), F.lit(True))
        divisible = (F.col("count") > 2 * REGION_DOCS) & shrinks
        stuck = placed.where((F.col("count") > REGION_DOCS) & ~divisible).select("node", "region")
        tasks.append(_blocks(stuck, stuck).where("i <= j").withColumn("step", F.lit(-2 * len(stars) - 1)))
        large = placed.where(divisible).drop("parent")
        if large.isEmpty():
            break
        if texts is None:
            texts = stored(every_text.join(large.select("node"), "node").dropDuplicates(["node"]), "large-regions")
        linked, cells, members = _divide(large, texts)
        stars.append(linked)
        tasks.append(cells.withColumn("step", F.lit(-2 * len(stars))))
    met = small_side(stored(reduce(DataFrame.unionByName, tasks), "comparisons"), 40)
    keys = ["region", "i", "j", "step"]
    rows = every_text.join(met, "node").dropDuplicates(["node", *keys])
    return reduce(DataFrame.unionByName, stars, rows.groupBy(*keys).applyInArrow(_join_region, "a long, b long"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Give every document the group of near duplicates it belongs to.

    Two documents link when their sets of five-word shingles have a Jaccard
    similarity of at least 0.8; groups are the connected components. Documents
    with equal sets are compared once. Columns: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id in the group). A document without words or
    text links with nothing. ``doc_id`` is a whole number; a row without one is
    its own group with a null ``component_id``. Rows that repeat an id form one
    document if their texts agree. An empty table gives an empty result.
    """
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = ids.mapInArrow(_sign, "doc_id long, n_shingles long, set_hash binary, keys array<long>")
    signed = stored(signed, "shingle-keys")
    known = signed.where("doc_id is not null and set_hash is not null")
    first = known.groupBy("set_hash").agg(F.min(F.struct("doc_id", "keys")).alias("first"))
    first = first.select("set_hash", F.col("first.doc_id").alias("node"), F.col("first.keys").alias("keys"))
    met = first.select("node", F.explode("keys").alias("key"))
    groups = connected_components(_links(ids, _chains(met).withColumnRenamed("component", "region")))
    named = stored(first.select("set_hash", "node").join(groups, "node", "left"), "shingle-groups")
    found = signed.select("doc_id", "n_shingles", "set_hash").join(named, "set_hash", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest id of each group, all columns kept."""
    repeated = near_duplicate_groups(docs).where("doc_id != component_id").select(F.col("doc_id").alias("dropped")).distinct()
    repeated = small_side(stored(repeated, "near-duplicates"), 8)
    return docs.join(repeated, docs["doc_id"] == F.col("dropped"), "left_anti")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
