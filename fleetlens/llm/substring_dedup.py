"""Remove long passages that occur more than once in a corpus.

A suffix automaton of reference texts gives, for every position of a streamed
text, the longest match that ends there. One automaton of the whole corpus
would fit nowhere, and streaming everything past every shard of it would take
quadratic time. So each shard holds only passages that can match each other:
every run of 35 words names one of its short word sequences as its anchor, by a
rule that looks at nothing but those words, and equal runs name equal anchors.
Anchors that occur once need no further look. For the others, the passages
around an anchor are one shard: its automaton is built from the distinct
passages, which then stream through it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import read_table, small_side, stored

WINDOW = 35
ANCHOR_WORDS = 8
REACH = WINDOW - ANCHOR_WORDS + 1
# Distinct passages around one anchor that one task compares. Anchors with more
# compare their windows by hash instead, spread over all tasks.
SHARD_PASSAGES = 1000
_POSITION_BITS = np.uint64(28)


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def anchor_runs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive windows with one anchor: (anchor, first window, count).

    The anchor of a window is its eight-word sequence with the smallest hash,
    the leftmost of equals.
    """
    windows = len(hashes) - WINDOW + 1
    if windows < 1:
        return hashes[:0].view(np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    grams = np.zeros(len(hashes) - ANCHOR_WORDS + 1, np.uint64)
    for k in range(ANCHOR_WORDS):
        grams = (grams ^ hashes[k : k + len(grams)]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(31)
    least = (grams >> _POSITION_BITS << _POSITION_BITS) | np.arange(len(grams), dtype=np.uint64)
    span = 1
    while 2 * span <= REACH:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:windows], least[REACH - span : REACH - span + windows])
    starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    position = (least[starts] & np.uint64((1 << 28) - 1)).astype(np.int64)
    return grams[position].view(np.int64), starts, np.diff(np.append(starts, windows))


def repeated_ends(passages: list[tuple[list[int], int]]) -> list[list[int]]:
    """Matching statistics of passages against the automaton of all of them.

    ``passages`` has word codes and the number of copies. Returns, for each
    position, the length of the longest match ending there that occurs at least
    twice, copies included.
    """
    follow: list[dict[int, int]] = [{}]
    link, length, copies, visited = [-1], [0], [0], [-1]

    def state(nexts: dict[int, int], parent: int, size: int) -> int:
        follow.append(nexts)
        link.append(parent)
        length.append(size)
        copies.append(0)
        visited.append(-1)
        return len(link) - 1

    def split(at: int, word: int) -> int:
        """The state for ``at`` followed by ``word``, cloned if it is too long."""
        old = follow[at][word]
        if length[old] == length[at] + 1:
            return old
        clone = state(dict(follow[old]), link[old], length[at] + 1)
        link[old] = clone
        while at >= 0 and follow[at].get(word) == old:
            follow[at][word] = clone
            at = link[at]
        return clone

    for words, _ in passages:
        last = 0
        for word in words:
            if word in follow[last]:
                last = split(last, word)
                continue
            new, at = state({}, 0, length[last] + 1), last
            while at >= 0 and word not in follow[at]:
                follow[at][word] = new
                at = link[at]
            if at >= 0:
                link[new] = split(at, word)
            last = new
    for k, (words, count) in enumerate(passages):
        last = 0
        for word in words:
            at = last = follow[last][word]
            while at > 0 and visited[at] != k:
                visited[at] = k
                copies[at] += count
                at = link[at]
    found = []
    for words, _ in passages:
        last, ends = 0, []
        for position, word in enumerate(words, 1):
            at = last = follow[last][word]
            while at > 0 and copies[at] < 2:
                at = link[at]
            ends.append(min(position, length[at]))
        found.append(ends)
    return found


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [anchor_runs(_word_hashes((t or "").encode().split()))[0] for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("d1"), batch.column("d2"), pa.array(found, pa.list_(pa.int64()))], ["d1", "d2", "anchors"])


def _cut_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["d1", "d2", "anchor", "passage", "start", "windows", "words"]
    for batch in batches:
        columns: list[list] = [[] for _ in names]
        for d1, d2, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("d1", "d2", "text", "anchors")), strict=True):
            hashes = _word_hashes(text.encode().split())
            anchors, starts, counts = anchor_runs(hashes)
            for k in np.flatnonzero(np.isin(anchors, wanted)):
                words = hashes[starts[k] : starts[k] + counts[k] + WINDOW - 1]
                digest = xxhash.xxh3_64_intdigest(words.tobytes()) - (1 << 63)
                row = (d1, d2, int(anchors[k]), digest, int(starts[k]), int(counts[k]), words.astype(np.uint32).tobytes())
                for column, value in zip(columns, row, strict=True):
                    column.append(value)
        kinds = [pa.int64()] * 4 + [pa.int32()] * 2 + [pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def _match_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which windows of each passage repeat, as bits. Rows come by anchor."""
    rows = (r for b in batches for r in zip(*(b.column(c).to_pylist() for c in ("anchor", "passage", "copies", "words")), strict=True))
    ready: list[tuple[int, int, int]] = []
    for anchor, some in groupby(rows, lambda r: r[0]):
        shard = [(r[1], r[2], np.frombuffer(r[3], np.uint32).tolist()) for r in some]
        if len(shard) == 1:
            # A single passage matches its own copies in full.
            ends = [[len(shard[0][2]) if shard[0][1] > 1 else 0] * len(shard[0][2])]
        else:
            ends = repeated_ends([(words, copies) for _, copies, words in shard])
        for (passage, _, _), lengths in zip(shard, ends, strict=True):
            bits = sum(1 << k for k, size in enumerate(lengths[WINDOW - 1 :]) if size >= WINDOW)
            if bits:
                ready.append((anchor, passage, bits))
        if len(ready) > 20000:
            yield _found(ready)
            ready = []
    yield _found(ready)


def _found(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(3)], ["anchor", "passage", "bits"])


def _window_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [np.frombuffer(w, np.uint32) for w in batch.column("words").to_pylist()]
        hashes = [[xxhash.xxh3_128_digest(w[k : k + WINDOW].tobytes()) for k in range(len(w) - WINDOW + 1)] for w in words]
        kept = [batch.column(c) for c in ("anchor", "passage", "copies")]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(hashes, pa.list_(pa.binary()))], ["anchor", "passage", "copies", "hashes"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, kept = [], [], []
        for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist(), strict=True):
            words = (text or "").encode().split()
            change = np.zeros(len(words) + 1, np.int64)
            for run in runs or ():
                for k in range(run["bits"].bit_length()):
                    if run["bits"] >> k & 1:
                        change[run["start"] + k] += 1
                        change[run["start"] + k + WINDOW] -= 1
            covered = np.cumsum(change[:-1]) > 0
            sizes.append(len(words))
            removed.append(int(covered.sum()))
            rest = [w for w, gone in zip(words, covered.tolist(), strict=True) if not gone] if removed[-1] else words
            kept.append(b" ".join(rest).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_text"],
        )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove every word that lies in a 35-word window found elsewhere too.

    Elsewhere includes the same document, and all copies go: windows are judged
    on the input. Words end at ASCII white space and are compared unchanged.
    Columns: ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (kept words
    joined by one space). A null or empty text has no words. Repeated rows count
    as separate documents. An empty table gives an empty result.
    """
    rows = docs.select("doc_id", "text").withColumns({"d1": F.xxhash64("doc_id", "text"), "d2": F.xxhash64("text", "doc_id")})
    anchors = stored(rows.select("d1", "d2", "text").mapInArrow(_find_anchors, "d1 long, d2 long, anchors array<long>"), "anchors")
    repeated = anchors.select(F.explode("anchors").alias("anchor")).groupBy("anchor").count().where("count > 1").select("anchor")
    repeated = small_side(stored(repeated, "repeated-anchors"), 8)
    wanted = anchors.select("d1", "d2", F.explode(F.array_distinct("anchors")).alias("anchor")).join(repeated, "anchor")
    wanted = stored(wanted.groupBy("d1", "d2").agg(F.collect_list("anchor").alias("anchors")), "document-anchors")
    # Texts are shuffled to their anchors, and later to their runs, at every size of
    # the corpus: both grow with it, and a hash table of them saves sorting the texts.
    near = rows.select("d1", "d2", "text").join(wanted.hint("shuffle_hash"), ["d1", "d2"])
    passages = stored(
        near.mapInArrow(_cut_passages, "d1 long, d2 long, anchor long, passage long, start int, windows int, words binary"), "passages"
    )
    distinct = passages.groupBy("anchor", "passage").agg(F.count("*").alias("copies"), F.first("words").alias("words"))
    distinct = stored(distinct, "distinct-passages")
    crowded = stored(distinct.groupBy("anchor").count().where(F.col("count") > SHARD_PASSAGES).select("anchor"), "crowded-anchors")
    shards = distinct.join(small_side(crowded, 8), "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor", "passage")
    found = shards.mapInArrow(_match_shards, "anchor long, passage long, bits long")
    if not crowded.isEmpty():
        found = found.unionByName(_match_by_hash(distinct.join(small_side(crowded, 8), "anchor")))
    runs = passages.select("d1", "d2", "start", "anchor", "passage").join(found, ["anchor", "passage"])
    runs = stored(runs.groupBy("d1", "d2").agg(F.collect_set(F.struct("start", "bits")).alias("runs")), "repeated-runs")
    return rows.join(runs.hint("shuffle_hash"), ["d1", "d2"], "left").select("doc_id", "text", "runs").mapInArrow(
        _remove, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, kept_text string"
    )


def _match_by_hash(passages: DataFrame) -> DataFrame:
    """The same bits for anchors with too many passages for one task."""
    hashed = passages.mapInArrow(_window_hashes, "anchor long, passage long, copies long, hashes array<binary>")
    each = hashed.select("anchor", "passage", "copies", F.posexplode("hashes").alias("k", "hash"))
    twice = each.groupBy("hash").agg(F.sum("copies").alias("n")).where("n > 1").select("hash")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("k"))
    return each.join(twice, "hash").groupBy("anchor", "passage").agg(F.bit_or(bit).alias("bits"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of the rest."""
    kept = remove_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
