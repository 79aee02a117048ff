"""Interleave sources so that every stretch of the corpus meets target weights.

The method is proportionate-fair scheduling. Each source is a task that must
receive its weight's share of the slots. A source's k-th block may run no
earlier than its release time and no later than its deadline, which are where
an ideal, perfectly even division would begin and end that block. Running the
earliest deadline first meets all of them, so as long as every source lasts,
each is less than one block ahead of or behind its target at any time.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import read_table, running_total, small_side, stored

BLOCK_CHARS = 100_000
# One task schedules all blocks. A corpus of more than this many gets longer ones.
MOST_BLOCKS = 1_000_000
# Weights become whole numbers of this sum, so that slots are computed exactly.
WHOLE = 1 << 60
# A smaller share than this counts as none.
LEAST_SHARE = 1e-12


def schedule_blocks(weights: list[float], blocks: list[int], start: int = 0) -> Iterator[tuple[int, int, int, int, int]]:
    """Earliest-deadline-first slots for the ``blocks`` of each queue.

    Yields (queue, block, release, deadline, slot) in the order of slots, the
    first of which is ``start``. Memory grows with the queues, not the blocks.
    """
    whole = sum(weights)
    shares = [max(1, round(w / whole * WHOLE)) for w in weights]
    total = sum(shares)
    waiting = [(0, queue, 0) for queue, n in enumerate(blocks) if n]
    ready: list[tuple[int, int, int, int]] = []
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            release, queue, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * total // shares[queue]), queue, block, release))
        deadline, queue, block, release = heapq.heappop(ready)
        yield queue, block, start + release, start + deadline, start + slot
        if block + 1 < blocks[queue]:
            heapq.heappush(waiting, ((block + 1) * total // shares[queue], queue, block + 1))
        slot += 1


def _scheduler(
    weights: dict[str | None, float] | None, exponent: float, block_chars: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Schedule all blocks, given one row per source."""

    def schedule(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [b for b in batches if b.num_rows]
        if not tables:
            return
        sizes = pa.Table.from_batches(tables)
        sources, chars = sizes.column("source").combine_chunks(), sizes.column("chars").to_pylist()
        tempered = [n**exponent for n in chars]
        wanted = [weights.get(s, 0.0) for s in sources.to_pylist()] if weights else tempered
        least, start = LEAST_SHARE * sum(wanted), 0
        listed = [q for q, w in enumerate(wanted) if w > least]
        others = [q for q, w in enumerate(wanted) if w <= least]
        for queues, shares in ((listed, wanted), (others, tempered)):
            slots = schedule_blocks([shares[q] for q in queues], [-(-chars[q] // block_chars) for q in queues], start)
            while some := list(islice(slots, 50_000)):
                own, *times = zip(*some, strict=True)
                queue = pa.array([queues[q] for q in own], pa.int32())
                columns = [sources.take(queue), queue, *(pa.array(t, pa.int64()) for t in times)]
                yield pa.RecordBatch.from_arrays(columns, ["wanted", "queue", "block", "release", "deadline", "slot"])
                start = some[-1][-1] + 1

    return schedule


def _schedule_rows(
    docs: DataFrame, kept: list[str], weights: dict[str | None, float] | None, exponent: float, block_chars: int
) -> DataFrame:
    """The ``kept`` columns of each row as ``row``, with its queue, block, release, deadline and slot."""
    size = F.coalesce(F.char_length("text"), F.lit(0)).cast("long") + 1
    sizes = stored(docs.groupBy("source").agg(F.sum(size).alias("chars"), F.count("*").alias("n")), "source-sizes")
    total = sizes.agg(F.sum("chars").alias("chars"), F.sum("n").alias("n")).first()
    block_chars = max(block_chars, -(-(total["chars"] or 0) // MOST_BLOCKS))
    blocks = sizes.select("source", "chars").coalesce(1).sortWithinPartitions(F.desc("chars"), "source").mapInArrow(
        _scheduler(weights, exponent, block_chars),
        f"wanted {docs.schema['source'].dataType.simpleString()}, queue int, block long, release long, deadline long, slot long",
    )
    blocks = stored(blocks, "source-blocks")
    name_bytes = F.coalesce(F.octet_length(F.col("wanted").cast("string")), F.lit(0)) + 4
    queues = small_side(blocks.where("block = 0").select("wanted", "queue"), name_bytes)
    rows = docs.select(F.struct(*kept).alias("row"), size.alias("size"))
    rows = rows.join(queues, F.col("row.source").eqNullSafe(F.col("wanted"))).select(
        "row", "size", "queue", F.col("row.doc_id").alias("id")
    )
    placed = running_total(rows, "queue", ["id", "size"], "size", "chars_before", total["n"] or 0)
    placed = placed.withColumn("block", F.floor(F.col("chars_before") / block_chars))
    return placed.join(small_side(blocks.drop("wanted"), 36), ["queue", "block"]).select(
        "row", "queue", "block", "release", "deadline", "slot", "chars_before"
    )


def schedule_sources(
    docs: DataFrame,
    weights: dict[str | None, float] | None = None,
    exponent: float = 0.7,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Give every document its place in the interleaved corpus.

    A source's documents, in the order of a hash of their ids, are cut into
    blocks of ``block_chars`` characters; a document belongs to the block in
    which it begins. A corpus that would have over ``MOST_BLOCKS`` blocks is cut
    into longer ones, so that their number exceeds it by at most one per source.
    ``weights`` gives target weights by source. Without it, a
    source weighs its size to the power ``exponent``, which brings small
    sources forward. Sources that ``weights`` leaves out follow after all others,
    mixed by size.

    Columns: ``doc_id``, ``source``, ``queue``, ``block`` (number within the
    queue), ``release`` and ``deadline`` (the slots between which it has to
    run), ``slot``, ``place`` (characters of its queue before it, which orders
    the documents of a slot). No document is dropped: when a source has ended,
    its slots stay empty. Null sources form one source, a null text counts as
    empty, and an empty table gives an empty result. Rows that repeat an id are
    placed one by one.
    """
    placed = _schedule_rows(docs, ["doc_id", "source"], weights, exponent, block_chars)
    return placed.select(
        "row.doc_id", "row.source", "queue", "block", "release", "deadline", "slot", F.col("chars_before").alias("place")
    )


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, exponent: float = 0.7) -> DataFrame:
    """Return the documents, all columns kept, in interleaved order.

    Each partition holds a stretch of the schedule, and so does each file that
    is written from it.
    """
    placed = _schedule_rows(docs, docs.columns, weights, exponent, BLOCK_CHARS)
    return placed.repartitionByRange("slot", "chars_before").sortWithinPartitions("slot", "chars_before").select("row.*")


def source_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's slot in a corpus mixed by tempered source sizes."""
    return schedule_sources(read_table(spark, folder, "documents"))
