"""Pack documents into training sequences that follow a target mixture."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlens.llm.common import read_table, small_side, stored
from fleetlens.llm.token_ids import slices, text_encoder, tokenizer_json

SEQUENCE_TOKENS = 4096
# Tokens that one task packs at a time.
LANE_TOKENS = 1 << 20


def _number_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the ``first`` row of each run of adjacent stored rows, and the tokens ``before`` a row in its run."""
    last, first, before = None, 0, 0
    for batch in batches:
        firsts, earlier = [], []
        for file, row, tokens in zip(*(batch.column(c).to_pylist() for c in ("file", "row", "tokens")), strict=True):
            if last != (file, row - 1):
                first, before = row, 0
            firsts.append(first)
            earlier.append(before)
            last, before = (file, row), before + tokens
        yield batch.append_column("first", pa.array(firsts, pa.int64())).append_column("before", pa.array(earlier, pa.int64()))


def _encoder(content: str, end_id: int, as_stored: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(content)
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            for start, texts in slices(batch.column("text").to_pylist()):
                ids = [x + end for x in encoder.encode(texts)]
                rows = batch.slice(start, len(texts)).drop_columns(["text"])
                tokens = pa.array([len(x) // encoder.dtype.itemsize for x in ids], pa.int64())
                yield rows.append_column("tokens", tokens).append_column("ids", pa.array(ids, pa.binary()))

    return (lambda batches: _number_runs(encode(batches))) if as_stored else encode


def round_robin(lengths: list[int], sources: list, quantum: dict, deficit: dict) -> list[int]:
    """Order documents by deficit round-robin over the queues of their sources.

    In each round a source earns its quantum and sends documents from the head
    of its queue as long as it can pay for them; what is left carries over.
    Rounds in which no source could send anything are skipped at once.
    """
    queues: dict = {}
    for row, source in enumerate(sources):
        queues.setdefault(source, deque()).append(row)
    order: list[int] = []
    while queues:
        waits = [-(-(lengths[q[0]] - deficit[s]) // quantum[s]) for s, q in queues.items()]
        rounds = max(1, min(waits))
        for source in list(queues):
            queue = queues[source]
            deficit[source] += rounds * quantum[source]
            while queue and lengths[queue[0]] <= deficit[source]:
                deficit[source] -= lengths[queue[0]]
                order.append(queue.popleft())
            if not queue:
                del queues[source]
    return order


def sequence_starts(tokens: int, length: int) -> np.ndarray:
    """Where sequences begin: full ones, then powers of two, without padding."""
    starts = list(range(0, tokens - tokens % length, length))
    at, power = tokens - tokens % length, length
    while at < tokens:
        power //= 2
        if tokens - at >= power:
            starts.append(at)
            at += power
    return np.array(starts, np.int64)


def _packer(id_type: str, length: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    def pack(rows: pa.Table, targets: pa.Table) -> pa.Table:
        rows = rows.sort_by([("place", "ascending"), ("tokens", "ascending")])
        target = targets.to_pylist()
        quantum = {t["queue"]: max(1e-6, length * t["share"]) for t in target}
        tokens = rows.column("tokens").to_pylist()
        deficit = {t["queue"]: t["carried"] for t in target}
        order = round_robin(tokens, rows.column("source").to_pylist(), quantum, deficit)
        rows = rows.take(order)
        sizes = np.array(rows.column("tokens"), np.int64)
        ids = np.frombuffer(b"".join(rows.column("ids").to_pylist()), id_type).astype("<u4")
        doc_starts = np.cumsum(sizes) - sizes
        starts = sequence_starts(len(ids), length)
        pieces = np.union1d(doc_starts, starts)
        doc = np.searchsorted(doc_starts, pieces, "right") - 1
        sequence = np.searchsorted(starts, pieces, "right") - 1
        ends = np.append(pieces[1:], len(ids))
        buffers = [None, pa.py_buffer((np.append(pieces, len(ids)) * 4).astype(np.int32)), pa.py_buffer(ids)]
        lane = rows.column("lane")[0].as_py()
        return pa.table(
            [
                rows.column("doc_id").take(pa.array(doc)),
                pa.array(pieces - doc_starts[doc]),
                pa.array(ends - pieces),
                pa.array(sizes[doc]),
                pa.array((lane << 32) + sequence),
                pa.array(pieces - starts[sequence]),
                pa.Array.from_buffers(pa.binary(), len(pieces), buffers),
            ],
            names=names,
        )

    return pack


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 2,
    weights: dict[str | None, float] | None = None,
    length: int = SEQUENCE_TOKENS,
    lane_tokens: int = LANE_TOKENS,
    as_stored: bool = False,
) -> DataFrame:
    """Pack every document into sequences of ``length`` tokens, without padding.

    Documents are encoded once and stored, then dealt by a hash over lanes of
    about ``lane_tokens`` tokens. Each lane runs deficit round-robin over one
    queue per source, so its windows follow the target proportions: ``weights``
    by source, or else the sources' shares of all tokens. A lane starts with
    what the lanes before it owe each source. Documents are cut only where a
    sequence ends. The rest of a lane fills sequences whose lengths are powers
    of two.

    With ``as_stored``, for documents read from files whose order matters, lanes
    are consecutive stretches of that order and so are their queues. Without
    ``weights``, each lane then spreads its own sources evenly, so the sequences
    keep the mixture that the order has at every point.

    One row per piece: ``doc_id``, ``start`` (the document's tokens before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and
    ``ids`` as little-endian unsigned 32-bit numbers. ``tokenizer`` is the
    content of a tokenizer file; ``end_id`` follows every document. A null text
    counts as empty and still gets its end id. Null sources form one queue.
    Repeated rows are packed each. An empty table gives an empty result.
    """
    kind = {c: docs.schema[c].dataType.simpleString() for c in ("doc_id", "source")}
    columns = f"doc_id {kind['doc_id']}, source {kind['source']}, "
    at = [F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row")] if as_stored else []
    encoded = docs.select("doc_id", "source", *at, "text").mapInArrow(
        _encoder(tokenizer, end_id, as_stored),
        columns + ("file string, row long, tokens long, ids binary, first long, before long" if as_stored else "tokens long, ids binary"),
    )
    encoded = stored(encoded, "token-ids")
    total = encoded.agg(F.sum("tokens")).first()[0] or 0
    lanes = max(1, round(total / lane_tokens))
    if as_stored:
        dealt = _stored_places(encoded).withColumn("lane", F.floor(F.col("place") / F.lit(-(-total // lanes) or 1)))
    else:
        dealt = encoded.withColumn("place", F.xxhash64("doc_id", "tokens")).withColumn("lane", F.pmod(F.xxhash64("place"), F.lit(lanes)))
    id_type = text_encoder(tokenizer).dtype.str
    targets = _lane_shares(dealt.drop("ids")) if as_stored and not weights else _targets(dealt.drop("ids"), weights, total)
    by_lane = targets.groupBy("for_lane")
    return dealt.groupBy("lane").cogroup(by_lane).applyInArrow(
        _packer(id_type, length),
        f"doc_id {kind['doc_id']}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
    )


def _stored_places(encoded: DataFrame) -> DataFrame:
    """Add each document's ``place``: the tokens stored before it.

    Part files are numbered in order, and longer names have higher numbers. Only
    the runs, a few per file, are added up in one place.
    """
    runs = encoded.groupBy("file", "first").agg(F.sum("tokens").alias("held"))
    earlier = Window.orderBy(F.length("file"), "file", "first").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("file", "first", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("run_start"))
    placed = encoded.join(small_side(starts, 120), ["file", "first"]).withColumn("place", F.col("run_start") + F.col("before"))
    return placed.select("doc_id", "source", "tokens", "ids", "place")


def _lane_shares(dealt: DataFrame) -> DataFrame:
    """Per lane and source: the source's share of the lane's own tokens."""
    held = dealt.groupBy("lane", "source").agg(F.sum("tokens").alias("held"))
    share = F.col("held") / F.sum("held").over(Window.partitionBy("lane"))
    return held.select(F.col("lane").alias("for_lane"), F.col("source").alias("queue"), share.alias("share"), F.lit(0.0).alias("carried"))


def _targets(dealt: DataFrame, weights: dict[str | None, float] | None, total: int) -> DataFrame:
    """Per lane and source: its target share, and what earlier lanes owe it."""
    held = dealt.groupBy("lane", "source").agg(F.sum("tokens").alias("held"))
    if weights:
        whole = sum(weights.values())
        pairs = [(s, w / whole) for s, w in weights.items()]
        given = dealt.sparkSession.createDataFrame(pairs, f"source {dealt.schema['source'].dataType.simpleString()}, share double")
    else:
        given = held.groupBy("source").agg((F.sum("held") / F.lit(float(max(total, 1)))).alias("share"))
    given = given.withColumnRenamed("source", "wanted")
    shares = held.join(given, F.col("source").eqNullSafe(F.col("wanted")), "left").fillna(0.0, ["share"])
    lanes = held.groupBy("lane").agg(F.sum("held").alias("lane_held"))
    before = Window.partitionBy("source").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    owed = F.sum(F.col("share") * F.col("lane_held") - F.col("held")).over(before)
    return shares.join(lanes, "lane").select(
        F.col("lane").alias("for_lane"), F.col("source").alias("queue"), "share", F.coalesce(owed, F.lit(0.0)).alias("carried")
    )


def pack_pieces(docs: DataFrame, as_stored: bool = False) -> DataFrame:
    """Pack documents with the 49k-word tokenizer; ids as their checksum."""
    pieces = pack_documents(docs, tokenizer_json("word_bpe_49k.json"), as_stored=as_stored)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of every document in packed sequences of 4,096 tokens."""
    return pack_pieces(read_table(spark, folder, "documents"))
