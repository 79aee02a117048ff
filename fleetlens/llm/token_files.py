"""Store token ids compactly as compressed byte planes, and read them back.

Ids of one text use few of the high bytes. Split into planes, the first bytes
of all ids next to each other, then the second ones, they compress far better
than as whole numbers. The files are Parquet: each row is a chunk of whole
documents with its index, so any reader that reaches the store can fetch the
index alone or single chunks, and Spark commits complete files only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlens.llm.common import read_table
from fleetlens.llm.token_ids import slices, text_encoder, tokenizer_json
from fleetlens.sources.sinks import new_run_dir

BLOCK_IDS = 1 << 16
# A chunk ends with the document in which it reaches this number of ids.
CHUNK_IDS = 1 << 18


def to_planes(ids: np.ndarray, block: int = BLOCK_IDS) -> list[list[bytes]]:
    """Compress ids block by block: one zstandard frame per byte plane."""
    packer = zstandard.ZstdCompressor(level=3)
    rows = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    return [
        [packer.compress(np.ascontiguousarray(rows[at : at + block, plane]).tobytes()) for plane in range(4)]
        for at in range(0, len(rows), block)
    ]


def from_planes(blocks: list[list[bytes]]) -> np.ndarray:
    """The ids that :func:`to_planes` was given."""
    reader = zstandard.ZstdDecompressor()
    parts = [np.stack([np.frombuffer(reader.decompress(p), np.uint8) for p in planes], axis=1) for planes in blocks]
    return np.concatenate(parts).reshape(-1).view("<u4") if parts else np.empty(0, "<u4")


def _chunker(content: str, end_id: int, id_kind: pa.DataType) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    schema = pa.schema(
        [
            ("part", pa.int32()),
            ("chunk", pa.int32()),
            ("first", pa.int64()),
            ("n_ids", pa.int64()),
            ("doc_ids", pa.list_(id_kind)),
            ("doc_tokens", pa.list_(pa.int64())),
            ("blocks", pa.list_(pa.list_(pa.binary()))),
        ]
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = text_encoder(content), TaskContext.get().partitionId()
        end = np.array([end_id], encoder.dtype).tobytes()
        docs: list = []
        texts: list[bytes] = []
        held = first = chunk = 0

        def flush() -> pa.RecordBatch:
            row = {
                "part": part,
                "chunk": chunk,
                "first": first,
                "n_ids": held,
                "doc_ids": docs,
                "doc_tokens": [len(x) // encoder.dtype.itemsize for x in texts],
                "blocks": to_planes(np.frombuffer(b"".join(texts), encoder.dtype)),
            }
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            names = batch.column("doc_id").to_pylist()
            for start, some in slices(batch.column("text").to_pylist()):
                for name, ids in zip(names[start:], encoder.encode(some), strict=False):
                    docs.append(name)
                    texts.append(ids + end)
                    held += len(texts[-1]) // encoder.dtype.itemsize
                    if held >= CHUNK_IDS:
                        yield flush()
                        first, chunk, held, docs, texts = first + held, chunk + 1, 0, [], []
        if docs:
            yield flush()

    return encode


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode documents and write their ids in ascending order of ``doc_id``.

    ``tokenizer`` is the content of a tokenizer file; ``end_id`` follows every
    document. A null text counts as empty. Null ids come first, and rows that
    repeat an id follow each other. ``path`` must not exist yet.
    """
    kind = docs.schema["doc_id"].dataType
    rows = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    arrow_kind = pa.int64() if kind.simpleString() == "bigint" else pa.int32() if kind.simpleString() == "int" else pa.string()
    rows.mapInArrow(
        _chunker(tokenizer, end_id, arrow_kind),
        f"part int, chunk int, first long, n_ids long, doc_ids array<{kind.simpleString()}>, doc_tokens array<long>, blocks array<array<binary>>",
    ).write.parquet(path)


def _reader(schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = from_planes(row["blocks"])
                sizes = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(sizes)
                buffers = [None, pa.py_buffer(np.append(0, ends * 4).astype(np.int32)), pa.py_buffer(ids)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], schema.field("doc_id").type),
                        pa.array([row["part"]] * len(sizes), pa.int32()),
                        pa.array(row["first"] + ends - sizes),
                        pa.array(sizes),
                        pa.Array.from_buffers(pa.binary(), len(sizes), buffers),
                    ],
                    schema=schema,
                )

    return decode


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read stored ids back: one row per document.

    Columns: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` as little-endian unsigned 32-bit numbers.
    """
    chunks = spark.read.parquet(path)
    kind = chunks.schema["doc_ids"].dataType.elementType.simpleString()
    arrow_kind = {"bigint": pa.int64(), "int": pa.int32()}.get(kind, pa.string())
    fields = [("doc_id", arrow_kind), ("part", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())]
    docs = chunks.select("part", "first", "doc_ids", "doc_tokens", "blocks").mapInArrow(
        _reader(pa.schema(fields)), f"doc_id {kind}, part int, start long, n_tokens long, ids binary"
    )
    # One row per written file, so a single task sums them up.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    bases = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return docs.join(F.broadcast(bases), "part").select("doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids as byte planes and report them as read back."""
    path = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer_json("byte_bpe_50k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
