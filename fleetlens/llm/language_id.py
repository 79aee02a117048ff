"""Name the language of every document with a small recurrent network.

A bidirectional gated recurrent network reads a text's UTF-8 bytes and gives
every position a probability per language; a document's probabilities are the
mean over its positions. It is trained here, by backpropagation through time,
on a bounded sample of labelled documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import read_table

UNDETERMINED = "und"
# Bytes that the network reads in one go; a text is covered by such windows.
WINDOW = 64
# Units per reading direction for up to nine languages; more languages get more.
UNITS = 6
# Training excerpts over all languages, while each has at least LEAST_SAMPLE.
SAMPLE, LEAST_SAMPLE = 60_000, 30
# Texts are evaluated this many windows at a time.
BATCH = 4096


def _windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts into windows, padded with byte 0; also each text's first one."""
    counts = np.array([max(1, -(-len(t) // WINDOW)) for t in texts])
    padded = b"".join(t.ljust(int(n) * WINDOW, b"\0") for t, n in zip(texts, counts, strict=True))
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW), np.cumsum(counts) - counts


def new_network(languages: int, seed: int = 3) -> dict[str, np.ndarray]:
    """Random weights; axis 0 of the recurrent ones is the reading direction."""
    draw = np.random.default_rng(seed)
    units = max(UNITS, math.ceil(2 * math.sqrt(languages)))
    shapes = {"byte": (2, 3 * units, 256), "state": (2, 3 * units, units), "out": (languages, 2 * units), "bias": (languages, 1)}
    return {k: (draw.standard_normal(s) * (0.0 if k == "bias" else 0.3)).astype(np.float32) for k, s in shapes.items()}


def _read(net: dict[str, np.ndarray], direction: int, windows: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States after each byte, (position, unit, window). keep: for training."""
    table, weights = net["byte"][direction], net["state"][direction]
    units = weights.shape[1]
    state = np.zeros((units, len(windows)), np.float32)
    states = np.empty((WINDOW, *state.shape), np.float32)
    for at in range(WINDOW) if direction == 0 else range(WINDOW - 1, -1, -1):
        given, own = table[:, windows[:, at]], weights @ state
        gates = 0.5 * np.tanh(0.5 * (given[: 2 * units] + own[: 2 * units])) + 0.5
        update, reset = gates[:units], gates[units:]
        new = np.tanh(given[2 * units :] + reset * own[2 * units :])
        if keep is not None:
            keep.append((at, state, own[2 * units :], update, reset, new))
        state = new + update * (state - new)
        states[at] = state
    return states


def _probabilities(net: dict[str, np.ndarray], states: np.ndarray) -> np.ndarray:
    scores = net["out"] @ states + net["bias"]
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def gradients(net: dict[str, np.ndarray], windows: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean loss over all positions, and its gradient for every weight."""
    kept: list[list] = [[], []]
    states = np.concatenate([_read(net, d, windows, kept[d]) for d in (0, 1)], axis=1)
    chances = _probabilities(net, states)
    target = np.eye(len(net["out"]), dtype=np.float32)[labels].T
    real = (windows.T != 0)[:, None, :]
    error = (chances - target) * real / real.sum()
    loss = float(-(np.log(chances + 1e-9) * target * real).sum() / real.sum())
    grads = {k: np.zeros_like(v) for k, v in net.items()}
    grads["out"] = (error @ states.transpose(0, 2, 1)).sum(axis=0)
    grads["bias"] = error.sum(axis=(0, 2))[:, None]
    units = net["state"].shape[2]
    to_states = net["out"].T @ error
    for direction in (0, 1):
        carried = np.zeros((units, len(windows)), np.float32)
        half = slice(direction * units, (direction + 1) * units)
        by_byte = np.empty((3 * units, *windows.T.shape), np.float32)
        for at, before, own, update, reset, new in reversed(kept[direction]):
            carried = carried + to_states[at, half]
            to_new = carried * (1 - update) * (1 - new * new)
            to_update = carried * (before - new) * update * (1 - update)
            to_reset = to_new * own * reset * (1 - reset)
            by_byte[:, at] = np.concatenate([to_update, to_reset, to_new])
            inner = np.concatenate([to_update, to_reset, to_new * reset])
            grads["state"][direction] += inner @ before.T
            carried = carried * update + net["state"][direction].T @ inner
        for unit, given in enumerate(by_byte):
            grads["byte"][direction][unit] = np.bincount(windows.T.ravel(), given.ravel(), 256)
    return loss, grads


def train(texts: list[str], labels: list[int], languages: int, batch: int = 256) -> dict[str, np.ndarray]:
    """Fit the network to labelled texts with Adam, in more steps for more languages."""
    steps = max(300, 3 * languages)
    encoded = [t.encode() for t in texts]
    windows, starts = _windows(encoded)
    owner = np.repeat(np.array(labels), np.diff(np.append(starts, len(windows))))
    net, draw = new_network(languages), np.random.default_rng(5)
    mean = {k: np.zeros_like(v) for k, v in net.items()}
    square = {k: np.zeros_like(v) for k, v in net.items()}
    for step in range(1, steps + 1):
        chosen = draw.integers(0, len(windows), batch)
        _, grads = gradients(net, windows[chosen], owner[chosen])
        rate = 0.03 * (1 - step / (steps + 1))
        for k, g in grads.items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            net[k] -= (rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return net


def document_probabilities(net: dict[str, np.ndarray], texts: list[bytes]) -> np.ndarray:
    """Mean probability of each language over all positions of each text."""
    windows, starts = _windows(texts)
    sums = np.empty((len(windows), len(net["out"])), np.float32)
    for at in range(0, len(windows), BATCH):
        some = windows[at : at + BATCH]
        states = np.concatenate([_read(net, d, some) for d in (0, 1)], axis=1)
        sums[at : at + BATCH] = (_probabilities(net, states) * (some.T != 0)[:, None, :]).sum(axis=0).T
    pooled = np.add.reduceat(sums.astype(np.float64), starts)
    return pooled / np.maximum(pooled.sum(axis=1, keepdims=True), 1e-9)


def _labeller(net: dict[str, np.ndarray], languages: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            names, scores, start = [], [], 0
            while start < len(texts):
                end, size = start, 0
                while end < len(texts) and size < 2_000_000:
                    size += len(texts[end])
                    end += 1
                chances = document_probabilities(net, [t.encode() for t in texts[start:end]])
                for text, row in zip(texts[start:end], chances, strict=True):
                    known = any(map(str.isalpha, text))
                    names.append(languages[int(row.argmax())] if known else UNDETERMINED)
                    scores.append(float(row.max()) if known else 0.0)
                start = end
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "held_out", "lang_pred", "score"],
            )

    return label


def held_out() -> F.Column:
    """True for the quarter of documents that training never sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def label_languages(docs: DataFrame, per_language: int = 600) -> DataFrame:
    """Predict the language of every document from its text alone.

    Training takes about ``per_language`` documents of every value of ``lang``
    (fewer of each if there are over 100 values), and up to 1,000 characters from
    anywhere in each; documents that :func:`held_out` marks are left out. The
    prediction reads whole texts. Columns: ``doc_id``, ``held_out``,
    ``lang_pred``, ``score``. A text that is null or has no letter is ``und``
    with score 0, and so is every text if no document has a label. Repeated rows
    are labelled alike.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out())
    found = labelled.groupBy("lang").count().orderBy("lang").collect()
    languages = [r["lang"] for r in found]
    net = new_network(1)
    if found:
        wanted = min(per_language, max(LEAST_SAMPLE, SAMPLE // len(found)))
        shares = docs.sparkSession.createDataFrame([(r["lang"], wanted / r["count"]) for r in found], "lang string, share double")
        # Where an excerpt begins must not depend on the draw that chose its document.
        draw, place = (F.xxhash64("doc_id", F.lit(x)).bitwiseAND(F.lit((1 << 40) - 1)) / float(1 << 40) for x in ("sample", "excerpt"))
        at = F.greatest(F.lit(1), F.floor(place * (F.char_length("text") - 998)).cast("int"))
        rows = labelled.join(F.broadcast(shares), "lang").where(draw < F.col("share"))
        sample = rows.select("lang", F.substring(F.col("text"), at, F.lit(1000)).alias("text")).orderBy("lang", "text").collect()
        if sample:
            number = {lang: k for k, lang in enumerate(languages)}
            net = train([r["text"] for r in sample], [number[r["lang"]] for r in sample], len(languages))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(
        _labeller(net, languages or [UNDETERMINED]), f"doc_id {kind}, held_out boolean, lang_pred string, score double"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    return label_languages(read_table(spark, folder, "documents"))
