"""Score documents by quality, learned from labels.

The classifier sees a document only as a row of statistics: how long its words
are, how often they repeat, which kinds of characters it is made of. A Gaussian
kernel compares such rows well but would need one column per training document.
Random cosines approximate it in a fixed number of columns, in which a plain
ridge regression is fitted. Its normal equations are sums over documents, so
each task adds up its own and only the sums meet. Isotonic regression on
documents that the fit did not see turns raw results into probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import read_table, stored
from fleetlens.llm.language_id import held_out

COSINES = 256
# Tasks that sum up the normal equations; each sends one matrix to the driver.
FIT_TASKS = 16
RIDGE = 0.01
GOOD = 0.7
# Kinds of characters whose shares are statistics.
KINDS = {
    "letters": b"abcdefghijklmnopqrstuvwxyz",
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,;:'\"-",
    "calls": b"!?",
    "marks": b"#$%&*@^~=+_",
    "brackets": b"()[]{}<>|/\\",
    "gaps": b" \t\r\x0b\x0c",
    "line_ends": b"\n",
    "beyond_ascii": bytes(range(128, 256)),
}
_KIND_OF_BYTE = np.array([[c in kind for kind in KINDS.values()] for c in range(256)], np.float64)
STATISTICS = len(KINDS) + 8


def text_statistics(text: bytes) -> list[float]:
    """A text's length, repetition, word lengths and shares of character kinds."""
    words, lines = text.split(), [x for x in text.split(b"\n") if x.strip()]
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    sizes = np.fromiter(map(len, words), np.float64, len(words)) if words else np.zeros(1)
    shares = counts / max(len(text), 1)
    used = shares[shares > 0]
    different = len(set(words))
    return [
        math.log1p(len(words)),
        math.log1p(different) / math.log1p(max(len(words), 1)),
        math.log1p(len(words) / max(different, 1)),
        math.log1p(sizes.mean()),
        math.log1p(sizes.std()),
        1 - len(set(lines)) / max(len(lines), 1),
        math.log1p(len(words) / max(len(lines), 1)),
        float(-(used * np.log(used)).sum()),
        *np.sqrt(shares @ _KIND_OF_BYTE).tolist(),
    ]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.array([text_statistics(t.as_py() or b"") for t in batch.column("text")], np.float32).reshape(-1)
        lists = pa.ListArray.from_arrays(np.arange(0, len(rows) + 1, STATISTICS, dtype=np.int32), pa.array(rows))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "stats"])


@dataclass(frozen=True)
class QualityModel:
    """Everything that turns statistics into a probability of good quality."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    chances: np.ndarray

    def cosines(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features of a Gaussian kernel, and a constant."""
        return cosines((stats - self.mean) / self.spread)

    def raw_score(self, stats: np.ndarray) -> np.ndarray:
        return self.cosines(stats) @ self.weights

    def probability(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw_score(stats), self.raw, self.chances)


def cosines(rows: np.ndarray) -> np.ndarray:
    """Map standardised rows so that their products approximate a Gaussian kernel."""
    draw = np.random.default_rng(13)
    directions = draw.normal(0, 1 / math.sqrt(rows.shape[1]), (rows.shape[1], COSINES))
    shifts = draw.uniform(0, 2 * math.pi, COSINES)
    mapped = math.sqrt(2 / COSINES) * np.cos(rows @ directions + shifts)
    return np.concatenate([mapped, np.ones((len(rows), 1))], axis=1)


def _stats_of(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("stats").flatten().to_numpy().reshape(-1, STATISTICS).astype(np.float64)


def _summer(mean: np.ndarray, spread: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each task's share of the normal equations, as one row."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((COSINES + 1, COSINES + 2))
        for batch in batches:
            mapped = cosines((_stats_of(batch) - mean) / spread)
            target = batch.column("quality").to_numpy().astype(np.float64)
            total += mapped.T @ np.column_stack([mapped, target])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    return add_up


def _scorer(model: QualityModel, score: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = getattr(model, score)(_stats_of(batch))
            kept = [n for n in batch.schema.names if n != "stats"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(found)], [*kept, "score"])

    return apply


def train_quality(labelled: DataFrame) -> QualityModel | None:
    """Fit the model to rows with ``doc_id``, ``stats`` and ``quality`` (0 or 1).

    A quarter of the rows, by a hash of their id, calibrates the scores and is
    left out of the fit. Returns None if there are no rows to fit.
    """
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(4))
    fitted, calibrating = labelled.where(fold > 0), labelled.where(fold == 0)
    each = [F.element_at("stats", k + 1) for k in range(STATISTICS)]
    moments = fitted.agg(F.count("*"), *map(F.avg, each), *map(F.stddev_pop, each)).first()
    if not moments[0]:
        return None
    mean, spread = np.array(moments[1 : STATISTICS + 1]), np.array(moments[STATISTICS + 1 :])
    spread = np.maximum(spread, 1e-3)
    parts = fitted.select("stats", "quality").repartition(FIT_TASKS).mapInArrow(_summer(mean, spread), "sums binary").collect()
    sums = np.sum([np.frombuffer(r["sums"]).reshape(COSINES + 1, COSINES + 2) for r in parts], axis=0)
    penalty = RIDGE * max(1.0, math.sqrt(moments[0])) * np.eye(COSINES + 1)
    penalty[-1, -1] = 1e-6
    weights = np.linalg.solve(sums[:, :-1] + penalty, sums[:, -1])
    model = QualityModel(mean, spread, weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    # Rounded raw scores bound what isotonic regression has to order.
    raw = calibrating.select("quality", "stats").mapInArrow(_scorer(model, "raw_score"), "quality int, score double")
    binned = raw.groupBy(F.round(F.least(F.greatest("score", F.lit(-1.0)), F.lit(2.0)), 3).alias("raw"))
    bins = binned.agg(F.avg("quality").alias("share"), F.count("*").cast("double").alias("n"))
    if bins.isEmpty():
        return model
    steps = IsotonicRegression(featuresCol="raw", labelCol="share", weightCol="n").fit(bins)
    return QualityModel(mean, spread, weights, steps.boundaries.toArray(), steps.predictions.toArray())


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The probability that a document is of good quality, from its text alone.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor). Labels of
    documents that :func:`held_out` marks are never used. Columns: ``doc_id``,
    ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.7 on).

    A null text counts as empty and is scored like any other. Labels that are
    null or have no document are left out, and a repeated one counts again.
    Without any usable label every score is 0.5. An empty table gives an empty
    result.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    stats = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(_measure, f"doc_id {kind}, stats array<float>")
    stats = stored(stats, "text-statistics")
    usable = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("quality"))
    labelled = stored(stats.where(~held_out()).join(usable, "doc_id"), "labelled-statistics")
    model = train_quality(labelled)
    rows = stats.select("doc_id", held_out().alias("held_out"), "stats")
    if model:
        scored = rows.mapInArrow(_scorer(model, "probability"), f"doc_id {kind}, held_out boolean, score double")
    else:
        scored = rows.select("doc_id", "held_out", F.lit(0.5).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learned from the labelled ones."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
