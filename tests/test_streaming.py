"""Incremental staging survives stops: every raw row staged exactly once."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from fleetlens.plans.staging import ENTITIES, stage
from fleetlens.sources import read_raw
from fleetlens.streaming import read_staged, start_staging


def test_restarted_stream_stages_each_row_once(spark, data_root):
    raw = read_raw(spark, os.path.join(data_root, "sf0.001"), "raw_rental")
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, out, checkpoint = (os.path.join(run, d) for d in ("source", "out", "checkpoint"))
    cutoffs = raw.select(F.percentile_approx("timestamp", [0.4, 0.8])).first()[0]
    batches = [
        raw.where(F.col("timestamp") < cutoffs[0]),
        raw.where((F.col("timestamp") >= cutoffs[0]) & (F.col("timestamp") < cutoffs[1])),
        raw.where(F.col("timestamp") >= cutoffs[1]),
    ]

    def run_once():
        start_staging(spark, source, out, checkpoint, entity="rental", max_files_per_trigger=1).awaitTermination()
        return Counter(tuple(r) for r in read_staged(spark, out).collect())

    batches[0].coalesce(1).write.mode("append").parquet(source)
    first = run_once()
    for batch in batches[1:]:
        batch.coalesce(2).write.mode("append").parquet(source)
    second = run_once()
    third = run_once()

    expected = Counter(tuple(r) for r in stage(raw, ENTITIES["rental"], "Europe/Berlin").collect())
    assert sum(first.values()) == batches[0].count()
    assert second == expected
    assert third == expected
