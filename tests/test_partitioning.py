"""Results do not depend on how Spark partitions the work."""

from __future__ import annotations

import math
import os

import pytest

from fleetlens.config import RunConfig
from fleetlens.plans.build import Build

CONFIG = RunConfig()


def _rows(df):
    cols = [c for c in df.columns if c != "loaded_at"]
    key = lambda r: tuple("" if v is None else str(v) for v in r if not isinstance(v, float))
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=key)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("name", ["rental_payments", "user_daily_metrics", "daily_kpis", "users_360"])
def test_same_result_with_few_or_many_shuffle_partitions(spark, data_root, name):
    raw_dir = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(_rows(Build(spark, raw_dir, CONFIG, store=()).table(name)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    few, many = results
    assert len(few) == len(many)
    for a, b in zip(few, many):
        assert all(_same(x, y) for x, y in zip(a, b)), (a, b)
