"""Readers and writers: the service-target seed, table writes and run folders."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetlens.sources import (
    new_run_dir,
    read_table,
    write_table,
)
from fleetlens.sources.sinks import on_every_node


def test_write_table_replaces_in_full_and_can_partition(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "t")
    rows = [(dt.date(2024, 7, 1), 1), (dt.date(2024, 7, 2), 2)]
    version = write_table(spark.createDataFrame(rows, "date date, n int"), path, partition_by=("date",))
    assert {"date=2024-07-01", "date=2024-07-02"} <= set(os.listdir(version))
    write_table(spark.createDataFrame(rows[:1], "date date, n int"), path)
    assert read_table(spark, path).count() == 1


def test_a_write_that_stops_halfway_leaves_the_table_as_it_was(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")
    write_table(spark.range(5), path)
    broken = spark.range(0, 1000, 1, 4).select(F.when(F.col("id") < 900, F.col("id")).otherwise(F.raise_error(F.lit("stop"))).alias("id"))
    with pytest.raises(Exception, match="stop"):
        write_table(broken, path)
    assert len([d for d in os.listdir(path) if d.startswith("version=")]) == 2
    assert read_table(spark, path).count() == 5
    write_table(spark.range(7), path)
    assert read_table(spark, path).count() == 7 and read_table(spark, path).columns == ["id"]


def test_run_folders_are_fresh_and_below_the_shared_folder(spark):
    first, second = new_run_dir(spark, "x"), new_run_dir(spark, "x")
    assert first != second
    base = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    assert os.path.dirname(first).rstrip("/").endswith(os.path.basename(base.rstrip("/")))


def test_a_cluster_needs_a_folder_that_its_nodes_share():
    assert on_every_node("local[4]", "file:/tmp/warehouse") == "file:/tmp/warehouse"
    assert on_every_node("yarn", "hdfs://lake/warehouse") == "hdfs://lake/warehouse"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        on_every_node("yarn", "file:/tmp/warehouse")
