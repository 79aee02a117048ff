"""Where built tables go: stored tables, published views and the build folder."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession


def on_every_node(master: str, folder: str) -> str:
    """Return ``folder``, or raise if a cluster's nodes would each have their own.

    ``local-cluster`` masters count as clusters.
    """
    if master.split("[")[0] != "local" and urlparse(folder).scheme in ("", "file"):
        raise ValueError(
            f"{folder} is on a local disk, which the nodes of {master} do not share: "
            "set spark.checkpoint.dir to a folder that all of them reach"
        )
    return folder


def shared_dir(spark: SparkSession) -> str:
    """The shared folder this session names for durable intermediate data.

    It is the cluster's ``spark.checkpoint.dir`` when set (a location every
    executor can reach, so written tables survive a lost executor), else the
    session's warehouse folder, which on a cluster must not be a local one.
    """
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not checkpoint_dir:
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    return on_every_node(spark.sparkContext.master, spark.conf.get("spark.sql.warehouse.dir"))


def new_run_dir(spark: SparkSession, prefix: str) -> str:
    """A fresh folder below the shared folder, unique to this run."""
    return os.path.join(shared_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def _new_version(path: str) -> str:
    written = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{path}/version={written}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Store a table anew, as a version of its own below ``path``; returns its folder.

    Readers of :func:`read_table` go on with the version before until the new one
    is complete, so a run that stops halfway changes nothing for them. Earlier
    versions stay; remove them by the age in their names when nobody reads them.
    """
    version = _new_version(path)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    return version


def write_buckets(df: DataFrame, path: str, key: str) -> DataFrame:
    """Store a version of a table in buckets by ``key`` and return it.

    Joins and groupings by that key then start from the buckets and don't shuffle
    the table again, in this session. There are as many buckets as the session has
    shuffle partitions, so the other side of a join comes in the same division.
    The files are plain Parquet for :func:`read_table`.
    """
    spark, version = df.sparkSession, _new_version(path)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"buckets_{uuid.uuid4().hex}"
    df.repartition(buckets, key).write.bucketBy(buckets, key).option("path", version).saveAsTable(name)
    return spark.table(name)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a stored table, or a plain Parquet folder.

    A version is complete once Spark has put its success marker there, the last
    step of a write.
    """
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/version=*/_SUCCESS")
    store = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    complete = [found.getPath().getParent().toString() for found in store.globStatus(pattern) or ()]
    return spark.read.parquet(max(complete, default=path))


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a table as a session view without storing rows."""
    df.createOrReplaceTempView(name)
    return df
