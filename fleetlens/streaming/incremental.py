"""Continuous staging of change records with Structured Streaming.

New raw files are picked up as they land, typed exactly as batch staging
types them, and appended to the staged table. The file sink and its
checkpoint record which input files and which output batches are done, so
a stopped job resumes where it left off: no raw row is lost or staged
twice, however often it is restarted. Staging is row by row, so nothing
waits for late rows and nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetlens.config import BUSINESS_TIMEZONE, configure_session
from fleetlens.plans.staging import ENTITIES, select_entity_rows, stage
from fleetlens.sources import raw_schema


def staged_stream(
    spark: SparkSession,
    source_dir: str,
    entity: str = "rental",
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    timezone: str = BUSINESS_TIMEZONE,
) -> DataFrame:
    """A streaming DataFrame of staged rows for files arriving in ``source_dir``.

    ``file_glob`` restricts which file names belong to the table (for a
    folder that holds several tables as single files).
    """
    spec = ENTITIES[entity]
    reader = spark.readStream.schema(raw_schema(spec.source))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(source_dir)
    return stage(select_entity_rows(raw, spec), spec, timezone)


def start_staging(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    entity: str = "rental",
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start appending staged rows to ``out_dir``; progress lives in ``checkpoint_dir``.

    With ``available_now`` the query processes what has arrived, in as
    many batches as the file limit requires, and stops; otherwise it keeps
    running and picks up new files as they land.
    """
    configure_session(spark)
    stream = staged_stream(spark, source_dir, entity, file_glob, max_files_per_trigger)
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(out_dir)


def read_staged(spark: SparkSession, out_dir: str) -> DataFrame:
    """The staged table written by the stream (committed batches only)."""
    return spark.read.parquet(out_dir)
