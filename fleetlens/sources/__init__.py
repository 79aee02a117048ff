"""Inputs (raw change records, exchange-rate quotes, service targets) and sinks."""

from fleetlens.sources.raw import (
    CHANGE_RECORD_SCHEMA,
    FX_QUOTE_SCHEMA,
    MULTI_ENTITY_SCHEMA,
    RAW_TABLES,
    raw_schema,
    read_fx_quotes,
    read_raw,
    table_path,
)
from fleetlens.sources.sinks import new_run_dir, publish_view, read_table, shared_dir, write_buckets, write_table

__all__ = [
    "CHANGE_RECORD_SCHEMA",
    "FX_QUOTE_SCHEMA",
    "MULTI_ENTITY_SCHEMA",
    "RAW_TABLES",
    "new_run_dir",
    "publish_view",
    "raw_schema",
    "read_fx_quotes",
    "read_raw",
    "shared_dir",
    "table_path",
    "write_buckets",
    "write_table",
    "read_table",
]
