"""Reusable table operators and data-quality checks."""

from fleetlens.operators.tables import (
    current_documents,
    date_spine,
    entity_days,
    forward_fill,
    latest_versions,
    live_documents,
    merge_batch,
    merge_on,
    newest_rows,
    recent_rows,
    rolling_distinct_count,
    rolling_distinct_counts,
    spread_nulls,
    trailing_sum,
    zero_fill,
)

__all__ = [
    "current_documents",
    "date_spine",
    "entity_days",
    "forward_fill",
    "latest_versions",
    "live_documents",
    "merge_batch",
    "merge_on",
    "newest_rows",
    "recent_rows",
    "rolling_distinct_count",
    "rolling_distinct_counts",
    "spread_nulls",
    "trailing_sum",
    "zero_fill",
]
