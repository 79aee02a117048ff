"""Structured Streaming jobs."""

from fleetlens.streaming.incremental import read_staged, staged_stream, start_staging

__all__ = ["read_staged", "staged_stream", "start_staging"]
