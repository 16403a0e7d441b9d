"""Structured Streaming jobs: topic ingest into the lake and incremental rollups."""
