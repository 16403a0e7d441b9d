"""Readers and writers for topic records, the lake, the fact table and the rollup."""
