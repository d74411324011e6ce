"""Readers and writers: table folders, header CSV extracts."""

from courtstats.sources.tables import read_table, stream_table

__all__ = ["read_table", "stream_table"]
