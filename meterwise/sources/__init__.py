"""Readers for the raw tables and the sinks jobs write to."""

from meterwise.sources.tables import read_table
from meterwise.sources.sinks import append_json, overwrite_table, publish_view, write_csv

__all__ = ["read_table", "append_json", "overwrite_table", "publish_view", "write_csv"]
