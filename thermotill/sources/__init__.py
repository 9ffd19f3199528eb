"""Readers, writers and scratch folders."""

from thermotill.sources.scratch import checkpoint_root, scratch_dir
from thermotill.sources.sinks import write_csv, write_partitioned
from thermotill.sources.tables import read_csv_table, read_receipts, read_table, read_weather, table_path

__all__ = [
    "checkpoint_root",
    "read_csv_table",
    "read_receipts",
    "read_table",
    "read_weather",
    "scratch_dir",
    "table_path",
    "write_csv",
    "write_partitioned",
]
