"""Readers for the raw tables and the versioned mart store."""

from plantlens.sources.raw import (
    SchemaMismatchError,
    Tables,
    load_raw_tables,
    read_csv_table,
    read_table,
)
from plantlens.sources.store import MartStore, StoreMissingError, export_csv

__all__ = [
    "MartStore",
    "SchemaMismatchError",
    "StoreMissingError",
    "Tables",
    "export_csv",
    "load_raw_tables",
    "read_csv_table",
    "read_table",
]
