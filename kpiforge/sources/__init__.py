"""Readers, writers and catalog tables."""

from kpiforge.sources.files import csv_scan, csv_sink, parquet_scan, parquet_sink
from kpiforge.sources.tables import (
    ColumnSpec,
    CountMismatch,
    LoadRefused,
    TableSpec,
    conform_schema,
    constraint_violations,
    create_tables,
    full_refresh_load,
    keyed_layout,
    materialize_table,
    materialize_view,
    table_scan,
    verify_load,
)

__all__ = [
    "ColumnSpec",
    "CountMismatch",
    "LoadRefused",
    "TableSpec",
    "conform_schema",
    "constraint_violations",
    "create_tables",
    "csv_scan",
    "csv_sink",
    "full_refresh_load",
    "keyed_layout",
    "materialize_table",
    "materialize_view",
    "parquet_scan",
    "parquet_sink",
    "table_scan",
    "verify_load",
]
