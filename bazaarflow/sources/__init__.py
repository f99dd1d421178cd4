"""Raw export readers and stored-table I/O."""

from bazaarflow.sources.exports import (
    RAW_SCHEMAS,
    RAW_TABLES,
    Exports,
    missing_exports,
    read_csv,
    read_export,
    read_export_columns,
    required_columns,
)
from bazaarflow.sources.warehouse import job_root, read_table, shared_root, write_table

__all__ = [
    "RAW_SCHEMAS",
    "RAW_TABLES",
    "Exports",
    "job_root",
    "missing_exports",
    "read_csv",
    "read_export",
    "read_export_columns",
    "read_table",
    "required_columns",
    "shared_root",
    "write_table",
]
