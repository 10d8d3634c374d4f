"""Inputs and outputs: source files, stored tables and views."""

from starmart.sources.tables import (
    MissingColumnsError,
    TableStore,
    read_files,
    read_table,
    require_columns,
    write_view,
)

__all__ = [
    "MissingColumnsError",
    "TableStore",
    "read_files",
    "read_table",
    "require_columns",
    "write_view",
]
