"""Readers for the billing tables, their change feeds and catalog exports."""

from ledgerguard.sources.tables import (
    SCHEMAS,
    read_declared,
    read_table,
    stream_table,
    table_path,
    write_table,
)

__all__ = ["SCHEMAS", "read_declared", "read_table", "stream_table", "table_path", "write_table"]
