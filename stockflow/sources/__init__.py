"""Readers and writers for the declared tables."""

from stockflow.sources.tables import (SchemaMismatch, load_table, load_tables, read_written,
                                      table_path, write_table)

__all__ = ["SchemaMismatch", "load_table", "load_tables", "read_written", "table_path",
           "write_table"]
