"""Readers and writers: raw Parquet tables, delivered CSV files, header-CSV folders."""

from tarmac.sources.tables import MissingColumnError, RawTables, read_flight_files, read_table

__all__ = ["MissingColumnError", "RawTables", "read_flight_files", "read_table"]
