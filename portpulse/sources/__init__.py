"""Readers: Parquet tables, collector host files and relational databases."""

from portpulse.sources.tables import read_table

__all__ = ["read_table"]
