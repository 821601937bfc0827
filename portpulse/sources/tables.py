"""Scans of the stored tables with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portpulse.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table with its declared schema (no inference)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Scan a flat observation log stored as Parquet at ``path``."""
    return spark.read.schema(TABLES["probe_log"]).parquet(path)
