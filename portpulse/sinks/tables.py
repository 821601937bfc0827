"""Plain table writes used by the jobs that store what they compute."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> None:
    """Write a DataFrame as a Parquet table."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_split(df: DataFrame, reasons: str, clean_path: str, quarantine_path: str,
                mode: str = "append") -> None:
    """Write the rows whose array column ``reasons`` is empty to ``clean_path``,
    without that column, and the others to ``quarantine_path``.

    The input is computed once and both outputs read from the cache.
    """
    tagged = df.persist()
    try:
        tagged.where(F.size(reasons) == 0).drop(reasons).write.mode(mode).parquet(clean_path)
        tagged.where(F.size(reasons) > 0).write.mode(mode).parquet(quarantine_path)
    finally:
        tagged.unpersist()
