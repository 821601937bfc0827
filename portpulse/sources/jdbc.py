"""Copying the star tables to a relational database and reading them back.

Credentials and driver settings come from the caller's ``options`` (for
example ``user``, ``password``, ``driver``); the library never reads them
from files.  Reads are split into parallel ranges of a numeric key: Spark
issues one query per range with half-open bounds, the first range also
taking nulls, so no row is lost or read twice at a range edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STAR_KEYS = {"nodes": "node_id", "runs": "run_id", "facts": "id"}


def write_tables(tables: dict[str, DataFrame], url: str, options: dict[str, str],
                 mode: str = "overwrite", batch_size: int = 10000) -> None:
    """Write each DataFrame to the database table of the same name.  Every
    executor writes its own partitions over its own connection."""
    for name, df in tables.items():
        (df.write.mode(mode).format("jdbc").option("url", url).option("dbtable", name)
         .option("batchsize", batch_size).options(**options).save())


def read_in_ranges(spark: SparkSession, url: str, table: str, key: str,
                   options: dict[str, str], num_partitions: int = 8) -> DataFrame:
    """Read a table in ``num_partitions`` parallel ranges of ``key``.

    The key's bounds come from one small aggregate query; the ranges then
    cover [min, max] completely.
    """
    bounds = (spark.read.format("jdbc").option("url", url)
              .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")
              .options(**options).load().first())
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**options)
    if bounds is None or bounds["lo"] is None:
        return reader.load()
    return (reader.option("partitionColumn", key).option("lowerBound", int(bounds["lo"]))
            .option("upperBound", int(bounds["hi"]) + 1).option("numPartitions", num_partitions).load())


def star_round_trip(spark: SparkSession, nodes: DataFrame, runs: DataFrame, facts: DataFrame,
                    url: str, options: dict[str, str], num_partitions: int = 8) -> dict[str, DataFrame]:
    """Copy nodes, runs and facts to the database, then read each back in
    parallel ranges of its key."""
    write_tables({"nodes": nodes, "runs": runs, "facts": facts}, url, options)
    return {name: read_in_ranges(spark, url, name, key, options, num_partitions)
            for name, key in STAR_KEYS.items()}


def jdbc_table(spark: SparkSession, url: str, table: str, options: dict[str, str],
               key: str | None = None, num_partitions: int = 8) -> DataFrame:
    """Read a database table, in parallel ranges of ``key`` when given."""
    if key is None:
        return spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**options).load()
    return read_in_ranges(spark, url, table, key, options, num_partitions)


def to_jdbc(df: DataFrame, url: str, table: str, options: dict[str, str], mode: str = "append") -> None:
    """Write a DataFrame to a database table."""
    write_tables({table: df}, url, options, mode=mode)
