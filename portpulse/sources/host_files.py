"""Collector host files: JSON arrays of [address, label, [ports]] entries.

One file per set.  Writing turns the inventory into such files (labels may
be null, strings are JSON-escaped, Unicode is kept); reading parses whole
files back into typed rows in file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _json_scalar(c) -> F.Column:
    """JSON text of one scalar value (a string or null)."""
    wrapped = F.to_json(F.array(c))
    return F.substring(wrapped, F.lit(2), F.length(wrapped) - F.lit(2))


def write_host_files(inventory: DataFrame, folder: str) -> None:
    """One host file per set_id under ``folder`` (``set_id=<n>/part-*.txt``),
    entries in ``pos`` order."""
    entry = F.concat(F.lit("["), _json_scalar(F.col("host")), F.lit(","),
                     _json_scalar(F.col("label")), F.lit(","), F.to_json("ports"), F.lit("]"))
    per_set = inventory.groupBy("set_id").agg(
        F.sort_array(F.collect_list(F.struct("pos", entry.alias("e")))).alias("_entries"))
    text = per_set.select(
        "set_id",
        F.concat(F.lit("[\n"), F.array_join(F.transform("_entries", lambda x: x["e"]), ",\n"),
                 F.lit("\n]")).alias("value"))
    text.repartition("set_id").write.mode("overwrite").partitionBy("set_id").text(folder)


HOST_ROWS = T.StructType([
    T.StructField("set_id", T.IntegerType()),
    T.StructField("entry_pos", T.IntegerType()),
    T.StructField("host", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("ports", T.ArrayType(T.IntegerType())),
])


def read_host_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every host file under ``folder``: set_id (from the file's
    folder), entry_pos (0-based position in the file), host, label, ports."""
    files = spark.read.text(folder, wholetext=True)
    entries = files.select(
        F.col("set_id").cast("int").alias("set_id"),
        F.posexplode(F.from_json("value", "array<array<string>>")).alias("entry_pos", "e"))
    return entries.select(
        "set_id", "entry_pos",
        F.get("e", 0).alias("host"), F.get("e", 1).alias("label"),
        F.from_json(F.get("e", 2), "array<int>").alias("ports"))


def read_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Host files under ``path`` as typed rows in file order (see
    ``read_host_files``)."""
    return read_host_files(spark, path)
