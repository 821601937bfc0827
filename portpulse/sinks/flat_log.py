"""Loading collector results into the flat observation log.

Each load adds its accepted results to the log and the others, with their
reasons, to a quarantine; both become visible together.  A result counts once
by its ``seq``, which is stored with its row.  Loads know their range of
``seq``, so a new one reads only those that its delivery may repeat, and none
for the next free id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portpulse.functions.states import codes_where, is_open_from_code
from portpulse.functions.time import run_timestamp
from portpulse.operators.results import dedupe_results
from portpulse.operators.star import assign_ids
from portpulse.schemas import LOG, RESULTS
from portpulse.sinks.load_store import LoadStore

STORED_LOG = T.StructType([*LOG.fields, T.StructField("source_seq", T.LongType())])
REJECTED = T.StructType([*RESULTS.fields, T.StructField("reasons", T.ArrayType(T.StringType()))])


def log_store(path: str) -> LoadStore:
    """The log (table ``log``) and its quarantine (``rejected``) at ``path``."""
    return LoadStore(path, {"log": STORED_LOG, "rejected": REJECTED}, ids={"log": "id"})


def read_flat_log(spark: SparkSession, path: str) -> DataFrame:
    """The six columns of the stored log; no rows if nothing was loaded."""
    return log_store(path).read(spark, "log").select(*LOG.fieldNames())


def result_rejections():
    """Reasons a result cannot become a log row, in check order."""
    return codes_where(
        (F.col("host").isNull(), "null_host"),
        (F.col("port").isNull(), "null_port"),
        (F.col("run_at").isNull(), "null_run_at"),
        (F.col("result_code").isNull(), "null_code"))


def results_to_log_rows(results: DataFrame, after) -> DataFrame:
    """Accepted results as log rows numbered after ``after`` in seq order."""
    numbered = assign_ids(results, "seq", after, name="id")
    return numbered.select(
        "id", "host", "label", "port", is_open_from_code("result_code").alias("is_open"),
        run_timestamp("run_at").alias("observed_at"), F.col("seq").alias("source_seq"))


def load_flat_log(results: DataFrame, path: str) -> DataFrame:
    """Append delivered results to the log at ``path``; return the log.

    Each seq is loaded once (copies, earlier loads and earlier rejections are
    skipped).  Rows missing host, port, run time or connect code go to the
    quarantine.  Accepted rows get ids after the log's largest id in seq order,
    is_open = (code = 0) and the run time cut to whole seconds.  The log is
    created on first use; a delivery without new results adds nothing.
    """
    spark, store = results.sparkSession, log_store(path)
    span = tuple(results.agg(F.min("seq"), F.max("seq")).first())
    if span[0] is None:
        return read_flat_log(spark, path)
    seen = (store.read(spark, "log", span).select(F.col("source_seq").alias("seq"))
            .unionByName(store.read(spark, "rejected", span).select("seq")).where(F.col("seq").between(*span)))
    fresh = (dedupe_results(results).join(seen, "seq", "left_anti")
             .withColumn("reasons", result_rejections()).persist())
    try:
        accepted = fresh.where(F.size("reasons") == 0)
        low, high = fresh.agg(F.min("seq"), F.max("seq")).first()
        if low is not None:
            last = F.lit(store.largest_id(spark, "log")).cast("long")
            store.add(spark, {"log": results_to_log_rows(accepted, last),
                              "rejected": fresh.where(F.size("reasons") > 0)}, span=(low, high))
    finally:
        fresh.unpersist()
    return read_flat_log(spark, path)


def append_log(results: DataFrame, path: str) -> DataFrame:
    """Create the log at ``path`` if absent and append delivered results, one
    row per probe.  Returns the log."""
    return load_flat_log(results, path)
