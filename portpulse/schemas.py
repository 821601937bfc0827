"""Explicit schemas of every table the library reads or writes.

Reading with a fixed schema avoids inference, keeps the column order stable
and lets the Parquet reader prune to the columns a query uses.
"""

from pyspark.sql import types as T

LOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("host", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("port", T.IntegerType()),
    T.StructField("is_open", T.BooleanType()),
    T.StructField("observed_at", T.TimestampNTZType()),
])

RESULTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("set_id", T.IntegerType()),
    T.StructField("run_at", T.TimestampNTZType()),
    T.StructField("host", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("port", T.IntegerType()),
    T.StructField("result_code", T.IntegerType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("finished_at", T.TimestampNTZType()),
])

INVENTORY = T.StructType([
    T.StructField("pos", T.LongType()),
    T.StructField("set_id", T.IntegerType()),
    T.StructField("host", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("ports", T.ArrayType(T.IntegerType())),
])

PORT_LIST = T.StructType([
    T.StructField("port", T.IntegerType()),
    T.StructField("service", T.StringType()),
])

NODES = T.StructType([
    T.StructField("node_id", T.LongType()),
    T.StructField("host", T.StringType()),
    T.StructField("label", T.StringType()),
])

RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("set_id", T.IntegerType()),
    T.StructField("run_at", T.TimestampNTZType()),
])

FACTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("node_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("port", T.IntegerType()),
    T.StructField("is_open", T.BooleanType()),
])

LOG_DUMP = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("host", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("port", T.IntegerType()),
    T.StructField("is_open", T.IntegerType()),
    T.StructField("at_date", T.StringType()),
])

TABLES = {
    "probe_log": LOG,
    "probe_results": RESULTS,
    "inventory": INVENTORY,
    "port_list": PORT_LIST,
    "nodes": NODES,
    "runs": RUNS,
    "facts": FACTS,
    "log_dump": LOG_DUMP,
}
