"""Probe targets from the collectors' host lists, and coverage checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portpulse.functions.states import port_range, valid_port

INVENTORY_COLS = ("pos", "set_id", "host", "label")


def expand_targets(inventory: DataFrame) -> DataFrame:
    """One row per element of each entry's own port list (port_pos is its
    0-based position); an empty list gives no row, repeats and out-of-range
    ports are kept."""
    return inventory.select(*INVENTORY_COLS, F.posexplode("ports").alias("port_pos", "port"))


def cross_targets(inventory: DataFrame, port_list: DataFrame) -> DataFrame:
    """Every entry with every port of a shared port list (own ports ignored).

    The shared list holds at most 65,536 distinct port numbers.  They are
    attached with their counts as one array value from a scalar subquery and
    exploded per entry: no join, and a size bound that holds at any scale.
    A port listed twice gives two rows.
    """
    counted = port_list.groupBy("port").agg(F.count("*").cast("int").alias("n"))
    ports = counted.select(F.sort_array(F.collect_list(F.struct("port", "n")))).scalar()
    return (inventory.select(*INVENTORY_COLS, F.inline(ports))
            .select(*INVENTORY_COLS, F.explode(F.array_repeat("port", F.col("n"))).alias("port")))


def port_sweep_targets(inventory: DataFrame, lo: int = 1, hi: int = 1024) -> DataFrame:
    """Every entry with every port lo..hi inclusive (own ports ignored)."""
    return inventory.select(*INVENTORY_COLS, F.explode(port_range(lo, hi)).alias("port"))


def configured_targets(inventory: DataFrame) -> DataFrame:
    """Distinct (set_id, host, port) of the host lists, valid ports only."""
    t = inventory.select("set_id", "host", F.explode("ports").alias("port"))
    return t.where(valid_port("port")).distinct()


def run_coverage(results: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per run (set_id, run_at): expected targets of its set, how many of
    them were probed, missed, and how many probed targets were not expected.
    Repeated deliveries count once."""
    expected = configured_targets(inventory)
    per_set = expected.groupBy("set_id").agg(F.count(F.lit(1)).alias("expected"))
    probed = results.select("set_id", "run_at", "host", "port").distinct()
    flagged = probed.join(expected.withColumn("_exp", F.lit(True)), ["set_id", "host", "port"], "left")
    per_run = flagged.groupBy("set_id", "run_at").agg(
        F.count_if(F.col("_exp").isNotNull()).alias("observed"),
        F.count_if(F.col("_exp").isNull()).alias("extra"))
    j = per_run.join(per_set, "set_id", "left")
    exp = F.coalesce(F.col("expected"), F.lit(0)).cast("long")
    return j.select("set_id", "run_at", exp.alias("expected"), "observed",
                    (exp - F.col("observed")).alias("missing"), "extra")


def inventory_drift(inventory: DataFrame, results: DataFrame) -> DataFrame:
    """Targets configured but never probed, or probed but not configured."""
    conf = configured_targets(inventory).withColumn("configured", F.lit(True))
    probed = results.select("set_id", "host", "port").distinct().withColumn("probed", F.lit(True))
    j = conf.join(probed, ["set_id", "host", "port"], "full_outer")
    return (j.select("set_id", "host", "port",
                     F.coalesce("configured", F.lit(False)).alias("configured"),
                     F.coalesce("probed", F.lit(False)).alias("probed"))
            .where(F.col("configured") != F.col("probed")))


EXPAND_TARGETS_SQL = """
SELECT pos, set_id, host, label, CAST(i - 1 AS INTEGER) AS port_pos, ports[i] AS port
FROM inventory, range(1, len(ports) + 1) AS r(i)
"""

CROSS_TARGETS_SQL = """
SELECT i.pos, i.set_id, i.host, i.label, p.port FROM inventory i, port_list p
"""

PORT_SWEEP_TARGETS_SQL = """
SELECT i.pos, i.set_id, i.host, i.label, CAST(r.port AS INTEGER) AS port
FROM inventory i, range(1, 1025) AS r(port)
"""

_CONFIGURED = """
conf AS (
  SELECT DISTINCT set_id, host, port FROM (SELECT set_id, host, unnest(ports) AS port FROM inventory)
  WHERE port BETWEEN 1 AND 65535
)
"""

RUN_COVERAGE_SQL = "WITH " + _CONFIGURED + """
, per_set AS (SELECT set_id, count(*) AS expected FROM conf GROUP BY set_id),
probed AS (SELECT DISTINCT set_id, run_at, host, port FROM probe_results),
g AS (
  SELECT p.set_id, p.run_at,
         count(*) FILTER (WHERE c.host IS NOT NULL) AS observed,
         count(*) FILTER (WHERE c.host IS NULL) AS extra
  FROM probed p LEFT JOIN conf c ON c.set_id = p.set_id AND c.host = p.host AND c.port = p.port
  GROUP BY p.set_id, p.run_at
)
SELECT g.set_id, g.run_at, coalesce(s.expected, 0)::BIGINT AS expected, g.observed::BIGINT AS observed,
       (coalesce(s.expected, 0) - g.observed)::BIGINT AS missing, g.extra::BIGINT AS extra
FROM g LEFT JOIN per_set s ON s.set_id = g.set_id
"""

INVENTORY_DRIFT_SQL = "WITH " + _CONFIGURED + """
, probed AS (SELECT DISTINCT set_id, host, port FROM probe_results)
SELECT set_id, host, port, true AS configured, false AS probed FROM conf
WHERE (set_id, host, port) NOT IN (SELECT (set_id, host, port) FROM probed)
UNION ALL
SELECT set_id, host, port, false, true FROM probed
WHERE (set_id, host, port) NOT IN (SELECT (set_id, host, port) FROM conf)
"""
