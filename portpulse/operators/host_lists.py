"""Care of the collectors' host lists: repair, and an even split among collectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portpulse.functions.states import valid_port
from portpulse.operators.results import scan_elapsed
from portpulse.operators.sequence import scan_series

#: Seconds a collector waits for a port that does not answer.
TIMEOUT_S = 10
#: Hosts are summed up in so many groups, each in a task.
GROUPS = 1024


def _ports(inventory: DataFrame) -> DataFrame:
    """Every listed port with its place; null lists count as empty."""
    return inventory.select("set_id", "host", "pos", F.posexplode("ports").alias("place", "port"))


def repaired_lists(inventory: DataFrame) -> DataFrame:
    """One entry for each set and host, with each possible port once.

    The entry keeps the smallest ``pos`` and the label there, and its ports are in
    order of first appearance.  A host without possible ports keeps an empty list.
    """
    heads = inventory.groupBy("set_id", "host").agg(F.min("pos").alias("pos"), F.min_by("label", "pos").alias("label"))
    ports = (_ports(inventory).where(valid_port("port")).groupBy("set_id", "host", "port")
             .agg(F.min(F.struct("pos", "place")).alias("first"))
             .groupBy("set_id", "host").agg(F.array_sort(F.collect_list(F.struct("first", "port"))).alias("p")))
    return heads.join(ports, ["set_id", "host"], "left").select(
        "pos", "set_id", "host", "label",
        F.coalesce(F.col("p.port"), F.array().cast("array<int>")).alias("ports"))


def dropped_entries(inventory: DataFrame) -> DataFrame:
    """What ``repaired_lists`` leaves out: set_id, host, pos, place, port and reason.

    Reasons are repeated_host for an entry (place and port are null), and
    null_port, bad_port and repeated_port for a port.
    """
    first = inventory.groupBy("set_id", "host").agg(F.min("pos").alias("first"))
    entries = (inventory.join(first, ["set_id", "host"]).where("pos > first")
               .select("set_id", "host", "pos", F.lit(None).cast("int").alias("place"),
                       F.lit(None).cast("int").alias("port"), F.lit("repeated_host").alias("reason")))
    ports = _ports(inventory)
    first = ports.groupBy("set_id", "host", "port").agg(F.min(F.struct("pos", "place")).alias("first"))
    reason = (F.when(F.col("port").isNull(), "null_port").when(~valid_port("port"), "bad_port")
              .when(F.struct("pos", "place") > F.col("first"), "repeated_port"))
    ports = (ports.join(first, ["set_id", "host", "port"], "left").withColumn("reason", reason)
             .where("reason is not null").select(*entries.columns))
    return entries.unionByName(ports)


def probe_seconds(inventory: DataFrame, results: DataFrame) -> DataFrame:
    """Expected seconds to probe each listed host once.

    The mean of its earlier runs or, without any, the timeout for each port.
    """
    hosts = inventory.select("host").distinct()
    ports = (_ports(inventory).where(valid_port("port")).select("host", "port").distinct()
             .groupBy("host").agg(F.count("*").alias("ports")))
    spent = (scan_elapsed(results).where("elapsed_us is not null").groupBy("host")
             .agg((F.avg(F.greatest("elapsed_us", F.lit(0))) / 1e6).alias("mean")))
    guess = F.coalesce("ports", F.lit(0)) * F.lit(float(TIMEOUT_S))
    return hosts.join(ports, "host", "left").join(spent, "host", "left").select(
        "host", F.coalesce("mean", guess).alias("seconds"))


def balanced_collectors(hosts: DataFrame, collectors: int = 8) -> DataFrame:
    """Deal hosts out so that no collector gets more than its share of ``seconds`` and one host.

    All hosts stand in one row, each as long as its seconds; the row is cut into
    equal pieces and a host belongs to the piece in which it begins.
    """
    placed = hosts.withColumn("place", F.struct(F.pmod(F.xxhash64("host"), F.lit(GROUPS)).alias("group"), "host"))
    summed = scan_series(placed, [], "place", running=[("before", "sum", "seconds", False)], bucket=F.col("place.group"))
    piece = F.floor(F.col("before") * collectors / F.nullif(hosts.select(F.sum("seconds")).scalar(), F.lit(0.0)))
    number = F.least(F.lit(collectors), F.coalesce(piece, F.lit(0)) + 1)
    return summed.select("host", number.cast("int").alias("collector"), "seconds")


# Expected results (DuckDB).
HOST_LIST_REPAIR_SQL = """
WITH p AS (
  SELECT set_id, host, pos, unnest(ports) AS port, generate_subscripts(ports, 1) AS place FROM inventory
), firsts AS (
  SELECT DISTINCT ON (set_id, host, port) * FROM p WHERE port BETWEEN 1 AND 65535 ORDER BY set_id, host, port, pos, place
)
SELECT DISTINCT ON (set_id, host) pos, set_id, host, label,
       coalesce((SELECT list(port ORDER BY f.pos, f.place) FROM firsts f WHERE f.set_id = i.set_id AND f.host = i.host),
                []::INTEGER[]) AS ports
FROM inventory i ORDER BY set_id, host, pos
"""

PROBE_SECONDS_SQL = """
WITH e AS (
  SELECT host, epoch_us(max(finished_at)) - epoch_us(min(started_at)) AS us FROM probe_results GROUP BY set_id, run_at, host
), p AS (
  SELECT host, count(DISTINCT port) FILTER (WHERE port BETWEEN 1 AND 65535) AS n
  FROM (SELECT host, unnest(ports) AS port FROM inventory) GROUP BY host
)
SELECT DISTINCT host, coalesce((SELECT avg(greatest(us, 0)) / 1e6 FROM e WHERE e.host = i.host AND us IS NOT NULL),
                               10.0 * coalesce((SELECT n FROM p WHERE p.host = i.host), 0)) AS seconds
FROM inventory i
"""
