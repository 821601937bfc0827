"""Device freezes: stretches in which a whole host stopped answering.

A host has an instant at each distinct observation time, over all its ports.
An instant is closed if every row at it is closed, and wide if its rows cover
two or more distinct ports.  A freeze is a maximal run of consecutive closed
instants of which at least one is wide: a single closed port says too little
about the device.

Rows shrink to instants in an aggregation that combines map-side, and
``scan_series`` finds the runs, so no host's history is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portpulse.functions.time import duration_exact, micros_between
from portpulse.operators.sequence import number_bucket, scan_series

#: Runs with fewer probes say nothing about the network as a whole.
MIN_PROBES = 10
#: Distinct values that are ranked together in one task.
RANK_RANGE = 1 << 20


def freezes(log: DataFrame, time: str = "observed_at") -> DataFrame:
    """One row per freeze of a host, from rows with host, port, is_open and ``time``.

    Columns: host, frozen_at and last_closed_at (first and last closed
    instant), freeze_instants (how many of them are wide) and answered_at, the
    host's next instant, null if none follows.
    """
    # One number holds both facts, so the scan needs the same columns of all its
    # inputs and Spark makes the instants once.
    wide = F.coalesce((F.min("port") < F.max("port")).cast("int"), F.lit(0))
    inst = log.groupBy("host", time).agg((2 * F.max("is_open").cast("int") + wide).alias("_state")).select(
        "host", time, F.floor(F.col("_state") / 2).cast("int").alias("up"), (F.col("_state") % 2).alias("wide"))
    scanned = scan_series(inst, ["host"], time, lead=[time], running=[("ups", "sum", "up", True)])
    # Closed instants with equally many answered ones before them follow each other.
    return (scanned.where("up = 0").groupBy("host", "ups")
            .agg(F.min(time).alias("frozen_at"), F.max(time).alias("last_closed_at"),
                 F.sum("wide").alias("freeze_instants"),
                 F.max_by(f"next_{time}", time).alias("answered_at"))
            .where("freeze_instants > 0").drop("ups"))


def freeze_episodes(log: DataFrame) -> DataFrame:
    """Each freeze with its start, the time the host answered again and the
    whole seconds between them (both null while it lasts)."""
    return freezes(log).select("host", "frozen_at", "freeze_instants", "answered_at",
                               duration_exact("frozen_at", "answered_at").alias("frozen_s"))


def uptime_spells(log: DataFrame) -> DataFrame:
    """How long each host ran after a freeze: host, started_at, ended_at, refrozen.

    A spell starts when the host answers again and ends with its next freeze or,
    unfinished, at its last instant.  The time before the first freeze is no spell.
    """
    found = scan_series(freezes(log), ["host"], "frozen_at", lead=["frozen_at"]).where("answered_at is not null")
    last = log.groupBy("host").agg(F.max("observed_at").alias("_last"))
    return found.join(last, "host").select(
        "host", F.col("answered_at").alias("started_at"),
        F.coalesce("next_frozen_at", "_last").alias("ended_at"),
        F.col("next_frozen_at").isNotNull().alias("refrozen"))


def uptime_survival(log: DataFrame) -> DataFrame:
    """Product-limit estimate of how long hosts run before they freeze again.

    One row per whole number of hours after which a host froze again: at_risk
    spells lasted that long or longer, refrozen of them ended there, and
    survival is the estimated share of spells that outlast that hour.
    Unfinished spells count as long as they were observed.
    """
    hours = F.floor(micros_between("started_at", "ended_at") / F.lit(3_600_000_000)).cast("long")
    lengths = (uptime_spells(log).groupBy(hours.alias("hours"))
               .agg(F.count("*").alias("spells"), F.count_if("refrozen").alias("refrozen")))
    # One row per hour of the covered time span at most, so one task can order them.
    by_length = Window.orderBy("hours")
    at_risk = F.sum("spells").over(by_length.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    ended = lengths.withColumn("at_risk", at_risk).where("refrozen > 0")
    return ended.select("hours", "at_risk", "refrozen",
                        F.product(1 - F.col("refrozen") / F.col("at_risk")).over(by_length).alias("survival"))


def competition_rank(df: DataFrame, value: str) -> DataFrame:
    """Add ``rank`` = 1 + the number of rows with a greater whole number ``value``.

    Rows with one value share a rank.  Values are counted before they are
    ordered, and ordered in ranges of ``RANK_RANGE`` values, each in a task.
    """
    counts = df.groupBy(value).count().withColumn("_falling", -F.col(value))
    ranked = scan_series(counts, [], "_falling", running=[("_greater", "sum", "count", False)],
                         bucket=number_bucket("_falling", RANK_RANGE))
    return (df.join(ranked.select(value, "_greater"), value)
            .withColumn("rank", (F.col("_greater") + 1).cast("long")).drop("_greater"))


def without_network_trouble(probes: DataFrame, min_probes: int = MIN_PROBES) -> DataFrame:
    """``probes`` without the runs of ``min_probes`` or more of which at least half were closed.

    ``probes`` holds counted rows: run_id, n probes and n_closed of them.
    """
    trouble = (probes.groupBy("run_id").agg(F.sum("n").alias("n"), F.sum("n_closed").alias("n_closed"))
               .where((F.col("n") >= min_probes) & (2 * F.col("n_closed") >= F.col("n"))))
    return probes.join(trouble.select("run_id"), "run_id", "left_anti")


def faulty_devices(facts: DataFrame, nodes: DataFrame, runs: DataFrame) -> DataFrame:
    """Hosts that froze, those frozen longest first in ``rank``.

    Facts without a visible run or node don't count, nor do runs that met
    network trouble.  A host registered twice is one host, with the label of its
    smallest node.  A freeze lasts until the host's next instant or, without
    one, to its last; ``frozen_now`` tells that none follows the latest freeze.
    """
    counted = facts.groupBy("run_id", "node_id", "port", "is_open").agg(F.count("*").alias("n"))
    probes = (counted.join(nodes.select("node_id", "host"), "node_id")
              .join(runs.select("run_id", "run_at"), "run_id")
              .withColumn("n_closed", F.when(F.col("is_open"), 0).otherwise(F.col("n"))))
    found = freezes(without_network_trouble(probes), "run_at")
    found = found.withColumn("_s", duration_exact("frozen_at", F.coalesce("answered_at", "last_closed_at")))
    devices = found.groupBy("host").agg(
        F.count("*").alias("freezes"), F.sum("_s").alias("frozen_s"), F.max("_s").alias("longest_s"),
        F.max("frozen_at").alias("last_frozen_at"),
        F.max_by(F.col("answered_at").isNull(), "frozen_at").alias("frozen_now"))
    labels = nodes.groupBy("host").agg(F.min_by("label", "node_id").alias("label"))
    return competition_rank(devices, "frozen_s").join(labels, "host").select(
        "rank", "host", "label", "freezes", "frozen_s", "longest_s", "last_frozen_at", "frozen_now")


# Expected results (DuckDB): runs of equal state by the difference of two row numbers.
_FREEZES_SQL = """
inst AS (
  SELECT host, seen_at, bool_and(NOT is_open) AS closed, count(DISTINCT port) >= 2 AS wide
  FROM probes GROUP BY host, seen_at
), numbered AS (
  SELECT *, lead(seen_at) OVER w AS next_at, max(seen_at) OVER (PARTITION BY host) AS last_at,
         row_number() OVER w - row_number() OVER (PARTITION BY host, closed ORDER BY seen_at) AS run
  FROM inst WINDOW w AS (PARTITION BY host ORDER BY seen_at)
), frozen AS (
  SELECT host, min(seen_at) AS frozen_at, max(seen_at) AS closed_to, count(*) FILTER (WHERE wide) AS freeze_instants,
         arg_max(coalesce(next_at, TIMESTAMP '9999-01-01'), seen_at) AS next_at, any_value(last_at) AS last_at
  FROM numbered WHERE closed GROUP BY host, run HAVING bool_or(wide)
), freezes AS (
  SELECT * REPLACE (nullif(next_at, TIMESTAMP '9999-01-01') AS next_at) FROM frozen
)
"""

_LOG_FREEZES_SQL = "WITH probes AS (SELECT host, port, is_open, observed_at AS seen_at FROM probe_log), " + _FREEZES_SQL

FREEZE_EPISODES_SQL = _LOG_FREEZES_SQL + """
SELECT host, frozen_at, freeze_instants, next_at AS answered_at,
       (epoch_us(next_at) - epoch_us(frozen_at)) // 1000000 AS frozen_s
FROM freezes
"""

UPTIME_SURVIVAL_SQL = _LOG_FREEZES_SQL + """
, following AS (
  SELECT *, lead(frozen_at) OVER (PARTITION BY host ORDER BY frozen_at) AS refrozen_at FROM freezes
), spells AS (
  SELECT (epoch_us(coalesce(refrozen_at, last_at)) - epoch_us(next_at)) // 3600000000 AS hours,
         refrozen_at IS NOT NULL AS refrozen
  FROM following WHERE next_at IS NOT NULL
), ended AS (
  SELECT hours, (SELECT count(*) FROM spells s WHERE s.hours >= e.hours) AS at_risk, count(*) AS refrozen
  FROM spells e WHERE refrozen GROUP BY hours
)
SELECT hours, at_risk, refrozen, product(1 - refrozen / at_risk) OVER (ORDER BY hours) AS survival
FROM ended
"""

FAULTY_DEVICES_SQL = """
WITH seen AS (
  SELECT n.host, f.port, f.is_open, r.run_at AS seen_at, count(*) OVER w AS probes,
         count(*) FILTER (WHERE NOT is_open) OVER w AS closed
  FROM facts f JOIN nodes n USING (node_id) JOIN runs r USING (run_id) WINDOW w AS (PARTITION BY f.run_id)
), probes AS (
  SELECT * FROM seen WHERE NOT (probes >= 10 AND 2 * closed >= probes)
), """ + _FREEZES_SQL + """
, devices AS (
  SELECT host, count(*) AS freezes,
         sum(date_diff('second', frozen_at, coalesce(next_at, closed_to)))::BIGINT AS frozen_s,
         max(date_diff('second', frozen_at, coalesce(next_at, closed_to))) AS longest_s,
         max(frozen_at) AS last_frozen_at, bool_or(next_at IS NULL) AS frozen_now
  FROM freezes GROUP BY host
)
SELECT rank() OVER (ORDER BY frozen_s DESC) AS rank, host,
       (SELECT label FROM nodes n WHERE n.host = d.host ORDER BY node_id LIMIT 1) AS label,
       freezes, frozen_s, longest_s, last_frozen_at, frozen_now
FROM devices d
"""
