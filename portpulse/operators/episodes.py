"""Per-series state history: outages, gaps, current status, first openings.

An instant of a series is *down* when every row at it is closed.  Outage
episodes are maximal runs of consecutive down instants.  They are found
without sorting a series in one task: a bucketed running count of up
instants gives every down instant the number of up instants before it, and
down instants sharing that number (and series) form one episode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portpulse.functions.time import duration_exact, micros_between
from portpulse.operators.intervals import SERIES, TIME, instants, linked_instants
from portpulse.operators.sequence import dealt, scan_series


def outage_episodes(log: DataFrame, keys: Sequence[str] = SERIES, time: str = TIME) -> DataFrame:
    """One row per outage: down_at, down_instants, restored_at, outage_s.

    restored_at is the series' next up instant (null while still down) and
    outage_s the whole seconds from down_at to it.
    """
    inst = instants(log, keys, time).withColumn("up", (F.col("n_open") > 0).cast("int"))
    scanned = scan_series(inst, keys, time, lead=[time], running=[("ups", "sum", "up", True)])
    down = scanned.where(F.col("up") == 0)
    ep = down.groupBy(*keys, "ups").agg(
        F.min(time).alias("down_at"),
        F.count(F.lit(1)).alias("down_instants"),
        F.max_by(F.col(f"next_{time}"), F.col(time)).alias("restored_at"))
    return ep.select(*keys, "down_at", "down_instants", "restored_at",
                     duration_exact("down_at", "restored_at").alias("outage_s"))


def mtbf_mttr(log: DataFrame, keys: Sequence[str] = SERIES, time: str = TIME) -> DataFrame:
    """Failures, mean time to repair and mean time between failures.

    mttr_s averages outage_s of restored episodes; mtbf_s is the mean gap
    between consecutive episode starts, which telescopes to (last start -
    first start) / (failures - 1), so no per-series ordering is needed.
    """
    ep = outage_episodes(log, keys, time)
    g = ep.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("failures"),
        F.avg("outage_s").alias("mttr_s"),
        F.min("down_at").alias("_first"), F.max("down_at").alias("_last"))
    mtbf = F.when(F.col("failures") >= 2,
                  duration_exact("_first", "_last").cast("double") / (F.col("failures") - 1))
    return g.select(*keys, "failures", "mttr_s", mtbf.alias("mtbf_s"))


def long_gaps(log: DataFrame, min_gap_s: int = 21600, keys: Sequence[str] = SERIES,
              time: str = TIME) -> DataFrame:
    """Consecutive distinct observation times more than ``min_gap_s`` apart."""
    links = linked_instants(log, keys, time, with_counts=False)
    gaps = links.select(*keys, F.col(time).alias("gap_start"), F.col(f"next_{time}").alias("gap_end"),
                        duration_exact(time, f"next_{time}").alias("gap_s"))
    return gaps.where(micros_between("gap_start", "gap_end") > min_gap_s * 1_000_000)


def current_status(log: DataFrame, keys: Sequence[str] = SERIES, time: str = TIME) -> DataFrame:
    """Latest instant of every series, its row count and agreed state.

    is_open is true if all rows there are open, false if all closed, null if
    they disagree.  Ordering is by observation time, never by arrival.
    """
    last = instants(log, keys, time).groupBy(*keys).agg(
        F.max_by(F.struct(time, "n_open", "n_closed"), F.col(time)).alias("s"))
    n_open, n_closed = F.col("s.n_open"), F.col("s.n_closed")
    return last.select(
        *keys, F.col(f"s.{time}").alias("last_seen"), (n_open + n_closed).alias("rows_at_last"),
        F.when(n_closed == 0, F.lit(True)).when(n_open == 0, F.lit(False)).alias("is_open"))


def stale_series(log: DataFrame, silent_s: int = 86400, keys: Sequence[str] = SERIES,
                 time: str = TIME) -> DataFrame:
    """Series whose last observation is more than ``silent_s`` before the
    newest observation of the whole log."""
    newest = log.select(F.max(time)).scalar()
    last = log.groupBy(*keys).agg(F.max(time).alias("last_seen"))
    silent = last.where(micros_between("last_seen", newest) > silent_s * 1_000_000)
    return silent.select(*keys, "last_seen", duration_exact("last_seen", newest).alias("silent_s"))


def newly_opened_ports(log: DataFrame, keys: Sequence[str] = SERIES, time: str = TIME) -> DataFrame:
    """Series closed from their first observation that opened later.

    first_open_at is the earliest open row; every earlier row is closed by
    definition, so the test is first_open_at > first_seen.
    """
    g = log.groupBy(*keys).agg(
        F.min(time).alias("first_seen"),
        F.min(F.when(F.col("is_open"), F.col(time))).alias("first_open_at"))
    return g.where(F.col("first_open_at") > F.col("first_seen"))


def host_freeze_instants(log: DataFrame, min_ports: int = 2, time: str = TIME) -> DataFrame:
    """(host, time) groups covering at least ``min_ports`` distinct ports
    with every row closed: a whole device not answering."""
    g = dealt(log.select("host", time, "port", "is_open"), "host", time).groupBy("host", time).agg(
        F.count_distinct("port").alias("ports"), F.count_if("is_open").alias("_open"))
    return (g.where((F.col("ports") >= min_ports) & (F.col("_open") == 0))
            .select("host", time, F.col("ports").cast("int").alias("ports")))


def label_history(log: DataFrame, time: str = TIME) -> DataFrame:
    """Every (host, label) with first and last sighting and row count."""
    return log.groupBy("host", "label").agg(
        F.min(time).alias("first_seen"), F.max(time).alias("last_seen"),
        F.count(F.lit(1)).alias("row_count"))


def host_history(log: DataFrame, host: str) -> DataFrame:
    """All rows of one host, compared exactly (no trimming or case folding).

    The equality filter is pushed into the Parquet scan.
    """
    return log.where(F.col("host") == F.lit(host))


_INST = """
WITH inst AS (
  SELECT host, port, observed_at, bool_and(NOT is_open) AS down
  FROM probe_log GROUP BY host, port, observed_at
)
"""

OUTAGE_EPISODES_SQL = _INST + """
, f AS (
  SELECT *, lag(down) OVER (PARTITION BY host, port ORDER BY observed_at) AS prev_down FROM inst
), st AS (
  SELECT host, port, observed_at AS down_at FROM f WHERE down AND coalesce(prev_down, false) = false
), e AS (
  SELECT st.*, (SELECT min(u.observed_at) FROM inst u
                WHERE u.host = st.host AND u.port = st.port AND NOT u.down
                  AND u.observed_at > st.down_at) AS restored_at
  FROM st
)
SELECT host, port, down_at,
       (SELECT count(*) FROM inst d WHERE d.host = e.host AND d.port = e.port AND d.down
          AND d.observed_at >= e.down_at
          AND (e.restored_at IS NULL OR d.observed_at < e.restored_at))::BIGINT AS down_instants,
       restored_at, CAST(date_diff('second', down_at, restored_at) AS BIGINT) AS outage_s
FROM e
"""

MTBF_MTTR_SQL = """
WITH ep AS (""" + OUTAGE_EPISODES_SQL + """
), g AS (
  SELECT *, date_diff('second', down_at,
                      lead(down_at) OVER (PARTITION BY host, port ORDER BY down_at)) AS to_next
  FROM ep
)
SELECT host, port, count(*)::BIGINT AS failures, avg(outage_s) AS mttr_s,
       avg(to_next)::DOUBLE AS mtbf_s
FROM g GROUP BY host, port
"""

LONG_GAPS_SQL = """
WITH d AS (SELECT DISTINCT host, port, observed_at FROM probe_log),
n AS (SELECT host, port, observed_at AS gap_start,
             lead(observed_at) OVER (PARTITION BY host, port ORDER BY observed_at) AS gap_end FROM d)
SELECT host, port, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_s
FROM n WHERE epoch_us(gap_end) - epoch_us(gap_start) > 21600000000
"""

CURRENT_STATUS_SQL = """
WITH last AS (SELECT host, port, max(observed_at) AS last_seen FROM probe_log GROUP BY host, port)
SELECT l.host, l.port, l.last_seen, count(*)::BIGINT AS rows_at_last,
       CASE WHEN bool_and(p.is_open) THEN true WHEN bool_and(NOT p.is_open) THEN false END AS is_open
FROM last l JOIN probe_log p
  ON p.host = l.host AND p.port = l.port AND p.observed_at = l.last_seen
GROUP BY l.host, l.port, l.last_seen
"""

STALE_SERIES_SQL = """
SELECT host, port, max(observed_at) AS last_seen,
       CAST(date_diff('second', max(observed_at), (SELECT max(observed_at) FROM probe_log)) AS BIGINT)
         AS silent_s
FROM probe_log GROUP BY host, port
HAVING epoch_us((SELECT max(observed_at) FROM probe_log)) - epoch_us(max(observed_at)) > 86400000000
"""

NEWLY_OPENED_PORTS_SQL = """
SELECT host, port, min(observed_at) AS first_seen,
       min(observed_at) FILTER (WHERE is_open) AS first_open_at
FROM probe_log GROUP BY host, port
HAVING min(observed_at) FILTER (WHERE is_open) > min(observed_at)
"""

HOST_FREEZE_INSTANTS_SQL = """
SELECT host, observed_at, CAST(count(DISTINCT port) AS INTEGER) AS ports
FROM probe_log GROUP BY host, observed_at
HAVING count(DISTINCT port) >= 2 AND bool_and(NOT is_open)
"""

LABEL_HISTORY_SQL = """
SELECT host, label, min(observed_at) AS first_seen, max(observed_at) AS last_seen,
       count(*)::BIGINT AS row_count
FROM probe_log GROUP BY host, label
"""

HOST_HISTORY_SQL = """
SELECT id, host, label, port, is_open, observed_at FROM probe_log
WHERE host = 'gw-core.campus.example'
"""
