"""Availability reports derived from the interval model, label-free.

All of them start from ``instant_transitions``: per pair of consecutive
instants, how many intervals of each type (m x n for ties) and their shared
duration.  No per-row pair is ever materialised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portpulse.operators.intervals import SERIES, TIME, instant_transitions
from portpulse.operators.sequence import number_bucket, scan_series


def _seconds_of(types: Sequence[int]) -> Column:
    weighted = F.col("pairs") * F.col("secs")
    return F.sum(F.when(F.col("interval_type").isin(*types), weighted).otherwise(F.lit(0)))


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole != 0, part.cast("double") / whole)


def _open_closed_changing(transitions: DataFrame, by: Sequence) -> DataFrame:
    return transitions.groupBy(*by).agg(
        _seconds_of([3]).cast("long").alias("open_s"),
        _seconds_of([0]).cast("long").alias("closed_s"),
        _seconds_of([1, 2]).cast("long").alias("changing_s"))


def availability_ratio(log: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Share of observed time each series stayed open.

    open_s: stayed open (type 3); closed_s: stayed closed (type 0);
    changing_s: opened or closed (types 1, 2); availability = open_s over
    their sum, null when the sum is 0.
    """
    t = _open_closed_changing(instant_transitions(log, keys), keys)
    total = F.col("open_s") + F.col("closed_s") + F.col("changing_s")
    return t.withColumn("availability", _share(F.col("open_s"), total))


def daily_availability(log: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Open, closed and changing seconds per series and start date.

    An interval counts wholly on the calendar date of its start, even when it
    crosses midnight.
    """
    t = instant_transitions(log, keys).withColumn("day", F.to_date("start_at"))
    return _open_closed_changing(t, [*keys, "day"])


def transition_matrix(log: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Counts of the four types per series and the chances of failing
    (n2 / (n2 + n3)) and recovering (n1 / (n0 + n1)) between observations."""
    t = instant_transitions(log, keys)
    counts = [F.sum(F.when(F.col("interval_type") == k, F.col("pairs")).otherwise(F.lit(0)))
              .cast("long").alias(f"n{k}") for k in range(4)]
    m = t.groupBy(*keys).agg(*counts)
    return m.select(*keys, "n0", "n1", "n2", "n3",
                    _share(F.col("n2"), F.col("n2") + F.col("n3")).alias("p_fail"),
                    _share(F.col("n1"), F.col("n0") + F.col("n1")).alias("p_recover"))


def flapping_top_k(log: DataFrame, k: int = 20, keys: Sequence[str] = SERIES) -> DataFrame:
    """The k series with the most state changes (ties counted m x n).

    Ordered by changes descending, then the keys ascending; rank 1..k.  The
    top-k is taken with a distributed take-ordered before numbering, so only
    k rows are ever ranked together.
    """
    t = instant_transitions(log, keys).where(F.col("interval_type").isin(1, 2))
    changes = t.groupBy(*keys).agg(F.sum("pairs").cast("long").alias("changes"))
    order = [F.col("changes").desc(), *[F.col(c).asc() for c in keys]]
    top = changes.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *keys, "changes")


def duration_quantiles(log: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                       keys: Sequence[str] = SERIES) -> DataFrame:
    """Interval-length quantiles per transition type, weighted by m x n.

    Durations are whole seconds, so a histogram of (type, seconds) has a size
    bounded by the longest gap, not by the row count.  Its running counts are
    computed with a bucketed scan, and the q-quantile is the duration at rank
    ceil(q x count): an exact answer at the cost of an approximate one.
    """
    hist = (instant_transitions(log, keys)
            .groupBy("interval_type", "secs").agg(F.sum("pairs").alias("w")))
    cum = scan_series(hist, ["interval_type"], "secs", running=[("cum", "sum", "w", True)],
                      bucket=number_bucket("secs", 3600))
    totals = hist.groupBy("interval_type").agg(F.sum("w").cast("long").alias("intervals"))
    j = cum.join(totals, "interval_type")
    picks = []
    for q in quantiles:
        target = F.ceil(F.lit(float(q)) * F.col("intervals"))
        name = "p" + f"{q * 100:g}".replace(".", "_")
        picks.append(F.min(F.when(F.col("cum") >= target, F.col("secs"))).cast("long").alias(name))
    return j.groupBy("interval_type", "intervals").agg(*picks)


def distinct_series_per_day(log: DataFrame, rsd: float = 0.01, time: str = TIME) -> DataFrame:
    """Rows and an estimate of distinct (host, port) per calendar date.

    HyperLogLog sketches merge map-side, so the cost stays one pass whatever
    the number of series; ``rsd`` is the sketch's relative standard deviation.
    """
    return (log.groupBy(F.to_date(time).alias("day"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.approx_count_distinct(F.struct("host", "port"), rsd).cast("double")
                 .alias("series_estimate")))


def hourly_open_profile(log: DataFrame, keys: Sequence[str] = SERIES, time: str = TIME) -> DataFrame:
    """Share of open probes per series and hour of day (wall clock)."""
    g = log.groupBy(*keys, F.hour(time).alias("hour")).agg(
        F.count(F.lit(1)).alias("probes"), F.count_if("is_open").alias("open_probes"))
    return g.withColumn("open_share", F.col("open_probes").cast("double") / F.col("probes"))


def service_availability(log: DataFrame, port_list: DataFrame) -> DataFrame:
    """Open share of probes per well-known service across the fleet.

    The log is reduced to one row per port before the join, so the join
    touches at most one row per distinct port on either side.
    """
    per_port = log.groupBy("port").agg(
        F.count_distinct("host").alias("hosts"),
        F.count(F.lit(1)).alias("probes"),
        F.count_if("is_open").alias("open_probes"))
    j = port_list.join(per_port, "port", "left")
    probes = F.coalesce(F.col("probes"), F.lit(0))
    return j.select(
        "port", "service",
        F.coalesce(F.col("hosts"), F.lit(0)).cast("long").alias("hosts"),
        probes.cast("long").alias("probes"),
        F.coalesce(F.col("open_probes"), F.lit(0)).cast("long").alias("open_probes"),
        _share(F.col("open_probes"), probes).alias("open_share"))


_PAIRS = """
WITH inst AS (
  SELECT host, port, observed_at,
         dense_rank() OVER (PARTITION BY host, port ORDER BY observed_at) AS r
  FROM (SELECT DISTINCT host, port, observed_at FROM probe_log)
), ranked AS (
  SELECT l.*, i.r FROM probe_log l JOIN inst i
    ON l.host = i.host AND l.port = i.port AND l.observed_at = i.observed_at
), pairs AS (
  SELECT a.host, a.port, a.observed_at AS start_at,
         CAST(date_diff('second', a.observed_at, b.observed_at) AS BIGINT) AS secs,
         CAST(a.is_open AS INTEGER) * 2 + CAST(b.is_open AS INTEGER) AS interval_type
  FROM ranked a JOIN ranked b ON a.host = b.host AND a.port = b.port AND b.r = a.r + 1
)
"""

AVAILABILITY_RATIO_SQL = _PAIRS + """
, t AS (
  SELECT host, port,
         CAST(sum(CASE WHEN interval_type = 3 THEN secs ELSE 0 END) AS BIGINT) AS open_s,
         CAST(sum(CASE WHEN interval_type = 0 THEN secs ELSE 0 END) AS BIGINT) AS closed_s,
         CAST(sum(CASE WHEN interval_type IN (1, 2) THEN secs ELSE 0 END) AS BIGINT) AS changing_s
  FROM pairs GROUP BY host, port
)
SELECT host, port, open_s, closed_s, changing_s,
       CASE WHEN open_s + closed_s + changing_s = 0 THEN NULL
            ELSE open_s::DOUBLE / (open_s + closed_s + changing_s) END AS availability
FROM t
"""

DAILY_AVAILABILITY_SQL = _PAIRS + """
SELECT host, port, CAST(start_at AS DATE) AS day,
       CAST(sum(CASE WHEN interval_type = 3 THEN secs ELSE 0 END) AS BIGINT) AS open_s,
       CAST(sum(CASE WHEN interval_type = 0 THEN secs ELSE 0 END) AS BIGINT) AS closed_s,
       CAST(sum(CASE WHEN interval_type IN (1, 2) THEN secs ELSE 0 END) AS BIGINT) AS changing_s
FROM pairs GROUP BY host, port, CAST(start_at AS DATE)
"""

TRANSITION_MATRIX_SQL = _PAIRS + """
, m AS (
  SELECT host, port,
         count(*) FILTER (WHERE interval_type = 0) AS n0,
         count(*) FILTER (WHERE interval_type = 1) AS n1,
         count(*) FILTER (WHERE interval_type = 2) AS n2,
         count(*) FILTER (WHERE interval_type = 3) AS n3
  FROM pairs GROUP BY host, port
)
SELECT host, port, n0::BIGINT AS n0, n1::BIGINT AS n1, n2::BIGINT AS n2, n3::BIGINT AS n3,
       CASE WHEN n2 + n3 = 0 THEN NULL ELSE n2::DOUBLE / (n2 + n3) END AS p_fail,
       CASE WHEN n0 + n1 = 0 THEN NULL ELSE n1::DOUBLE / (n0 + n1) END AS p_recover
FROM m
"""

FLAPPING_TOP_K_SQL = _PAIRS + """
, c AS (
  SELECT host, port, count(*) AS changes FROM pairs WHERE interval_type IN (1, 2)
  GROUP BY host, port
)
SELECT CAST(row_number() OVER (ORDER BY changes DESC, host, port) AS INTEGER) AS rank,
       host, port, changes::BIGINT AS changes
FROM c ORDER BY changes DESC, host, port LIMIT 20
"""

DURATION_QUANTILES_SQL = _PAIRS + """
, r AS (
  SELECT interval_type, secs,
         row_number() OVER (PARTITION BY interval_type ORDER BY secs) AS rn,
         count(*) OVER (PARTITION BY interval_type) AS cnt
  FROM pairs
)
SELECT interval_type, cnt::BIGINT AS intervals,
       min(secs) FILTER (WHERE rn >= ceil(0.5 * cnt))::BIGINT AS p50,
       min(secs) FILTER (WHERE rn >= ceil(0.9 * cnt))::BIGINT AS p90,
       min(secs) FILTER (WHERE rn >= ceil(0.99 * cnt))::BIGINT AS p99
FROM r GROUP BY interval_type, cnt
"""

HOURLY_OPEN_PROFILE_SQL = """
SELECT host, port, CAST(hour(observed_at) AS INTEGER) AS hour, count(*)::BIGINT AS probes,
       count(*) FILTER (WHERE is_open)::BIGINT AS open_probes,
       (count(*) FILTER (WHERE is_open))::DOUBLE / count(*) AS open_share
FROM probe_log GROUP BY host, port, hour(observed_at)
"""

SERVICE_AVAILABILITY_SQL = """
SELECT p.port, p.service, count(DISTINCT l.host)::BIGINT AS hosts, count(l.port)::BIGINT AS probes,
       count(*) FILTER (WHERE l.is_open)::BIGINT AS open_probes,
       CASE WHEN count(l.port) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE l.is_open))::DOUBLE / count(l.port) END AS open_share
FROM port_list p LEFT JOIN probe_log l ON l.port = p.port
GROUP BY p.port, p.service
"""
