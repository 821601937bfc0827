"""Consecutive-observation intervals of probe series.

Within a series (by default one (host, port); exact strings) an *instant* is
a distinct observation time.  Every row at an instant pairs with every row at
the series' next later instant, however far away: m rows followed by n rows
give m x n intervals, rows of one instant never pair, and the last instant
starts none.  A row-level ``lead`` is therefore wrong as soon as a series has
ties.

Plan shape: rows are first reduced to instants (an aggregation that combines
map-side), instants are linked to their successor with ``scan_series`` (no
series is sorted in one task), and only then are rows joined to the links.
Totals never materialise the m x n pairs: they weight each (start group,
next instant) by the pair count instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portpulse.functions.states import transition_type
from portpulse.functions.time import duration, wall_micros
from portpulse.operators.sequence import dealt, scan_series, time_bucket

SERIES = ("host", "port")
TIME = "observed_at"


def instants(log: DataFrame, keys: Sequence[str] = SERIES, time: str = TIME) -> DataFrame:
    """One row per (series, instant) with the count of open and closed rows."""
    return log.groupBy(*keys, time).agg(
        F.count_if(F.col("is_open")).alias("n_open"),
        F.count_if(~F.col("is_open")).alias("n_closed"))


def linked_instants(log: DataFrame, keys: Sequence[str] = SERIES, time: str = TIME,
                    with_counts: bool = True) -> DataFrame:
    """Instants that have a successor, with ``next_<time>`` and, when asked,
    the successor's ``next_n_open`` / ``next_n_closed``."""
    lead = ["n_open", "n_closed"] if with_counts else [time]
    linked = scan_series(instants(log, keys, time), keys, time, lead=lead)
    return linked.where(F.col(f"next_{time}").isNotNull())


def _linked_rows(log: DataFrame, keys: Sequence[str], time: str, cols: Sequence[str]) -> DataFrame:
    """Instants that have a successor, with the rows of both as arrays ``rows``
    and ``next_rows`` of ``cols``.

    Rows that share an instant travel together, so the log is read and shuffled
    once.  All of them pair with all rows of the next instant, so the arrays are
    small next to the result.
    """
    rows = F.collect_list(F.struct(*cols)).alias("rows")
    return scan_series(log, keys, time, lead=["rows"], gather=rows).where(F.col(f"next_{time}").isNotNull())


def next_observation_time(log: DataFrame, keys: Sequence[str] = SERIES,
                          time: str = TIME) -> DataFrame:
    """Each row's next strictly later observation time in its series.

    Rows at the last instant of their series get no row.  Columns: keys, id,
    next_at.
    """
    linked = scan_series(log, keys, time, lead=[time], gather=F.collect_list("id").alias("ids"))
    linked = linked.where(F.col(f"next_{time}").isNotNull())
    return linked.select(*keys, F.explode("ids").alias("id"), F.col(f"next_{time}").alias("next_at"))


def pair_successors(log: DataFrame, keys: Sequence[str] = SERIES, time: str = TIME,
                    start_cols: Sequence[str] = (), end_cols: Sequence[str] = ()) -> DataFrame:
    """Strict forward as-of self-join that keeps ties.

    Returns keys, start_id, start_at, end_id, end_at plus ``start_<c>`` for
    ``start_cols`` and ``end_<c>`` for ``end_cols``.
    """
    linked = _linked_rows(log, keys, time, list(dict.fromkeys(["id", *start_cols, *end_cols])))
    starts = linked.select(*keys, time, f"next_{time}", "next_rows", F.explode("rows").alias("_start"))
    pairs = starts.select(*keys, time, f"next_{time}", "_start", F.explode("next_rows").alias("_end"))
    return pairs.select(*keys, F.col("_start.id").alias("start_id"), F.col(time).alias("start_at"),
                        F.col("_end.id").alias("end_id"), F.col(f"next_{time}").alias("end_at"),
                        *[F.col("_start")[c].alias(f"start_{c}") for c in start_cols],
                        *[F.col("_end")[c].alias(f"end_{c}") for c in end_cols])


INTERVAL_COLUMNS = ("label", "start_id", "end_id", "start_at", "start_open", "end_at",
                    "end_open", "duration_s", "interval_type")


def intervals(log: DataFrame, duration_mode: str = "exact", keys: Sequence[str] = SERIES,
              time: str = TIME, label: str = "label") -> DataFrame:
    """Every consecutive pair with its duration and transition type.

    The label comes from the earlier row; labels never decide pairing.
    """
    p = pair_successors(log, keys, time, start_cols=[label, "is_open"], end_cols=["is_open"])
    return p.select(
        *keys,
        F.col(f"start_{label}").alias(label),
        "start_id", "end_id", "start_at",
        F.col("start_is_open").alias("start_open"),
        "end_at",
        F.col("end_is_open").alias("end_open"),
        duration("start_at", "end_at", duration_mode).alias("duration_s"),
        transition_type("start_is_open", "end_is_open").alias("interval_type"))


def state_changes(log: DataFrame, duration_mode: str = "exact", keys: Sequence[str] = SERIES,
                  time: str = TIME, label: str = "label") -> DataFrame:
    """Intervals whose two states differ (went down or came back), no type.

    The filter runs after pairing: rows equal to their neighbour still decide
    who the neighbour is.
    """
    return (intervals(log, duration_mode, keys, time, label)
            .where(F.col("start_open") != F.col("end_open"))
            .drop("interval_type"))


def instant_transitions(log: DataFrame, keys: Sequence[str] = SERIES,
                        time: str = TIME, duration_mode: str = "exact") -> DataFrame:
    """Label-free interval counts between consecutive instants.

    One row per (series, instant, type) with pairs > 0: keys, start_at,
    end_at, interval_type, pairs (m x n count of that type) and secs (the
    duration every one of those intervals shares).
    """
    links = linked_instants(log, keys, time)
    n_start = {True: F.col("n_open"), False: F.col("n_closed")}
    n_end = {True: F.col("next_n_open"), False: F.col("next_n_closed")}
    parts = F.array(*[
        F.struct(transition_type(F.lit(a), F.lit(b)).alias("interval_type"),
                 (n_start[a] * n_end[b]).alias("pairs"))
        for a in (False, True) for b in (False, True)])
    return (links.select(*keys, F.col(time).alias("start_at"),
                         F.col(f"next_{time}").alias("end_at"), F.inline(parts))
            .where(F.col("pairs") > 0)
            .withColumn("secs", duration("start_at", "end_at", duration_mode)))


def interval_totals(log: DataFrame, duration_mode: str = "exact", keys: Sequence[str] = SERIES,
                    time: str = TIME, label: str = "label", weight: str | None = None) -> DataFrame:
    """Seconds per (series, label, interval_type), without building pairs.

    Each row meets every row of the next instant, so it contributes as many
    intervals of one shared duration as there are open or closed rows.  Per-interval truncation
    (julian mode) is preserved because all those intervals share one
    duration.  A null label is a group of its own; types that never occur get
    no row.  ``weight`` names a column holding how many identical rows each
    input row stands for (pre-counted input); by default every row is one.

    Plan: one exchange on (series, day).  Inside it, windows give every row its instant's open/closed counts and
    the nearest later instant of the bucket (a growing range frame over
    descending time, linear per bucket).  The last instant of a bucket takes the first instant of the series' next
    non-empty bucket from a per-bucket summary.
    """
    keys = list(keys)
    series, bucket, neg_us = "_series", "_bucket", "_neg_us"
    n = F.col(weight) if weight else F.lit(1)
    raw = log.select(F.struct(*keys).alias(series), time_bucket(time).alias(bucket), time, label, "is_open",
                     n.cast("long").alias("n"), (-wall_micros(time)).alias(neg_us))
    rows = dealt(raw, series, bucket)
    # Every window below shares the (series, bucket) partitioning, so the rows
    # are exchanged once.  Descending time puts later instants first.
    desc = Window.partitionBy(series, bucket).orderBy(neg_us)
    at_instant = desc.rangeBetween(Window.currentRow, Window.currentRow)
    open_n = F.sum(F.when(F.col("is_open"), F.col("n")).otherwise(F.lit(0)))
    closed_n = F.sum(F.when(F.col("is_open"), F.lit(0)).otherwise(F.col("n")))
    groups = rows.select("*", open_n.over(at_instant).alias("_o"), closed_n.over(at_instant).alias("_c"))
    here = F.struct(F.col(time).alias("t"), F.col("_o").alias("o"), F.col("_c").alias("c"))
    later = desc.rangeBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("_next_in", F.last(here).over(later))
    # One row per non-empty (series, bucket): its first instant, then the
    # first instant of the series' next non-empty bucket.  Its rows come from the
    # same exchange, which needs an outer join and the same columns.
    first = raw.groupBy(series, bucket).agg(F.max(neg_us).alias("_first"))
    firsts = (rows.join(first.hint("shuffle_hash"), [series, bucket], "left")
              .where(F.coalesce(F.col(neg_us) == F.col("_first"), F.lit(False)))
              .groupBy(series, bucket, label).agg(F.min(time).alias("_ft"), open_n.alias("_o"), closed_n.alias("_c"))
              .groupBy(series, bucket).agg(F.min("_ft").alias("_ft"), F.sum("_o").alias("_fo"), F.sum("_c").alias("_fc")))
    nb = Window.partitionBy(series).orderBy(bucket)
    summary = firsts.select(
        series, bucket,
        F.lead(F.struct(F.col("_ft").alias("t"), F.col("_fo").alias("o"), F.col("_fc").alias("c")))
        .over(nb).alias("_next_bucket"))
    # A struct of keys is never null, so plain equality keeps the windows' partitioning.
    joined = groups.join(summary, [series, bucket], "left")
    nxt = F.coalesce(F.col("_next_in"), F.col("_next_bucket"))
    joined = (joined.select(*[F.col(series)[k].alias(k) for k in keys], label, "is_open", "n", time, nxt.alias("_next"))
              .where(F.col("_next").isNotNull()))
    parts = F.array(
        F.struct(transition_type(F.col("is_open"), F.lit(True)).alias("interval_type"),
                 (F.col("n") * F.col("_next.o")).alias("pairs")),
        F.struct(transition_type(F.col("is_open"), F.lit(False)).alias("interval_type"),
                 (F.col("n") * F.col("_next.c")).alias("pairs")))
    weighted = (joined.select(*keys, label, duration(time, F.col("_next.t"), duration_mode).alias("secs"),
                              F.inline(parts))
                .where(F.col("pairs") > 0))
    return (weighted.groupBy(*keys, label, "interval_type")
            .agg(F.sum(F.col("pairs") * F.col("secs")).alias("total_s"))
            .select(*keys, label, "interval_type", "total_s"))


# Expected-result SQL (DuckDB) used by the tests: a different algorithm that ranks
# the distinct instants of each series and joins rank r to rank r + 1.
_RANKED_ROWS_SQL = """
WITH inst AS (
  SELECT host, port, observed_at,
         dense_rank() OVER (PARTITION BY host, port ORDER BY observed_at) AS r
  FROM (SELECT DISTINCT host, port, observed_at FROM probe_log)
), ranked AS (
  SELECT l.id, l.host, l.label, l.port, l.is_open, l.observed_at, i.r
  FROM probe_log l JOIN inst i
    ON l.host = i.host AND l.port = i.port AND l.observed_at = i.observed_at
), pairs AS (
  SELECT a.host, a.port, a.label, a.id AS start_id, b.id AS end_id,
         a.observed_at AS start_at, a.is_open AS start_open,
         b.observed_at AS end_at, b.is_open AS end_open,
         CAST(date_diff('second', a.observed_at, b.observed_at) AS BIGINT) AS exact_s,
         CAST(trunc(((epoch_ms(b.observed_at) + 210866760000000)::DOUBLE / 86400000.0
                   - (epoch_ms(a.observed_at) + 210866760000000)::DOUBLE / 86400000.0)
                   * 86400.0) AS BIGINT) AS julian_s,
         CAST(a.is_open AS INTEGER) * 2 + CAST(b.is_open AS INTEGER) AS interval_type
  FROM ranked a JOIN ranked b
    ON a.host = b.host AND a.port = b.port AND b.r = a.r + 1
)
"""

INTERVALS_SQL = _RANKED_ROWS_SQL + """
SELECT host, port, label, start_id, end_id, start_at, start_open, end_at, end_open,
       exact_s AS duration_s, interval_type FROM pairs
"""

INTERVALS_JULIAN_SQL = _RANKED_ROWS_SQL + """
SELECT host, port, label, start_id, end_id, start_at, start_open, end_at, end_open,
       julian_s AS duration_s, interval_type FROM pairs
"""

STATE_CHANGES_SQL = _RANKED_ROWS_SQL + """
SELECT host, port, label, start_id, end_id, start_at, start_open, end_at, end_open,
       exact_s AS duration_s FROM pairs WHERE start_open <> end_open
"""

STATE_CHANGES_JULIAN_SQL = _RANKED_ROWS_SQL + """
SELECT host, port, label, start_id, end_id, start_at, start_open, end_at, end_open,
       julian_s AS duration_s FROM pairs WHERE start_open <> end_open
"""

INTERVAL_TOTALS_SQL = _RANKED_ROWS_SQL + """
SELECT host, port, label, interval_type, CAST(sum(exact_s) AS BIGINT) AS total_s
FROM pairs GROUP BY host, port, label, interval_type
"""

INTERVAL_TOTALS_JULIAN_SQL = _RANKED_ROWS_SQL + """
SELECT host, port, label, interval_type, CAST(sum(julian_s) AS BIGINT) AS total_s
FROM pairs GROUP BY host, port, label, interval_type
"""

PAIR_SUCCESSORS_SQL = _RANKED_ROWS_SQL + """
SELECT host, port, start_id, start_at, end_id, end_at FROM pairs
"""

NEXT_OBSERVATION_TIME_SQL = """
SELECT a.host, a.port, a.id, min(b.observed_at) AS next_at
FROM probe_log a JOIN (SELECT DISTINCT host, port, observed_at FROM probe_log) b
  ON a.host = b.host AND a.port = b.port AND b.observed_at > a.observed_at
GROUP BY a.host, a.port, a.id
"""
