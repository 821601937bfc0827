"""The state of the whole fleet over time, by a sweep over the full hours.

Each series' state holds from one observation to the next.  Those periods
become changes of +1 and -1 at full hours; their running sums are the fleet's
state.  Hours are never joined with series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portpulse.functions.time import wall_micros
from portpulse.operators.intervals import SERIES, TIME, instants
from portpulse.operators.sequence import dealt, number_bucket, scan_series

HOUR_US = 3_600_000_000
STATES = ("up", "down", "silent")
#: Hours that are summed up in one task.
HOUR_RANGE = 1 << 16


def _hour(micros: Column) -> Column:
    """Number of the full hour at or before a time, counted from 1970."""
    return F.floor(micros / F.lit(HOUR_US)).cast("long")


def _hour_after(micros: Column) -> Column:
    """Number of the full hour at or after a time."""
    return -F.floor(-micros / F.lit(HOUR_US)).cast("long")


def fleet_status(log: DataFrame, silent_after_s: int = 86400) -> DataFrame:
    """Number of series that were up, down or silent at each full hour.

    A series counts from its first observation on, by its latest instant up to
    and including the hour: silent if that lies more than ``silent_after_s``
    back, down if every row at it is closed, else up.  Hours without
    observations are included.  Fractions of seconds count.
    """
    at = wall_micros(TIME)
    # The last instant before an hour decides for that hour and is all that matters.
    rows = dealt(log.select(*SERIES, TIME, "is_open", _hour_after(at).alias("hour")), *SERIES, "hour")
    decisive = (instants(rows, (*SERIES, "hour")).groupBy(*SERIES, "hour")
                .agg(F.max(at).alias("at"), F.max_by(F.col("n_open") > 0, TIME).alias("up")))
    held = scan_series(decisive, SERIES, "hour", lead=["hour"], bucket=number_bucket("hour", 24 * 7))
    end, silent = F.col("next_hour"), _hour(F.col("at") + silent_after_s * 1_000_000) + 1
    fresh_to = F.least(end, silent)  # ignores a missing next hour
    state = F.when(F.col("up"), "up").otherwise("down")

    def change(hour: Column, state: Column, by: int) -> Column:
        return F.struct(hour.alias("hour"), state.alias("state"), F.lit(by).alias("by"))

    went_silent = F.coalesce(end > silent, F.lit(True))
    changes = held.select(F.inline(F.array(
        change(F.col("hour"), state, 1), change(fresh_to, state, -1),
        change(F.when(went_silent, silent), F.lit("silent"), 1),
        change(F.when(went_silent, end), F.lit("silent"), -1))))
    last_hour = log.select(_hour(F.max(at))).scalar()
    by_hour = changes.where(F.col("hour") <= last_hour).groupBy("hour").agg(
        *[F.sum(F.when(F.col("state") == s, F.col("by")).otherwise(0)).alias(f"d_{s}") for s in STATES])
    sums = scan_series(by_hour, [], "hour", lead=["hour"], running=[(s, "sum", f"d_{s}", True) for s in STATES],
                       bucket=number_bucket("hour", HOUR_RANGE))
    # Nothing changes between two hours with changes.
    hours = F.sequence("hour", F.coalesce(F.col("next_hour") - 1, last_hour))
    return sums.withColumn("hour", F.explode(hours)).select(
        F.timestamp_add("HOUR", F.col("hour").cast("int"), F.lit("1970-01-01").cast("timestamp_ntz")).alias("at_hour"),
        *[F.col(s).cast("long").alias(s) for s in STATES])


# Expected result (DuckDB): the latest instant of every series at every hour.
FLEET_STATUS_SQL = """
WITH span AS (
  SELECT min(observed_at) AS low, date_trunc('hour', max(observed_at)) AS high FROM probe_log
), hours AS (
  SELECT unnest(generate_series(date_trunc('hour', low), high, INTERVAL 1 HOUR)) AS at_hour FROM span
), inst AS (
  SELECT host, port, observed_at, bool_and(NOT is_open) AS closed FROM probe_log GROUP BY ALL
), series AS (
  SELECT DISTINCT host, port FROM probe_log
), wanted AS (
  SELECT * FROM hours, series WHERE at_hour >= (SELECT low FROM span)
), latest AS (
  SELECT w.at_hour, i.closed, epoch_us(w.at_hour) - epoch_us(i.observed_at) > 86400000000 AS silent
  FROM wanted w ASOF JOIN inst i ON w.host = i.host AND w.port = i.port AND w.at_hour >= i.observed_at
)
SELECT at_hour, count(*) FILTER (WHERE NOT silent AND NOT closed) AS up,
       count(*) FILTER (WHERE NOT silent AND closed) AS down, count(*) FILTER (WHERE silent) AS silent
FROM latest GROUP BY at_hour
"""
