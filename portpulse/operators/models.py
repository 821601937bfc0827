"""Learned scores over probe series: freeze forecasts and flapping anomalies.

Both are built from the same instant-level transitions as the reports
(an instant is down when every row at it is closed), aggregated per series
or per series-day with map-side combining, and compared with fleet-wide
statistics that have one row per state or per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portpulse.functions.time import wall_micros
from portpulse.operators.intervals import SERIES, TIME, linked_instants
from portpulse.session import checkpoint_root

# Robust z-score scale: 1.4826 x MAD estimates a normal standard deviation.
MAD_TO_SIGMA = 1.4826


def _transitions(log: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Consecutive instants with their down flags (down: no open row)."""
    links = linked_instants(log, keys, time)
    return links.select(*keys, F.col(time).alias("t"), F.col(f"next_{time}").alias("next_t"),
                        (F.col("n_open") == 0).alias("down"),
                        (F.col("next_n_open") == 0).alias("next_down"))


def freeze_forecast(log: DataFrame, half_life_hours: float = 72.0, prior_strength: float = 5.0,
                    keys: Sequence[str] = SERIES, time: str = TIME) -> DataFrame:
    """Chance that each series is down at its next observation.

    A two-state Markov model per series: from each state (up or down) the
    chance of being down next, estimated from the series' own transitions,
    weighted by recency (weight halves every ``half_life_hours`` before the
    log's newest observation), and shrunk toward the fleet's rate for that
    state with ``prior_strength`` pseudo-transitions.  The forecast applies
    the model to the series' latest state.

    Columns: keys, last_seen, is_down (latest state), p_down_next,
    transitions (unweighted count used).
    """
    tr = _transitions(log, keys, time)
    newest = log.select(F.max(time)).scalar()
    age_h = (wall_micros(newest) - wall_micros("next_t")) / F.lit(3.6e9)
    w = F.pow(F.lit(0.5), age_h / F.lit(half_life_hours))
    weighted = tr.select(*keys, "down", "next_down", w.alias("w"))
    per_state = weighted.groupBy(*keys, "down").agg(
        F.sum("w").alias("w_all"),
        F.sum(F.when(F.col("next_down"), F.col("w")).otherwise(F.lit(0.0))).alias("w_down"),
        F.count(F.lit(1)).alias("n"))
    fleet = weighted.groupBy("down").agg(
        (F.sum(F.when(F.col("next_down"), F.col("w")).otherwise(F.lit(0.0))) / F.sum("w"))
        .alias("fleet_rate"))
    # The greatest pair of time and state: an open row at the last instant wins.
    latest = F.max(F.struct(F.col(time).alias("t"), F.coalesce("is_open", F.lit(False)).alias("up")))
    state = log.where(F.col(time).isNotNull()).groupBy(*keys).agg(latest.alias("_last")).select(
        *keys, F.col("_last.t").alias("last_seen"), (~F.col("_last.up")).alias("is_down"))
    model = (state.join(per_state.withColumnRenamed("down", "is_down"), [*keys, "is_down"], "left")
             .join(fleet.withColumnRenamed("down", "is_down"), "is_down", "left"))
    prior = F.coalesce(F.col("fleet_rate"), F.when(F.col("is_down"), F.lit(1.0)).otherwise(F.lit(0.0)))
    k = F.lit(prior_strength)
    p = (F.coalesce(F.col("w_down"), F.lit(0.0)) + k * prior) / (F.coalesce(F.col("w_all"), F.lit(0.0)) + k)
    totals = tr.groupBy(*keys).agg(F.count(F.lit(1)).alias("transitions"))
    return (model.join(totals, list(keys), "left")
            .select(*keys, "last_seen", "is_down", p.alias("p_down_next"),
                    F.coalesce(F.col("transitions"), F.lit(0)).cast("long").alias("transitions")))


def _robust_z(df: DataFrame, scales: dict[str, float], by: str, accuracy: int = 10000) -> DataFrame:
    """Add ``z_<c>`` for each column of ``scales``: its distance from the median of
    the rows with an equal ``by``, over their median absolute deviation, which is
    never taken as less than the column's scale."""
    def median(value: F.Column, name: str) -> F.Column:
        return F.percentile_approx(value, 0.5, accuracy).alias(name)

    middle = df.groupBy(by).agg(*[median(F.col(c), f"_med_{c}") for c in scales])
    spread = df.join(middle, by).groupBy(by, *[f"_med_{c}" for c in scales]).agg(
        *[median(F.abs(F.col(c) - F.col(f"_med_{c}")), f"_mad_{c}") for c in scales])
    scored = df.join(spread, by)
    for c, least in scales.items():
        scale = F.greatest(F.col(f"_mad_{c}") * F.lit(MAD_TO_SIGMA), F.lit(least))
        scored = scored.withColumn(f"z_{c}", (F.col(c) - F.col(f"_med_{c}")) / scale).drop(f"_med_{c}", f"_mad_{c}")
    return scored


def flap_anomaly_scores(log: DataFrame, threshold: float = 3.5, min_changes_scale: float = 1.0,
                        min_share_scale: float = 0.05, keys: Sequence[str] = SERIES,
                        time: str = TIME) -> DataFrame:
    """How unusual each series-day's flapping and downtime are for the fleet.

    Per (series, day of the earlier instant): changes = instant-to-instant
    state changes, closed_share = share of that day's observed seconds
    spent stayed-closed or changing.  Each feature gets a robust z-score
    against all series of the same day (median and MAD, with the scale
    never below ``min_changes_scale`` changes or ``min_share_scale`` of the
    day, so a fleet that is mostly perfectly stable does not turn every blip
    into an outlier); the score is the larger positive z, and ``flagged``
    marks scores above ``threshold``.
    """
    tr = _transitions(log, keys, time).withColumn("day", F.to_date("t"))
    secs = (wall_micros("next_t") - wall_micros("t")) / F.lit(1e6)
    per_day = tr.groupBy(*keys, "day").agg(
        F.count_if(F.col("down") != F.col("next_down")).cast("double").alias("changes"),
        F.sum(F.when(F.col("down") | F.col("next_down"), secs).otherwise(F.lit(0.0))).alias("_bad_s"),
        F.sum(secs).alias("_all_s"))
    per_day = per_day.withColumn(
        "closed_share", F.when(F.col("_all_s") > 0, F.col("_bad_s") / F.col("_all_s")).otherwise(F.lit(0.0)))
    # One row for each series and day, read three times.
    checkpoint_root(log.sparkSession)
    scored = _robust_z(per_day.checkpoint(), {"changes": min_changes_scale, "closed_share": min_share_scale}, "day")
    score = F.greatest(F.col("z_changes"), F.col("z_closed_share"), F.lit(0.0))
    return scored.select(*keys, "day", F.col("changes").cast("long").alias("changes"), "closed_share",
                         score.alias("score"), (score > F.lit(threshold)).alias("flagged"))
