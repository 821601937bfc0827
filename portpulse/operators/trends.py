"""When devices turned worse, and what announces a freeze."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portpulse.functions.time import micros_between
from portpulse.operators.freezes import freezes
from portpulse.operators.results import dedupe_results
from portpulse.operators.sequence import time_bucket


def fault_onset(log: DataFrame) -> DataFrame:
    """The day since which each host has failed more often.

    Every day but a host's first splits its rows in two.  The split that explains
    most of their variance marks the onset, if more of the later rows are closed:
    score = (closed_after - closed_before)^2 n1 n2 / (n1 + n2) for n1 earlier and n2
    later rows.  Scores within a billionth of the greatest count as equal, and the
    earliest of those days wins.  Hosts that never got worse give no row.
    """
    days = log.groupBy("host", F.to_date("observed_at").alias("onset_day")).agg(
        F.count("*").alias("n"), F.count_if(~F.col("is_open")).alias("closed"))
    # A host has one row for each day now, so a window holds as many rows as the log has days.
    host = Window.partitionBy("host")
    before = host.orderBy("onset_day").rowsBetween(Window.unboundedPreceding, -1)
    split = days.select("host", "onset_day", F.sum("n").over(before).alias("n1"), F.sum("closed").over(before).alias("c1"),
                        F.sum("n").over(host).alias("all"), F.sum("closed").over(host).alias("all_closed"))
    split = (split.where("n1 is not null").withColumn("n2", F.col("all") - F.col("n1"))
             .withColumn("closed_before", F.col("c1") / F.col("n1"))
             .withColumn("closed_after", (F.col("all_closed") - F.col("c1")) / F.col("n2"))
             .where("closed_after > closed_before"))
    gap = F.col("closed_after") - F.col("closed_before")
    scored = split.withColumn("score", gap * gap * F.col("n1") * F.col("n2") / F.col("all"))
    best = scored.withColumn("_best", F.max("score").over(host)).where("score >= _best * (1 - 1e-9)")
    return (best.groupBy("host").agg(F.min_by(F.struct("onset_day", "closed_before", "closed_after", "score"), "onset_day")
                                     .alias("o")).select("host", "o.*"))


def freeze_warning_signs(results: DataFrame, hours: int = 24) -> DataFrame:
    """How slowly hosts answer in each of the ``hours`` before they freeze.

    An answer's slowdown is its delay over the mean delay of its host's answers.
    It belongs to the host's next freeze, if that starts within the time.  One row
    for each whole number of hours before a freeze with at least one answer.
    """
    seen = dedupe_results(results).where("result_code is not null").withColumn("is_open", F.col("result_code") == 0)
    answers = (seen.where("is_open and finished_at >= started_at and host is not null")
               .select("host", "run_at", micros_between("started_at", "finished_at").alias("delay")))
    # Each hour of a host lists its own freezes, which are few, and knows the first of the later hours.
    starts = freezes(seen, "run_at").select("host", F.col("frozen_at").alias("at"))
    near = (starts.select("host", "at", F.explode(F.sequence(F.lit(0), F.lit(hours))).alias("back"))
            .groupBy("host", (time_bucket("at", 1) - F.col("back")).alias("hour"))
            .agg(F.collect_list(F.when(F.col("back") == 0, F.col("at"))).alias("starts"),
                 F.min(F.when(F.col("back") > 0, F.col("at"))).alias("later")))
    next_start = F.coalesce(F.array_min(F.filter("starts", lambda x: x > F.col("run_at"))), F.col("later"))
    found = (answers.withColumn("hour", time_bucket("run_at", 1)).join(near, ["host", "hour"], "left")
             .select("host", "run_at", "delay", next_start.alias("next")))
    before = F.floor(micros_between("run_at", "next") / F.lit(3_600_000_000)).cast("int")
    # One row per host and hour, and one for its other answers, which count for its mean delay only.
    by_host = found.groupBy("host", F.when(before < hours, before).alias("hours_before")).agg(
        F.count_distinct("next").alias("freezes"), F.count("*").alias("answers"), F.sum("delay").alias("delay"))
    host = Window.partitionBy("host")
    mean = F.sum("delay").over(host) / F.sum("answers").over(host)
    return (by_host.withColumn("mean", mean).where("mean > 0 and hours_before is not null").groupBy("hours_before")
            .agg(F.sum("freezes").alias("freezes"), F.sum("answers").alias("answers"),
                 (F.sum(F.col("delay") / F.col("mean")) / F.sum("answers")).alias("mean_slowdown")))


# Expected results (DuckDB).
FAULT_ONSET_SQL = """
WITH split AS (
  SELECT d.host, d.day, count(*) FILTER (WHERE l.observed_at < d.day) AS n1, count(*) FILTER (WHERE l.observed_at >= d.day) AS n2,
         count(*) FILTER (WHERE NOT is_open AND l.observed_at < d.day) AS c1,
         count(*) FILTER (WHERE NOT is_open AND l.observed_at >= d.day) AS c2
  FROM (SELECT DISTINCT host, CAST(observed_at AS DATE) AS day FROM probe_log) d JOIN probe_log l USING (host)
  GROUP BY d.host, d.day
), scored AS (
  SELECT host, day AS onset_day, c1 / n1 AS closed_before, c2 / n2 AS closed_after,
         (c2 / n2 - c1 / n1) ** 2 * n1 * n2 / (n1 + n2) AS score
  FROM split WHERE n1 > 0 AND c2 / n2 > c1 / n1
)
SELECT DISTINCT ON (host) * FROM scored s
WHERE score >= (SELECT max(score) FROM scored t WHERE t.host = s.host) * (1 - 1e-9) ORDER BY host, onset_day
"""

FREEZE_WARNING_SIGNS_SQL = """
WITH r AS (
  SELECT DISTINCT ON (seq) * FROM probe_results ORDER BY seq
), seen AS (
  SELECT * FROM r WHERE result_code IS NOT NULL
), inst AS (
  SELECT host, run_at, bool_and(result_code <> 0) AS closed, count(DISTINCT port) > 1 AS wide FROM seen GROUP BY ALL
), marked AS (
  SELECT *, count(*) FILTER (WHERE NOT closed) OVER (PARTITION BY host ORDER BY run_at) AS stretch FROM inst
), starts AS (
  SELECT host, min(run_at) AS start FROM marked WHERE closed GROUP BY host, stretch HAVING bool_or(wide)
), answers AS (
  SELECT host, run_at, epoch_us(finished_at) - epoch_us(started_at) AS delay FROM seen
  WHERE result_code = 0 AND finished_at >= started_at
), slow AS (
  SELECT *, delay / avg(delay) OVER (PARTITION BY host) AS slowdown,
         (SELECT min(start) FROM starts s WHERE s.host = a.host AND s.start > a.run_at) AS next
  FROM answers a
)
SELECT CAST((epoch_us(next) - epoch_us(run_at)) // 3600000000 AS INTEGER) AS hours_before,
       count(DISTINCT (host, next)) AS freezes, count(*) AS answers, avg(slowdown) AS mean_slowdown
FROM slow WHERE epoch_us(next) - epoch_us(run_at) < 86400000000 AND isfinite(slowdown) GROUP BY 1
"""
