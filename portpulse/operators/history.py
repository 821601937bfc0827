"""Long histories: thinning the flat log, and merging what several collectors stored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portpulse.functions.time import run_timestamp
from portpulse.operators.intervals import SERIES, TIME
from portpulse.operators.sequence import scan_series


def thinned_log(log: DataFrame) -> DataFrame:
    """The log without observations that only repeat what stands around them.

    A row goes if it is alone at its instant, the nearest instants before and after
    it hold one row each, all three have one state and its label is that of the
    earlier one.  State changes stay the same, and so do the totals of whole seconds.
    """
    columns = [c for c in log.columns if c not in (*SERIES, TIME)]
    linked = scan_series(log, SERIES, TIME, lead=["rows"], lag=["rows"],
                         gather=F.collect_list(F.struct(*columns)).alias("rows"))
    around = [F.col(c) for c in ("prev_rows", "rows", "next_rows")]
    alone = F.coalesce((F.size(around[0]) == 1) & (F.size(around[1]) == 1) & (F.size(around[2]) == 1), F.lit(False))
    before, row, after = (F.get(r, F.lit(0)) for r in around)
    repeats = (alone & (before["is_open"] == row["is_open"]) & (row["is_open"] == after["is_open"])
               & row["label"].eqNullSafe(before["label"]))
    return linked.where(~repeats).select(*SERIES, TIME, F.inline("rows")).select(*log.columns)


def unified_history(sources: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """One row for each host, port and whole second that any source observed.

    ``sources`` are names with rows of host, port, observed_at, label and is_open.
    An observation is open if any of its rows is, and disputed if they disagree.
    Its label is the smallest of the first source that has one for it.
    """
    rows = None
    for i, (_, df) in enumerate(sources):
        part = df.select("host", "port", run_timestamp("observed_at").alias("observed_at"), "is_open",
                         F.lit(i).alias("source"), F.when(F.col("label").isNotNull(), F.struct(F.lit(i).alias("s"), "label"))
                         .alias("label"))
        rows = part if rows is None else rows.unionByName(part)
    names = F.array(*[F.lit(name) for name, _ in sources])
    return rows.groupBy("host", "port", "observed_at").agg(
        F.min("label")["label"].alias("label"), F.max("is_open").alias("is_open"),
        (F.max("is_open") != F.min("is_open")).alias("disputed"),
        F.transform(F.array_sort(F.collect_set("source")), lambda i: F.get(names, i)).alias("sources"))


# Expected results (DuckDB).
LOG_THINNING_SQL = """
WITH counted AS (
  SELECT *, count(*) OVER (PARTITION BY host, port, observed_at) AS here,
         row_number() OVER (PARTITION BY host, port, observed_at ORDER BY id) AS nth
  FROM probe_log
), near AS (
  SELECT *, lag((here, is_open, label)) OVER w AS a, lead((here, is_open, label)) OVER w AS b
  FROM counted WHERE nth = 1 WINDOW w AS (PARTITION BY host, port ORDER BY observed_at)
), dropped AS (
  SELECT id FROM near WHERE here = 1 AND a[1] = 1 AND b[1] = 1 AND a[2] = is_open AND b[2] = is_open
                        AND a[3] IS NOT DISTINCT FROM label
)
SELECT id, host, label, port, is_open, observed_at FROM probe_log WHERE id NOT IN (SELECT id FROM dropped)
"""
