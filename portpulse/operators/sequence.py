"""Ordered scans over series without putting a whole series in one task.

A plain ``Window.partitionBy(series).orderBy(time)`` sorts every row of a
series inside a single task, so one hot endpoint (a gateway probed far more
often than the rest, or a key holding a large share of the table) becomes the
straggler of the whole job.  ``scan_series`` splits each series into ordered
buckets (by default one per day of the order column), evaluates lead, lag
and running aggregates inside each (series, bucket) partition, and repairs the
bucket edges from a per-bucket summary.  That summary has one row per
non-empty bucket, so its size is bounded by the time span covered, not by
the number of rows; it is the only part still windowed per series.

The input must hold at most one row per (keys, order) value.  Callers reduce
raw rows to such distinct instants first with an aggregation, which Spark
pre-aggregates map-side before the shuffle, so repeated rows and copies never
reach a single task in bulk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_scan_bucket"
_SERIES = "_scan_series"

_RUNNING = {"sum": F.sum, "max": F.max, "min": F.min}


def time_bucket(t, hours: int = 24) -> Column:
    """Index of the ``hours``-wide wall-clock bucket of a timestamp.

    Built from the date and hour fields of the value itself, so no time zone
    is involved and the index is monotonic in time.
    """
    t = F.col(t) if isinstance(t, str) else t
    hour_index = F.unix_date(F.to_date(t)).cast("long") * 24 + F.hour(t)
    return F.floor(hour_index / F.lit(hours)).cast("long")


def number_bucket(x, width: int) -> Column:
    """Index of the ``width``-wide bucket of a numeric value."""
    x = F.col(x) if isinstance(x, str) else x
    return F.floor(x / F.lit(width)).cast("long")


def dealt(rows: DataFrame, *columns: str) -> DataFrame:
    """Rows that agree in ``columns`` in one task, over all shuffle partitions of the session.

    For groups of few rows.  Combining such rows before the exchange saves little
    and holds whole input splits in memory.  Adaptive execution keeps the given
    number of partitions; merged ones would need more memory in a task.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def _combine(kind: str, within: Column, carry: Column) -> Column:
    if kind == "sum":
        return F.coalesce(within, F.lit(0)) + F.coalesce(carry, F.lit(0))
    if kind == "max":
        return F.greatest(within, carry)
    return F.least(within, carry)


def _gathered(rows: DataFrame, order: str, gather: Column, whole: bool) -> tuple[DataFrame, DataFrame]:
    """One row per (series, order) value with an aggregate, and the first and last of these in each bucket.

    The latter come from the same exchange without sorting it again; unless
    ``whole``, they have no aggregate and need no exchange of rows.
    """
    ends = rows.groupBy(_SERIES, _BUCKET).agg(F.min(order).alias("_low"), F.max(order).alias("_high"))
    rows = dealt(rows, _SERIES, _BUCKET)
    if whole:
        # An outer join puts no filter below the exchange, so that both uses share it.
        at_end = F.coalesce((F.col(order) == F.col("_low")) | (F.col(order) == F.col("_high")), F.lit(False))
        edges = (rows.join(ends.hint("shuffle_hash"), [_SERIES, _BUCKET], "left").where(at_end)
                 .groupBy(_SERIES, _BUCKET, order).agg(gather))
    else:
        edges = ends.select(_SERIES, _BUCKET, F.explode(F.array("_low", "_high")).alias(order))
    return rows.groupBy(_SERIES, _BUCKET, order).agg(gather), edges


def scan_series(df: DataFrame, keys: Sequence[str], order: str, *,
                lead: Sequence[str] = (), lag: Sequence[str] = (),
                running: Sequence[tuple[str, str, str, bool]] = (),
                bucket: Column | None = None, gather: Column | None = None) -> DataFrame:
    """Add neighbour values and running aggregates along ``order`` per series.

    * ``lead``: for each column ``c``, ``next_c`` holds its value on the next
      row of the series (``next_<order>`` is always added when ``lead`` is
      given); null on the last row.
    * ``lag``: likewise ``prev_c`` from the previous row.
    * ``running``: ``(name, kind, column, inclusive)`` with kind 'sum', 'max'
      or 'min' over all earlier rows of the series (and the row itself when
      inclusive).  Sums of nothing are 0; max/min of nothing are null.
    * ``bucket``: a column, monotonic in ``order``, that cuts a series into
      ordered pieces; defaults to the day of a timestamp ``order``.
    * ``gather``: a named aggregate, for input with several rows per (keys,
      order) value.  They become one row of keys, order and that aggregate,
      without an exchange of their own.

    Plan: one exchange on (keys, bucket) feeds a sorted window.  A grouped
    aggregate (combined map-side) gives one summary row per non-empty
    bucket: its first and last values and totals; a window over the summary
    carries values across bucket edges and is joined back.  With ``gather``,
    the summary is made from the rows at the edges alone.
    """
    keys = list(keys)
    nexts = list(dict.fromkeys([order, *lead])) if lead else []
    prevs = list(dict.fromkeys([order, *lag])) if lag else []
    # One struct names a series.  It is never null itself, so plain equality
    # joins null keys too and the join needs no exchange of its own.
    x = (df.withColumn(_BUCKET, bucket if bucket is not None else time_bucket(order))
         .withColumn(_SERIES, F.struct(*keys) if keys else F.lit(0)))
    columns, edges = [F.col(c) for c in df.columns], None
    if gather is not None:
        x, edges = _gathered(x.drop(*keys), order, gather, whole={*nexts, *prevs} > {order})
        columns = [F.col(_SERIES)[k].alias(k) for k in keys] + [F.col(c) for c in x.columns if c not in (_SERIES, _BUCKET)]
    w = Window.partitionBy(_SERIES, _BUCKET).orderBy(order)
    within = [F.lead(order).over(w).alias("_in_next"), F.lag(order).over(w).alias("_in_prev")]
    within += [F.lead(c).over(w).alias(f"_in_next_{c}") for c in nexts if c != order]
    within += [F.lag(c).over(w).alias(f"_in_prev_{c}") for c in prevs if c != order]
    upto_row = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before_row = w.rowsBetween(Window.unboundedPreceding, -1)
    for name, kind, col, inclusive in running:
        within.append(_RUNNING[kind](col).over(upto_row).alias(f"_in_inc_{name}"))
        if not inclusive:
            within.append(_RUNNING[kind](col).over(before_row).alias(f"_in_exc_{name}"))
    x = x.select("*", *within)

    # Summary: one row per non-empty (series, bucket) with the values of its
    # first row (for lead), of its last row (for lag) and its totals.
    edge_aggs = [F.min_by(F.col(c), F.col(order)).alias(f"_f_{c}") for c in nexts]
    edge_aggs += [F.max_by(F.col(c), F.col(order)).alias(f"_l_{c}") for c in prevs]
    edge_aggs += [_RUNNING[kind](col).alias(f"_tot_{name}") for name, kind, col, _ in running]
    summary = (x if edges is None or running else edges).groupBy(_SERIES, _BUCKET).agg(*edge_aggs)
    ws = Window.partitionBy(_SERIES).orderBy(_BUCKET)
    carried = []
    if nexts:
        carried.append(F.lead(F.struct(*[F.col(f"_f_{c}").alias(c) for c in nexts])).over(ws).alias("_nb"))
    if prevs:
        carried.append(F.lag(F.struct(*[F.col(f"_l_{c}").alias(c) for c in prevs])).over(ws).alias("_pb"))
    for name, kind, _, _ in running:
        carried.append(_RUNNING[kind](f"_tot_{name}")
                       .over(ws.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_carry_{name}"))
    summary = summary.select(_SERIES, _BUCKET, *carried)
    x = x.join(summary, [_SERIES, _BUCKET], "left")

    out = columns
    for c in nexts:
        inner = F.col("_in_next") if c == order else F.col(f"_in_next_{c}")
        out.append(F.when(F.col("_in_next").isNull(), F.col("_nb")[c]).otherwise(inner)
                   .alias(f"next_{c}"))
    for c in prevs:
        inner = F.col("_in_prev") if c == order else F.col(f"_in_prev_{c}")
        out.append(F.when(F.col("_in_prev").isNull(), F.col("_pb")[c]).otherwise(inner)
                   .alias(f"prev_{c}"))
    for name, kind, _, inclusive in running:
        within_col = F.col(f"_in_inc_{name}" if inclusive else f"_in_exc_{name}")
        out.append(_combine(kind, within_col, F.col(f"_carry_{name}")).alias(name))
    return x.select(*out)


def dense_positions(df: DataFrame, order: str, *, after: Column | int = 0,
                    width: int = 1 << 20, name: str = "position") -> DataFrame:
    """Number rows 1, 2, 3, ... by a unique numeric ``order``, plus ``after``.

    Rows are ranked inside fixed-width ranges of ``order`` (each range holds
    at most ``width`` distinct values, so no task receives more) and shifted
    by the count of all earlier ranges.  Only the per-range counts, one row
    per non-empty range, are ordered globally.
    """
    ranked = scan_series(df.withColumn("_one", F.lit(1)), [], order,
                         running=[("_rank", "sum", "_one", True)],
                         bucket=number_bucket(order, width))
    after = F.lit(after) if isinstance(after, int) else after
    return ranked.withColumn(name, (F.col("_rank") + after).cast("long")).drop("_one", "_rank")
