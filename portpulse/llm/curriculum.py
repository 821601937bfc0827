"""Mix sources to target weights along a time-varying curriculum.

Every source has a weight and a schedule that moves its share over training
time.  The amount of each source follows from the weights; the place of each
document follows from inverting the source's cumulative token demand, the
integral of its schedule, at the words that come before the document.

All steps are DataFrame expressions.  Documents of a source are put in a
hashed order that is cut into buckets, so running totals need only one
bucket's rows together and a per-bucket summary, however large a source is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portpulse.llm.text_blocks import unused
from portpulse.session import checkpoint_root

#: Weights of the sources in code point order, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
#: How a source's weight moves over training, in the same order: it starts at
#: ``1 - slope`` times its mean and ends at ``1 + slope`` times, in a line.
SLOPES = (0.0, -0.5, 0.5)
#: About so many documents share a bucket.
BUCKET_ROWS = 4096


def word_count(text: str | Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def demand_time(share: Column, slope: Column) -> Column:
    """Training time in [0, 1] at which ``share`` of a source's tokens is used.

    A weight of 1 + slope (2t - 1) integrates to t + slope (t^2 - t); this is
    its inverse.
    """
    rest = 1 - slope
    return F.when(share <= 0, 0.0).otherwise(
        F.least(F.lit(1.0), 2 * share / (rest + F.sqrt(rest * rest + 4 * slope * share))))


def _in_order(sources: DataFrame) -> DataFrame:
    """Number the sources from 0 by code point, null last.

    They are ranked inside ranges; only the ranges' counts are summed up.
    """
    ranged = (sources.repartitionByRange("no_source", "source")
              .withColumn("part", F.spark_partition_id()).checkpoint())
    before = {}
    total = 0
    for part, n in sorted(map(tuple, ranged.groupBy("part").count().collect())):
        before[part], total = total, total + n
    if not before:
        return ranged.withColumn("place", F.lit(0).cast("long")).drop("part")
    offset = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])[F.col("part")]
    rank = F.row_number().over(Window.partitionBy("part").orderBy("no_source", "source"))
    return ranged.select("no_source", "source", "words", (rank - 1 + offset).alias("place"))


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Add ``place`` and ``target`` to (no_source, source, words).

    Together the sources get ``share`` of all words, by weight; a target stops
    at ``most`` times the source's words and the excess goes to the others by
    weight.  Each round fixes the sources that are full at the present rate,
    until no further one is.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    w = F.get(cycle, (F.col("place") % len(weights)).cast("int"))
    placed = _in_order(sources).withColumn("weight", w).withColumn("cap", F.col("words") * float(most)).checkpoint()
    rate = 0.0
    while True:
        full = F.col("cap") <= F.col("weight") * rate
        total, fixed, open_weight = placed.agg(
            F.sum("words"), F.sum(F.when(full, F.col("cap")).otherwise(0.0)),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        new = (total * share - fixed) / open_weight if open_weight else rate
        if new <= rate:
            break
        rate = new
    return placed.select("no_source", "source", "words", "place",
                         F.least("cap", F.col("weight") * rate).alias("target"))


def curriculum(docs: DataFrame, source: str = "source", text: str = "text",
               key: Sequence[str] = ("doc_id",), size: str | None = None,
               weights: Sequence[float] = WEIGHTS, slopes: Sequence[float] = SLOPES,
               share: float = 1.5, most: float = 2.0, name: str = "mix") -> DataFrame:
    """All rows of ``docs`` with a struct ``name`` of size, source_size, target,
    copies and at, the training times of the copies.

    A source whose target is q times its words plus a rest gives q copies of
    all its documents and one more of the documents at the head of its hashed
    order, up to the one that comes nearest to the rest.  Repeated rows are
    told apart by their place only.  ``size`` names a column with the number
    of words; without it they are counted in ``text``.
    """
    checkpoint_root(docs.sparkSession)
    n = docs.count()
    buckets = max(1, -(-n // BUCKET_ROWS))
    spread = F.xxhash64(*key)
    if size is None:
        spread = F.xxhash64(*key, text)
    x = docs.select(
        F.struct("*").alias("row"), F.col(source).isNull().alias("no_source"),
        F.coalesce(source, F.lit("")).alias("source"),
        (F.col(size).cast("long") if size else word_count(text)).alias("size"),
        spread.alias("order")).withColumn("bucket", F.pmod(F.shiftrightunsigned("order", 32), F.lit(buckets)))

    held = (x.groupBy("no_source", "source", "bucket").agg(F.sum("size").alias("held")).checkpoint())
    targets = source_targets(held.groupBy("no_source", "source").agg(F.sum("held").alias("words")),
                             weights, share, most)
    earlier = Window.partitionBy("no_source", "source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    lead = (held.withColumn("carried", F.coalesce(F.sum("held").over(earlier), F.lit(0)))
            .join(targets, ["no_source", "source"]).drop("held"))

    inside = (Window.partitionBy("no_source", "source", "bucket").orderBy("order", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    x = x.withColumn("upto", F.sum("size").over(inside)).join(lead, ["no_source", "source", "bucket"])
    before = F.col("carried") + F.col("upto") - F.col("size")
    passes = F.floor(F.col("target") / F.greatest("words", F.lit(1)))
    rest = F.col("target") - passes * F.col("words")
    copies = (passes + F.when(before + F.col("size") / 2 < rest, 1).otherwise(0)).cast("int")
    slope = F.get(F.array(*[F.lit(float(s)) for s in slopes]), (F.col("place") % len(slopes)).cast("int"))
    x = x.withColumns({"before": before, "copies": copies, "slope": slope})
    used = F.greatest("target", F.lit(1.0))
    at = F.transform(F.sequence(F.lit(0), F.col("copies")), lambda c: demand_time(
        F.least(F.lit(1.0), (c * F.col("words") + F.col("before")) / used), F.col("slope")))
    return x.select("row.*", F.struct(
        "size", F.col("words").alias("source_size"), "target", "copies",
        F.slice(at, 1, F.col("copies")).alias("at")).alias(name))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The training order: each row as often as the mix takes it, sorted by
    training time across partitions.  The columns are those of ``docs``."""
    mix, at = unused(docs, "mix"), unused(docs, "at")
    copies = curriculum(docs, name=mix, **options).withColumn(at, F.explode(f"{mix}.at")).drop(mix)
    return copies.repartitionByRange(at).sortWithinPartitions(at).drop(at)
