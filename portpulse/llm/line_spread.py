"""Remove boilerplate lines: those that stand on many distinct sites.

How often a line occurs says little, since one site may repeat it on every
page.  Nor does its length: menu entries are short, and a line of Chinese or
Japanese has no spaces.  The spread is the number of distinct sites a line
occurs on.  It is estimated for every line by a HyperLogLog sketch per line
hash, merged by aggregation; only lines whose estimate is too near the
threshold to decide get an exact distinct count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portpulse.session import checkpoint_root

#: A line on this many sites or more is boilerplate.
MIN_SITES = 10
#: Registers of a sketch, as a power of two: a standard error of 3 %.
SKETCH_BITS = 10
#: The rows of one line are dealt over so many tasks.
PARTS = 32
#: Estimates within so many standard errors of the threshold are counted exactly.
DOUBT = 4


def line_hashes(text: str | Column) -> Column:
    """Hash of each \\n-separated line, without the white space around it;
    null for a line of white space only."""
    return F.transform(F.split(text, "\n", -1), lambda x: F.when(
        F.rlike(x, F.lit(r"[^\x20\x09-\x0D]")),
        F.xxhash64(F.regexp_replace(x, r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", ""))))


def _occurrences(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``lines`` whose line is ``wanted``, a common line's rows in ``PARTS`` tasks.

    Since the rows don't meet by line alone, an aggregation combines them in place first.
    """
    dealt = wanted.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return lines.join(dealt, ["line", "part"], "left_semi").select("line", "site")


def spread_lines(lines: DataFrame, min_sites: int = MIN_SITES, bits: int = SKETCH_BITS) -> DataFrame:
    """Hashes ``line`` that occur on ``min_sites`` or more values of ``site``.

    A missing site counts as one site.  The other columns of ``lines`` only
    spread the rows of a common line over tasks.
    """
    lines = lines.select("line", F.coalesce(F.col("site").cast("string"), F.lit("\0")).alias("site"),
                         F.pmod(F.xxhash64(*lines.columns), F.lit(PARTS)).cast("int").alias("part"))
    # A line on n sites occurs n times, so rarer lines need no sketch.
    frequent = lines.groupBy("line").count().where(F.col("count") >= min_sites).select("line")
    sketched = (_occurrences(lines, frequent).groupBy("line")
                .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", bits)).alias("sites")).checkpoint())
    margin = DOUBT * 1.04 / 2 ** (bits / 2)
    certain = sketched.where(F.col("sites") > min_sites * (1 + margin)).select("line")
    doubtful = sketched.where(F.col("sites").between(min_sites * (1 - margin), min_sites * (1 + margin)))
    exact = (_occurrences(lines, doubtful).distinct().groupBy("line").count()
             .where(F.col("count") >= min_sites).select("line"))
    return certain.unionByName(exact)


def without_spread_lines(docs: DataFrame, site: str = "source", text: str = "text",
                         id_column: str = "doc_id", min_sites: int = MIN_SITES,
                         removed: str | None = None) -> DataFrame:
    """``docs`` with boilerplate lines cut from the texts.

    All occurrences go; other lines keep their order and bytes.  A text that
    loses all its lines becomes empty and its row stays; null stays null.
    ``removed`` names a column to add with the number of lines cut.
    """
    checkpoint_root(docs.sparkSession)
    # Rows with the same id and text lose the same lines, so this names a row well enough.
    name = [F.coalesce(F.col(id_column).cast("string"), F.lit("")), F.xxhash64(text)]
    at = docs.select(*[x.alias(f"_k{i}") for i, x in enumerate(name)], F.col(site).alias("site"),
                     F.posexplode(line_hashes(text)).alias("pos", "line")).where("line is not null")
    at = at.checkpoint()  # a few numbers for each line, read four times; hashing the texts costs far more
    spread = spread_lines(at, min_sites).checkpoint()
    cuts = (at.join(spread, "line", "left_semi").groupBy("_k0", "_k1")
            .agg(F.array_sort(F.collect_set("pos")).alias("_cuts")))
    keyed = docs.select(F.struct("*").alias("_row"), F.col(text).alias("_text"),
                        *[x.alias(f"_k{i}") for i, x in enumerate(name)])
    lines = F.split("_text", "\n", -1)
    # The stretches of lines between the cuts, in order.
    edges = F.concat(F.array(F.lit(-1)), F.col("_cuts"), F.array(F.size(lines)))
    kept = F.flatten(F.transform(F.sequence(F.lit(1), F.size("_cuts") + 1), lambda i: F.slice(
        lines, F.element_at(edges, i) + 2, F.element_at(edges, i + 1) - F.element_at(edges, i) - 1)))
    new = F.when(F.col("_cuts").isNull(), F.col("_text")).otherwise(F.array_join(kept, "\n"))
    out = [new.alias(c) if c == text else F.col("_row")[c].alias(c) for c in docs.columns]
    if removed:
        out.append(F.coalesce(F.size("_cuts"), F.lit(0)).cast("long").alias(removed))
    return keyed.join(cuts, ["_k0", "_k1"], "left").select(*out)
