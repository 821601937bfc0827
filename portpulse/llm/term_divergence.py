"""How the wording of each source differs from that of the others.

Terms are counted for each language and source.  The share p of a term in a
source, in billionths and smoothed by one, is compared with its share q in
another one: (p - q)^2 / q, rounded down, is the term's divergence.  Its sum over
all terms tells sources apart, and the terms with the largest values tell why.

Most terms stand in few sources and rarely, so many have the same counts.  The
sum for a pair of sources is therefore taken as if no term stood in both, which
needs only how often each count occurs, and then corrected for those that do.
For the corrections, each term is a row of its sources with their shares, in
source order, and the rows form a frequent-pattern tree: rows with a common
beginning share its path, and each node knows how many terms run through it.  A
node and one of its ancestors then stand for the same correction of a pair in
all those terms, which is worked out once.

All arithmetic is exact.  A null text, language or source counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portpulse.llm.text_blocks import TextBlock, map_texts
from portpulse.session import checkpoint_root

#: A language keeps the terms that stand in so many of its documents.
MIN_DOCUMENTS = 3
#: Terms listed for each source.
TOP_TERMS = 200
#: Shares are counted in billionths.
UNIT = 1_000_000_000
#: Node-ancestor combinations that are worked out at once.
SLICE = 1 << 20
#: Tasks over which one language's counts are dealt.
PARTS = 32

#: Letters of ASCII, and all bytes of other characters.
LETTERS = np.arange(256) >= 128
LETTERS[65:91] = LETTERS[97:123] = True


def _count_terms(block: TextBlock) -> list:
    """Distinct terms of each text with their number, as lists."""
    starts, ends, first = block.runs(LETTERS)
    data, new = block.joined(starts, ends)
    # Every other range of this array is the space between two terms.
    edges = np.stack([new, new + ends - starts], 1).ravel()
    both = pa.LargeStringArray.from_buffers(len(edges), pa.py_buffer(np.append(edges, len(data))), pa.py_buffer(data))
    terms = both.take(pa.array(np.arange(0, len(edges), 2))).dictionary_encode()
    codes = terms.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    text = np.repeat(np.arange(block.n), np.diff(first))
    keys, n = np.unique(text * max(1, len(terms.dictionary)) + codes, return_counts=True)
    text, codes = np.divmod(keys, max(1, len(terms.dictionary)))
    cells = pa.StructArray.from_arrays([terms.dictionary.take(pa.array(codes)).cast(pa.string()), pa.array(n)],
                                       ["term", "n"])
    offsets = np.searchsorted(text, np.arange(block.n + 1)).astype(np.int32)
    return [pa.ListArray.from_arrays(pa.array(offsets), cells)]


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term and documents that hold it."""
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")], "text")
    counted = map_texts(docs, ["lang", "source"], "terms array<struct<term: string, n: long>>", lambda: _count_terms)
    return (counted.select("lang", "source", F.inline("terms")).groupBy("lang", "source", "term")
            .agg(F.sum("n").alias("n"), F.count("*").alias("docs")))


def _share(n: str, total: str) -> str:
    """SQL for a term's share: 1 + floor(UNIT * (n + 1) / total), by decimals since it may exceed 64 bits."""
    return f"1 + (cast({n} + 1 as decimal(25, 0)) * {UNIT}) div {total}"


def _divergence(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q})) div {q}"


class Tree:
    """A frequent-pattern tree over rows that are sorted, one node for each shared beginning.

    ``offsets`` cut the flat lists of elements into rows, and ``times`` tells how
    many terms each row stands for.
    """

    def __init__(self, offsets: np.ndarray, elements: np.ndarray, times: np.ndarray):
        self.offsets, self.lengths = offsets, np.diff(offsets)
        self.elements = elements
        self.sums = np.concatenate([[0], np.cumsum(times)])
        # Elements that each row shares with the one before it.
        self.shared = np.zeros(len(times), np.int64)
        live = np.arange(1, len(times))
        while live.size:
            k = self.shared[live]
            live, k = (x[k < np.minimum(self.lengths[live], self.lengths[live - 1])] for x in (live, k))
            live = live[elements[offsets[live] + k] == elements[offsets[live - 1] + k]]
            self.shared[live] += 1

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(ancestor, node, terms): positions of their elements, and the number of terms through the node."""
        for depth in range(1, int(self.lengths.max(initial=0))):
            breaks = np.flatnonzero(self.shared <= depth)
            ends = np.append(breaks[1:], len(self.lengths))
            deep = self.lengths[breaks] > depth
            starts, ends = breaks[deep], ends[deep]
            through = self.sums[ends] - self.sums[starts]
            step = max(1, SLICE // depth)
            for i in range(0, len(starts), step):
                first = self.offsets[starts[i:i + step]]
                yield ((first[:, None] + np.arange(depth)).ravel(), np.repeat(first + depth, depth),
                       np.repeat(through[i:i + step], depth))


def _corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, item, value) from sorted rows, summed up within each batch."""

    def f(p, q):
        return (p - q) * (p - q) // q

    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        row_lang = langs.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        cells = batch.column(1).flatten()
        offsets = np.concatenate([[0], np.cumsum(batch.column(1).value_lengths().to_numpy())]).astype(np.int64)
        names = cells.field("source").dictionary_encode()
        source = names.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        p, none = (cells.field(c).to_numpy(zero_copy_only=False) for c in ("p", "none"))
        lang = np.repeat(row_lang, np.diff(offsets))
        n = len(names.dictionary)
        # Elements are equal if language, source and share are; within those, "none" is too.
        _, element = np.unique(np.stack([lang * n + source, p]), axis=1, return_inverse=True)
        tree = Tree(offsets, element.ravel(), batch.column(2).to_numpy())
        sums = np.zeros((len(langs.dictionary), n, n), np.int64)
        for a, b, times in tree.pairs():
            for x, y in ((a, b), (b, a)):
                more = f(p[x], p[y]) - f(p[x], none[y]) - f(none[x], p[y]) + f(none[x], none[y])
                np.add.at(sums, (lang[x], source[x], source[y]), more * times)
        at = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays(
            [langs.dictionary.take(pa.array(at[0])), names.dictionary.take(pa.array(at[1])),
             names.dictionary.take(pa.array(at[2])), pa.array(sums[at])], names=["lang", "source", "item", "value"])


def divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Columns lang, source, part, item, value and rank for each source of each language.

    Part ``pair`` has a row for each other source of the language, with the
    divergence from it summed over all kept terms.  Part ``term`` has the ``top``
    terms that the source uses more than its language as a whole, with their
    divergence from it.  Ranks fall with the value; equals follow by item.
    A source without kept terms is listed too, with the shares of a source
    that has none of them.
    """
    checkpoint_root(docs.sparkSession)
    counts = term_counts(docs)
    terms = (counts.groupBy("lang", "term")
             .agg(F.sum("n").alias("all"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("in"))
             .where(F.col("docs") >= min_documents).drop("docs").checkpoint())
    langs = terms.groupBy("lang").agg(F.count("*").alias("v"), F.sum("all").alias("all_n"))
    groups = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    cells = terms.select("lang", "term", "all", F.inline("in"))
    # "none" is the share of a term that the source lacks.
    groups = (groups.join(cells.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("own")),
                          ["lang", "source"], "left").join(langs, "lang", "left")
              .fillna(0, ["total", "own", "v", "all_n"])
              .withColumn("none", F.expr(f"if(v = 0, 1, {_share('0', 'greatest(total + v, 1)')})")).checkpoint())
    cells = (cells.join(groups, ["lang", "source"])
             .select("lang", "source", "term", "none", F.expr(_share("n", "(total + v)")).alias("p"),
                     F.expr(_share("all", "(all_n + v)")).alias("q")))

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    best = (cells.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                        F.expr(_divergence("p", "q")).alias("value"))
            .withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top))

    # Each share of a source with the number of its terms; those it lacks have one share as well.
    shares = cells.groupBy("lang", "source", "p", "none").agg(F.count("*").alias("times")).unionByName(
        groups.select("lang", "source", F.col("none").alias("p"), "none", (F.col("v") - F.col("own")).alias("times")))
    others = groups.select("lang", F.col("source").alias("other"), F.col("none").alias("q"),
                           F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("deal"))
    dealt = shares.withColumn("deal", F.pmod(F.xxhash64("source", "p"), F.lit(PARTS)).cast("int"))
    apart = (dealt.join(others, ["lang", "deal"]).where("source <> other").select("lang", F.expr(f"""inline(array(
        struct(source, other as item, times * ({_divergence('p', 'q')}) as value),
        struct(other as source, source as item,
               times * ({_divergence('q', 'p')} - {_divergence('q', 'none')}) as value)))""")))
    rows = (cells.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("source", "p", "none"))).alias("row"))
            .where(F.size("row") > 1).groupBy("lang", "row").agg(F.count("*").alias("times")).checkpoint())
    together = (rows.repartitionByRange("lang", "row").sortWithinPartitions("lang", "row")
                .mapInArrow(_corrections, "lang string, source string, item string, value long"))
    # Parts of a sum may exceed 64 bits where the sum itself doesn't.
    pairs = (apart.unionByName(together).groupBy("lang", "source", "item")
             .agg(F.sum(F.col("value").cast("decimal(38,0)")).cast("long").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
             .withColumn("rank", F.row_number().over(by_value)))
    return pairs.unionByName(best)
