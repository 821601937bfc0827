"""Find passages of benchmark items in documents.

An item is known by its windows of ``WINDOW`` consecutive words; a shorter one is
a single window.  Where all words of a window follow each other in a document,
the item has leaked into it.

This is a join of sets of shingles, short runs of words.  A window can only
occur where each of its shingles does, so one shingle is enough to look for it:
the one that is rarest in all documents.  A shingle's place in its window gives
the place of the window in the document, which must lie within the text and
have the window's length; only then are the words themselves compared.

Documents are never shuffled.  The windows that may occur go to the tasks in
parts of bounded size, however large the benchmark is.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portpulse.llm.text_blocks import TextBlock, map_texts, unused, xxh64
from portpulse.session import checkpoint_root

WINDOW = 10
SHINGLE = 3
#: Windows that go to the tasks at a time.
MAX_WINDOWS = 1 << 20
#: Size of the filter for shingles of the benchmark; 8 MB whatever the benchmark's size.
FILTER_BITS = 1 << 26
#: Possible places of windows that are compared at once.
SLICE = 1 << 18

#: Digits and letters of ASCII, and all bytes of other characters.
WORD = np.arange(256) >= 128
WORD[48:58] = WORD[65:91] = WORD[97:123] = True


class Words:
    """The words of a block of texts, in lower case with one space after each."""

    def __init__(self, block: TextBlock):
        starts, ends, self.first = block.runs(WORD)
        self.data, starts = block.joined(starts, ends)
        self.starts = np.append(starts, len(self.data))
        self.text = np.repeat(np.arange(block.n), np.diff(self.first))

    def shingles(self, words: int) -> tuple[np.ndarray, np.ndarray]:
        """(first word, hash) of each run of so many words within a text."""
        at = np.arange(len(self.text))
        at = at[at + words <= self.first[self.text + 1]]
        lengths = self.starts[at + words] - 1 - self.starts[at]
        return at, xxh64(self.data, self.starts[at], lengths).view(np.int64)


def _joined_words(block: TextBlock) -> list:
    words = Words(block)
    return [[words.data[words.starts[a]:max(words.starts[b] - 1, 0)].tobytes().decode() if b > a else ""
             for a, b in zip(words.first[:-1], words.first[1:])]]


def windows(benchmark: DataFrame, id_column: str = "item_id", text: str = "text",
            words: int = WINDOW, shingle: int = SHINGLE) -> DataFrame:
    """Each distinct window with its shingles and the items that hold it.

    Columns: window (its words), size (their number), items (ids as texts) and
    shingles (array of place and hash).  Items without words have no window.
    """
    texts = map_texts(benchmark, [id_column], "words string", lambda: _joined_words, text=text)
    cut = texts.where("words <> ''").select(F.col(id_column).cast("string").alias("item"), F.split("words", " ").alias("w"))
    runs = F.transform(F.sequence(F.lit(0), F.greatest(F.size("w") - words, F.lit(0))),
                       lambda i: F.array_join(F.slice("w", i + 1, words), " "))
    found = cut.select("item", F.explode(runs).alias("window")).groupBy("window").agg(F.collect_set("item").alias("items"))
    w = F.split("window", " ")
    size = F.least(F.lit(shingle), F.size(w))
    return found.select("window", F.size(w).alias("size"), "items", F.transform(
        F.sequence(F.lit(0), F.size(w) - size),
        lambda i: F.struct(i.alias("place"), F.xxhash64(F.array_join(F.slice(w, i + 1, size), " ")).alias("hash"))
    ).alias("shingles"))


def _filter(hashes: DataFrame) -> np.ndarray:
    """Bits that are set for each ``hash``, eight to a byte."""
    place = F.pmod("hash", F.lit(FILTER_BITS)) + 1
    rows = (hashes.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in rows:
        part = np.frombuffer(row["bits"], np.uint8)
        bits[(row["bucket"] - 1) * len(part):][:len(part)] = part[:FILTER_BITS // 8]
    return bits


def rarest_shingles(docs: DataFrame, found: DataFrame, text: str = "text") -> DataFrame:
    """The ``windows`` that may occur in ``docs``, with ``place`` and ``hash`` of their rarest shingle."""
    hashes = found.select("window", "size", F.inline("shingles"))
    sizes = [r[0] for r in found.select(F.least(F.lit(SHINGLE), "size")).distinct().collect()]
    known = docs.sparkSession.sparkContext.broadcast(_filter(hashes))

    def start() -> Callable[[TextBlock], list]:
        bits = known.value

        def count(block: TextBlock) -> list:
            words, texts, kept = Words(block), [], []
            for size in sizes:
                at, h = words.shingles(size)
                place = h & (FILTER_BITS - 1)
                hit = np.flatnonzero(bits[place >> 3] >> (place & 7).astype(np.uint8) & 1)
                texts.append(words.text[at[hit]])
                kept.append(h[hit])
            text, h = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (texts, kept))
            order = np.argsort(text, kind="stable")
            offsets = np.searchsorted(text[order], np.arange(block.n + 1)).astype(np.int32)
            return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(h[order]))]

        return count

    seen = (map_texts(docs, [], "hashes array<long>", start, text=text).select(F.explode("hashes").alias("hash"))
            .groupBy("hash").agg(F.count("*").alias("times")))
    rarest = (hashes.join(seen, "hash").groupBy("window")
              .agg(F.count("*").alias("present"), F.min_by(F.struct("place", "hash"), F.struct("times", "place")).alias("r")))
    # A window with a shingle that no document holds can't occur.
    return (found.join(rarest, "window").where(F.col("present") == F.size("shingles"))
            .select("window", "size", "items", "r.place", "r.hash"))


class WindowIndex:
    """Windows by the hash of their rarest shingle."""

    def __init__(self, table: pa.Table):
        table = table.sort_by("hash").combine_chunks()
        self.hashes = table["hash"].to_numpy()
        self.place, self.size = (table[c].to_numpy().astype(np.int64) for c in ("place", "size"))
        texts = [w.encode() for w in table["window"].to_pylist()]
        self.bytes = np.array([len(t) for t in texts], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.bytes)]).astype(np.int64)
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        items = table["items"].to_pylist()
        self.names = sorted({i for x in items for i in x})
        number = {name: i for i, name in enumerate(self.names)}
        self.items = np.array([number[i] for x in items for i in x], np.int64)
        self.item_starts = np.concatenate([[0], np.cumsum([len(x) for x in items])]).astype(np.int64)
        self.sizes = sorted({min(SHINGLE, int(s)) for s in self.size})

    def _equal(self, words: Words, at: np.ndarray, window: np.ndarray) -> np.ndarray:
        """Whether the words from ``at`` on are those of the window, byte by byte."""
        same = np.arange(len(at))
        for i in range(int(self.bytes[window].max(initial=0))):
            more = self.bytes[window[same]] > i
            equal = words.data[words.starts[at[same[more]]] + i] == self.data[self.starts[window[same[more]]] + i]
            keep = ~more
            keep[more] = equal
            same = same[keep]
        return same

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(first word, window) of each place where a window occurs."""
        found = [(np.zeros(0, np.int64),) * 2]
        for size in self.sizes:
            at, h = words.shingles(size)
            low = np.searchsorted(self.hashes, h)
            hit = np.flatnonzero(self.hashes[np.minimum(low, len(self.hashes) - 1)] == h)
            at, low = at[hit], low[hit]
            many = np.searchsorted(self.hashes, h[hit], "right") - low
            ends = np.cumsum(many)
            # Some words may begin a window of each of many items.
            for first in range(0, int(ends[-1]) if len(ends) else 0, SLICE):
                k = np.arange(first, min(first + SLICE, int(ends[-1])))
                row = np.searchsorted(ends, k, "right")
                window = low[row] + k - (ends[row] - many[row])
                text, start = words.text[at[row]], at[row] - self.place[window]
                fits = (start >= words.first[text]) & (start + self.size[window] <= words.first[text + 1])
                start, window = start[fits], window[fits]
                fits = words.starts[start + self.size[window]] - 1 - words.starts[start] == self.bytes[window]
                start, window = start[fits], window[fits]
                same = self._equal(words, start, window)
                found.append((start[same], window[same]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def marks(self, block: TextBlock) -> list:
        """Number of words, word ranges that windows cover, and items, for each text."""
        words = Words(block)
        start, window = self.occurrences(words)
        n = len(words.text)
        covered = np.cumsum(np.bincount(start, minlength=n + 1) - np.bincount(start + self.size[window], minlength=n + 1))
        inside = np.concatenate([[False], covered[:n] > 0, [False]])
        # Ranges end with their text, too.
        edge = np.zeros(n + 1, bool)
        edge[words.first] = True
        begins = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        cells = pa.StructArray.from_arrays([pa.array(x - words.first[words.text[begins]]) for x in (begins, ends)],
                                           ["start", "end"])
        offsets = np.searchsorted(begins, words.first).astype(np.int32)
        many = self.item_starts[window + 1] - self.item_starts[window]
        at = np.arange(many.sum()) + np.repeat(self.item_starts[window] - np.cumsum(many) + many, many)
        pairs = np.unique(np.repeat(words.text[start], many) * max(1, len(self.names)) + self.items[at])
        text, item = np.divmod(pairs, max(1, len(self.names)))
        names = pa.array(self.names, pa.string()).take(pa.array(item))
        return [np.diff(words.first), pa.ListArray.from_arrays(pa.array(offsets), cells), pa.ListArray.from_arrays(
            pa.array(np.searchsorted(text, np.arange(block.n + 1)).astype(np.int32)), names)]


def marked(docs: DataFrame, benchmark: DataFrame, text: str = "text", id_column: str = "item_id") -> DataFrame:
    """``docs`` with ``words`` (number of words), ``hits`` and ``items``.

    ``hits`` lists the ranges of words, numbered from 0 and with exclusive ends,
    that occurrences of benchmark windows cover; ``items`` lists the ids of their
    items as sorted texts.  Both are empty for clean, null and empty texts.  Items
    without an id are found but not listed.  Columns of ``docs`` that have one of
    the three names stay; the new one then has underscores before its name.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    found = windows(benchmark, id_column).checkpoint()
    wanted = rarest_shingles(docs, found, text).checkpoint()
    slices = max(1, -(-wanted.count() // MAX_WINDOWS))
    names = [unused(docs, c) for c in ("words", "hits", "items")]
    parts = [[f"_{c}_{i}_{len(docs.columns)}" for c in names] for i in range(slices)]
    out = docs
    for i, new in enumerate(parts):
        part = wanted.where(F.pmod(F.xxhash64("window"), F.lit(slices)) == i)
        index = spark.sparkContext.broadcast(WindowIndex(part.toArrow()))
        fields = f"`{new[0]}` long, `{new[1]}` array<struct<start: long, end: long>>, `{new[2]}` array<string>"
        out = map_texts(out, out.columns, fields, lambda index=index: index.value.marks, text=text)
        if i + 1 < slices:
            out = out.checkpoint()  # a task holds one part of the windows at a time
    lists = [[p[k] for p in parts] for k in (1, 2)]
    return out.select(*[out[c] for c in docs.columns], F.col(parts[0][0]).alias(names[0]),
                      F.array_sort(F.concat(*lists[0])).alias(names[1]),
                      F.array_sort(F.array_distinct(F.concat(*lists[1]))).alias(names[2]))


def covered(hits: str) -> F.Column:
    """Number of words in a sorted list of ranges, which may overlap."""
    return F.aggregate(
        hits, F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, x: F.struct(F.greatest(a["end"], x["end"]).alias("end"),
                              (a["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(a["end"], x["start"]))).alias("n")),
        lambda a: a["n"])
