"""Near-duplicate texts by SimHash fingerprints.

A fingerprint condenses a text's word shingles to 64 bits; texts that differ
a little differ in a few bits.  Links are found in an inverted index
on the fingerprint's bytes.  ``b`` differing bits spoil at most ``b`` of the
eight bytes, so two linked fingerprints share at least ``8 - b`` bytes at the
same positions, and all but ``b`` of the four pairs of neighbouring bytes.  Each
distinct fingerprint is posted once for every choice of that many pairs.  The
pairs of fingerprints in a posting list are tallied by the bytes they share;
those with enough of them are verified by bits.

Lists of very similar fingerprints may grow long.  Their members are posted
again under single bytes, for every choice of ``8 - b`` of them; such a list holds
fingerprints that differ only in the other ``b`` bytes, at most ``256 ** b`` of them
however many texts there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portpulse.llm.text_blocks import TextBlock, map_texts, unused, xxh64
from portpulse.operators.graph import connected_components
from portpulse.operators.groups import with_group
from portpulse.session import checkpoint_root

_U = np.uint64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Up to this many fingerprints, a posting list's pairs are tallied directly.
SHORT_LIST = 64


def block_fingerprints(block: TextBlock, shingle: int) -> np.ndarray:
    """One unsigned 64-bit fingerprint for each text of a block."""
    starts, ends, first = block.words
    counts = np.diff(first)
    out = np.zeros(block.n, _U)
    if not len(starts):
        return out
    # All words again, each after one space, so that a shingle is one range.
    lengths = ends - starts
    word_of_byte = np.repeat(np.arange(len(starts)), lengths)
    byte = np.arange(len(word_of_byte))
    packed = np.full(len(byte) + len(starts), 32, np.uint8)
    before = np.cumsum(lengths) - lengths
    packed[byte + word_of_byte + 1] = _LOWER[block.data[byte + (starts - before)[word_of_byte]]]
    begin = before + np.arange(len(starts)) + 1
    end = begin + lengths

    n_shingles = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    doc = np.repeat(np.arange(block.n), n_shingles)
    head = np.cumsum(n_shingles) - n_shingles
    word = np.arange(len(doc)) - head[doc] + first[doc]
    last = np.minimum(word + shingle, first[doc + 1]) - 1
    h = xxh64(packed, begin[word], end[last] - begin[word])

    # Ones at each of the 64 bits: sums in byte lanes over runs of 255 hashes
    # at most, then over each text's runs.
    runs = -(-n_shingles // 255)
    run_doc = np.repeat(np.arange(block.n), runs)
    run_at = (np.arange(len(run_doc)) - (np.cumsum(runs) - runs)[run_doc]) * 255 + head[run_doc]
    full = np.flatnonzero(n_shingles)
    doc_at = (np.cumsum(runs) - runs)[full]
    for bit in range(8):
        lanes = np.add.reduceat((h >> _U(bit)) & _U(0x0101010101010101), run_at)
        ones = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), doc_at, axis=0)
        over = 2 * ones > n_shingles[full][:, None]
        for byte_at in range(8):
            out[full] |= over[:, byte_at].astype(_U) << _U(8 * byte_at + bit)
    return out


def fingerprints(docs: DataFrame, keep: list[str], shingle: int = 3, text: str = "text",
                 name: str = "fingerprint") -> DataFrame:
    """Columns ``keep`` and the fingerprint, a long holding the 64 bits.

    A-Z are lower-cased and words are runs without ASCII white space.  A text
    of fewer words than a shingle is one shingle; a text without words, or
    null, has fingerprint 0.
    """
    def start():
        return lambda block: [block_fingerprints(block, shingle).view(np.int64)]

    return map_texts(docs, keep, f"{name} long", start, text)


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For vertices 0..n-1 and links a-b, the smallest vertex each reaches."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for x in (a, b, root[a], root[b]):
            np.minimum.at(new, x, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _pairs_of_long_list(v: np.ndarray, free: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a long list: look each fingerprint's neighbours up, which are
    few because only the ``free`` bits can differ."""
    order = np.argsort(v)
    ranked = v[order]
    bits = [1 << k for k in range(64) if free >> k & 1]
    found = []
    for k in range(1, max_bits + 1):
        for chosen in combinations(bits, k):
            other = v ^ _U(sum(chosen))
            at = np.minimum(np.searchsorted(ranked, other), len(v) - 1)
            hit = np.flatnonzero((ranked[at] == other) & (v < other))
            found.append((hit, order[at[hit]]))
    return np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])


def links_of_lists(lists: list[np.ndarray], free: list[int], max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (fingerprint, smaller fingerprint) that connect, in each posting
    list, what its pairs within ``max_bits`` connect; one for each fingerprint
    at most."""
    v = np.concatenate(lists)
    sizes = np.array([len(x) for x in lists])
    heads = np.cumsum(sizes) - sizes
    room = np.repeat(heads + sizes, sizes) - np.arange(len(v))  # members from here to the list's end
    room[np.repeat(sizes > SHORT_LIST, sizes)] = 0
    a, b = [], []
    for step in range(1, min(SHORT_LIST, int(sizes.max()))):
        i = np.flatnonzero(room > step)
        differ = v[i] ^ v[i + step]
        shared = (differ[:, None].view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        i, differ = i[shared >= 8 - max_bits], differ[shared >= 8 - max_bits]
        i = i[np.bitwise_count(differ) <= max_bits]
        a.append(i)
        b.append(i + step)
    for k in np.flatnonzero(sizes > SHORT_LIST):
        x, y = _pairs_of_long_list(lists[k], free[k], max_bits)
        a.append(x + heads[k])
        b.append(y + heads[k])
    if not sum(map(len, a)):
        return v[:0], v[:0]
    a, b = np.concatenate(a), np.concatenate(b)
    ends = np.unique(np.concatenate([a, b]))
    root = local_roots(len(ends), np.searchsorted(ends, a), np.searchsorted(ends, b))
    moved = root != np.arange(len(ends))
    return v[ends[moved]], v[ends[root[moved]]]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _posted(distinct: DataFrame, width: int, max_bits: int) -> DataFrame:
    """(choice, shared, fingerprint): each fingerprint under every choice of all
    but ``max_bits`` of its groups of ``width`` bytes, where ``choice`` is the mask
    of the others."""
    one = (1 << 8 * width) - 1
    free = [_signed(sum(one << 8 * width * k for k in chosen)) for chosen in combinations(range(8 // width), max_bits)]
    choices = F.array(*[F.lit(m).cast("long") for m in free])
    return (distinct.select("fingerprint", F.explode(choices).alias("choice"))
            .withColumn("shared", F.col("fingerprint").bitwiseAND(F.bitwise_not("choice"))))


def fingerprint_components(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """(fingerprint, group) for every fingerprint linked to another one."""
    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    coarse = _posted(distinct.repartition(tasks, "fingerprint"), 2, max_bits)
    sizes = coarse.groupBy("choice", "shared").count().where("count > 1").checkpoint()
    short = coarse.join(sizes.where(F.col("count") <= SHORT_LIST), ["choice", "shared"], "left_semi")
    long = coarse.join(sizes.where(F.col("count") > SHORT_LIST), ["choice", "shared"], "left_semi")
    again = _posted(long.select("fingerprint").distinct().repartition(tasks, "fingerprint"), 1, max_bits)
    lists = short.unionByName(again).groupBy("choice", "shared").agg(F.collect_list("fingerprint").alias("posted"))
    lists = lists.where(F.size("posted") > 1).select("choice", "posted")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            posted = batch.column(1)
            flat = posted.flatten().to_numpy(zero_copy_only=False).view(_U)
            cuts = np.cumsum(np.diff(posted.offsets.to_numpy()))[:-1]
            free = batch.column(0).to_numpy().view(_U).tolist()
            a, b = links_of_lists(np.split(flat, cuts), free, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))],
                                             names=["src", "dst"])

    groups = connected_components(lists.mapInArrow(run, "src long, dst long"))
    return groups.select(F.col("vertex").alias("fingerprint"), F.col("component").alias("group"))


def fingerprint_groups(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """(fingerprint, group) for every distinct fingerprint, alone or linked."""
    linked = fingerprint_components(distinct, max_bits)
    return (distinct.join(linked, "fingerprint", "left")
            .select("fingerprint", F.coalesce("group", "fingerprint").alias("group")))


def near_duplicate_groups(prints: DataFrame, id_column: str = "doc_id", max_bits: int = 2) -> DataFrame:
    """``prints`` with ``component_id``: the smallest id among all rows whose
    fingerprints are reachable by links of ``max_bits`` differing bits or fewer.

    Equal fingerprints are linked.  Rows without an id take part and have the
    component id of their group; it is null where no row of the group has one.
    """
    checkpoint_root(prints.sparkSession)
    distinct = prints.groupBy("fingerprint").agg(F.min(id_column).alias("_least"), F.count("*").alias("_n")).checkpoint()
    named = distinct.join(fingerprint_groups(distinct.select("fingerprint"), max_bits), "fingerprint")
    least = named.groupBy("group").agg(F.min("_least").alias("component_id"))
    named = named.join(least, "group").select("fingerprint", "component_id", "_n").checkpoint()
    return with_group(prints, named, ["fingerprint"], "_n")


def hex_digits(fingerprint: str | Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                         shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep one row of each group of near duplicates, the one with the
    smallest id; of rows that repeat it, and of groups without any id, one.

    The fingerprinted rows are checkpointed with a number that names each row,
    so that the survivors are joined back on a unique key and no text is hashed
    twice.
    """
    checkpoint_root(docs.sparkSession)
    row, mark = unused(docs, "row"), unused(docs, "mark")
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    marked = fingerprints(numbered, numbered.columns, shingle, text, mark).checkpoint()
    prints = marked.select(F.col(id_column).alias("id"), F.col(row).alias("row"), F.col(mark).alias("fingerprint"))
    # Exact copies leave one row each before they meet.
    first = prints.groupBy("fingerprint").agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("least")).checkpoint()
    groups = fingerprint_groups(first.select("fingerprint"), max_bits)
    survivors = (first.join(groups, "fingerprint").groupBy("group").agg(F.min("least").alias("least"))
                 .select(F.col("least.row").alias(row)))
    return marked.join(survivors, row, "left_semi").select(docs.columns)
