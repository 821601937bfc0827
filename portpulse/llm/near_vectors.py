"""Near-duplicate vectors: cosine products within spherical k-means cells.

Each vector has a home cell, the one whose centre is nearest, and visits
others.  Let x live in cell a and y in cell b, at a distance of at most r.
Along the line between the two centres, x lies on a's side and y on b's, and
their offsets from the middle add up to r at most; so one of them lies within
r / 2 of the middle.  If every vector visits the cells within that margin of
its own, each pair that is near enough meets in one of the two cells, and no
link is lost.  A smaller ``margin`` makes fewer visits for a few lost links.

Cells are compared in blocks of bounded size, so a cell that holds a third of
all vectors is spread over many tasks, and a block returns counts and the
links of a spanning forest, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portpulse.llm.simhash import local_roots
from portpulse.operators.graph import connected_components
from portpulse.operators.groups import with_group
from portpulse.session import checkpoint_root

#: Aim for so many vectors to a cell; centres are fitted on SAMPLE vectors at most.
CELL, MAX_CELLS, SAMPLE = 4096, 4096, 32768
#: Components on one side of a comparison (16 MB), which is made in tiles of so many vectors.
BLOCK, TILE = 1 << 21, 2048
#: Vectors that are dealt out at once.
SLICE = 1 << 14


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, in double precision."""
    x = np.asarray(vectors, np.float64)
    x = x / np.maximum(np.abs(x).max(axis=1, keepdims=True), 1e-300)  # no overflow in the squares
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def fit_cells(x: np.ndarray, k: int, rounds: int = 8, seed: int = 0) -> np.ndarray:
    """Centres of spherical k-means over unit vectors."""
    rng = np.random.default_rng(seed)
    centres = x[rng.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(rounds):
        home = (x @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, x)
        size = np.sqrt((sums * sums).sum(1, keepdims=True))
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return np.unique(centres, axis=0)


def visits(x: np.ndarray, centres: np.ndarray, margin: float) -> tuple[np.ndarray, np.ndarray]:
    """(home cell, matrix of the cells each vector visits, home included)."""
    near = x @ centres.T
    home = near.argmax(1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))
    best = near[np.arange(len(x)), home]
    return home, best[:, None] - near <= margin * apart[home] + 1e-9


def _slices(batches: Iterator[pa.RecordBatch], cells: int) -> Iterator[pa.RecordBatch]:
    """Pieces of the batches for which a table of rows by cells has about a million fields."""
    for batch in batches:
        for first in range(0, batch.num_rows, max(1, (1 << 20) // cells)):
            yield batch.slice(first, max(1, (1 << 20) // cells))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _tiles(n: int) -> list[slice]:
    return [slice(i, i + TILE) for i in range(0, n, TILE)]


def compare(a: dict[str, np.ndarray], b: dict[str, np.ndarray], cell: int, same: bool,
            least: float) -> tuple[np.ndarray, ...]:
    """Compare residents ``a`` of a cell with block ``b``: residents or visitors.

    ``visits`` holds a bit for each cell that a vector visits.
    Returns (rep, links, root) of all vectors with a link: how many vectors they
    link to here, and the smallest one that these links reach.
    """
    reps = np.unique(np.concatenate([a["rep"], b["rep"]]))
    at_a, at_b = np.searchsorted(reps, a["rep"]), np.searchsorted(reps, b["rep"])
    links = np.zeros(len(reps), np.int64)
    forest = [(np.zeros(0, np.int64),) * 2]
    for s in _tiles(len(at_a)):
        for t in _tiles(len(at_b)):
            if same and t.start < s.start:
                continue
            i, j = np.nonzero(a["x"][s] @ b["x"][t].T >= least)
            i, j = i + s.start, j + t.start
            if same:
                once = i < j
            else:  # pairs that also meet in the visitor's home count in the lower cell
                home = b["home"][j]
                met = np.unpackbits(a["visits"][i, home >> 3][:, None], axis=1)[np.arange(len(i)), home & 7]
                once = (home >= cell) | (met == 0)
            i, j = i[once], j[once]
            np.add.at(links, at_a[i], b["copies"][j])
            np.add.at(links, at_b[j], a["copies"][i])
            met, at = np.unique(np.concatenate([at_a[i], at_b[j]]), return_inverse=True)
            forest.append((met, met[local_roots(len(met), *np.split(at, 2))]))
    root = local_roots(len(reps), *(np.concatenate(x) for x in zip(*forest, strict=True)))
    found = links > 0
    return reps[found], links[found], reps[root[found]]


def _linked(distinct: DataFrame, width: int, n: int, least: float, margin: float) -> DataFrame:
    """(v, copies, n_links, component_id) of the ``n`` distinct vectors of length ``width``."""
    distinct = distinct.where(F.size("v") == width).checkpoint()
    share = min(1.0, SAMPLE / n)
    sample = distinct.where(F.pmod(F.xxhash64("v"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    x = unit_rows(np.array([r.v for r in sample.orderBy("rep").select("v").limit(2 * SAMPLE).collect()] or
                           [[1.0] * width]))
    centres = fit_cells(x, min(MAX_CELLS, max(1, n // CELL)))
    k = len(centres)

    # How many residents and visitors each cell has decides its blocks.
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, k), np.int64)
        for batch in _slices(batches, k):
            home, seen = visits(unit_rows(_matrix(batch.column(0))), centres, margin)
            total[0] += np.bincount(home, minlength=k)
            total[1] += seen.sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k)), pa.array(total[0]), pa.array(total[1])],
                                         names=["cell", "residents", "seen"])

    load = {r.cell: (r.residents, r.seen - r.residents) for r in distinct.select("v").mapInArrow(
        count, "cell long, residents long, seen long").groupBy("cell").agg(
        F.sum("residents").alias("residents"), F.sum("seen").alias("seen")).collect()}
    # Larger blocks mean fewer copies of each vector.
    size = max(1, BLOCK // width)
    blocks = np.array([[max(1, -(-load[c][0] // size)), -(-load[c][1] // size)] for c in range(k)])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each vector to the block comparisons that it takes part in."""
        for batch in _slices(batches, k):
            home, seen = visits(unit_rows(_matrix(batch.column(0))), centres, margin)
            reps = batch.column(1).to_numpy()
            packed = np.packbits(seen, axis=1)
            row, cell = np.nonzero(seen)
            own, guests = blocks[cell].T
            at = (reps[row].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)
            resident = cell == home[row]
            mine = np.where(resident, at % own, own + at % np.maximum(guests, 1))
            # Residents meet all blocks of their cell, visitors those of the residents.
            ends = np.cumsum(own + np.where(resident, guests, 0))
            for first in range(0, int(ends[-1]), SLICE):
                n = np.arange(first, min(first + SLICE, int(ends[-1])))
                visit = np.searchsorted(ends, n, "right")
                other = n - np.concatenate([[0], ends])[visit]
                me, rows = mine[visit], row[visit]
                taken = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell[visit]), pa.array(np.minimum(me, other)), pa.array(np.maximum(me, other)),
                     pa.array((me > other).astype(np.int64)), taken.column(1), taken.column(2), taken.column(0),
                     pa.array(home[rows]), pa.array([packed[i].tobytes() for i in rows], pa.binary())],
                    names=["cell", "left", "right", "side", "rep", "copies", "v", "home", "seen"])

    def meet(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        cell, left, right = (table.column(c)[0].as_py() for c in ("cell", "left", "right"))
        x = unit_rows(_matrix(table.column("v").combine_chunks()))
        seen = np.frombuffer(b"".join(table.column("seen").to_pylist()), np.uint8).reshape(len(x), -1)
        parts = {"x": x, "visits": seen, **{c: table.column(c).to_numpy() for c in ("rep", "copies", "home")}}
        side = table.column("side").to_numpy()
        a, b = ({n: v[side == s] for n, v in parts.items()} for s in (0, 1))
        reps, links, roots = compare(a, a if left == right else b, cell, left == right, least)
        return pa.table({"rep": pa.array(reps, pa.int64()), "links": pa.array(links, pa.int64()),
                         "root": pa.array(roots, pa.int64())})

    found = (distinct.select("v", F.col("rep").cast("long"), "copies")
             .mapInArrow(deal, "cell long, left long, right long, side long, rep long, copies long, "
                               "v array<double>, home long, seen binary")
             .groupBy("cell", "left", "right").applyInArrow(meet, "rep long, links long, root long").checkpoint())
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("rep <> root"), "rep", "root")
    # A row without any link is its own component.
    return (distinct.select("v", F.col("rep").cast("long").alias("rep"), "copies").join(links, "rep", "left")
            .join(groups.withColumnRenamed("vertex", "rep"), "rep", "left")
            .select("v", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                    F.coalesce("component", "rep").alias("component_id")))


def near_duplicates(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding",
                    least: float = 0.95, margin: float | None = None) -> DataFrame:
    """(id, n_links, component_id, kept) for each row.

    ``n_links`` counts the other rows whose cosine is ``least`` or more;
    ``component_id`` is the smallest id that links reach.  Vectors that are
    null, zero or not finite link with nothing, and so do rows without an id.
    Vectors link with others of their length.  Equal vectors are compared once.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    if margin is None:
        margin = float(np.sqrt(2 - 2 * least)) / 2
    all_rows = vectors.select(F.col(id_column).alias("id"), F.col(vector).cast("array<double>").alias("v"))
    sound = (F.col("id").isNotNull() & F.coalesce(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (
        F.abs(x) < float("inf"))), F.lit(False)) & F.coalesce(F.exists("v", lambda x: x != 0), F.lit(False)))
    good = all_rows.where(sound)
    distinct = good.groupBy("v").agg(F.min("id").alias("rep"), F.count("*").alias("copies"))
    sizes = distinct.groupBy(F.size("v").alias("n")).count().collect()
    if not sizes:
        return all_rows.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"),
                               F.col("id").alias("component_id"), F.col("id").isNotNull().alias("kept"))
    known = reduce(DataFrame.unionByName, [_linked(distinct, width, n, least, margin) for width, n in sizes])
    alone = all_rows.where(~sound).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    out = with_group(good, known.checkpoint(), ["v"], "copies").select("id", "n_links", "component_id").unionByName(alone)
    return out.select(F.col("id").alias(id_column), "n_links", "component_id",
                      F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))
