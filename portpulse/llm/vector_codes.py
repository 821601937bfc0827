"""Short codes for vectors: one byte for each of a few parts of a vector.

Vectors become whole numbers and are cut into equal parts.  Each part has a
codebook of a few entries, fitted by k-means over all vectors, and a vector's
code lists the entry nearest to each of its parts.  All arithmetic is exact, so
a table gives the same codes however Spark deals out its rows.

Nearest entries are found by grid cells.  A cell's entries are tested once: one
whose least distance to the cell's box exceeds another's greatest can't be
nearest to anything inside it.  The others are remembered for the cell, and a
part is compared with those of its cell only.

Vectors that are null or hold null or non-finite components have no code.
Shorter vectors count as if zeros followed them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portpulse.llm.text_blocks import unused

#: A component x counts as floor(SCALE * x).
SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Width of a grid cell in each direction.
CELL = 1024
#: Cells remembered at a time; a task that meets more of them starts afresh.
MAX_CELLS = 1 << 16
#: Rows that are compared at once.
SLICE = 4096

_LONG = (1 << 63) - 1


def usable(vector: str | Column) -> Column:
    """True for a vector without null or non-finite components."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector.cast("array<double>"), lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


class Codebook:
    """The entries of one part, with the grid cells met so far."""

    def __init__(self, entries: list[list[int]], cell: int = CELL):
        top = max((abs(x) for e in entries for x in e), default=0)
        #: Components up to this size can be squared and added in 64 bits.
        self.limit = int((2 ** 62 / max(1, len(entries[0]))) ** 0.5 / 2)
        self.entries = np.array(entries, np.int64 if top <= self.limit else object)
        self.width = cell
        self._forget()

    def _forget(self) -> None:
        k, d = self.entries.shape
        self.keys, self.cells, self.near = np.zeros(0, np.uint64), np.zeros((0, d), np.int64), np.zeros((0, k), bool)

    def _undominated(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, the entries that may be nearest to a point in it."""
        low = (cells * self.width)[:, None]
        below, above = low - self.entries, self.entries - (low + self.width - 1)
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(2)
        greatest = (np.minimum(below, above) ** 2).sum(2)
        return least <= greatest.min(1, keepdims=True)

    def _candidates(self, x: np.ndarray) -> np.ndarray:
        cells = x // self.width
        odd = np.arange(1, 2 * x.shape[1], 2).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)
        keys = (cells.astype(np.uint64) * odd).sum(1, dtype=np.uint64)
        keys ^= keys >> np.uint64(29)
        found, first, which = np.unique(keys, return_index=True, return_inverse=True)
        fresh = ~np.isin(found, self.keys, assume_unique=True)
        if fresh.any():
            if len(self.keys) + fresh.sum() > MAX_CELLS:
                self._forget()
                fresh[:] = True
            new = cells[first[fresh]]
            keys = np.concatenate([self.keys, found[fresh]])
            order = np.argsort(keys)
            self.keys, self.cells = keys[order], np.concatenate([self.cells, new])[order]
            self.near = np.concatenate([self.near, self._undominated(new)])[order]
        at = np.searchsorted(self.keys, found)[which]
        # Two cells with one key are unlikely; a part in the second is compared with all entries.
        return self.near[at] | (self.cells[at] != cells).any(1, keepdims=True)

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry (the lower one of equals) and its squared distance."""
        if self.entries.dtype == object or x.dtype == object or np.abs(x).max(initial=0) > self.limit:
            squares = ((x[:, None].astype(object) - self.entries) ** 2).sum(2)
            index = np.array([min(range(len(row)), key=row.__getitem__) for row in squares], np.int64)
            return index, squares[np.arange(len(x)), index] if len(x) else np.zeros(0, np.int64)
        row, entry = np.nonzero(self._candidates(x))
        squares = ((x[row] - self.entries[entry]) ** 2).sum(1)
        starts = np.searchsorted(row, np.arange(len(x)))
        least = np.minimum.reduceat(squares, starts) if len(x) else squares
        hits = np.flatnonzero(squares == least[row])
        return entry[hits[np.searchsorted(row[hits], np.arange(len(x)))]], least


@dataclass(frozen=True)
class Codebooks:
    """For each part, its entries as lists of whole numbers."""

    parts: list[list[list[int]]]

    def digest(self) -> str:
        """SHA-256 of all components by part, entry and position, in lower-case hexadecimal."""
        return sha256(",".join(str(x) for part in self.parts for e in part for x in e).encode()).hexdigest()


def _whole(vectors: pa.Array, dims: int) -> np.ndarray:
    """Rows of ``dims`` whole numbers; numbers beyond 64 bits are Python's."""
    ends = np.concatenate([[0], np.cumsum(vectors.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    out = np.zeros((len(vectors), dims))
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(vectors)), np.diff(ends))
    out[row, np.arange(len(values)) - ends[row]] = values
    if np.abs(out).max(initial=0) < 2 ** 36:  # a slice's sum fits in 64 bits too
        return np.floor(out * SCALE).astype(np.int64)
    return np.frompyfunc(lambda x: int(x * SCALE // 1) if abs(x) < 2 ** 53 else int(x) * SCALE, 1, 1)(out)


def _slices(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Pieces of the batches with the vectors of their last column, as (row, part, position)."""
    for batch in batches:
        for first in range(0, batch.num_rows, SLICE):
            piece = batch.slice(first, SLICE)
            yield piece, _whole(piece.column(piece.num_columns - 1), dims).reshape(piece.num_rows, PARTS, -1)


def _vectors(df: DataFrame, vector: str, keep: Sequence[str] = ()) -> DataFrame:
    return df.where(usable(vector)).select(*[df[c] for c in keep], F.col(vector).cast("array<double>").alias("_v"))


def _refit(rows: DataFrame, books: Codebooks, dims: int) -> Codebooks:
    """Move each entry to the floor of the mean of the parts nearest to it."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tested = [Codebook(b) for b in books.parts]
        sums = [[[0] * len(e) for e in b] for b in books.parts]
        counts = np.zeros((PARTS, ENTRIES), np.int64)
        for _, x in _slices(batches, dims):
            for p, book in enumerate(tested):
                index, _ = book.nearest(x[:, p])
                for e in np.unique(index).tolist():
                    mine = x[index == e, p]
                    counts[p, e] += len(mine)
                    sums[p][e] = [a + int(b) for a, b in zip(sums[p][e], mine.sum(0))]
        used = list(zip(*np.nonzero(counts), strict=True))
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([p for p, _ in used], pa.int32()), "entry": pa.array([e for _, e in used], pa.int32()),
            "n": pa.array([counts[u] for u in used], pa.int64()),
            "sums": pa.array([[str(s) for s in sums[p][e]] for p, e in used], pa.list_(pa.string()))})

    def mean(key: tuple, tasks: pd.DataFrame) -> pd.DataFrame:
        total = [sum(map(int, column)) for column in zip(*tasks["sums"], strict=True)]
        n = int(tasks["n"].sum())
        return pd.DataFrame({"part": [key[0]], "entry": [key[1]], "at": [[str(t // n) for t in total]]})

    # Each task sends one row for each entry; the sums are texts, since they may exceed 64 bits.
    moved = (rows.mapInArrow(add, "part int, entry int, n long, sums array<string>")
             .groupBy("part", "entry").applyInPandas(mean, "part int, entry int, at array<string>"))
    parts = [list(b) for b in books.parts]
    for row in moved.collect():
        parts[row["part"]][row["entry"]] = [int(x) for x in row["at"]]
    return Codebooks(parts)


def fit(df: DataFrame, vector: str = "embedding", id_column: str = "vec_id", rounds: int = ROUNDS) -> Codebooks | None:
    """Codebooks that start at the parts of the ``ENTRIES`` smallest ids and move ``rounds`` times.

    None for a table without a usable vector.
    """
    rows = _vectors(df, vector, [id_column])
    longest = rows.agg(F.max(F.size("_v"))).first()[0]
    if longest is None:
        return None
    dims = max(1, -(-longest // PARTS)) * PARTS
    first = rows.orderBy(F.col(id_column).asc_nulls_last(), "_v").limit(ENTRIES).select("_v").toArrow()
    start = _whole(first.column(0).combine_chunks(), dims).reshape(first.num_rows, PARTS, -1)
    books = Codebooks([[[int(x) for x in e] for e in start[:, p]] for p in range(PARTS)])
    for _ in range(rounds):
        books = _refit(rows.select("_v"), books, dims)
    return books


def encoded(df: DataFrame, books: Codebooks | None, keep: Sequence[str], vector: str = "embedding") -> DataFrame:
    """Columns ``keep`` of each usable vector with its ``code`` and ``error``.

    ``code`` has two hexadecimal digits for each part.  ``error`` is the sum of the
    squared distances to the entries, null beyond 64 bits.  A kept column of one
    of these names stays; the new one then has underscores before its name.
    """
    rows = _vectors(df, vector, keep)
    kept = df.select(*keep)
    shape = T.StructType([*kept.schema, T.StructField(unused(kept, "code"), T.StringType()),
                          T.StructField(unused(kept, "error"), T.LongType())])
    if books is None:
        return df.sparkSession.createDataFrame([], shape)
    dims = PARTS * len(books.parts[0][0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tested = [Codebook(b) for b in books.parts]
        for piece, x in _slices(batches, dims):
            found = [book.nearest(x[:, p]) for p, book in enumerate(tested)]
            digits = np.stack([index for index, _ in found], 1).astype(np.uint8)
            codes = [row.tobytes().hex() for row in digits]
            errors = [e if e <= _LONG else None for e in map(int, sum(d.astype(object) for _, d in found))]
            yield pa.RecordBatch.from_arrays([*piece.columns[:-1], pa.array(codes, pa.string()),
                                              pa.array(errors, pa.int64())], names=shape.names)

    return rows.mapInArrow(run, shape)
