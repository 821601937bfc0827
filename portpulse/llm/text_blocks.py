"""Whole texts as byte blocks inside Arrow tasks.

``map_texts`` runs a function over a table's texts in blocks of bounded size.
A block exposes the UTF-8 bytes of all its texts as one array, so that word
boundaries, hashes and counts are array operations instead of Python loops.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Texts of one block hold about this many bytes; a longer text is alone.
BLOCK_BYTES = 4 << 20

#: Space, tab, newline, vertical tab, form feed, carriage return.
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

_U = np.uint64
_P1, _P2, _P3, _P4, _P5 = (_U(x) for x in (
    11400714785074694791, 14029467366897019727, 1609587929392839161,
    9650029242287828579, 2870177450012600261))


class TextBlock:
    """Texts of some rows; null counts as the empty text."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary()).fill_null(b"")
        self.n = len(column)
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + self.n + 1]
        first, last = (int(offsets[0]), int(offsets[-1])) if self.n else (0, 0)
        self.data = np.frombuffer(data, np.uint8)[first:last] if last > first else np.zeros(0, np.uint8)
        self.offsets = offsets - first if self.n else np.zeros(1, np.int64)

    def raw(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()

    def text(self, i: int) -> str:
        return self.raw(i).decode("utf-8", "replace")

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of a per-byte array over each text."""
        total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The runs of bytes that are not white space."""
        return self.runs(~WHITE)

    def runs(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(starts, ends, first): the byte ranges of all runs of ``members``, a
        truth value for each byte; for each text the index of its first run, with
        the number of runs at the end."""
        solid = np.zeros(len(self.data) + 2, bool)
        solid[1:-1] = members[self.data]
        starts = solid[1:] & ~solid[:-1]
        ends = solid[:-1] & ~solid[1:]
        edges = self.offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(self.data))]
        joined = edges[solid[edges] & solid[edges + 1]]
        starts[joined] = True
        ends[joined] = True
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
        return starts, ends, np.searchsorted(starts, self.offsets)

    def joined(self, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(data, starts): the given ranges, A-Z in lower case, with one space after each."""
        lengths = ends - starts + 1
        new = np.concatenate([[0], np.cumsum(lengths)])
        at = np.arange(new[-1]) + np.repeat(starts - new[:-1], lengths)
        data = np.append(self.data, np.uint8(32))[at]
        data[new[1:] - 1] = 32
        data[(data >= 65) & (data <= 90)] += 32
        return data, new[:-1]


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << _U(bits)) | (x >> _U(64 - bits))


def xxh64(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of many byte ranges of one array, hashed side by side."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    at, left = starts.astype(np.int64), lengths.astype(np.int64)
    with np.errstate(over="ignore"):
        seed = _U(seed)
        h = np.full(len(at), seed + _P5)
        whole = np.flatnonzero(left > 2048)  # few of them, each long enough for a call of its own
        long = np.flatnonzero((left >= 32) & (left <= 2048))
        if long.size:
            v = [np.full(long.size, x) for x in (seed + _P1 + _P2, seed + _P2, seed, seed - _P1)]
            p, stripes, live = at[long], left[long] // 32, np.arange(long.size)
            while live.size:
                for k in range(4):
                    v[k][live] = _turn(v[k][live] + lanes[p[live] + 8 * k] * _P2, 31) * _P1
                p[live] += 32
                stripes[live] -= 1
                live = live[stripes[live] > 0]
            x = _turn(v[0], 1) + _turn(v[1], 7) + _turn(v[2], 12) + _turn(v[3], 18)
            for k in range(4):
                x = (x ^ (_turn(v[k] * _P2, 31) * _P1)) * _P1 + _P4
            h[long], at[long] = x, p
            left[long] %= 32
        h += lengths.astype(_U)
        left[whole] = 0
        while (live := np.flatnonzero(left >= 8)).size:
            x = h[live] ^ (_turn(lanes[at[live]] * _P2, 31) * _P1)
            h[live] = _turn(x, 27) * _P1 + _P4
            at[live] += 8
            left[live] -= 8
        live = np.flatnonzero(left >= 4)
        x = h[live] ^ ((lanes[at[live]] & _U(0xFFFFFFFF)) * _P1)
        h[live] = _turn(x, 23) * _P2 + _P3
        at[live] += 4
        left[live] -= 4
        while (live := np.flatnonzero(left > 0)).size:
            h[live] = _turn(h[live] ^ (padded[at[live]].astype(_U) * _P5), 11) * _P1
            at[live] += 1
            left[live] -= 1
        h ^= h >> _U(33)
        h *= _P2
        h ^= h >> _U(29)
        h *= _P3
        h ^= h >> _U(32)
    for i in whole:
        h[i] = xxhash.xxh64_intdigest(data[starts[i]:starts[i] + lengths[i]].tobytes(), int(seed))
    return h


def _blocks(batch: pa.RecordBatch, at: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about BLOCK_BYTES."""
    sizes = np.diff(TextBlock(batch.column(at)).offsets)
    first, held = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if held and held + size > BLOCK_BYTES:
            yield batch.slice(first, i - first)
            first, held = i, 0
        held += size
    if first < batch.num_rows:
        yield batch.slice(first)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it if the table has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def map_texts(df: DataFrame, keep: Sequence[str], fields: str, start: Callable,
              text: str = "text", keep_if: str | None = None) -> DataFrame:
    """Columns ``keep`` of ``df`` and new ``fields`` made from each whole text.

    ``start()`` runs once in each task and returns a function from a
    ``TextBlock`` to one array for each field.  ``fields`` is a DDL schema.
    With ``keep_if``, a boolean field that is not itself returned, only rows
    for which it is true are returned.
    """
    added = T.StructType.fromDDL(fields)
    names = [f.name for f in added]
    types = {f.name: to_arrow_type(f.dataType) for f in added}  # lists of nulls have no type of their own
    shape = T.StructType([df.schema[c] for c in keep] + [f for f in added if f.name != keep_if])
    columns = list(dict.fromkeys([*keep, text]))
    at, kept = columns.index(text), [columns.index(c) for c in keep]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part in _blocks(batch, at):
                made = dict(zip(names, work(TextBlock(part.column(at))), strict=True))
                mask = made.pop(keep_if) if keep_if else None
                out = pa.RecordBatch.from_arrays(
                    [*(part.column(i) for i in kept), *(pa.array(x, types[n]) if isinstance(x, list) else pa.array(x)
                                                        for n, x in made.items())],
                    names=shape.names)
                yield out.filter(pa.array(mask)) if keep_if else out

    return df.select(*[df[c] for c in columns]).mapInArrow(run, shape)
