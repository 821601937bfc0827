"""Vector groups against all cosines, with and without blocks and cells."""

import numpy as np
import pytest

from portpulse.llm import near_vectors


def plain(rows, least):
    ids = [i for i, v in rows if i is not None and v is not None and None not in v and np.isfinite(v).all() and any(v)]
    by_id = dict(rows)
    x = near_vectors.unit_rows(np.array([by_id[i] for i in ids]))
    linked = x @ x.T >= least
    np.fill_diagonal(linked, False)
    low = np.array(ids)
    while True:
        new = np.minimum(low, np.where(linked, low[None, :], low.max()).min(1))
        if (new == low).all():
            break
        low = new
    out = {i: (0, i) for i, _ in rows if i is not None}
    out.update({i: (int(n), int(c)) for i, n, c in zip(ids, linked.sum(1), low)})
    return out


@pytest.mark.parametrize("cell, block, tile", [(4096, 1 << 21, 2048), (40, 8 * 16, 2048), (40, 8 * 30, 7), (400, 1 << 21, 50)])
def test_links_equal_all_pairs(spark, monkeypatch, cell, block, tile):
    for name, value in (("CELL", cell), ("BLOCK", block), ("TILE", tile), ("SLICE", 100)):
        monkeypatch.setattr(near_vectors, name, value)
    rng = np.random.default_rng(4)
    x = rng.normal(size=(160, 8))
    for size, noise in ((60, 0.12), (40, 0.2), (20, 0.0)):  # groups around one vector, the last of equal ones
        x = np.concatenate([x, x[rng.integers(160)] + rng.normal(size=(size, 8)) * noise])
    rows = [(int(i), [float(c) for c in v]) for i, v in zip(rng.permutation(len(x)) * 3, x)]
    rows += [(1, None), (4, [0.0] * 8), (7, [float("nan")] * 8), (10, [None] * 8), (13, [float("inf")] * 8), (16, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = near_vectors.near_duplicates(df).collect()
    want = plain([r for r in rows if r[0] != 16], 0.95) | {16: (0, 16)}
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in got) and len(got) == len(rows)


def test_each_length_is_compared(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.01]), (3, [0.0, 1.0]), (4, [1.0, 0.0, 0.0]), (5, [1.0, 0.0, 0.0]),
            (6, [1.0, 0.02, 0.0])]
    got = near_vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {
        1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (2, 4), 5: (2, 4), 6: (2, 4)}


def test_no_vectors(spark):
    df = spark.createDataFrame([(1, None), (None, None)], "vec_id long, embedding array<float>")
    assert sorted(map(repr, map(tuple, near_vectors.near_duplicates(df).collect()))) == [
        "(1, 0, 1, True)", "(None, 0, None, False)"]
