"""Vector codes and group totals against plain Python."""

import random

import numpy as np
import pytest

from portpulse.llm import group_totals, jobs, vector_codes
from portpulse.operators import groups
from tests.helpers import rows

SHAPE = "vec_id long, embedding array<float>, label string, code int"


def plain_codes(vectors, parts=8, entries=16, rounds=6):
    """{id: (code, error)} and all final components, with Python's whole numbers."""
    whole = {i: [int(x * 4096 // 1) for x in map(float, v)] for i, v in vectors.items()}
    dims = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * dims:(p + 1) * dims] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for x in cut.values():
                groups.setdefault(nearest(x[p], book)[1], []).append(x[p])
            for k, members in groups.items():
                book[k] = [sum(c) // len(members) for c in zip(*members)]
    found = {i: [nearest(x, b) for x, b in zip(v, books)] for i, v in cut.items()}
    return ({i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()},
            [x for b in books for e in b for x in e])


def vectors(n, dims=16, seed=1):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, .3) for _ in range(dims)] for _ in range(12)]
    out = {i: [float(np.float32(c + rng.gauss(0, .05))) for c in rng.choice(centres)] for i in range(n)}
    out.update({n + 1: out[0], n + 2: [0.0] * dims, n + 3: [5.5] * dims})  # a copy, zeros, an outlier
    return out


@pytest.mark.parametrize("outlier", [1.0, 1e12, 3e38])
def test_codes_equal_plain_python(spark, outlier):
    given = vectors(300)
    given[700] = [outlier] + [0.25] * 15
    bad = [(901, None), (902, [None] + [0.1] * 15), (903, [float("nan")] * 16), (904, [float("-inf")] + [0.0] * 15)]
    df = spark.createDataFrame([(i, v, "x", 7) for i, v in [*given.items(), *bad]], SHAPE).repartition(5)
    given[700][0] = float(np.float32(outlier))
    want, components = plain_codes(given)
    books = vector_codes.fit(df)
    assert [x for b in books.parts for e in b for x in e] == components
    got = vector_codes.encoded(df, books, ["vec_id", "code"])
    assert got.columns == ["vec_id", "code", "_code", "error"]
    assert {r.vec_id: (r._code, r.error) for r in got.collect()} == {
        i: (c, e if e < 2 ** 63 else None) for i, (c, e) in want.items()}


def test_remembered_cells_lose_no_nearest_entry():
    rng = np.random.default_rng(0)
    entries = rng.integers(-900, 900, (16, 3))
    entries[5] = entries[2]
    for cell in (1, 50, 700, 10_000):
        book = vector_codes.Codebook(entries.tolist(), cell)
        for _ in range(3):
            x = rng.integers(-1500, 1500, (500, 3))
            squares = ((x[:, None] - entries) ** 2).sum(2)
            index, least = book.nearest(x)
            assert index.tolist() == squares.argmin(1).tolist() and least.tolist() == squares.min(1).tolist()


def test_few_short_and_no_vectors(spark):
    df = spark.createDataFrame([(3, [1.0], None, 0), (1, [], None, 0), (2, [0.5] * 9, "a", 0)], SHAPE)
    books = vector_codes.fit(df)
    assert [len(b) for b in books.parts] == [3] * 8 and len(books.parts[0][0]) == 2
    assert all(r.error == 0 for r in vector_codes.encoded(df, books, []).collect())
    assert vector_codes.fit(df.limit(0)) is None
    assert vector_codes.encoded(df.limit(0), None, ["vec_id"]).count() == 0


def test_job_sums_errors_by_label(spark, tmp_dir):
    given = vectors(60, 64)
    spark.createDataFrame([(i, v, [None, "a", "b"][i % 3], 0) for i, v in given.items()], SHAPE).write.parquet(
        f"{tmp_dir}/embeddings.parquet")
    want, _ = plain_codes(given)
    sums = [sum(want[i][1] for i in given if i % 3 == k) for k in range(3)]
    got = jobs.compressed_vectors(spark, tmp_dir).collect()
    assert sorted((r.vec_id, r.code, r.error, r.label_error) for r in got) == sorted(
        (i, *want[i], sums[i % 3]) for i in given)


def test_totals_of_common_and_rare_groups(spark, monkeypatch):
    monkeypatch.setattr(groups, "COMMON", 3)
    cells = [("a", 1)] * 6 + [(None, 2)] * 5 + [("b", 5), ("c", None), ("c", 4)]
    got = group_totals.with_total(spark.createDataFrame(cells, "g string, v long"), "g", "v", "t")
    totals = {"a": 6, None: 10, "b": 5, "c": 4}
    assert rows(got) == sorted(((g, v, totals[g]) for g, v in cells), key=repr)
