"""Source mixing against a plain computation of targets."""

import re
from collections import defaultdict

import pytest

from portpulse.llm import curriculum


def plain_targets(words, share=1.5, most=2.0):
    order = sorted(words, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, left, live = dict.fromkeys(order, 0.0), share * sum(words.values()), set(order)
    while left > 1e-9 and live:
        total, excess = sum(weight[s] for s in live), 0.0
        for s in live:
            target[s] += left * weight[s] / total
            excess += max(0.0, target[s] - most * words[s])
            target[s] = min(target[s], most * words[s])
        live = {s for s in live if target[s] < most * words[s]}
        left = excess
    return target


def test_targets_and_taken(spark):
    rows = [(i, f"s{i % 7}" if i % 3 else "s0", "w " * (i % 50 + 1), i) for i in range(900)]
    rows += [(5, None, " a\tb ", 1), (5, None, " a\tb ", 1), (None, "é", None, 2), (None, "", "", 2), (7, "z", "x y z", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, mix int")
    out = curriculum.curriculum(docs, name="_mix").collect()
    assert len(out) == len(rows)
    words, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in out:
        size = len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        assert r["_mix"].size == size and 0 <= r["_mix"].copies <= 2
        assert list(r["_mix"]["at"]) == sorted(r["_mix"]["at"]) and len(r["_mix"]["at"]) == r["_mix"].copies
        assert all(0 <= t <= 1 for t in r["_mix"]["at"])
        words[r.source] += size
        taken[r.source] += size * r["_mix"].copies
        largest[r.source] = max(largest[r.source], size)
    target = plain_targets(words)
    for r in out:
        assert r["_mix"].source_size == words[r.source]
        assert r["_mix"].target == pytest.approx(target[r.source])
    for s in words:
        assert abs(taken[s] - target[s]) <= largest[s] / 2 + 1e-6
    again = curriculum.curriculum(docs.repartition(5), name="_mix").collect()
    assert sorted(map(repr, again)) == sorted(map(repr, out))


def test_training_order_repeats_rows(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2], "w " * 10) for i in range(200)],
                                 "doc_id long, source string, text string")
    order = curriculum.mixed(docs)
    assert order.columns == docs.columns and order.count() == pytest.approx(300, abs=1)
    assert curriculum.mixed(docs.limit(0)).count() == 0


def test_demand_time_inverts_the_integral(spark):
    from pyspark.sql import functions as F
    for slope in (-1.0, -0.5, 0.0, 0.3, 1.0):
        df = spark.range(21).select((F.col("id") / 20).alias("t"))
        df = df.withColumn("u", F.expr(f"t + {slope}D * (t * t - t)"))
        for r in df.withColumn("back", curriculum.demand_time(F.col("u"), F.lit(slope))).collect():
            assert r.back == pytest.approx(r.t, abs=1e-7)
