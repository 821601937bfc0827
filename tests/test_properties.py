"""Properties against a brute-force definition of the interval model."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from portpulse.operators import intervals as iv
from portpulse.schemas import LOG
from tests.helpers import rows

BASE = datetime(2024, 1, 1)

row_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "A", " a"]), st.sampled_from([80, 443]),
              st.sampled_from([None, "x", "y"]), st.booleans(), st.integers(0, 40)),
    min_size=0, max_size=30)


def brute_totals(data):
    by_series = defaultdict(list)
    for r in data:
        by_series[(r[1], r[3])].append(r)
    totals = defaultdict(int)
    for (host, port), rs in by_series.items():
        times = sorted({r[5] for r in rs})
        for t0, t1 in zip(times, times[1:]):
            for a in (r for r in rs if r[5] == t0):
                for b in (r for r in rs if r[5] == t1):
                    key = (host, port, a[2], int(a[4]) * 2 + int(b[4]))
                    totals[key] += int((t1 - t0).total_seconds())
    return sorted(((*k, v) for k, v in totals.items()), key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(row_strategy)
def test_totals_equal_brute_force(spark, generated):
    data = [(i + 1, h, lab, p, o, BASE + timedelta(minutes=m * 37))
            for i, (h, p, lab, o, m) in enumerate(generated)]
    log = spark.createDataFrame(data, LOG)
    assert rows(iv.interval_totals(log)) == brute_totals(data)
    changes = {(r.start_id, r.end_id) for r in iv.state_changes(log).collect()}
    typed = {(r.start_id, r.end_id) for r in iv.intervals(log).collect() if r.interval_type in (1, 2)}
    assert changes == typed


series_strategy = st.lists(
    st.tuples(st.sampled_from(["s1", "s2", "s3"]), st.integers(0, 500), st.integers(-5, 5)),
    min_size=0, max_size=60, unique_by=lambda r: (r[0], r[1]))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(series_strategy)
def test_scan_series_equals_a_sorted_walk(spark, generated):
    from pyspark.sql import functions as F

    from portpulse.operators.sequence import number_bucket, scan_series

    df = spark.createDataFrame(generated, "k string, t long, v long")
    # Buckets of width 7 over t in 0..500 leave many of them empty.
    got = scan_series(df, ["k"], "t", lead=["v"], lag=["v"],
                      running=[("total", "sum", "v", True), ("before", "max", "v", False)],
                      bucket=number_bucket(F.col("t"), 7))
    got = {(r.k, r.t): (r.next_t, r.next_v, r.prev_t, r.prev_v, r.total, r.before) for r in got.collect()}
    want = {}
    for key in {r[0] for r in generated}:
        rows_ = sorted((r for r in generated if r[0] == key), key=lambda r: r[1])
        total, best = 0, None
        for i, (_, t, v) in enumerate(rows_):
            nxt = rows_[i + 1] if i + 1 < len(rows_) else None
            prv = rows_[i - 1] if i > 0 else None
            total += v
            want[(key, t)] = (nxt[1] if nxt else None, nxt[2] if nxt else None,
                              prv[1] if prv else None, prv[2] if prv else None, total, best)
            best = v if best is None else max(best, v)
    assert got == want


def test_rows_at_bucket_edges_are_found_without_dealing_the_log_twice(spark, capsys):
    # Made-up observations: days with one instant, with several and with none, and ties at the edges.
    times = [datetime(2024, 1, d, h) for d, h in ((1, 0), (1, 0), (1, 23), (2, 5), (2, 5), (5, 0), (5, 9), (5, 9), (6, 1))]
    log = spark.createDataFrame([(i, "h", None, 80, i % 2 == 0, t) for i, t in enumerate(times)], LOG)
    found = iv.next_observation_time(log)
    found.explain()
    assert capsys.readouterr().out.count("REPARTITION_BY_NUM") == 1
    later = {i: min((u for u in times if u > t), default=None) for i, t in enumerate(times)}
    assert {r.id: r.next_at for r in found.collect()} == {i: t for i, t in later.items() if t}
    pairs = {(i, j) for i, t in later.items() for j, u in enumerate(times) if t == u}
    assert {(r.start_id, r.end_id) for r in iv.pair_successors(log).collect()} == pairs
