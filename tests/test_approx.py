"""Sketch-based queries checked against exact counts and ranks."""

from __future__ import annotations

import math

from portpulse.plans import log_jobs, results_jobs


def test_distinct_series_estimate_within_five_percent(spark, small, duck_small):
    exact = dict(duck_small.execute(
        "SELECT CAST(observed_at AS DATE), count(DISTINCT (host, port)) FROM probe_log GROUP BY 1").fetchall())
    rows_per_day = dict(duck_small.execute(
        "SELECT CAST(observed_at AS DATE), count(*) FROM probe_log GROUP BY 1").fetchall())
    got = log_jobs.approx_distinct_series_per_day(spark, small).collect()
    assert {r.day for r in got} == set(exact)
    for r in got:
        assert r.row_count == rows_per_day[r.day]
        assert abs(r.series_estimate - exact[r.day]) <= 0.05 * exact[r.day]


def test_latency_quantiles_within_one_percent_of_rank(spark, small, duck_small):
    lat = duck_small.execute("""
        SELECT set_id, epoch_us(finished_at) - epoch_us(started_at) AS us
        FROM (SELECT DISTINCT ON (seq) * FROM probe_results ORDER BY seq)
        WHERE started_at IS NOT NULL AND finished_at IS NOT NULL AND finished_at >= started_at
    """).fetchall()
    by_set: dict[int, list[int]] = {}
    for s, us in lat:
        by_set.setdefault(s, []).append(us)
    got = results_jobs.approx_probe_latency_quantiles(spark, small).collect()
    assert {r.set_id for r in got} == set(by_set)
    for r in got:
        values = sorted(by_set[r.set_id])
        n = len(values)
        assert r.probes == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * n)
            lo = sum(x < v for x in values) + 1
            hi = sum(x <= v for x in values)
            assert v in values and lo - 0.01 * n <= target <= hi + 0.01 * n
