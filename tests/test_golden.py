"""Hand-built cases with known answers: ties, renames, null labels, a
one-row series, all four transition types and both duration modes."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from portpulse.operators import availability as av
from portpulse.operators import episodes as ep
from portpulse.operators import intervals as iv
from portpulse.schemas import LOG
from tests.helpers import rows


def at(hms: str) -> datetime:
    return datetime.fromisoformat(f"2024-01-01 {hms}")


GOLDEN = [
    (1, "192.0.2.1", "ap-a", 80, True, at("00:00:00")),
    (2, "192.0.2.1", "ap-a", 80, True, at("00:01:00")),
    (3, "192.0.2.1", "ap-a", 80, False, at("00:02:00")),
    (4, "192.0.2.1", "ap-a", 80, False, at("00:05:00")),
    (5, "192.0.2.1", "ap-a2", 80, True, at("00:10:00")),
    (6, "192.0.2.1", "ap-a2", 80, True, at("00:11:00")),
    (7, "192.0.2.1", "ap-a", 443, True, at("00:00:00")),
    (8, "192.0.2.2", None, 80, True, at("00:00:00")),
    (9, "192.0.2.2", None, 80, False, at("00:00:00")),
    (10, "192.0.2.2", None, 80, True, at("00:01:00")),
    (11, "192.0.2.2", None, 80, True, at("00:01:00")),
]

# (start_id, end_id, label, type, exact seconds, julian seconds)
EXPECTED_INTERVALS = [
    (1, 2, "ap-a", 3, 60, 59), (2, 3, "ap-a", 2, 60, 59), (3, 4, "ap-a", 0, 180, 179),
    (4, 5, "ap-a", 1, 300, 300), (5, 6, "ap-a2", 3, 60, 59), (8, 10, None, 3, 60, 59),
    (8, 11, None, 3, 60, 59), (9, 10, None, 1, 60, 59), (9, 11, None, 1, 60, 59),
]

# (host, label, type, exact total, julian total), all on port 80
EXPECTED_TOTALS = [
    ("192.0.2.1", "ap-a", 0, 180, 179), ("192.0.2.1", "ap-a", 1, 300, 300),
    ("192.0.2.1", "ap-a", 2, 60, 59), ("192.0.2.1", "ap-a", 3, 60, 59),
    ("192.0.2.1", "ap-a2", 3, 60, 59), ("192.0.2.2", None, 1, 120, 118),
    ("192.0.2.2", None, 3, 120, 118),
]


@pytest.fixture()
def golden(spark):
    return spark.createDataFrame(GOLDEN, LOG)


@pytest.mark.parametrize("mode,col", [("exact", 4), ("julian", 5)])
def test_intervals(golden, mode, col):
    got = iv.intervals(golden, duration_mode=mode).select(
        "start_id", "end_id", "label", "interval_type", "duration_s")
    assert rows(got) == sorted(((e[0], e[1], e[2], e[3], e[col]) for e in EXPECTED_INTERVALS), key=repr)


@pytest.mark.parametrize("mode,col", [("exact", 3), ("julian", 4)])
def test_totals(golden, mode, col):
    got = iv.interval_totals(golden, duration_mode=mode)
    want = sorted(((e[0], 80, e[1], e[2], e[col]) for e in EXPECTED_TOTALS), key=repr)
    assert rows(got) == want


def test_state_changes_are_types_one_and_two(golden):
    got = rows(iv.state_changes(golden).select("start_id", "end_id"))
    assert got == sorted([(2, 3), (4, 5), (9, 10), (9, 11)], key=repr)


def test_ties_give_m_times_n_pairs(golden):
    pairs = iv.pair_successors(golden).where(F.col("host") == "192.0.2.2")
    assert pairs.count() == 4


def test_one_row_series_and_last_instant_start_nothing(golden):
    starts = {r.start_id for r in iv.intervals(golden).collect()}
    assert 7 not in starts and 6 not in starts and 10 not in starts


def test_next_observation_time(golden):
    got = rows(iv.next_observation_time(golden).select("id", "next_at"))
    assert (8, at("00:01:00").isoformat()) in got and (9, at("00:01:00").isoformat()) in got
    assert all(r[0] not in (6, 7, 10, 11) for r in got)


def test_empty_log_gives_empty_results(spark):
    empty = spark.createDataFrame([], LOG)
    for df in (iv.intervals(empty), iv.interval_totals(empty), iv.state_changes(empty),
               av.availability_ratio(empty), ep.outage_episodes(empty), ep.current_status(empty)):
        assert df.count() == 0


def test_input_order_does_not_matter(spark, golden):
    shuffled = spark.createDataFrame(list(reversed(GOLDEN)), LOG).repartition(3)
    assert rows(iv.interval_totals(shuffled)) == rows(iv.interval_totals(golden))


def test_hot_series_split_over_buckets_keeps_links(spark):
    # One series spread over many hours and a long gap: links must cross
    # bucket edges and skip empty buckets.
    data = [(i, "h", "x", 1, i % 3 != 0, datetime(2024, 1, 1) + timedelta(seconds=i * 1800))
            for i in range(1, 60)]
    data.append((100, "h", "x", 1, True, datetime(2024, 3, 1)))
    log = spark.createDataFrame(data, LOG)
    total = sum(r.total_s for r in iv.interval_totals(log).collect())
    first, last = min(d[5] for d in data), max(d[5] for d in data)
    assert total == int((last - first).total_seconds())
    assert iv.intervals(log).count() == len(data) - 1


def test_outage_episodes(spark):
    seq = [True, False, False, True, False, True, False, False, False]
    data = [(i + 1, "h", None, 22, s, at(f"00:0{i}:00")) for i, s in enumerate(seq)]
    data.append((20, "h", None, 22, True, at("00:04:00")))  # a tie that keeps instant 4 up
    eps = rows(ep.outage_episodes(spark.createDataFrame(data, LOG))
               .select("down_at", "down_instants", "restored_at", "outage_s"))
    assert eps == sorted([
        (at("00:01:00").isoformat(), 2, at("00:03:00").isoformat(), 120),
        (at("00:06:00").isoformat(), 3, None, None)], key=repr)


def test_current_status_disagreeing_ties_give_null(spark):
    data = [(1, "h", None, 1, True, at("00:00:00")), (2, "h", None, 1, False, at("00:05:00")),
            (3, "h", None, 1, True, at("00:05:00"))]
    got = ep.current_status(spark.createDataFrame(data, LOG)).collect()[0]
    assert got.rows_at_last == 2 and got.is_open is None


def test_flapping_top_k_ranks(spark):
    data = []
    for host, flips in (("a", 5), ("b", 3), ("c", 0)):
        for i in range(6):
            data.append((len(data) + 1, host, None, 80, (i % 2 == 0) if i < flips + 1 else True,
                         at(f"00:0{i}:00")))
    got = rows(av.flapping_top_k(spark.createDataFrame(data, LOG), k=2))
    assert [r[1] for r in sorted(got)] == ["a", "b"]


def test_wall_clock_arithmetic_ignores_session_time_zone(spark):
    data = [(1, "h", None, 1, True, datetime(2024, 3, 10, 1, 30)),
            (2, "h", None, 1, True, datetime(2024, 3, 10, 2, 30)),
            (3, "h", None, 1, True, datetime(2024, 3, 10, 3, 30, 0, 700000))]
    from portpulse.functions.time import run_timestamp

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        log = spark.createDataFrame(data, LOG)
        assert sorted(r.duration_s for r in iv.intervals(log).collect()) == [3600, 3600]
        cut = log.select(run_timestamp("observed_at").alias("s")).collect()
        assert [r.s for r in cut] == [datetime(2024, 3, 10, 1, 30), datetime(2024, 3, 10, 2, 30),
                                      datetime(2024, 3, 10, 3, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
