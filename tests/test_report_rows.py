"""Reports on a few probes, with results worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from portpulse.operators import availability as av
from portpulse.operators import episodes as ep
from portpulse.operators import results as rs
from portpulse.schemas import LOG


def day(number: int, clock: str) -> datetime:
    return datetime.fromisoformat(f"2024-01-0{number} {clock}")


# One access point over midnight: port 80 fails twice, port 443 once.
PROBES = [
    (1, 80, True, day(1, "23:00:00")), (2, 80, True, day(1, "23:50:00")),
    (3, 80, False, day(2, "00:10:00")), (4, 80, False, day(2, "01:10:00")),
    (5, 80, True, day(2, "01:30:00")), (6, 80, False, day(2, "02:10:00")),
    (7, 80, True, day(2, "02:30:00")),
    (8, 443, True, day(2, "00:10:00")), (9, 443, False, day(2, "01:10:00")),
]


@pytest.fixture()
def log(spark):
    return spark.createDataFrame([(i, "ap-1", None, port, is_open, at) for i, port, is_open, at in PROBES], LOG)


def test_an_interval_over_midnight_counts_on_its_first_day(log):
    got = av.daily_availability(log).select("port", "day", "open_s", "closed_s", "changing_s").collect()
    assert sorted(map(tuple, got)) == [
        (80, date(2024, 1, 1), 3000, 0, 1200), (80, date(2024, 1, 2), 0, 3600, 4800),
        (443, date(2024, 1, 2), 0, 0, 3600)]


def test_mean_times_to_repair_and_between_failures(log):
    got = ep.mtbf_mttr(log).select("port", "failures", "mttr_s", "mtbf_s").collect()
    assert sorted(map(tuple, got)) == [(80, 2, 3000.0, 7200.0), (443, 1, None, None)]


def test_a_freeze_needs_every_port_down(log):
    got = ep.host_freeze_instants(log).collect()
    assert list(map(tuple, got)) == [("ap-1", day(2, "01:10:00"), 2)]


def test_site_wide_outage_from_half_of_ten_probes(spark):
    runs = {1: [0] * 5 + [110] * 5, 2: [0] * 6 + [111] * 4, 3: [110] * 9}
    cells = [(100 * s + i, s, day(1, "12:00:00"), f"ap-{i}", 80, code)
             for s, codes in runs.items() for i, code in enumerate(codes)]
    results = spark.createDataFrame(
        cells + cells[:1], "seq long, set_id int, run_at timestamp_ntz, host string, port int, result_code int")
    got = rs.site_wide_outages(results).select("set_id", "probes", "closed", "closed_share").collect()
    assert list(map(tuple, got)) == [(1, 10, 5, 0.5)]
