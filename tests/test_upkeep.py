"""Host lists, long histories and trends: laws, and cases worked out by hand."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from portpulse.operators import history, host_lists, trends
from portpulse.operators import intervals as iv
from portpulse.schemas import LOG, RESULTS
from portpulse.sources.tables import read_table
from tests.helpers import rows

START = datetime(2024, 1, 1)
INVENTORY = "pos long, set_id int, host string, label string, ports array<int>"


def hour(h: float) -> datetime:
    return START + timedelta(hours=h)


def test_onset_is_the_day_that_splits_best(spark):
    days = {"worse": "oo ox ox xx xx", "better": "xx oo oo", "steady": "ox ox ox", "once": "xx", "late": "oooo  x"}
    cells = [(host, s == "o", hour(24 * d + i)) for host, text in days.items()
             for d, states in enumerate(text.split(" ")) for i, s in enumerate(states)]
    log = spark.createDataFrame([(n, h, None, 80, o, t) for n, (h, o, t) in enumerate(cells)], LOG)
    got = {r.host: (r.onset_day, round(r.closed_before, 9), r.closed_after, round(r.score, 9))
           for r in trends.fault_onset(log).collect()}
    assert got == {"worse": (date(2024, 1, 4), round(1 / 3, 9), 1.0, round((2 / 3) ** 2 * 24 / 10, 9)),
                   "late": (date(2024, 1, 3), 0.0, 1.0, 0.8)}


def test_answers_slow_down_before_a_freeze(spark):
    def probe(h, port, code, delay):
        return (1, hour(h), "ap", None, port, code, hour(h), hour(h) + timedelta(seconds=delay) if delay else None)

    cells = [probe(0, 80, 0, 1), probe(20, 80, 0, 2), probe(40.5, 80, 0, 5), probe(41, 80, 11, 10), probe(41, 443, 11, 10),
             probe(41.5, 80, 0, 0), probe(42, 80, 0, 4), probe(50, 80, None, 1)]
    results = spark.createDataFrame([(i, *c) for i, c in enumerate(cells)] + [(0, *cells[0])], RESULTS)
    # The mean delay is 3 s; the answers at 20 h and 40.5 h precede the freeze at 41 h by less than a day.
    assert rows(trends.freeze_warning_signs(results)) == [(0, 1, 1, round(5 / 3, 9)), (21, 1, 1, round(2 / 3, 9))]


def test_answers_are_not_shuffled_with_lists_of_freezes(spark, small):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")  # as for tables too large to broadcast
    try:
        signs = trends.freeze_warning_signs(read_table(spark, small, "probe_results"))
        plan = signs._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set(name, before)
    shuffled = [below for line, below in zip(plan, plan[1:]) if "Exchange hashpartitioning" in line]
    assert len(shuffled) > 5 and not [line for line in shuffled if "starts#" in line]


@pytest.fixture()
def inventory(spark):
    return spark.createDataFrame([
        (1, 1, "a", None, [443, 80, 443]), (2, 1, "a", "again", [22, 80, None, 0]), (3, 2, "a", "two", []),
        (4, 1, "A", "case", [70000]), (5, 1, "b", "b", [8080])], INVENTORY)


def test_host_lists_are_repaired_once(inventory):
    got = host_lists.repaired_lists(inventory)
    assert rows(got) == [(1, 1, "a", None, (443, 80, 22)), (3, 2, "a", "two", ()), (4, 1, "A", "case", ()),
                         (5, 1, "b", "b", (8080,))]
    assert rows(host_lists.repaired_lists(got)) == rows(got)
    assert host_lists.dropped_entries(got).count() == 0
    dropped = host_lists.dropped_entries(inventory).select("pos", "place", "port", "reason")
    assert sorted(map(tuple, dropped.collect()), key=repr) == sorted([
        (2, None, None, "repeated_host"), (1, 2, 443, "repeated_port"), (2, 1, 80, "repeated_port"),
        (2, 2, None, "null_port"), (2, 3, 0, "bad_port"), (4, 0, 70000, "bad_port")], key=repr)


def test_expected_seconds_equal_sql(spark, small, duck_small):
    got = host_lists.probe_seconds(read_table(spark, small, "inventory"), read_table(spark, small, "probe_results"))
    want = duck_small.execute(host_lists.PROBE_SECONDS_SQL).fetchall()
    assert {r.host: round(r.seconds, 6) for r in got.collect()} == {h: round(float(s), 6) for h, s in want}


@pytest.mark.parametrize("seconds", [[0.1 * i for i in range(300)], [5.0], [0.0, 0.0], [1000.0] + [1.0] * 50])
def test_collectors_get_even_shares(spark, seconds):
    hosts = spark.createDataFrame([(f"h{i}", s) for i, s in enumerate(seconds)], "host string, seconds double")
    sums = dict.fromkeys(range(1, 9), 0.0)
    got = host_lists.balanced_collectors(hosts).collect()
    for r in got:
        sums[r.collector] += r.seconds
    assert len(got) == len(seconds) and max(sums.values()) <= sum(seconds) / 8 + max(seconds) + 1e-6


def test_thinning_keeps_the_reports(spark, small):
    log = read_table(spark, small, "probe_log")
    thin = history.thinned_log(log).checkpoint()
    assert thin.count() < log.count() / 2
    assert rows(history.thinned_log(thin)) == rows(thin)
    assert rows(iv.interval_totals(thin)) == rows(iv.interval_totals(log))
    # A state change keeps its rows, since both of its instants stay.
    assert rows(iv.state_changes(thin)) == rows(iv.state_changes(log))


def test_merged_history_names_its_sources(spark):
    def source(*cells):
        return spark.createDataFrame(list(cells), "host string, port int, observed_at timestamp_ntz, label string, is_open boolean")

    t = hour(1)
    got = history.unified_history([
        ("old", source(("a", 1, t + timedelta(milliseconds=900), None, True), ("b", 1, t, None, False))),
        ("new", source(("a", 1, t, "y", False), ("a", 1, t, "x", False), ("A", 1, t, "z", True)))])
    assert rows(got) == sorted([
        ("a", 1, t.isoformat(), "x", True, True, ("old", "new")), ("b", 1, t.isoformat(), None, False, False, ("old",)),
        ("A", 1, t.isoformat(), "z", True, False, ("new",))], key=repr)
