"""Freezes, uptime and the fleet's state on a few probes worked out by hand."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from portpulse.operators import episodes as ep
from portpulse.operators import fleet, freezes
from portpulse.schemas import FACTS, LOG, NODES, RUNS
from tests.helpers import rows

START = datetime(2024, 1, 1)


def hour(h: float) -> datetime:
    return START + timedelta(hours=h)


def log_of(spark, series: dict[str, list[tuple[float, str]]]):
    """Rows from host -> [(hour, state of each port)]: o is open, x closed, - not probed."""
    cells = [(host, port, state == "o", hour(h)) for host, seen in series.items() for h, states in seen
             for port, state in enumerate(states, start=80) if state != "-"]
    return spark.createDataFrame([(i, host, None, *cell) for i, (host, *cell) in enumerate(cells)], LOG)


@pytest.fixture()
def log(spark):
    return log_of(spark, {
        # Frozen from its first instant; the next freeze holds an instant of one port.
        "early": [(0, "xx"), (1, "xx"), (2.5, "ox"), (6, "x-"), (7, "xx"), (8, "oo")],
        # Frozen at the end, without an answer since.
        "late": [(0, "oo"), (1, "xx"), (2, "oo"), (4, "xx"), (5, "-x")],
        # Only ever one port at a time: no freeze.
        "narrow": [(0, "x-"), (1, "-x"), (2, "oo")],
        # A tie: the port is open and closed at the same instant.
        "tied": [(0, "oo"), (1, "xx"), (1, "o-"), (2, "xx"), (3, "oo")]})


def test_freezes_at_the_edges_of_a_history(log):
    got = {(r.host, r.frozen_at): (r.freeze_instants, r.answered_at, r.frozen_s)
           for r in freezes.freeze_episodes(log).collect()}
    assert got == {
        ("early", hour(0)): (2, hour(2.5), 9000), ("early", hour(6)): (1, hour(8), 7200),
        ("late", hour(1)): (1, hour(2), 3600), ("late", hour(4)): (1, None, None),
        ("tied", hour(2)): (1, hour(3), 3600)}


def test_freeze_instants_add_up_to_the_listed_moments(log):
    episodes = freezes.freeze_episodes(log).collect()
    assert sum(r.freeze_instants for r in episodes) == ep.host_freeze_instants(log).count()


def test_survival_with_unfinished_spells(log):
    # Lengths: early 3 h (refrozen) and 0 h (unfinished), late 2 h (refrozen), tied 0 h (unfinished).
    assert rows(freezes.uptime_survival(log)) == [(2, 2, 1, 0.5), (3, 1, 1, 0.0)]


def test_an_unfinished_spell_counts_as_long_as_it_was_seen(spark):
    log = log_of(spark, {"a": [(0, "xx"), (1, "oo"), (3, "xx")], "b": [(0, "xx"), (1, "oo"), (3.5, "oo")],
                         "c": [(0, "xx"), (1, "oo"), (2, "oo")], "d": [(0, "xx"), (1, "oo"), (6, "xx")]})
    assert rows(freezes.uptime_survival(log)) == [(2, 3, 1, round(2 / 3, 9)), (5, 1, 1, 0.0)]


def test_devices_share_a_rank_and_network_trouble_is_set_aside(spark):
    nodes = spark.createDataFrame([(1, "a", "first"), (2, "b", None), (3, "a", "again"), (4, "c", "c"),
                                   (5, "d", "d")], NODES)
    runs = spark.createDataFrame([(r, 1, hour(r)) for r in range(1, 6)], RUNS)
    cells = []
    for run, states in {1: "oooo", 2: "xxoo", 3: "oxoo", 4: "ooxo", 5: "ooox"}.items():
        for node, state in zip((1, 2, 4, 5), states):
            cells += [(node, run, port, state == "o") for port in (80, 443)]
    cells += [(3, 3, 80, False), (3, 3, 443, False)]  # the other node of host a: still open there
    cells += [(9, 2, 80, False), (1, 99, 80, False)]  # no such node, no such run
    cells += [(5, 1, port, False) for port in range(1, 9)]  # run 1: 8 of 16 probes closed
    facts = spark.createDataFrame([(i, *c) for i, c in enumerate(cells)], FACTS)
    got = [tuple(r) for r in freezes.faulty_devices(facts, nodes, runs).orderBy("host").collect()]
    assert got == [
        (2, "a", "first", 1, 3600, 3600, hour(2), False), (1, "b", None, 1, 7200, 7200, hour(2), False),
        (2, "c", "c", 1, 3600, 3600, hour(4), False), (4, "d", "d", 1, 0, 0, hour(5), True)]


def test_ranks_over_several_ranges_of_values(spark, monkeypatch):
    monkeypatch.setattr(freezes, "RANK_RANGE", 10)
    values = [0, 0, 3, 9, 10, 10, 10, 35, 1_000_000]
    got = freezes.competition_rank(spark.createDataFrame([(v,) for v in values], "v long"), "v").collect()
    assert sorted((r.v, r["rank"]) for r in got) == sorted((v, 1 + sum(w > v for w in values)) for v in values)


def test_fleet_status_by_the_hour(spark):
    log = log_of(spark, {"a": [(0.5, "o"), (1, "x"), (1.2, "x"), (1.9, "o"), (30, "x")],
                         "b": [(2, "x"), (2, "o"), (26.000001, "x"), (30.7, "x")]})
    got = {r.at_hour: (r.up, r.down, r.silent) for r in fleet.fleet_status(log).collect()}
    # a answers at 1.9 and is silent after 25.9; b has a tie at 2 that counts as up.
    want = {hour(1): (0, 1, 0)} | {hour(h): (2, 0, 0) for h in range(2, 26)}
    want |= {hour(26): (1, 0, 1), hour(27): (0, 1, 1), hour(28): (0, 1, 1), hour(29): (0, 1, 1), hour(30): (0, 2, 0)}
    assert got == want


def test_no_full_hour_and_no_rows(spark):
    assert fleet.fleet_status(log_of(spark, {"a": [(0.2, "o"), (0.8, "x")]})).count() == 0
    empty = spark.createDataFrame([], LOG)
    for report in (fleet.fleet_status, freezes.freeze_episodes, freezes.uptime_survival):
        assert report(empty).count() == 0


def test_gaps_and_silence_count_fractions_of_a_second(spark):
    log = log_of(spark, {"a": [(0, "o"), (6 + 0.5 / 3600, "o")], "b": [(0, "o"), (6, "o")],
                         "c": [(6 - 24 - 0.25 / 3600, "o")], "d": [(6 + 0.5 / 3600 - 24, "o")]})
    assert [(r.host, r.gap_s) for r in ep.long_gaps(log).collect()] == [("a", 21600)]
    assert [(r.host, r.silent_s) for r in ep.stale_series(log).collect()] == [("c", 86400)]
