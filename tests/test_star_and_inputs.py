"""Host lists, run chains, dirty text and collector codes."""

from __future__ import annotations

import json
import os
from datetime import datetime


from portpulse.functions.time import parse_timestamp, repair_timestamp
from portpulse.operators import legacy as lg
from portpulse.operators import results as rs
from portpulse.operators import star as st
from portpulse.operators import targets as tg
from portpulse.operators.graph import connected_components
from portpulse.schemas import INVENTORY, LOG_DUMP, NODES, RESULTS, RUNS
from portpulse.sources.host_files import read_host_files, write_host_files
from tests.helpers import rows

INVENTORY_ROWS = [
    (0, 1, "192.0.2.1", "ap-a", [80, 443]),
    (1, 1, "192.0.2.2", None, [80]),
    (2, 1, "192.0.2.3", "ap-c", []),
    (3, 1, "192.0.2.1", "ap-dup", [8080]),
]


def test_host_files_round_trip(spark, tmp_dir):
    inv = spark.createDataFrame(INVENTORY_ROWS + [(4, 2, "ünïcode \"q\"", "x,y", [0, 70000, 80, 80])],
                                INVENTORY)
    write_host_files(inv, f"{tmp_dir}/hosts")
    back = rows(read_host_files(spark, f"{tmp_dir}/hosts"))
    assert back == sorted([(1, 0, "192.0.2.1", "ap-a", (80, 443)), (1, 1, "192.0.2.2", None, (80,)),
                           (1, 2, "192.0.2.3", "ap-c", ()), (1, 3, "192.0.2.1", "ap-dup", (8080,)),
                           (2, 0, "ünïcode \"q\"", "x,y", (0, 70000, 80, 80))], key=repr)
    text_files = [os.path.join(d, f) for d, _, fs in os.walk(f"{tmp_dir}/hosts/set_id=1")
                  for f in fs if f.endswith(".txt")]
    assert len(text_files) == 1
    with open(text_files[0], encoding="utf-8") as fh:
        assert json.load(fh)[1] == ["192.0.2.2", None, [80]]


def test_targets(spark):
    inv = spark.createDataFrame(INVENTORY_ROWS, INVENTORY)
    assert tg.expand_targets(inv).count() == 4
    ports = spark.createDataFrame([(22, "ssh"), (80, "http")], "port int, service string")
    assert tg.cross_targets(inv, ports).count() == 8
    assert tg.port_sweep_targets(inv).count() == 4 * 1024


def test_register_nodes_from_none(spark):
    inv = spark.createDataFrame(INVENTORY_ROWS, INVENTORY)
    nodes = st.register_nodes(spark.createDataFrame([], NODES), inv, "pos")
    assert rows(nodes) == [(1, "192.0.2.1", "ap-a"), (2, "192.0.2.2", None), (3, "192.0.2.3", "ap-c")]
    again = st.register_nodes(nodes, inv, "pos")
    assert rows(again) == rows(nodes)


RUN_ROWS = [(1, 1, "00:00:00"), (2, 2, "00:00:00"), (3, 1, "00:10:00"), (4, 1, "00:05:00"),
            (5, 1, "00:20:00"), (6, 2, "00:10:00")]


def _runs(spark):
    return spark.createDataFrame(
        [(r, s, datetime.fromisoformat(f"2024-01-01 {t}")) for r, s, t in RUN_ROWS], RUNS)


def test_link_runs_with_clock_going_back(spark):
    got = rows(st.link_runs(_runs(spark)).select("run_id", "next_run_id"))
    assert got == sorted([(1, 3), (2, 6), (3, 5), (4, None), (5, None), (6, None)], key=repr)


def test_latest_runs_and_clock_back(spark):
    runs = _runs(spark)
    assert [r.run_id for r in st.latest_run(runs, 1).collect()] == [5]
    assert st.latest_run(runs, 9).count() == 0
    assert rows(st.latest_run_per_set(runs).select("set_id", "run_id")) == [(1, 5), (2, 6)]
    assert [r.run_id for r in st.clock_back_runs(runs).collect()] == [4]


def test_run_chain_positions(spark):
    got = rows(st.run_chain_positions(_runs(spark)).select("run_id", "head_run_id", "position",
                                                           "chain_length"))
    assert got == sorted([(1, 1, 0, 3), (3, 1, 1, 3), (5, 1, 2, 3), (4, 4, 0, 1), (2, 2, 0, 2),
                          (6, 2, 1, 2)], key=repr)


def test_long_run_chain(spark):
    runs = spark.range(1, 1001).selectExpr("id as run_id", "1 as set_id", "timestamp_seconds(id) as run_at")
    got = st.run_chain_positions(runs).collect()
    assert sorted((r.run_id, r.head_run_id, r.position, r.chain_length) for r in got) == [
        (i, 1, i - 1, 1000) for i in range(1, 1001)]


def test_assign_ids_is_dense_after_offset(spark):
    df = spark.createDataFrame([(s,) for s in (5, 3, 100, 7, 2_000_000, 1)], "seq long")
    got = rows(st.assign_ids(df, "seq", 10).select("seq", "new_id"))
    assert sorted(got) == [(1, 11), (3, 12), (5, 13), (7, 14), (100, 15), (2_000_000, 16)]


def test_parse_and_repair_timestamps(spark):
    # Made-up legacy texts covering the three formats and junk.
    texts = ["2024-01-05 15:04:05", "2024.01.05 15:04:05", "January 05, 2024 03:04PM",
             "January 05, 2024 12:04AM", "junk", "", " 2024-01-05 15:04:05", "2024-02-30 10:00:00",
             "0000-00-00 00:00:00", "1717171717", "2024-1-5 15:04:05", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.p for r in df.select(parse_timestamp("s").alias("p")).collect()]
    want = [datetime(2024, 1, 5, 15, 4, 5), datetime(2024, 1, 5, 15, 4, 5),
            datetime(2024, 1, 5, 15, 4), datetime(2024, 1, 5, 0, 4)] + [None] * 8
    assert got == want
    assert [r.r for r in df.select(repair_timestamp("s").alias("r")).collect()][1] == "2024-01-05 15:04:05"


def test_validate_log_codes(spark):
    # Made-up dirty rows, one per constraint.
    t = "2024-01-05 15:04:05"
    dump = spark.createDataFrame([
        (1, None, "l", 80, 1, t), (2, "h", "l", None, 1, t), (3, "h", "l", 80, None, t),
        (4, "h", "l", 80, 2, t), (5, "h", "l", 80, 1, None), (6, "h", "l", 80, 1, "N/A"),
        (7, "h", "l", 80, 1, t), (7, "h", "l", 80, 1, t), (8, "h", None, 70000, 0, t)], LOG_DUMP)
    got = {r.id: list(r.violations) for r in lg.validate_log(dump).collect()}
    assert got == {1: ["null_host"], 2: ["null_port"], 3: ["null_state"], 4: ["bad_state"],
                   5: ["null_time"], 6: ["bad_time"], 7: ["repeated_id"], 8: []}
    clean, rejected = lg.repair_legacy_log(dump)
    assert sorted(r.id for r in clean.collect()) == [7, 8]
    assert rejected.count() == 6


def test_classify_and_validate_results(spark):
    t = datetime(2024, 1, 1)
    res = spark.createDataFrame([
        (1, 1, t, "h", None, 80, 0, t, t), (2, 1, t, "h", None, 80, 111, t, None),
        (3, 1, t, "h", None, 0, None, None, t), (3, 1, t, "h", None, 0, None, None, t),
        (4, 1, t, "h", None, 443, 113, datetime(2024, 1, 2), t)], RESULTS)
    got = {r.seq: (r.is_open, r.status) for r in rs.classify_results(res).collect()}
    assert got == {1: (True, "Open"), 2: (False, "Closed"), 3: (None, None), 4: (False, "Closed")}
    v = {r.seq: list(r.violations) for r in rs.validate_results(res).collect()}
    assert v == {1: [], 2: ["null_finish"], 3: ["null_code", "null_start", "bad_port"],
                 4: ["finish_before_start"]}


def test_connected_components_long_chain(spark):
    chain = [(f"h{i:03d}", f"h{i + 1:03d}") for i in range(60)] + [("x", "y")]
    comp = connected_components(spark.createDataFrame(chain, "a string, b string"), "a", "b")
    got = dict((r.vertex, r.component) for r in comp.collect())
    assert set(got.values()) == {"h000", "x"} and len(got) == 63


def test_co_failing_pairs_blocks_equal_brute_force(spark):
    from itertools import combinations

    t = datetime(2024, 1, 1)
    data, seq = [], 0
    down_sets = [[f"h{i:02d}" for i in range(17)]] * 3 + [["h01", "h02", "h03"], ["h01", "h02"]]
    for run, hosts in enumerate(down_sets):
        for h in hosts + ["up"]:
            seq += 1
            data.append((seq, 1, t.replace(hour=run), h, None, 80, 0 if h == "up" else 111, t, t))
    res = spark.createDataFrame(data, RESULTS)
    together = {}
    for hosts in down_sets:
        for pair in combinations(sorted(hosts), 2):
            together[pair] = together.get(pair, 0) + 1
    want = sorted((a, b, n) for (a, b), n in together.items() if n >= 3)
    for block_size in (1000, 4, 1):
        got = sorted(tuple(r) for r in rs.co_failing_pairs(res, 3, block_size=block_size).collect())
        assert got == want


def test_connected_components_far_ends_smallest(spark):
    """A chain whose two smallest names are at its ends and grow to the middle."""
    names = [f"h{min(i, 1200 - i) * 2 + (i > 600):05d}" for i in range(1201)]
    chain = spark.createDataFrame(list(zip(names, names[1:])), "a string, b string").coalesce(1)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")  # few rows, many rounds
    try:
        comp = connected_components(chain, "a", "b").cache()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert comp.count() == 1201 and [r.component for r in comp.select("component").distinct().collect()] == ["h00000"]


def test_time_texts_end_where_they_should(spark):
    texts = ["2025-06-05 15:04:05", "2025-06-05 15:04:60", "2025-06-05 15:04:05\n", "June 05, 2025 03:04PM\n"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    assert [r.p is not None for r in df.select(parse_timestamp("s").alias("p")).collect()] == [True, False, False, False]


def test_shared_port_list_keeps_repeats(spark):
    from portpulse.operators.targets import cross_targets

    inventory = spark.createDataFrame([(1, 1, "a", None, [1])], "pos long, set_id int, host string, label string, ports array<int>")
    ports = spark.createDataFrame([(80, "x"), (22, "y"), (80, "z")], "port int, service string")
    assert sorted(r.port for r in cross_targets(inventory, ports).collect()) == [22, 80, 80]
