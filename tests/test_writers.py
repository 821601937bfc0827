"""Loads and stores: replay safety, failed loads, partial rewrites."""

from __future__ import annotations

import glob
import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T
from portpulse.operators.star import link_runs
from portpulse.schemas import FACTS, LOG, NODES, RESULTS, RUNS
from portpulse.sinks import export
from portpulse.sinks.flat_log import load_flat_log, log_store
from portpulse.sinks.star_store import StarStore, load_star, migrate_flat_log
from tests.helpers import rows

T0 = datetime(2024, 1, 1, 10, 0, 0, 250000)


def _results(spark):
    # Made-up deliveries: a copy of seq 2, a null code, a null port.
    return spark.createDataFrame([
        (1, 1, T0, "a", "la", 80, 0, T0, T0), (2, 1, T0, "b", None, 80, 111, T0, T0),
        (2, 1, T0, "b", None, 80, 111, T0, T0), (3, 1, T0, "c", "lc", 80, None, T0, T0),
        (4, 1, T0, "d", "ld", None, 0, T0, T0),
        (5, 2, datetime(2024, 1, 1, 11), "a", "la2", 443, 0, T0, T0)], RESULTS)


def test_flat_log_load_is_replay_safe(spark, tmp_dir):
    res = _results(spark)
    log = load_flat_log(res, f"{tmp_dir}/log")
    first = rows(log)
    assert [r[0] for r in first] == [1, 2, 3]
    assert first[0][5] == datetime(2024, 1, 1, 10).isoformat()
    again = load_flat_log(res, f"{tmp_dir}/log")
    assert rows(again) == first
    rejected = log_store(f"{tmp_dir}/log").read(spark, "rejected")
    assert rows(rejected.select("seq", "reasons")) == [(3, ("null_code",)), (4, ("null_port",))]


def test_flat_log_load_reads_only_overlapping_loads(spark, tmp_dir, monkeypatch):
    res = _results(spark)
    for seq in (5, 1, 3):
        load_flat_log(res.where(F.col("seq").between(seq, seq + 1)), tmp_dir)
    loads = log_store(tmp_dir).version(spark)["loads"]
    assert [x["span"] for x in loads] == [[5, 5], [1, 2], [3, 4]]
    os.rename(f"{tmp_dir}/loads/{loads[0]['name']}", f"{tmp_dir}/elsewhere")
    before = log_store(tmp_dir).version(spark)["number"]
    with pytest.raises(AnalysisException):  # the log as a whole can't be read without that load
        load_flat_log(res.where("seq < 5"), tmp_dir).count()
    assert log_store(tmp_dir).version(spark)["number"] == before  # but nothing was loaded twice
    os.rename(f"{tmp_dir}/elsewhere", f"{tmp_dir}/loads/{loads[0]['name']}")
    assert sorted(r.id for r in load_flat_log(res, tmp_dir).collect()) == [1, 2, 3]


def _seeded(spark, root):
    store = StarStore(root)
    store.seed(spark.createDataFrame([(1, "a", "first")], NODES),
               spark.createDataFrame([(1, 1, datetime(2024, 1, 1, 9))], RUNS),
               spark.createDataFrame([(10, 1, 1, 80, True)], FACTS))
    return store


def test_star_load_numbers_and_replays(spark, tmp_dir):
    store = _seeded(spark, tmp_dir)
    added = rows(load_star(_results(spark), store).select("fact_id", "node_id", "run_id", "host"))
    assert added == sorted([(11, 1, 2, "a"), (12, 2, 2, "b"), (13, 3, 2, "d"), (14, 1, 3, "a")],
                           key=repr)
    assert rows(store.nodes(spark)) == sorted([(1, "a", "first"), (2, "b", None), (3, "d", "ld")],
                                              key=repr)
    before = (rows(store.facts(spark)), rows(store.nodes(spark)), rows(store.runs(spark)))
    assert load_star(_results(spark), store).count() == 0
    assert (rows(store.facts(spark)), rows(store.nodes(spark)), rows(store.runs(spark))) == before


def test_run_split_over_two_loads_loses_nothing(spark, tmp_dir):
    whole, parts = _seeded(spark, f"{tmp_dir}/one"), _seeded(spark, f"{tmp_dir}/two")
    load_star(_results(spark), whole)
    for part in (F.col("seq") < 2, F.col("seq") <= 4, F.col("seq") >= 4):
        load_star(_results(spark).where(part), parts)
    for table in ("nodes", "runs", "facts"):
        assert rows(parts.read(spark, table)) == rows(whole.read(spark, table))


def test_csv_export_has_one_header(spark, tmp_dir):
    facts = spark.createDataFrame([(i, 1, 2, None if i == 3 else 80, i % 2 == 0) for i in range(500)], FACTS)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        export.export_csv(facts.repartition(5), f"{tmp_dir}/csv")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    parts = sorted(glob.glob(f"{tmp_dir}/csv/part-*"))
    text = "".join(open(p).read() for p in parts).splitlines()
    assert len(parts) > 1 and text[0] == "idlog,idNode,idTimestamp,port,isOpen" and text.count(text[0]) == 1
    assert rows(export.read_csv_export(spark, f"{tmp_dir}/csv")) == rows(export.fact_listing(facts))


def test_html_export(spark, tmp_dir):
    facts = spark.createDataFrame([(i, 1, 2, 80, i % 2 == 0) for i in range(5)], FACTS)
    export.export_html(facts, f"{tmp_dir}/html")
    text = "".join(open(p).read() for p in sorted(glob.glob(f"{tmp_dir}/html/part-*")))
    assert text.index("<th>idlog</th>") < text.index("<td>0</td>") < text.index("</table>")
    assert text.count("<tr>") == 6
    export.export_html(spark.createDataFrame([], FACTS), f"{tmp_dir}/empty")
    empty = "".join(open(p).read() for p in glob.glob(f"{tmp_dir}/empty/part-*"))
    assert empty.strip() == "0 results"
    export.export_csv(facts, f"{tmp_dir}/csv")
    back = export.read_csv_export(spark, f"{tmp_dir}/csv")
    assert sorted(r.isOpen for r in back.collect()) == [0, 0, 1, 1, 1]


def test_named_entry_points(spark, tmp_dir):
    from portpulse.sinks.export import export_report
    from portpulse.sinks.flat_log import append_log
    from portpulse.sinks.star_store import ingest_runs

    res = _results(spark)
    assert append_log(res, f"{tmp_dir}/log").count() == 3
    assert append_log(res, f"{tmp_dir}/log").count() == 3
    _seeded(spark, f"{tmp_dir}/star")
    assert ingest_runs(res, f"{tmp_dir}/star").count() == 4
    facts = spark.createDataFrame([(1, 1, 2, 80, True)], FACTS)
    export_report(facts, f"{tmp_dir}/out.html", fmt="html")
    assert glob.glob(f"{tmp_dir}/out.html/part-*")


def test_star_links_follow_each_load(spark, tmp_dir):
    store = StarStore(tmp_dir)
    at = [datetime(2024, 1, 1, h) for h in (9, 12, 10, 11, 13, 8, 14)]  # the clock goes back
    runs = [(i + 1, 1, t) for i, t in enumerate(at)]
    store.seed(spark.createDataFrame([], NODES), spark.createDataFrame(runs[:2], RUNS), spark.createDataFrame([], FACTS))
    for part in (runs[2:4], runs[4:]):
        load_star(spark.createDataFrame([(i, s, t, "a", None, 80, 0, t, t) for i, s, t in part], RESULTS), store)
    assert rows(store.linked_runs(spark)) == rows(link_runs(spark.createDataFrame(runs, RUNS)))


def test_migration_numbers_by_log_id_and_links_runs(spark, tmp_dir):
    t = [datetime(2024, 1, 1, h) for h in range(4)]
    log = spark.createDataFrame([(4, "b", "late", 80, True, t[0]), (1, "a", None, 80, True, t[2]), (2, "a", "x", 80, False, t[2]),
                                 (3, "b", "first", 443, False, t[1]), (9, "A", "y", 80, True, t[3])], LOG)
    got = rows(migrate_flat_log(log, StarStore(tmp_dir), 7).select("id", "node_id", "run_id", "host", "label", "is_open"))
    assert got == [(1, 1, 1, "a", None, True), (2, 1, 1, "a", None, False), (3, 2, 2, "b", "first", False),
                   (4, 2, 3, "b", "first", True), (9, 3, 4, "A", "y", True)]
    runs = StarStore(tmp_dir).linked_runs(spark)
    assert rows(runs) == rows(link_runs(runs.drop("next_run_id"))) and {r.set_id for r in runs.collect()} == {7}
    with pytest.raises(ValueError):
        migrate_flat_log(log, StarStore(tmp_dir), 7)
