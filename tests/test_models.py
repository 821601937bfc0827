"""Held-out checks of the learned scores."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from portpulse.operators import models
from portpulse.schemas import LOG
from portpulse.sources.tables import read_table


def test_freeze_forecast_beats_fleet_rate_on_held_out_data(spark, data_dir):
    log = read_table(spark, f"{data_dir}/sf0.01", "probe_log")
    cut = F.lit("2025-06-20 00:00:00").cast("timestamp_ntz")
    train, test = log.where(F.col("observed_at") < cut), log.where(F.col("observed_at") >= cut)
    forecast = models.freeze_forecast(train)
    first = test.groupBy("host", "port").agg(F.min("observed_at").alias("t"))
    truth = (test.join(first, ["host", "port"]).where(F.col("observed_at") == F.col("t"))
             .groupBy("host", "port").agg((F.count_if("is_open") == 0).cast("double").alias("y")))
    joined = forecast.join(truth, ["host", "port"])
    base = joined.select(F.avg("y")).first()[0]
    scores = joined.select(
        F.avg((F.col("p_down_next") - F.col("y")) ** 2).alias("model"),
        F.avg((F.lit(base) - F.col("y")) ** 2).alias("baseline")).first()
    assert joined.count() > 50
    assert scores.model < scores.baseline


def test_forecast_takes_the_state_of_the_last_instant(spark):
    t = datetime(2024, 1, 1)
    cells = [(1, "a", None, 80, True, t), (2, "a", None, 80, False, t + timedelta(hours=1)),
             (3, "b", None, 80, False, t), (4, "b", None, 80, True, t), (5, "b", None, 80, False, t),
             (6, "c", None, 80, False, t)]
    got = models.freeze_forecast(spark.createDataFrame(cells, LOG)).collect()
    assert {(r.host, r.last_seen, r.is_down, r.transitions) for r in got} == {
        ("a", t + timedelta(hours=1), True, 1), ("b", t, False, 0), ("c", t, True, 0)}


def test_flap_anomaly_flags_an_injected_flapper(spark):
    start = datetime(2024, 1, 1)
    data = []
    for h in range(12):
        for i in range(48):
            is_open = not (h == 0 and i % 2 == 1) and not (i == 20 and h % 3 == 0)
            data.append((len(data) + 1, f"10.0.0.{h}", None, 80, is_open,
                         start + timedelta(minutes=30 * i)))
    scores = models.flap_anomaly_scores(spark.createDataFrame(data, LOG))
    flagged = {r.host for r in scores.where("flagged").collect()}
    assert flagged == {"10.0.0.0"}
    top = scores.where(F.col("host") == "10.0.0.0").orderBy(F.desc("changes")).first()
    assert top.changes == 45  # 47 transitions, two of them down-to-down around instant 20
