"""Plan checks: pushdown, pruning, and no Python in the batch reports."""

from __future__ import annotations

from pyspark.sql import functions as F

from portpulse.operators import episodes as ep
from portpulse.plans import log_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_host_filter_reaches_the_scan(spark, small):
    plan = _plan(log_jobs.host_history(spark, small))
    assert "PushedFilters: [IsNotNull(host), EqualTo(host,gw-core.campus.example)]" in plan


def test_totals_prune_columns_and_run_in_the_jvm(spark, small):
    plan = _plan(log_jobs.transition_time_totals(spark, small))
    assert "ReadSchema: struct<host:string,label:string,port:int,is_open:boolean,observed_at:timestamp_ntz>" in plan
    assert "id:bigint" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_status_reads_four_columns(spark, small):
    log = spark.read.parquet(f"{small}/probe_log.parquet")
    plan = _plan(ep.current_status(log))
    assert "ReadSchema: struct<host:string,port:int,is_open:boolean,observed_at:timestamp_ntz>" in plan


def test_series_join_needs_no_exchange_of_its_own(spark, small):
    """Totals shuffle the log for its groups and for their windows; what else
    is exchanged comes from the per-bucket summary and the final sums."""
    from portpulse.operators.intervals import interval_totals
    from portpulse.sources.tables import read_table

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = interval_totals(read_table(spark, small, "probe_log"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    joined = plan[:plan.index("SortMergeJoin")].count("Exchange hashpartitioning")
    left = plan[plan.index("SortMergeJoin"):].splitlines()[1:4]
    assert joined == 1 and not any("Exchange" in line for line in left)


def test_ordered_work_keeps_all_shuffle_partitions(spark):
    """Merged partitions would make the memory of a task grow with the log."""
    from portpulse.operators.intervals import next_observation_time

    log = spark.range(4000).selectExpr(
        "id", "concat('host ', id % 40) AS host", "'' AS label", "80 AS port", "id % 3 > 0 AS is_open",
        "timestamp_ntz '2025-01-01' + make_interval(0, 0, 0, 0, 0, id) AS observed_at")
    frozen = log.withColumn("port", F.lit(80)).union(
        log.selectExpr("id", "host", "label", "443", "is_open", "observed_at"))
    for result in (next_observation_time(log), ep.host_freeze_instants(frozen)):
        tasks = result.select(F.spark_partition_id().alias("task")).distinct().count()
        assert tasks == int(spark.conf.get("spark.sql.shuffle.partitions"))
