"""Jobs over collector results and legacy exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portpulse.operators import legacy as lg
from portpulse.operators import results as rs
from portpulse.operators import trends
from portpulse.operators.graph import connected_components
from portpulse.schemas import LOG, RESULTS
from portpulse.session import fresh_work_dir
from portpulse.sinks.tables import write_parquet, write_split
from portpulse.sources.tables import read_table


def _results(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "probe_results")


def classify_results(spark: SparkSession, root: str) -> DataFrame:
    """Open/closed state of every delivered result."""
    return rs.classify_results(_results(spark, root))


def run_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Probe start times cut to whole seconds, as value and text."""
    return rs.run_timestamps(_results(spark, root))


def dedupe_results(spark: SparkSession, root: str) -> DataFrame:
    """Store results with repeated deliveries collapsed; return the table."""
    out = fresh_work_dir(spark, "deduped-results")
    write_parquet(rs.dedupe_results(_results(spark, root)), out)
    return spark.read.schema(RESULTS).parquet(out)


def validate_results(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine results with problems apart from clean ones; return the
    problems of every distinct result."""
    work = fresh_work_dir(spark, "validated-results")
    write_split(rs.checked_results(_results(spark, root)), "violations", f"{work}/clean", f"{work}/quarantine")
    clean = spark.read.parquet(f"{work}/clean").select("seq", F.array().cast("array<string>").alias("violations"))
    return clean.unionByName(spark.read.parquet(f"{work}/quarantine").select("seq", "violations"))


def scan_elapsed(spark: SparkSession, root: str) -> DataFrame:
    """Time a collector spent on each host in each run."""
    return rs.scan_elapsed(_results(spark, root))


def slowest_hosts(spark: SparkSession, root: str) -> DataFrame:
    """The 10 hosts with the most time per run."""
    return rs.slowest_hosts(_results(spark, root), k=10)


def freeze_warning_signs(spark: SparkSession, root: str) -> DataFrame:
    """Whether devices answer more slowly in the hours before they freeze."""
    return trends.freeze_warning_signs(_results(spark, root), hours=24)


def site_wide_outages(spark: SparkSession, root: str) -> DataFrame:
    """Runs in which at least half of at least 10 probes failed."""
    return rs.site_wide_outages(_results(spark, root), min_probes=10, min_share=0.5)


def co_failing_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Host pairs down together in at least three runs."""
    return rs.co_failing_pairs(_results(spark, root), min_together=3)


def failure_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Hosts grouped by chains of joint failures."""
    pairs = rs.co_failing_pairs(_results(spark, root), min_together=3)
    comp = connected_components(pairs, "host_a", "host_b")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comp.join(sizes, "component")
            .select(F.col("vertex").alias("host"), F.col("component").alias("cluster"), "cluster_size"))


def approx_probe_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 95th percentile probe latency per set."""
    return rs.probe_latency_quantiles(_results(spark, root), (0.5, 0.95))


def _dump(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "log_dump")


def validate_log(spark: SparkSession, root: str) -> DataFrame:
    """Constraint violations of every legacy log row."""
    return lg.validate_log(_dump(spark, root))


def parse_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Legacy time texts parsed in the collectors' three formats."""
    return lg.parse_log_times(_dump(spark, root))


def repair_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Legacy time texts with dots replaced by dashes."""
    return lg.repair_log_times(_dump(spark, root))


def legacy_log_repair(spark: SparkSession, root: str) -> DataFrame:
    """Write a clean typed log and a quarantine from a legacy export;
    return the clean log read back."""
    work = fresh_work_dir(spark, "legacy-repair")
    checked = lg.check_legacy_rows(_dump(spark, root)).persist()
    try:
        write_parquet(lg.clean_log_rows(checked), f"{work}/log")
        write_parquet(checked.where(F.size("reasons") > 0).drop("observed_at"), f"{work}/quarantine")
    finally:
        checked.unpersist()
    return spark.read.schema(LOG).parquet(f"{work}/log")
