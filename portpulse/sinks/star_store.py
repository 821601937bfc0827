"""A host/run/fact star schema, stored as tables that grow by loads.

A load becomes visible in all its tables at once or, if it fails at any write,
not at all.  The store also keeps the largest ids, so that no load reads the
stored tables for them, and each run's link to the next one, as the collectors
chain them.

A result counts once by its ``seq``.  Runs that were there before any delivery
was loaded are complete and skipped whole; a run that a load has registered
may still get rows from later deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portpulse.functions.states import codes_where, is_open_from_code
from portpulse.operators.results import dedupe_results
from portpulse.operators.star import assign_ids, link_runs, node_keys
from portpulse.schemas import FACTS, NODES, RUNS
from portpulse.session import checkpoint_root
from portpulse.sinks.load_store import LoadStore

_FACTS = T.StructType([*FACTS.fields, T.StructField("seq", T.LongType())])
_SCHEMAS = {
    "nodes": NODES,
    "runs": T.StructType([*RUNS.fields, T.StructField("given", T.BooleanType())]),
    "facts": _FACTS,
    "links": T.StructType().add("run_id", "long").add("next_run_id", "long"),
    "quarantine": T.StructType([*_FACTS.fields, T.StructField("reasons", T.ArrayType(T.StringType()))]),
}
_IDS = {"nodes": "node_id", "runs": "run_id", "facts": "id"}


def _latest_links(rows: DataFrame) -> DataFrame:
    """A run that chose an earlier one as its predecessor overwrites that one's link."""
    return rows.groupBy("run_id").agg(F.max("next_run_id").alias("next_run_id"))


class StarStore:
    """The tables nodes, runs, facts, links and quarantine below one folder."""

    def __init__(self, root: str):
        self.root = root
        self.store = LoadStore(root, _SCHEMAS, {"links": _latest_links}, _IDS)

    def read(self, spark: SparkSession, table: str, given: bool | None = None) -> DataFrame:
        """Rows of a table; with ``given``, only the runs or facts that the store
        was set up with, or only those that deliveries added."""
        rows = self.store.read(spark, table)
        if given is not None:
            rows = rows.where((F.col("given") if table == "runs" else F.col("seq").isNull()) == given)
        return rows.drop("given")

    def nodes(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "nodes")

    def runs(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "runs")

    def facts(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "facts").select(*FACTS.fieldNames())

    def linked_runs(self, spark: SparkSession) -> DataFrame:
        """Runs with ``next_run_id``, null for the last run of a chain."""
        return self.runs(spark).join(self.read(spark, "links"), "run_id", "left")

    def seed(self, nodes: DataFrame, runs: DataFrame, facts: DataFrame) -> None:
        """Set an empty store up with existing tables."""
        spark = nodes.sparkSession
        if self.store.version(spark)["loads"]:
            raise ValueError(f"{self.root} already holds a star schema")
        self.store.add(spark, {
            "nodes": nodes, "runs": runs.withColumn("given", F.lit(True)),
            "facts": facts.withColumn("seq", F.lit(None).cast("long")),
            "links": link_runs(runs).where("next_run_id is not null")})


def not_loaded(results: DataFrame, store: StarStore) -> DataFrame:
    """Results that count and are not in the store: one row for each ``seq``,
    no null codes, no run that was given complete.  Only facts of loads that
    overlap the delivery's range of ``seq`` are read."""
    spark = results.sparkSession
    r = dedupe_results(results).where(F.col("result_code").isNotNull())
    r = r.join(store.read(spark, "runs", given=True).select("set_id", "run_at"), ["set_id", "run_at"], "left_anti")
    span = tuple(results.agg(F.min("seq"), F.max("seq")).first())
    if span[0] is None:
        return r
    loaded = store.store.read(spark, "facts", span).where(F.col("seq").between(*span)).select("seq")
    return r.join(loaded, "seq", "left_anti")


def _new_links(runs: DataFrame, new: DataFrame) -> DataFrame:
    """Links that new runs make, given that their ids are greater than all others.

    Of the earlier runs, only the latest of each set can be a predecessor.
    """
    heads = (runs.join(new.select("set_id").distinct(), "set_id", "left_semi").groupBy("set_id")
             .agg(F.max(F.struct("run_at", "run_id")).alias("h")).select("h.run_id", "set_id", "h.run_at"))
    return link_runs(heads.unionByName(new)).where("next_run_id is not null")


def load_star(results: DataFrame, store: StarStore) -> DataFrame:
    """Load a delivery into the store; return the facts it added (with host,
    set_id and run_at), read back from the store.

    New runs and hosts are numbered by their smallest ``seq`` after the largest
    id, facts in the order of ``seq``.  A new host keeps the label of its first
    row.  A delivery without new results adds nothing.
    """
    spark = results.sparkSession
    checkpoint_root(spark)
    last = {t: F.lit(store.store.largest_id(spark, t)).cast("long") for t in _IDS}
    numbered = assign_ids(not_loaded(results, store), "seq", last["facts"], name="id").checkpoint()
    nodes, runs = store.nodes(spark), store.read(spark, "runs", given=False)

    first = numbered.groupBy("set_id", "run_at").agg(F.min("seq").alias("_first"))
    first = first.join(runs.select("set_id", "run_at"), ["set_id", "run_at"], "left_anti")
    new_runs = assign_ids(first, "_first", last["runs"], name="run_id").select("run_id", "set_id", "run_at").checkpoint()
    first = numbered.groupBy("host").agg(F.min("seq").alias("_first"), F.min_by("label", "seq").alias("label"))
    first = first.join(nodes.select("host"), "host", "left_anti")
    new_nodes = assign_ids(first, "_first", last["nodes"], name="node_id").select("node_id", "host", "label").checkpoint()

    keys = node_keys(nodes).select("host", "node_id").unionByName(new_nodes.select("host", "node_id"))
    every_run = runs.unionByName(new_runs)
    facts = (numbered.join(keys, "host").join(every_run, ["set_id", "run_at"])
             .withColumn("is_open", is_open_from_code("result_code")))
    low, high = numbered.agg(F.min("seq"), F.max("seq")).first()
    if low is None:
        added = spark.createDataFrame([], _FACTS)
    else:
        store.store.add(spark, {
            "nodes": new_nodes, "runs": new_runs.withColumn("given", F.lit(False)), "facts": facts,
            "links": _new_links(store.runs(spark), new_runs)}, span=(low, high))
        added = store.store.read(spark, "facts", (low, high)).where(F.col("id") > last["facts"])
    return (added.join(store.nodes(spark).select("node_id", "host"), "node_id").join(store.runs(spark), "run_id")
            .select(F.col("id").alias("fact_id"), "node_id", "run_id", "host", "set_id", "run_at", "port", "is_open"))


def ingest_runs(results: DataFrame, root: str) -> DataFrame:
    """Load delivered results into the star store under ``root`` (runs, new
    nodes and facts; replay-safe).  Returns the facts added."""
    return load_star(results, StarStore(root))


def repair_star(spark: SparkSession, store: StarStore) -> DataFrame:
    """Merge hosts registered twice and set facts without a run or node apart.

    Of the nodes of a host, the one with the smallest id stays, with its label, and
    takes over the facts of the others.  Facts of failed loads go to the table
    ``quarantine`` with the reason.  All tables change in one new version of the
    store; a store without such faults stays as it is.  Returns the facts.
    """
    nodes, facts = store.nodes(spark), store.read(spark, "facts")
    kept = nodes.select("node_id", F.col("host")).join(node_keys(nodes).withColumnRenamed("node_id", "_kept"), "host")
    known = store.runs(spark).select("run_id", F.lit(True).alias("_run"))
    missing = codes_where((F.col("_run").isNull(), "missing_run"), (F.col("_kept").isNull(), "missing_node"))
    checked = (facts.join(kept.select("node_id", "_kept"), "node_id", "left").join(known, "run_id", "left")
               .withColumn("reasons", missing))
    faulty = checked.where((F.size("reasons") > 0) | (F.col("_kept") != F.col("node_id")))
    if not faulty.isEmpty() or not kept.where("_kept <> node_id").isEmpty():
        sound = checked.where(F.size("reasons") == 0).withColumn("node_id", F.col("_kept"))
        version = store.store.version(spark)
        spans = [x["span"] for x in version["loads"] if x["span"]]
        store.store.add(spark, {
            "nodes": nodes.join(kept.where("_kept = node_id").select("node_id"), "node_id", "left_semi"),
            "runs": store.store.read(spark, "runs"), "links": store.read(spark, "links"), "facts": sound,
            "quarantine": store.read(spark, "quarantine").unionByName(
                checked.where(F.size("reasons") > 0).select(*_SCHEMAS["quarantine"].fieldNames()))},
            span=(min(s[0] for s in spans), max(s[1] for s in spans)) if spans else None, replace=True)
    return store.facts(spark)


def migrate_flat_log(log: DataFrame, store: StarStore, set_id: int) -> DataFrame:
    """Move a flat log into an empty store; return its facts with host, label and run time.

    Each distinct time is a run of set ``set_id`` and each distinct host a node;
    both are numbered by their smallest log id, and a node keeps the label of that
    row.  Each row gives one fact under its own id.
    """
    spark = log.sparkSession
    checkpoint_root(spark)
    first = log.groupBy(F.col("observed_at").alias("run_at")).agg(F.min("id").alias("_first"))
    runs = (assign_ids(first, "_first", 0, name="run_id")
            .select("run_id", F.lit(set_id).cast("int").alias("set_id"), "run_at").checkpoint())
    first = log.groupBy("host").agg(F.min("id").alias("_first"), F.min_by("label", "id").alias("label"))
    nodes = assign_ids(first, "_first", 0, name="node_id").select("node_id", "host", "label").checkpoint()
    facts = (log.withColumnRenamed("observed_at", "run_at").join(runs.select("run_at", "run_id"), "run_at")
             .join(nodes.select("host", "node_id"), "host"))
    store.seed(nodes, runs, facts.select(*FACTS.fieldNames()))
    return (store.facts(spark).join(store.nodes(spark), "node_id").join(store.runs(spark), "run_id")
            .select("id", "node_id", "run_id", "host", "label", "run_at", "port", "is_open"))


# Expected results (DuckDB) of a repair and of a migration.
STAR_REPAIR_SQL = """
SELECT f.id, (SELECT min(k.node_id) FROM nodes k WHERE k.host = n.host) AS node_id, f.run_id, f.port, f.is_open
FROM facts f JOIN nodes n USING (node_id) JOIN runs r USING (run_id)
"""

FLAT_LOG_MIGRATION_SQL = """
WITH numbered AS (
  SELECT *, min(id) OVER (PARTITION BY host) AS first_of_host, min(id) OVER (PARTITION BY observed_at) AS first_of_run
  FROM probe_log
)
SELECT l.id, dense_rank() OVER (ORDER BY first_of_host) AS node_id, dense_rank() OVER (ORDER BY first_of_run) AS run_id,
       l.host, f.label, l.observed_at AS run_at, l.port, l.is_open
FROM numbered l JOIN probe_log f ON f.id = l.first_of_host
"""
