"""Star schema: host dimension (nodes), run dimension (runs) and facts.

Surrogate keys are dense, increasing numbers in arrival order assigned after
an offset (the largest existing key).  ``assign_ids`` ranks inside
fixed-width ranges of the order column and shifts by the counts of earlier
ranges, so no task ever numbers more than one range's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portpulse.functions.states import is_open_from_code
from portpulse.functions.time import duration_exact
from portpulse.operators.groups import with_group
from portpulse.operators.results import dedupe_results
from portpulse.operators.sequence import dense_positions, number_bucket, scan_series

# Width of the id ranges ranked independently: no task numbers more rows.
ID_RANGE = 1 << 20


def max_key(df: DataFrame, col: str) -> Column:
    """Largest value of ``col`` as a scalar subquery, 0 for an empty table."""
    return F.coalesce(df.select(F.max(col)).scalar(), F.lit(0).cast("long"))


def assign_ids(df: DataFrame, order: str, after, name: str = "new_id") -> DataFrame:
    """Add ``name`` = after + 1, 2, 3, ... in increasing ``order`` (unique)."""
    return dense_positions(df, order, after=after, width=ID_RANGE, name=name)


def register_nodes(nodes: DataFrame, incoming: DataFrame, order: str) -> DataFrame:
    """Existing nodes plus one new node per unknown host of ``incoming``.

    A host is known if some node has exactly that string.  New ids follow
    the largest node_id in order of each host's first ``order`` value, with
    the label of that first row, even when it is null.
    """
    first = incoming.groupBy("host").agg(
        F.min(order).alias("_first"), F.min_by(F.col("label"), F.col(order)).alias("label"))
    new = first.join(nodes.select("host"), "host", "left_anti")
    new = assign_ids(new, "_first", max_key(nodes, "node_id"), name="node_id")
    return nodes.select("node_id", "host", "label").unionByName(new.select("node_id", "host", "label"))


def register_runs(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Existing runs plus one new run per unregistered (set_id, run_at) of
    the results, numbered after the largest run_id by smallest seq."""
    found = results.groupBy("set_id", "run_at").agg(F.min("seq").alias("_first"))
    new = found.join(runs.select("set_id", "run_at"), ["set_id", "run_at"], "left_anti")
    new = assign_ids(new, "_first", max_key(runs, "run_id"), name="run_id")
    cols = ["run_id", "set_id", "run_at"]
    return runs.select(*cols).unionByName(new.select(*cols))


def node_keys(nodes: DataFrame) -> DataFrame:
    """(host, node_id): the smallest node of each host string."""
    return nodes.groupBy("host").agg(F.min("node_id").alias("node_id"))


def run_keys(runs: DataFrame) -> DataFrame:
    """(set_id, run_at, run_id): the smallest run of each set and second."""
    return runs.groupBy("set_id", "run_at").agg(F.min("run_id").alias("run_id"))


def build_facts(results: DataFrame, nodes: DataFrame, runs: DataFrame) -> DataFrame:
    """Results with host and run replaced by surrogate keys (seq, node_id,
    run_id, port, is_open); results without a node or run give no row."""
    r = dedupe_results(results).where(F.col("result_code").isNotNull())
    j = r.join(node_keys(nodes), "host").join(run_keys(runs), ["set_id", "run_at"])
    return j.select("seq", "node_id", "run_id", "port",
                    is_open_from_code("result_code").alias("is_open"))


def flatten_facts(facts: DataFrame, nodes: DataFrame, runs: DataFrame) -> DataFrame:
    """Facts with a visible node and run, as flat observations."""
    n = nodes.select("node_id", "host", "label")
    r = runs.select("run_id", "set_id", F.col("run_at").alias("observed_at"))
    return (facts.join(n, "node_id").join(r, "run_id")
            .select("id", "node_id", "run_id", "set_id", "host", "label", "port", "is_open",
                    "observed_at"))


def lookup_nodes(hosts: DataFrame, nodes: DataFrame) -> DataFrame:
    """For each distinct host, its smallest node_id (or null) and whether
    it is known."""
    distinct_hosts = hosts.select("host").distinct()
    j = distinct_hosts.join(node_keys(nodes), "host", "left")
    return j.select("host", "node_id", F.col("node_id").isNotNull().alias("known"))


def duplicate_nodes(nodes: DataFrame) -> DataFrame:
    """Hosts registered under more than one node, with their ids ascending."""
    g = nodes.groupBy("host").agg(F.count(F.lit(1)).alias("node_count"),
                                  F.sort_array(F.collect_list("node_id")).alias("node_ids"))
    return g.where(F.col("node_count") > 1)


def orphan_facts(facts: DataFrame, runs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Facts whose run or node is not visible, and which one is missing."""
    r = runs.select("run_id").distinct().withColumn("_run", F.lit(True))
    n = nodes.select("node_id").distinct().withColumn("_node", F.lit(True))
    j = facts.join(r, "run_id", "left").join(n, "node_id", "left")
    out = j.select("id", "node_id", "run_id", F.col("_run").isNull().alias("missing_run"),
                   F.col("_node").isNull().alias("missing_node"))
    return out.where(F.col("missing_run") | F.col("missing_node"))


def empty_runs(runs: DataFrame, facts: DataFrame) -> DataFrame:
    """Runs without any fact: invocations that crashed before probing."""
    return runs.select("run_id", "set_id", "run_at").join(facts.select("run_id"), "run_id", "left_anti")


def same_second_runs(runs: DataFrame) -> DataFrame:
    """(set_id, run_at) groups holding more than one run, ids ascending."""
    g = runs.groupBy("set_id", "run_at").agg(F.count(F.lit(1)).alias("_n"),
                                             F.sort_array(F.collect_list("run_id")).alias("run_ids"))
    return g.where(F.col("_n") > 1).select("set_id", "run_at", "run_ids")


def latest_run(runs: DataFrame, set_id: int) -> DataFrame:
    """The newest run of one set (greatest run_at, then run_id); no row for
    a set without runs.  Planned as a take-ordered, not a full sort."""
    return (runs.where(F.col("set_id") == F.lit(set_id))
            .orderBy(F.col("run_at").desc(), F.col("run_id").desc()).limit(1)
            .select("run_id", "set_id", "run_at"))


def latest_run_per_set(runs: DataFrame) -> DataFrame:
    """The newest run of every set, from one grouped maximum."""
    g = runs.groupBy("set_id").agg(F.max(F.struct("run_at", "run_id")).alias("m"))
    return g.select("set_id", F.col("m.run_id").alias("run_id"), F.col("m.run_at").alias("run_at"))


def _run_scan(runs: DataFrame) -> DataFrame:
    """Runs with, per set in run_id order, the greatest (run_at, run_id) of
    all earlier-id runs: the predecessor the collector would have found."""
    keyed = runs.select("run_id", "set_id", "run_at",
                        F.struct("run_at", "run_id").alias("_key"))
    return scan_series(keyed, ["set_id"], "run_id", running=[("_pred", "max", "_key", False)],
                       bucket=number_bucket("run_id", ID_RANGE))


def link_runs(runs: DataFrame) -> DataFrame:
    """Each run's next_run_id within its set, as the linked list would hold it.

    A new run links from the earlier-id run of its set with the greatest
    run_at (ties: greater run_id), overwriting that run's previous link; so a
    run's next is the greatest run_id that chose it as predecessor.
    """
    scanned = _run_scan(runs)
    nexts = (scanned.where(F.col("_pred").isNotNull())
             .groupBy(F.col("_pred.run_id").alias("run_id"))
             .agg(F.max("run_id").alias("next_run_id")))
    return (runs.select("run_id", "set_id", "run_at").join(nexts, "run_id", "left")
            .select("run_id", "set_id", "run_at", "next_run_id"))


def clock_back_runs(runs: DataFrame) -> DataFrame:
    """Runs stamped earlier than some earlier-id run of the same set."""
    scanned = _run_scan(runs).withColumn("prev_max_at", F.col("_pred.run_at"))
    back = scanned.where(F.col("run_at") < F.col("prev_max_at"))
    return back.select("run_id", "set_id", "run_at", "prev_max_at",
                       duration_exact("run_at", "prev_max_at").alias("back_s"))


def run_chain_positions(runs: DataFrame) -> DataFrame:
    """Head, position and length of the chain of links each run lies on.

    List ranking by pointer jumping: every run points to an ancestor and
    knows its distance; each round replaces the ancestor by the ancestor's
    ancestor, so a chain of length n settles in about log2(n) rounds of one
    join each.  Runs that point to their chain's head are settled and take no
    further part, and no two others share an ancestor, so however long a chain
    is, its runs never meet in one task.  State is checkpointed every round.
    """
    from portpulse.session import checkpoint_root

    checkpoint_root(runs.sparkSession)
    links = link_runs(runs)
    pred = links.where(F.col("next_run_id").isNotNull()).select(
        F.col("next_run_id").alias("run_id"), F.col("run_id").alias("_pred"))
    state = (links.select("run_id", "set_id").join(pred, "run_id", "left")
             .select("run_id", "set_id", F.coalesce("_pred", "run_id").alias("anc"),
                     F.col("_pred").isNotNull().cast("long").alias("dist"),
                     F.col("_pred").isNull().alias("settled"))
             .checkpoint())
    while not state.where("not settled").isEmpty():
        # A head is its own ancestor, at no distance.
        hop = state.select(F.col("run_id").alias("anc"), F.col("anc").alias("anc2"),
                           F.col("dist").alias("dist2"), F.col("settled").alias("settled2"))
        moved = state.where("not settled").join(hop, "anc").select(
            "run_id", "set_id", F.col("anc2").alias("anc"), (F.col("dist") + F.col("dist2")).alias("dist"),
            F.col("settled2").alias("settled"))
        state = state.where("settled").unionByName(moved).checkpoint()
    lengths = state.groupBy("anc").agg(F.count("*").alias("chain_length"), F.count("*").alias("_n"))
    return with_group(state, lengths, ["anc"], "_n").select(
        "run_id", "set_id", F.col("anc").alias("head_run_id"), F.col("dist").alias("position"), "chain_length")


ASSIGN_IDS_SQL = """
SELECT seq, (SELECT coalesce(max(id), 0) FROM probe_log) + row_number() OVER (ORDER BY seq) AS new_id
FROM (SELECT DISTINCT seq FROM probe_results)
"""

REGISTER_NODES_SQL = """
WITH inc AS (
  SELECT host, min(pos) AS first_pos, arg_min_null(label, pos) AS label FROM inventory GROUP BY host
), new AS (SELECT * FROM inc WHERE host NOT IN (SELECT host FROM nodes))
SELECT node_id, host, label FROM nodes
UNION ALL
SELECT (SELECT coalesce(max(node_id), 0) FROM nodes) + row_number() OVER (ORDER BY first_pos),
       host, label FROM new
"""

REGISTER_RUNS_SQL = """
WITH found AS (SELECT set_id, run_at, min(seq) AS first_seq FROM probe_results GROUP BY set_id, run_at),
new AS (SELECT f.* FROM found f WHERE NOT EXISTS
          (SELECT 1 FROM runs r WHERE r.set_id = f.set_id AND r.run_at = f.run_at))
SELECT run_id, set_id, run_at FROM runs
UNION ALL
SELECT (SELECT coalesce(max(run_id), 0) FROM runs) + row_number() OVER (ORDER BY first_seq),
       set_id, run_at FROM new
"""

BUILD_FACTS_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) * FROM probe_results ORDER BY seq)
SELECT r.seq, n.node_id, k.run_id, r.port, r.result_code = 0 AS is_open
FROM r
JOIN (SELECT host, min(node_id) AS node_id FROM nodes GROUP BY host) n ON n.host = r.host
JOIN (SELECT set_id, run_at, min(run_id) AS run_id FROM runs GROUP BY set_id, run_at) k
  ON k.set_id = r.set_id AND k.run_at = r.run_at
WHERE r.result_code IS NOT NULL
"""

FLATTEN_FACTS_SQL = """
SELECT f.id, f.node_id, f.run_id, r.set_id, n.host, n.label, f.port, f.is_open, r.run_at AS observed_at
FROM facts f JOIN nodes n ON n.node_id = f.node_id JOIN runs r ON r.run_id = f.run_id
"""

LOOKUP_NODES_SQL = """
SELECT h.host, n.node_id, n.node_id IS NOT NULL AS known
FROM (SELECT DISTINCT host FROM probe_results) h
LEFT JOIN (SELECT host, min(node_id) AS node_id FROM nodes GROUP BY host) n ON n.host = h.host
"""

DUPLICATE_NODES_SQL = """
SELECT host, count(*)::BIGINT AS node_count, list_sort(list(node_id)) AS node_ids
FROM nodes GROUP BY host HAVING count(*) > 1
"""

ORPHAN_FACTS_SQL = """
SELECT f.id, f.node_id, f.run_id,
       f.run_id NOT IN (SELECT run_id FROM runs) AS missing_run,
       f.node_id NOT IN (SELECT node_id FROM nodes) AS missing_node
FROM facts f
WHERE f.run_id NOT IN (SELECT run_id FROM runs) OR f.node_id NOT IN (SELECT node_id FROM nodes)
"""

EMPTY_RUNS_SQL = """
SELECT run_id, set_id, run_at FROM runs WHERE run_id NOT IN (SELECT run_id FROM facts)
"""

SAME_SECOND_RUNS_SQL = """
SELECT set_id, run_at, list_sort(list(run_id)) AS run_ids FROM runs
GROUP BY set_id, run_at HAVING count(*) > 1
"""

LATEST_RUN_SQL = """
SELECT run_id, set_id, run_at FROM runs WHERE set_id = 1
ORDER BY run_at DESC, run_id DESC LIMIT 1
"""

LATEST_RUN_PER_SET_SQL = """
SELECT set_id, arg_max(run_id, (run_at, run_id)) AS run_id, max(run_at) AS run_at
FROM runs GROUP BY set_id
"""

_PRED = """
WITH p AS (
  SELECT r.run_id, r.set_id, r.run_at,
         (SELECT q.run_id FROM runs q WHERE q.set_id = r.set_id AND q.run_id < r.run_id
          ORDER BY q.run_at DESC, q.run_id DESC LIMIT 1) AS pred
  FROM runs r
), l AS (
  SELECT r.run_id, r.set_id, r.run_at,
         (SELECT max(p.run_id) FROM p WHERE p.pred = r.run_id) AS next_run_id
  FROM runs r
)
"""

LINK_RUNS_SQL = _PRED + "SELECT run_id, set_id, run_at, next_run_id FROM l"

CLOCK_BACK_RUNS_SQL = """
WITH m AS (
  SELECT run_id, set_id, run_at,
         max(run_at) OVER (PARTITION BY set_id ORDER BY run_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max_at
  FROM runs
)
SELECT run_id, set_id, run_at, prev_max_at,
       CAST(date_diff('second', run_at, prev_max_at) AS BIGINT) AS back_s
FROM m WHERE run_at < prev_max_at
"""

RUN_CHAIN_POSITIONS_SQL = "WITH RECURSIVE " + _PRED.strip()[len("WITH "):] + """
, walk(run_id, set_id, head_run_id, position) AS (
  SELECT run_id, set_id, run_id, 0 FROM l
  WHERE run_id NOT IN (SELECT next_run_id FROM l WHERE next_run_id IS NOT NULL)
  UNION ALL
  SELECT l.next_run_id, w.set_id, w.head_run_id, w.position + 1
  FROM walk w JOIN l ON l.run_id = w.run_id WHERE l.next_run_id IS NOT NULL
)
SELECT run_id, set_id, head_run_id, position::BIGINT AS position,
       (count(*) OVER (PARTITION BY head_run_id))::BIGINT AS chain_length
FROM walk
"""

_FLAT_PAIRS = """
WITH obs AS (
  SELECT f.id, r.set_id, n.host, n.label, f.port, f.is_open, r.run_at AS t
  FROM facts f JOIN nodes n ON n.node_id = f.node_id JOIN runs r ON r.run_id = f.run_id
), inst AS (
  SELECT {keys}, t, dense_rank() OVER (PARTITION BY {keys} ORDER BY t) AS rk
  FROM (SELECT DISTINCT {keys}, t FROM obs)
), ranked AS (
  SELECT o.*, i.rk FROM obs o JOIN inst i USING ({keys}, t)
), pairs AS (
  SELECT {a_keys}, a.label, CAST(date_diff('second', a.t, b.t) AS BIGINT) AS secs,
         CAST(a.is_open AS INTEGER) * 2 + CAST(b.is_open AS INTEGER) AS interval_type
  FROM ranked a JOIN ranked b ON {join} AND b.rk = a.rk + 1
)
SELECT {keys}, label, interval_type, CAST(sum(secs) AS BIGINT) AS total_s
FROM pairs GROUP BY {keys}, label, interval_type
"""


def _flat_pairs_sql(keys):
    return _FLAT_PAIRS.format(keys=", ".join(keys), a_keys=", ".join(f"a.{k}" for k in keys),
                              join=" AND ".join(f"a.{k} = b.{k}" for k in keys))


STAR_INTERVAL_TOTALS_SQL = _flat_pairs_sql(["host", "port"])
SET_INTERVAL_TOTALS_SQL = _flat_pairs_sql(["set_id", "host", "port"])
