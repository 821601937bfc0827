"""Operators over raw collector results (``probe_results``).

Collectors may deliver a run more than once; copies repeat every column,
``seq`` included.  ``dedupe_results`` collapses them with an aggregation that
combines map-side, so even a key with a huge number of copies is reduced
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portpulse.functions.states import codes_where, is_open_from_code, status_from_code, valid_port
from portpulse.functions.time import micros_between, run_timestamp, run_timestamp_text
from portpulse.operators.sequence import dealt
from portpulse.session import checkpoint_root

RUN = ("set_id", "run_at")


def dedupe_results(results: DataFrame) -> DataFrame:
    """One row per distinct seq (copies of a delivery collapse to one)."""
    return dealt(results, "seq").dropDuplicates(["seq"])


def classify_results(results: DataFrame) -> DataFrame:
    """Open/closed state from the connect code: 0 is open, any other code
    closed (refusal and timeout look alike), null stays null."""
    return results.select(
        "seq", "host", "port", "result_code",
        is_open_from_code("result_code").alias("is_open"),
        status_from_code("result_code").alias("status"))


def run_timestamps(results: DataFrame) -> DataFrame:
    """Probe start times cut to whole seconds, as value and as text."""
    return results.select(
        "seq", "started_at",
        run_timestamp("started_at").alias("start_second"),
        run_timestamp_text("started_at").alias("start_text"))


def checked_results(results: DataFrame) -> DataFrame:
    """Each delivered result once, with ``violations``: what is wrong with it."""
    r = dedupe_results(results)
    started, finished = F.col("started_at"), F.col("finished_at")
    violations = codes_where(
        (F.col("result_code").isNull(), "null_code"),
        (started.isNull(), "null_start"),
        (finished.isNull(), "null_finish"),
        (F.coalesce(finished < started, F.lit(False)), "finish_before_start"),
        (~F.coalesce(valid_port("port"), F.lit(False)), "bad_port"))
    return r.withColumn("violations", violations)


def validate_results(results: DataFrame) -> DataFrame:
    """Per distinct seq, the list of problems found before loading."""
    return checked_results(results).select("seq", "violations")


def scan_elapsed(results: DataFrame) -> DataFrame:
    """Microseconds a collector spent on one host in one run: latest
    finish minus earliest start, nulls ignored per column (may be negative
    under clock skew, null when either side has no value)."""
    g = results.groupBy(*RUN, "host").agg(
        F.min("started_at").alias("_start"), F.max("finished_at").alias("_end"))
    return g.select(*RUN, "host",
                    micros_between("_start", "_end").alias("elapsed_us"))


def slowest_hosts(results: DataFrame, k: int = 10) -> DataFrame:
    """The k hosts with the greatest mean time per run, ties by host."""
    e = scan_elapsed(results).where(F.col("elapsed_us").isNotNull())
    per_host = e.groupBy("host").agg(F.count(F.lit(1)).alias("runs"),
                                     F.avg("elapsed_us").alias("avg_elapsed_us"))
    order = [F.col("avg_elapsed_us").desc(), F.col("host").asc()]
    top = per_host.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "host", "runs", "avg_elapsed_us")


def _scored(results: DataFrame) -> DataFrame:
    return dedupe_results(results).where(F.col("result_code").isNotNull())


def site_wide_outages(results: DataFrame, min_probes: int = 10, min_share: float = 0.5) -> DataFrame:
    """Runs where at least ``min_share`` of at least ``min_probes`` probes failed."""
    g = _scored(results).groupBy(*RUN).agg(
        F.count(F.lit(1)).alias("probes"),
        F.count_if(F.col("result_code") != 0).alias("closed"))
    g = g.withColumn("closed_share", F.col("closed").cast("double") / F.col("probes"))
    return g.where((F.col("probes") >= min_probes) & (F.col("closed_share") >= min_share))


def down_hosts(results: DataFrame) -> DataFrame:
    """(set_id, run_at, host) where the host had rows and all were closed."""
    g = _scored(results).groupBy(*RUN, "host").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("result_code") != 0).alias("_closed"))
    return g.where(F.col("_n") == F.col("_closed")).select(*RUN, "host")


def co_failing_pairs(results: DataFrame, min_together: int = 3, block_size: int = 1000) -> DataFrame:
    """Host pairs (host_a < host_b) down together in at least ``min_together`` runs.

    Hosts down in fewer runs than the threshold cannot belong to any
    qualifying pair and are pruned first.  The pairs of a run are then
    enumerated block against block: a run with n down hosts is split into
    ceil(n / block_size) hash blocks, every host is sent to the key
    (run, lower block, upper block) of each block pair it belongs to, and
    a pair is counted only under its own blocks' key.  No join key holds
    more than two blocks, so a site-wide outage with a huge number of down
    hosts is spread over many tasks instead of one.  Pair counts are
    combined map-side.  The pruned (run, host) table is checkpointed once.
    """
    checkpoint_root(results.sparkSession)
    d = down_hosts(results)
    frequent = d.groupBy("host").count().where(F.col("count") >= min_together).select("host")
    # The pruned (run, host) table feeds four branches below; checkpointing it
    # (to the shared checkpoint folder) computes it once.
    d = d.join(frequent, "host", "left_semi").checkpoint()
    sizes = d.groupBy(*RUN).agg(F.count(F.lit(1)).alias("_n"))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(block_size))).cast("int")
    d = (d.join(sizes, list(RUN))
         .withColumn("_blocks", blocks)
         .withColumn("_blk", F.pmod(F.xxhash64("host"), F.col("_blocks")).cast("int")))
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    spread = (d.select(*RUN, "host", "_blk", other.alias("_other"))
              .select(*RUN, "host", "_blk", F.least("_blk", "_other").alias("_lo"),
                      F.greatest("_blk", "_other").alias("_hi")))
    a = spread.select(*RUN, "_lo", "_hi", F.col("host").alias("host_a"), F.col("_blk").alias("_ba"))
    b = spread.select(*RUN, "_lo", "_hi", F.col("host").alias("host_b"), F.col("_blk").alias("_bb"))
    own_key = ((F.col("_lo") == F.least("_ba", "_bb")) & (F.col("_hi") == F.greatest("_ba", "_bb")))
    pairs = (a.join(b, [*RUN, "_lo", "_hi"])
             .where((F.col("host_a") < F.col("host_b")) & own_key))
    return (pairs.groupBy("host_a", "host_b").agg(F.count(F.lit(1)).alias("together"))
            .where(F.col("together") >= min_together))


def probe_latency_quantiles(results: DataFrame, quantiles=(0.5, 0.95),
                            accuracy: int = 10000) -> DataFrame:
    """Probe latency quantiles per set from mergeable sketches.

    ``percentile_approx`` keeps a bounded summary per group and merges
    partial summaries, so a set with a huge share of probes costs no more
    memory than any other; the rank error is at most count / accuracy.
    """
    r = dedupe_results(results)
    lat = micros_between("started_at", "finished_at")
    ok = r.where(F.col("started_at").isNotNull() & F.col("finished_at").isNotNull()
                 & (F.col("finished_at") >= F.col("started_at")))
    g = ok.groupBy("set_id").agg(
        F.count(F.lit(1)).alias("probes"),
        F.percentile_approx(lat, list(quantiles), accuracy).alias("_q"))
    names = ["p" + f"{q * 100:g}".replace(".", "_") for q in quantiles]
    return g.select("set_id", "probes", *[F.col("_q")[i].cast("long").alias(n)
                                          for i, n in enumerate(names)])


_DEDUPED = """
WITH r AS (SELECT DISTINCT ON (seq) * FROM probe_results ORDER BY seq)
"""

CLASSIFY_RESULTS_SQL = """
SELECT seq, host, port, result_code, result_code = 0 AS is_open,
       CASE WHEN result_code = 0 THEN 'Open' WHEN result_code IS NOT NULL THEN 'Closed' END AS status
FROM probe_results
"""

RUN_TIMESTAMP_SQL = """
SELECT seq, started_at, date_trunc('second', started_at) AS start_second,
       strftime(date_trunc('second', started_at), '%Y-%m-%d %H:%M:%S') AS start_text
FROM probe_results
"""

DEDUPE_RESULTS_SQL = _DEDUPED + "SELECT * FROM r"

VALIDATE_RESULTS_SQL = _DEDUPED + """
SELECT seq, list_filter([
    CASE WHEN result_code IS NULL THEN 'null_code' END,
    CASE WHEN started_at IS NULL THEN 'null_start' END,
    CASE WHEN finished_at IS NULL THEN 'null_finish' END,
    CASE WHEN finished_at < started_at THEN 'finish_before_start' END,
    CASE WHEN port IS NULL OR port < 1 OR port > 65535 THEN 'bad_port' END], lambda x: x IS NOT NULL)
  AS violations
FROM r
"""

SCAN_ELAPSED_SQL = """
SELECT set_id, run_at, host,
       CAST(epoch_us(max(finished_at)) - epoch_us(min(started_at)) AS BIGINT) AS elapsed_us
FROM probe_results GROUP BY set_id, run_at, host
"""

SLOWEST_HOSTS_SQL = """
WITH e AS (""" + SCAN_ELAPSED_SQL + """), h AS (
  SELECT host, count(*) AS runs, avg(elapsed_us) AS avg_elapsed_us
  FROM e WHERE elapsed_us IS NOT NULL GROUP BY host
)
SELECT CAST(row_number() OVER (ORDER BY avg_elapsed_us DESC, host) AS INTEGER) AS rank,
       host, runs::BIGINT AS runs, avg_elapsed_us
FROM h ORDER BY avg_elapsed_us DESC, host LIMIT 10
"""

SITE_WIDE_OUTAGES_SQL = _DEDUPED + """
, g AS (
  SELECT set_id, run_at, count(*) AS probes, count(*) FILTER (WHERE result_code <> 0) AS closed
  FROM r WHERE result_code IS NOT NULL GROUP BY set_id, run_at
)
SELECT set_id, run_at, probes::BIGINT AS probes, closed::BIGINT AS closed,
       closed::DOUBLE / probes AS closed_share
FROM g WHERE probes >= 10 AND closed::DOUBLE / probes >= 0.5
"""

CO_FAILING_PAIRS_SQL = _DEDUPED + """
, d AS (
  SELECT set_id, run_at, host FROM r WHERE result_code IS NOT NULL
  GROUP BY set_id, run_at, host HAVING bool_and(result_code <> 0)
)
SELECT a.host AS host_a, b.host AS host_b, count(*)::BIGINT AS together
FROM d a JOIN d b ON a.set_id = b.set_id AND a.run_at = b.run_at AND a.host < b.host
GROUP BY a.host, b.host HAVING count(*) >= 3
"""

FAILURE_CLUSTERS_SQL = """
WITH RECURSIVE p AS (""" + CO_FAILING_PAIRS_SQL + """
), e AS (
  SELECT host_a AS a, host_b AS b FROM p UNION SELECT host_b, host_a FROM p
), reach(a, b) AS (
  SELECT a, a FROM e UNION SELECT reach.a, e.b FROM reach JOIN e ON reach.b = e.a
), c AS (SELECT a AS host, min(b) AS cluster FROM reach GROUP BY a)
SELECT host, cluster, (count(*) OVER (PARTITION BY cluster))::BIGINT AS cluster_size FROM c
"""
