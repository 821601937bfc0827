"""Jobs over the star schema, the host lists and probe targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portpulse.operators import freezes
from portpulse.operators import intervals as iv
from portpulse.operators import star as st
from portpulse.operators import targets as tg
from portpulse.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """New ids for distinct result seqs, after the log's largest id."""
    seqs = _t(spark, root, "probe_results").select("seq").distinct()
    after = st.max_key(_t(spark, root, "probe_log"), "id")
    return st.assign_ids(seqs, "seq", after).select("seq", "new_id")


def register_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Nodes after registering the hosts of the host lists."""
    return st.register_nodes(_t(spark, root, "nodes"), _t(spark, root, "inventory"), "pos")


def register_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs after registering the runs found in the delivered results."""
    return st.register_runs(_t(spark, root, "runs"), _t(spark, root, "probe_results"))


def build_facts(spark: SparkSession, root: str) -> DataFrame:
    """Delivered results keyed by node and run."""
    return st.build_facts(_t(spark, root, "probe_results"), _t(spark, root, "nodes"),
                          _t(spark, root, "runs"))


def flatten_facts(spark: SparkSession, root: str) -> DataFrame:
    """Facts as flat observations."""
    return st.flatten_facts(_t(spark, root, "facts"), _t(spark, root, "nodes"), _t(spark, root, "runs"))


def lookup_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Node of each host in the delivered results."""
    return st.lookup_nodes(_t(spark, root, "probe_results"), _t(spark, root, "nodes"))


def duplicate_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Hosts registered more than once."""
    return st.duplicate_nodes(_t(spark, root, "nodes"))


def orphan_facts(spark: SparkSession, root: str) -> DataFrame:
    """Facts pointing to a missing run or node."""
    return st.orphan_facts(_t(spark, root, "facts"), _t(spark, root, "runs"), _t(spark, root, "nodes"))


def faulty_device_report(spark: SparkSession, root: str) -> DataFrame:
    """Devices that keep freezing, ranked, with network-wide trouble set aside."""
    return freezes.faulty_devices(_t(spark, root, "facts"), _t(spark, root, "nodes"), _t(spark, root, "runs"))


def empty_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs registered without any fact."""
    return st.empty_runs(_t(spark, root, "runs"), _t(spark, root, "facts"))


def same_second_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs of one set stamped with the same second."""
    return st.same_second_runs(_t(spark, root, "runs"))


def latest_run(spark: SparkSession, root: str) -> DataFrame:
    """Newest run of set 1."""
    return st.latest_run(_t(spark, root, "runs"), set_id=1)


def latest_run_per_set(spark: SparkSession, root: str) -> DataFrame:
    """Newest run of every set."""
    return st.latest_run_per_set(_t(spark, root, "runs"))


def link_runs(spark: SparkSession, root: str) -> DataFrame:
    """Each run's next-run link within its set."""
    return st.link_runs(_t(spark, root, "runs"))


def clock_back_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs stamped earlier than an earlier-invoked run of their set."""
    return st.clock_back_runs(_t(spark, root, "runs"))


def run_chain_positions(spark: SparkSession, root: str) -> DataFrame:
    """Chain head, position and length of every run."""
    return st.run_chain_positions(_t(spark, root, "runs"))


def star_interval_totals(spark: SparkSession, root: str) -> DataFrame:
    """Transition-type totals from the star schema, series across sets."""
    flat = st.flatten_facts(_t(spark, root, "facts"), _t(spark, root, "nodes"), _t(spark, root, "runs"))
    return iv.interval_totals(flat)


def set_interval_totals(spark: SparkSession, root: str) -> DataFrame:
    """Transition-type totals from the star schema, each set on its own."""
    flat = st.flatten_facts(_t(spark, root, "facts"), _t(spark, root, "nodes"), _t(spark, root, "runs"))
    return iv.interval_totals(flat, keys=("set_id", "host", "port"))


def expand_targets(spark: SparkSession, root: str) -> DataFrame:
    """Every (host, port) target of the host lists."""
    return tg.expand_targets(_t(spark, root, "inventory"))


def cross_targets(spark: SparkSession, root: str) -> DataFrame:
    """Every listed host on the shared port list."""
    return tg.cross_targets(_t(spark, root, "inventory"), _t(spark, root, "port_list"))


def port_sweep_targets(spark: SparkSession, root: str) -> DataFrame:
    """Every listed host on ports 1 to 1024."""
    return tg.port_sweep_targets(_t(spark, root, "inventory"), 1, 1024)


def run_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per run, targets expected, probed, missed and unexpected."""
    return tg.run_coverage(_t(spark, root, "probe_results"), _t(spark, root, "inventory"))


def inventory_drift(spark: SparkSession, root: str) -> DataFrame:
    """Targets configured but never probed, and probed but not configured."""
    return tg.inventory_drift(_t(spark, root, "inventory"), _t(spark, root, "probe_results"))
