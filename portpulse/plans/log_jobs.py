"""Jobs over the flat observation log (``probe_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portpulse.sources.tables import read_table as _read

from portpulse.operators import availability as av
from portpulse.operators import episodes as ep
from portpulse.operators import fleet, freezes
from portpulse.operators import intervals as iv
from portpulse.operators import models, trends


def _log(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "probe_log")


def transition_time_totals(spark: SparkSession, root: str) -> DataFrame:
    """Seconds per host, port, label and transition type: the main report."""
    return iv.interval_totals(_log(spark, root))


def interval_totals_julian(spark: SparkSession, root: str) -> DataFrame:
    """The main report with julian-day duration arithmetic, for parity."""
    return iv.interval_totals(_log(spark, root), duration_mode="julian")


def interval_report(spark: SparkSession, root: str) -> DataFrame:
    """Every consecutive pair of observations with duration and type."""
    return iv.intervals(_log(spark, root))


def intervals_julian(spark: SparkSession, root: str) -> DataFrame:
    """Every consecutive pair with julian-day durations."""
    return iv.intervals(_log(spark, root), duration_mode="julian")


def state_change_report(spark: SparkSession, root: str) -> DataFrame:
    """Pairs in which an endpoint went down or came back."""
    return iv.state_changes(_log(spark, root))


def state_changes_julian(spark: SparkSession, root: str) -> DataFrame:
    """State changes with julian-day durations."""
    return iv.state_changes(_log(spark, root), duration_mode="julian")


def pair_successors(spark: SparkSession, root: str) -> DataFrame:
    """Each observation paired with every observation at the next instant."""
    return iv.pair_successors(_log(spark, root))


def next_observation_time(spark: SparkSession, root: str) -> DataFrame:
    """Each observation's next later observation time in its series."""
    return iv.next_observation_time(_log(spark, root))


def availability_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Share of observed time each endpoint stayed open."""
    return av.availability_ratio(_log(spark, root))


def daily_availability(spark: SparkSession, root: str) -> DataFrame:
    """Open, closed and changing seconds per endpoint and day."""
    return av.daily_availability(_log(spark, root))


def transition_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per endpoint, type counts and the chances of failing and recovering."""
    return av.transition_matrix(_log(spark, root))


def flapping_top_k(spark: SparkSession, root: str) -> DataFrame:
    """The 20 endpoints that change state most often."""
    return av.flapping_top_k(_log(spark, root), k=20)


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile interval length per type."""
    return av.duration_quantiles(_log(spark, root), (0.5, 0.9, 0.99))


def approx_distinct_series_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Rows and estimated distinct endpoints per day."""
    return av.distinct_series_per_day(_log(spark, root))


def hourly_open_profile(spark: SparkSession, root: str) -> DataFrame:
    """Open share per endpoint and hour of day."""
    return av.hourly_open_profile(_log(spark, root))


def service_availability(spark: SparkSession, root: str) -> DataFrame:
    """Open share of probes per well-known service."""
    return av.service_availability(_log(spark, root), _read(spark, root, "port_list"))


def outage_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Each stretch during which an endpoint stayed down."""
    return ep.outage_episodes(_log(spark, root))


def mtbf_mttr(spark: SparkSession, root: str) -> DataFrame:
    """Mean time to repair and between failures per endpoint."""
    return ep.mtbf_mttr(_log(spark, root))


def long_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Observation gaps of more than six hours per endpoint."""
    return ep.long_gaps(_log(spark, root), min_gap_s=21600)


def current_status(spark: SparkSession, root: str) -> DataFrame:
    """Latest known state of every endpoint."""
    return ep.current_status(_log(spark, root))


def stale_series(spark: SparkSession, root: str) -> DataFrame:
    """Endpoints silent for more than a day before the newest observation."""
    return ep.stale_series(_log(spark, root), silent_s=86400)


def newly_opened_ports(spark: SparkSession, root: str) -> DataFrame:
    """Ports closed from the start that answered later."""
    return ep.newly_opened_ports(_log(spark, root))


def host_freeze_instants(spark: SparkSession, root: str) -> DataFrame:
    """Moments when a device stopped answering on all its probed ports."""
    return ep.host_freeze_instants(_log(spark, root), min_ports=2)


def freeze_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Each stretch during which a whole device stayed frozen."""
    return freezes.freeze_episodes(_log(spark, root))


def uptime_survival(spark: SparkSession, root: str) -> DataFrame:
    """How long devices run after a freeze before they freeze again."""
    return freezes.uptime_survival(_log(spark, root))


def fault_onset(spark: SparkSession, root: str) -> DataFrame:
    """The day since which each device has failed more often."""
    return trends.fault_onset(_log(spark, root))


def fleet_status_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Endpoints that were up, down or silent at each full hour."""
    return fleet.fleet_status(_log(spark, root), silent_after_s=86400)


def label_history(spark: SparkSession, root: str) -> DataFrame:
    """Every label each host has carried, and when."""
    return ep.label_history(_log(spark, root))


def host_history(spark: SparkSession, root: str) -> DataFrame:
    """All observations of the core gateway, for spot checks."""
    return ep.host_history(_log(spark, root), "gw-core.campus.example")


def freeze_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Chance that each endpoint is down at its next observation."""
    return models.freeze_forecast(_log(spark, root))


def flap_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Robust anomaly score of each endpoint-day's flapping and downtime."""
    return models.flap_anomaly_scores(_log(spark, root))
