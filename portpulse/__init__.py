"""portpulse: availability analytics for TCP probe logs on Apache Spark.

Probe logs record, per (host, port) series, whether a port answered at a given
wall-clock time.  The library pairs consecutive observations into intervals,
totals the time spent in each kind of transition, finds outages and freezes,
validates and loads collector results into a flat log or a host/run/fact star
schema, and keeps all of it current over streams.  Every operator is a plain
function from DataFrames to a DataFrame, so it composes with ``df.transform``.
"""

__version__ = "0.1.0"
