"""Validation and repair of legacy text exports of the flat log.

The flat log's table allows a null label and any port, but requires a host,
a port, a 0/1 state, a time and a unique id.  Parquet cannot enforce such
constraints, so writers check them with ``validate_log`` and refuse or
quarantine offending rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portpulse.functions.time import parse_timestamp, repair_timestamp
from portpulse.functions.states import codes_where

DUMP_COLUMNS = ("id", "host", "label", "port", "is_open", "at_date")


def _row_violations(parsed_time) -> list:
    state = F.col("is_open")
    return [
        (F.col("host").isNull(), "null_host"),
        (F.col("port").isNull(), "null_port"),
        (state.isNull(), "null_state"),
        (state.isNotNull() & ~state.isin(0, 1), "bad_state"),
        (F.col("at_date").isNull(), "null_time"),
        (F.col("at_date").isNotNull() & parsed_time.isNull(), "bad_time"),
    ]


def validate_log(raw: DataFrame) -> DataFrame:
    """Every raw row with the array of constraints it breaks, in order
    null_host, null_port, null_state, bad_state, null_time, bad_time,
    repeated_id.  Ids are counted with an aggregation joined back, not a
    window, so a heavily repeated id is pre-counted map-side."""
    counts = raw.groupBy("id").agg(F.count(F.lit(1)).alias("_id_rows"))
    j = raw.join(counts, "id", "left")
    checks = _row_violations(parse_timestamp("at_date")) + [
        (F.col("_id_rows") > 1, "repeated_id")]
    return j.select(*DUMP_COLUMNS, codes_where(*checks).alias("violations"))


def parse_log_times(dump: DataFrame) -> DataFrame:
    """id, at_date and the parsed observed_at (null when it does not parse)."""
    return dump.select("id", "at_date", parse_timestamp("at_date").alias("observed_at"))


def repair_log_times(dump: DataFrame) -> DataFrame:
    """id, at_date and the text with every dot replaced by a dash."""
    return dump.select("id", "at_date", repair_timestamp("at_date").alias("repaired"))


def check_legacy_rows(dump: DataFrame) -> DataFrame:
    """Distinct rows of a legacy export with their parsed time and the
    reasons to reject them (empty when the row is accepted).

    Exact copies collapse to one row (an aggregation that combines
    map-side).  An id carried by different rows is 'conflicting_copies' on
    every one of them; a row is also rejected when it breaks a table
    constraint.
    """
    distinct = dump.dropDuplicates()
    variants = distinct.groupBy("id").agg(F.count(F.lit(1)).alias("_variants"))
    parsed = parse_timestamp("at_date")
    reasons = codes_where((F.col("_variants") > 1, "conflicting_copies"), *_row_violations(parsed))
    return (distinct.join(variants, "id")
            .select(*DUMP_COLUMNS, parsed.alias("observed_at"), reasons.alias("reasons")))


def clean_log_rows(checked: DataFrame) -> DataFrame:
    """Accepted rows of ``check_legacy_rows`` as typed flat-log rows."""
    return checked.where(F.size("reasons") == 0).select(
        "id", "host", "label", "port", (F.col("is_open") == 1).alias("is_open"), "observed_at")


def repair_legacy_log(dump: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a legacy export into (clean typed log, rejected rows with reasons)."""
    checked = check_legacy_rows(dump)
    return clean_log_rows(checked), checked.where(F.size("reasons") > 0).select(*DUMP_COLUMNS, "reasons")


_PARSED = """
CASE
  WHEN regexp_full_match(at_date, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
    THEN try_strptime(at_date, '%Y-%m-%d %H:%M:%S')
  WHEN regexp_full_match(at_date, '\\d{4}\\.\\d{2}\\.\\d{2} \\d{2}:\\d{2}:\\d{2}')
    THEN try_strptime(at_date, '%Y.%m.%d %H:%M:%S')
  WHEN regexp_full_match(at_date, '[A-Za-z]+ \\d{2}, \\d{4} \\d{2}:\\d{2}(AM|PM)')
    THEN try_strptime(at_date, '%B %d, %Y %I:%M%p')
END
"""

PARSE_TIMESTAMP_SQL = "SELECT id, at_date, " + _PARSED + " AS observed_at FROM log_dump"

REPAIR_TIMESTAMP_SQL = "SELECT id, at_date, replace(at_date, '.', '-') AS repaired FROM log_dump"

VALIDATE_LOG_SQL = """
SELECT id, host, label, port, is_open, at_date, list_filter([
    CASE WHEN host IS NULL THEN 'null_host' END,
    CASE WHEN port IS NULL THEN 'null_port' END,
    CASE WHEN is_open IS NULL THEN 'null_state' END,
    CASE WHEN is_open NOT IN (0, 1) THEN 'bad_state' END,
    CASE WHEN at_date IS NULL THEN 'null_time' END,
    CASE WHEN at_date IS NOT NULL AND (""" + _PARSED + """) IS NULL THEN 'bad_time' END,
    CASE WHEN count(*) OVER (PARTITION BY id) > 1 THEN 'repeated_id' END], lambda x: x IS NOT NULL)
  AS violations
FROM log_dump
"""

LEGACY_LOG_REPAIR_SQL = """
WITH d AS (SELECT DISTINCT * FROM log_dump),
one AS (SELECT id FROM d GROUP BY id HAVING count(*) = 1),
k AS (SELECT d.*, """ + _PARSED + """ AS observed_at FROM d JOIN one USING (id))
SELECT id, host, label, port, is_open = 1 AS is_open, observed_at FROM k
WHERE host IS NOT NULL AND port IS NOT NULL AND is_open IN (0, 1) AND observed_at IS NOT NULL
"""
