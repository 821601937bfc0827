"""Column expressions for times: durations, cutting to seconds, parsing text.

All of them work on naive wall-clock ``timestamp_ntz`` values and never
consult the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Julian-day arithmetic of the stored reports: the day number of the Unix
# epoch in milliseconds (2440587.5 days) and the milliseconds in a day.
JULIAN_EPOCH_MS = 210866760000000
MS_PER_DAY = 86400000.0

# The collectors' three time text formats.
TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy.MM.dd HH:mm:ss", "MMMM dd, yyyy hh:mma")

# English month names, January to December, as written in the third format.
MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_micros(t) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a wall-clock time.

    Built from the value's own date and time fields, so the session time
    zone never enters: naive times are subtracted as wall clock, also across
    daylight-saving changes.
    """
    t = _col(t)
    minutes = (F.unix_date(F.to_date(t)).cast("long") * 1440
               + F.hour(t).cast("long") * 60 + F.minute(t).cast("long"))
    return minutes * 60000000 + (F.extract(F.lit("SECOND"), t) * 1000000).cast("long")


def epoch_millis(t) -> Column:
    """Milliseconds from 1970-01-01 00:00:00 to a wall-clock time (floor)."""
    return F.floor(wall_micros(t) / F.lit(1000)).cast("long")


def micros_between(start, end) -> Column:
    """Wall-clock microseconds from ``start`` to ``end``."""
    return wall_micros(end) - wall_micros(start)


def duration_exact(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    d = micros_between(start, end)
    return ((d - d % F.lit(1000000)) / F.lit(1000000)).cast("long")


def julian_day(t) -> Column:
    """Fractional julian day number of a time, in double precision."""
    return (epoch_millis(t) + F.lit(JULIAN_EPOCH_MS)).cast("double") / F.lit(MS_PER_DAY)


def duration_julian(start, end) -> Column:
    """Seconds as the stored reports computed them: the julian-day difference
    times 86400, truncated toward zero.  Double rounding makes 60 s come out
    as 59 s on many intervals; this reproduces that exactly."""
    return ((julian_day(end) - julian_day(start)) * F.lit(86400.0)).cast("long")


DURATIONS = {"exact": duration_exact, "julian": duration_julian}


def duration(start, end, mode: str = "exact") -> Column:
    """Interval seconds in ``mode`` 'exact' (default) or 'julian' (parity)."""
    try:
        return DURATIONS[mode](start, end)
    except KeyError:
        raise ValueError(f"unknown duration mode {mode!r}; use 'exact' or 'julian'") from None


def run_timestamp(t) -> Column:
    """A clock time cut to its whole second (toward the earlier second).

    Rebuilt from the value's own fields, so no time zone is involved.
    """
    t = _col(t)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t),
                                F.second(t))


def run_timestamp_text(t) -> Column:
    """A clock time cut to seconds, as 'yyyy-MM-dd HH:mm:ss' text."""
    return F.date_format(run_timestamp(t), "yyyy-MM-dd HH:mm:ss")


def repair_timestamp(s) -> Column:
    """Stored time text with every '.' replaced by '-' (nothing else changed)."""
    return F.translate(_col(s), ".", "-")


_NUMERIC = r"^(\d{4})([-.])(\d{2})\2(\d{2}) (\d{2}):(\d{2}):([0-5]\d)\z"
_NAMED = r"^([A-Za-z]+) (\d{2}), (\d{4}) (\d{2}):(\d{2})(AM|PM)\z"


def _month_number(name: Column) -> Column:
    expr = None
    for number, month in enumerate(MONTH_NAMES, start=1):
        cond = F.lower(name) == F.lit(month.lower())
        expr = F.when(cond, F.lit(number)) if expr is None else expr.when(cond, F.lit(number))
    return expr


def parse_timestamp(s) -> Column:
    """Parse the collectors' three time formats into ``timestamp_ntz``.

    Accepted: 'yyyy-MM-dd HH:mm:ss', the same with dots for dashes, and
    'MMMM dd, yyyy hh:mma' (English month, 12-hour clock, seconds 0).  Any
    other text, surrounding spaces and impossible dates give null.
    """
    s = _col(s)
    def num(i):
        return F.regexp_extract(s, _NUMERIC, i).cast("int")

    def named(i):
        return F.regexp_extract(s, _NAMED, i)

    numeric = F.try_make_timestamp_ntz(num(1), num(3), num(4), num(5), num(6),
                                       F.regexp_extract(s, _NUMERIC, 7).cast("decimal(8,6)"))
    hour12 = named(4).cast("int")
    hour = F.when((hour12 >= 1) & (hour12 <= 12),
                  F.pmod(hour12, F.lit(12)) + F.when(named(6) == "PM", F.lit(12)).otherwise(F.lit(0)))
    with_name = F.try_make_timestamp_ntz(named(3).cast("int"), _month_number(named(1)),
                                         named(2).cast("int"), hour, named(5).cast("int"),
                                         F.lit(0).cast("decimal(8,6)"))
    return (F.when(s.rlike(_NUMERIC), numeric)
             .when(s.rlike(_NAMED), with_name)
             .otherwise(F.lit(None).cast("timestamp_ntz")))
