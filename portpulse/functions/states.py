"""Column expressions for probe states and ports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Interval types: 2 * start_open + end_open.
STAYED_CLOSED, OPENED, CLOSED, STAYED_OPEN = 0, 1, 2, 3

# Valid TCP port numbers.
MIN_PORT, MAX_PORT = 1, 65535


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def transition_type(start_open, end_open) -> Column:
    """0 stayed closed, 1 opened, 2 closed, 3 stayed open."""
    return _col(start_open).cast("int") * 2 + _col(end_open).cast("int")


def is_open_from_code(code) -> Column:
    """Connect code 0 means open; any other code closed; null stays null."""
    return _col(code) == F.lit(0)


def status_from_code(code) -> Column:
    """'Open' for code 0, 'Closed' for any other code, null for null."""
    c = _col(code)
    return F.when(c == 0, F.lit("Open")).when(c.isNotNull(), F.lit("Closed"))


def valid_port(port) -> Column:
    """Whether a port number lies within 1..65535."""
    p = _col(port)
    return (p >= MIN_PORT) & (p <= MAX_PORT)


def port_range(lo: int, hi: int) -> Column:
    """Ports lo..hi inclusive as an array; empty when lo > hi."""
    if lo > hi:
        return F.array().cast("array<int>")
    return F.sequence(F.lit(lo), F.lit(hi))


def codes_where(*checks: tuple[Column, str]) -> Column:
    """Array of the codes whose condition holds, in the order given; empty
    when none does.  Used for validation results and rejection reasons."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for cond, code in checks]))
