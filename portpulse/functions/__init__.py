"""Scalar column functions used inside the table operators."""

from portpulse.functions.states import (
    codes_where, is_open_from_code, port_range, status_from_code, transition_type, valid_port,
)
from portpulse.functions.time import (
    duration, duration_exact, duration_julian, parse_timestamp, repair_timestamp,
    run_timestamp, run_timestamp_text,
)

__all__ = [
    "duration", "duration_exact", "duration_julian", "parse_timestamp", "repair_timestamp",
    "run_timestamp", "run_timestamp_text", "transition_type", "is_open_from_code",
    "status_from_code", "valid_port", "port_range", "codes_where",
]
