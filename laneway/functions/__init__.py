"""Column expressions shared by the operators."""

from laneway.functions.measures import (
    epoch_ms,
    floor_to,
    rounded_mean,
    utc_date,
)
from laneway.functions.parsing import (
    PARSE_REASONS,
    parsed_count,
    parsed_time,
    parse_reason,
)

__all__ = [
    "PARSE_REASONS",
    "epoch_ms",
    "floor_to",
    "parse_reason",
    "parsed_count",
    "parsed_time",
    "rounded_mean",
    "utc_date",
]
