"""Column expressions used by the operators: days, status rule, sums, text."""

from .dates import as_day, calendar, check_range, report_day, run_timestamp, utc_instant
from .measures import exact_sum
from .status import is_violation, pct_change, round2, status_rule
from .text import fold_text, fold_value, parse_amount, parse_event_day

__all__ = [
    "as_day",
    "calendar",
    "check_range",
    "exact_sum",
    "fold_text",
    "fold_value",
    "is_violation",
    "parse_amount",
    "parse_event_day",
    "pct_change",
    "report_day",
    "round2",
    "run_timestamp",
    "status_rule",
    "utc_instant",
]
