"""daymon: data-quality monitoring of daily metrics on Spark.

Given any table with a date, a dimension and a numeric measure, daymon finds
missing calendar days, compares each daily total with the one before, labels
zero, negative, collapsed and spiking values, builds audit rows for one day or
a whole range in a single plan, upserts them into a stored audit log, and
fails a job when a gated day does not pass.
"""

from .operators.alerts import DataQualityError, alert_summary, assert_healthy, gate_check, violations
from .operators.audit import backfill_audit, daily_audit
from .operators.completeness import completeness_report, missing_dates, trailing_completeness
from .operators.log import merge_log, read_log, upsert_log
from .operators.metrics import classify_changes, daily_totals, day_over_day, metric_report
from .plans.runs import resume_backfill, run_monitor, scheduled_run
from .spec import DEFAULT_PLATFORMS, LOG_COLUMNS, LOG_KEY, LOG_SCHEMA, MonitorSpec, ad_spend_spec

__all__ = [
    "DEFAULT_PLATFORMS",
    "DataQualityError",
    "LOG_COLUMNS",
    "LOG_KEY",
    "LOG_SCHEMA",
    "MonitorSpec",
    "ad_spend_spec",
    "alert_summary",
    "assert_healthy",
    "backfill_audit",
    "classify_changes",
    "completeness_report",
    "daily_audit",
    "daily_totals",
    "day_over_day",
    "gate_check",
    "merge_log",
    "metric_report",
    "missing_dates",
    "read_log",
    "resume_backfill",
    "run_monitor",
    "scheduled_run",
    "trailing_completeness",
    "upsert_log",
    "violations",
]
