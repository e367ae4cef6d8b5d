"""Audit rows: metric rows of a day joined with that day's completeness record.

A backfill is one plan, not a loop over days: the observed days come from a
one-column scan reduced to one row per day, the metric rows use the calendar
baseline so each day equals its own one-day run, and the trailing gap
windows of all days come from one grouping.  The plan does not grow with the
length of the range.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import as_day, check_range, days_in, run_timestamp, shift, to_date, utc_instant
from ..spec import LOG_COLUMNS, MonitorSpec
from ._common import broadcast_if_bounded
from .completeness import completeness_report, observed_days, trailing_from_observed
from .metrics import CALENDAR, daily_totals, metric_report, report_from_totals

_JOIN_KEYS = ["day", "dataset", "table_name"]


def _attach(metrics: DataFrame, completeness: DataFrame, n_days: int, keep_empty_days: bool) -> DataFrame:
    """Join metric rows with one completeness row per day."""
    if keep_empty_days:
        # Days without metric rows keep one row with null metric columns.
        return completeness.join(metrics, _JOIN_KEYS, "left")
    return metrics.join(broadcast_if_bounded(completeness, n_days), _JOIN_KEYS, "inner")


def audit_rows(
    df: DataFrame,
    spec: MonitorSpec,
    start,
    end,
    run_ts: dt.datetime | str | None = None,
    keep_empty_days: bool = False,
) -> DataFrame:
    """Audit rows of every day of [start, end], each as its own one-day run."""
    s, e = check_range(start, end)
    ts = run_timestamp(run_ts)
    lookback = spec.lookback_days
    observed = observed_days(df, spec, shift(s, -lookback), e)
    completeness = trailing_from_observed(observed, spec, s, e, lookback)
    totals = daily_totals(df, spec, shift(s, -1), e)
    metrics = report_from_totals(totals, spec, s, CALENDAR)
    joined = _attach(metrics, completeness, days_in(s, e), keep_empty_days)
    return joined.withColumn("created_at", utc_instant(ts)).select(*LOG_COLUMNS)


def daily_audit(
    df: DataFrame,
    spec: MonitorSpec,
    day,
    run_ts: dt.datetime | str | None = None,
    keep_empty_days: bool = False,
) -> DataFrame:
    """Audit rows of one report day against the day before and its gap window."""
    d = to_date(day)
    return audit_rows(df, spec, d, d, run_ts, keep_empty_days)


def backfill_audit(
    df: DataFrame,
    spec: MonitorSpec,
    start,
    end,
    run_ts: dt.datetime | str | None = None,
    keep_empty_days: bool = False,
) -> DataFrame:
    """Audit rows of every day of a range; equals the union of daily runs."""
    return audit_rows(df, spec, start, end, run_ts, keep_empty_days)


def range_audit(
    df: DataFrame,
    spec: MonitorSpec,
    start,
    end,
    run_ts: dt.datetime | str | None = None,
    keep_empty_days: bool = False,
) -> DataFrame:
    """Audit rows of a range taken as one run, logged under its last day.

    The metric rows are those of ``end`` in the report for [start, end], so a
    previous total is the latest observed one from ``start - 1`` on.  They
    carry one completeness record, for the days from ``start`` less the
    look-back to ``end``.
    """
    s, e = check_range(start, end)
    metrics = metric_report(df, spec, s, e).where(F.col("day") == F.lit(e))
    joined = _attach(metrics, completeness_report(df, spec, e, s), 1, keep_empty_days)
    return joined.withColumn("created_at", utc_instant(run_timestamp(run_ts))).select(*LOG_COLUMNS)


def _windows(days: list[dt.date], before: int) -> list[tuple[dt.date, dt.date]]:
    """The days and as many ``before`` each, as ranges that do not touch."""
    found: list[tuple[dt.date, dt.date]] = []
    for day in sorted(days):
        first = shift(day, -before)
        if found and first <= shift(found[-1][1], 1):
            found[-1] = (found[-1][0], day)
        else:
            found.append((first, day))
    return found


def audit_rows_for_days(
    df: DataFrame,
    spec: MonitorSpec,
    days: DataFrame,
    start,
    end,
    run_ts: dt.datetime | str | None = None,
    keep_empty_days: bool = False,
) -> DataFrame:
    """Audit rows of the days listed in ``days`` (a ``day`` frame inside [start, end]).

    Only those days, the day before each, and their gap windows are read.  The
    list is fetched first; it has at most one entry per calendar day.
    """
    s, e = check_range(start, end)
    wanted = [r["day"] for r in days.where(F.col("day").between(F.lit(s), F.lit(e))).select("day").distinct().collect()]
    if not wanted:
        return audit_rows(df, spec, s, s, run_ts).where(F.lit(False))
    day = as_day(spec.date_col)
    windows = _windows(wanted, max(spec.lookback_days, 1))
    needed = df.where(reduce(or_, (day.between(F.lit(lo), F.lit(hi)) for lo, hi in windows)))
    rows = audit_rows(needed, spec, min(wanted), max(wanted), run_ts, keep_empty_days)
    return rows.where(F.col("day").isin(wanted))
