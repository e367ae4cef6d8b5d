"""Gap checks: which calendar days a monitored table has no rows for.

A day is present when the table has at least one row dated that day, whatever
its dimension or measure.  Observed days are reduced with a partial
aggregation before any join, so the joins only ever see one row per day and
their size is bounded by the length of the range, not by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import as_day, calendar, check_range, days_in, shift, to_date
from ..spec import COMPLETE, COMPLETENESS_COLUMNS, INCOMPLETE, MonitorSpec
from ._common import broadcast_if_bounded, iso_day_text


def observed_days(df: DataFrame, spec: MonitorSpec, start, end) -> DataFrame:
    """Distinct days of the source inside the inclusive range."""
    s, e = check_range(start, end)
    day = as_day(spec.date_col).alias("day")
    return df.select(day).where(F.col("day").between(F.lit(s), F.lit(e))).distinct()


def missing_from_observed(observed: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Days of the range absent from ``observed`` (a frame with a ``day`` column)."""
    spark = observed.sparkSession
    cal = calendar(spark, start, end)
    seen = observed.select("day").where(F.col("day").between(F.lit(start), F.lit(end)))
    # At most one row per day of the range can survive the distinct.
    return cal.join(broadcast_if_bounded(seen, days_in(start, end)), "day", "left_anti")


def missing_dates(df: DataFrame, spec: MonitorSpec, start, end) -> DataFrame:
    """One row per day of [start, end] on which the source has no row."""
    s, e = check_range(start, end)
    return missing_from_observed(observed_days(df, spec, s, e), s, e)


def _record(missing: DataFrame, spec: MonitorSpec, day: dt.date) -> DataFrame:
    """Fold a frame of missing days into the one-row completeness record."""
    listed = missing.agg(F.sort_array(F.collect_list(iso_day_text("day"))).alias("missing_dates"))
    count = F.size("missing_dates").cast("int")
    return listed.select(
        F.lit(day).alias("day"),
        F.lit(spec.dataset).alias("dataset"),
        F.lit(spec.table_name).alias("table_name"),
        count.alias("missing_count"),
        F.when(count == 0, F.lit(COMPLETE)).otherwise(F.lit(INCOMPLETE)).alias("completeness_status"),
        F.col("missing_dates"),
    )


def completeness_report(
    df: DataFrame,
    spec: MonitorSpec,
    end,
    start=None,
    lookback_days: int | None = None,
    as_of=None,
) -> DataFrame:
    """Exactly one row: the days missing from ``start - lookback`` to ``end``.

    ``start`` defaults to ``end`` (a one-day run); ``lookback_days`` to the
    spec's.  The record is stamped with ``as_of`` (default ``end``).  The list
    is ascending ``yyyy-MM-dd`` text and empty, never null, when nothing is
    missing.  Its length is bounded by the window, which the caller chooses.
    """
    e = to_date(end)
    s = to_date(start) if start is not None else e
    lookback = spec.lookback_days if lookback_days is None else lookback_days
    check_range(s, e)
    window_start = shift(s, -lookback)
    missing = missing_dates(df, spec, window_start, e)
    return _record(missing, spec, to_date(as_of) if as_of is not None else e)


def trailing_from_observed(
    observed: DataFrame, spec: MonitorSpec, start: dt.date, end: dt.date, lookback: int
) -> DataFrame:
    """Completeness record of every day d of [start, end] over [d - lookback, d].

    Each missing day is sent to the (at most ``lookback + 1``) report days
    whose window contains it, then grouped by report day: no window function
    over the whole calendar and no per-day loop.
    """
    spark = observed.sparkSession
    missing = missing_from_observed(observed, shift(start, -lookback), end)
    reach = F.sequence(
        F.greatest(F.col("day"), F.lit(start)),
        F.least(F.date_add(F.col("day"), lookback), F.lit(end)),
    )
    per_day = (
        missing.select(F.explode(reach).alias("report_day"), F.col("day"))
        .groupBy("report_day")
        .agg(F.sort_array(F.collect_list(iso_day_text("day"))).alias("listed"))
    )
    n = days_in(start, end)
    listed = F.coalesce(F.col("listed"), F.array().cast("array<string>"))
    count = F.size(listed).cast("int")
    return (
        calendar(spark, start, end)
        .join(broadcast_if_bounded(per_day, n), F.col("day") == F.col("report_day"), "left")
        .select(
            F.col("day"),
            F.lit(spec.dataset).alias("dataset"),
            F.lit(spec.table_name).alias("table_name"),
            count.alias("missing_count"),
            F.when(count == 0, F.lit(COMPLETE)).otherwise(F.lit(INCOMPLETE)).alias("completeness_status"),
            listed.alias("missing_dates"),
        )
    )


def trailing_completeness(
    df: DataFrame, spec: MonitorSpec, start, end, lookback_days: int | None = None
) -> DataFrame:
    """One completeness record per day of [start, end], present or not."""
    s, e = check_range(start, end)
    lookback = spec.lookback_days if lookback_days is None else lookback_days
    observed = observed_days(df, spec, shift(s, -lookback), e)
    return trailing_from_observed(observed, spec, s, e, lookback).select(*COMPLETENESS_COLUMNS)


def missing_day_runs(df: DataFrame, spec: MonitorSpec, start, end) -> DataFrame:
    """Maximal runs of consecutive missing days within [start, end].

    Consecutive days share ``day - rank``.  The ranking window sees only the
    missing days, at most one row per day of the range.
    """
    s, e = check_range(start, end)
    missing = missing_dates(df, spec, s, e)
    order = Window.orderBy("day")
    island = F.unix_date("day") - F.row_number().over(order)
    return (
        missing.withColumn("island", island)
        .groupBy("island")
        .agg(F.min("day").alias("run_start"), F.max("day").alias("run_end"))
        .select(
            "run_start",
            "run_end",
            (F.datediff("run_end", "run_start") + 1).cast("int").alias("run_days"),
        )
    )
