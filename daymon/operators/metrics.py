"""Daily totals, day-over-day change and the status rule.

Only the first aggregation touches source rows; it runs partial (map-side)
aggregation, so a dimension value or key holding a large share of the rows
is reduced inside each task before the shuffle.  Everything after it works
on one row per day and key, at most (days x keys) rows, and each window
partition holds at most one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import as_day, check_range, day_number, shift
from ..functions.measures import exact_sum
from ..functions.status import pct_change, round2, status_rule
from ..spec import METRIC_COLUMNS, MonitorSpec
from ._common import allowed_filter

OBSERVED = "observed"
CALENDAR = "calendar"


def source_rows(df: DataFrame, spec: MonitorSpec, start=None, end=None, allowed_only: bool = True) -> DataFrame:
    """``day``, ``dimension`` and ``measure`` of the source rows kept by the spec.

    The range and allow-list filters are on plain columns, so they reach the
    parquet scan as pushed filters.
    """
    out = df.select(
        as_day(spec.date_col).alias("day"),
        F.col(spec.dimension_col).cast("string").alias("dimension"),
        F.col(spec.measure_col).alias("measure"),
    )
    if start is not None:
        out = out.where(F.col("day") >= F.lit(start))
    if end is not None:
        out = out.where(F.col("day") <= F.lit(end))
    if allowed_only:
        out = out.where(allowed_filter("dimension", spec))
    return out


def daily_totals(df: DataFrame, spec: MonitorSpec, start=None, end=None) -> DataFrame:
    """Total of the measure per day and allowed dimension value.

    Nulls are skipped and a group of only nulls totals null.  Pairs without
    kept rows have no row.
    """
    if start is not None and end is not None:
        start, end = check_range(start, end)
    rows = source_rows(df, spec, start, end)
    return rows.groupBy("day", "dimension").agg(exact_sum("measure", exact=spec.exact_sums).alias("total"))


def previous_total(keys, baseline: str = OBSERVED, total: str = "total") -> Column:
    """The previous total of the same key, by observed row or by calendar day."""
    if baseline == OBSERVED:
        w = Window.partitionBy(*keys).orderBy("day")
        return F.lag(total).over(w)
    if baseline == CALENDAR:
        w = Window.partitionBy(*keys).orderBy(day_number("day")).rangeBetween(-1, -1)
        return F.max(total).over(w)
    raise ValueError(f"baseline must be {OBSERVED!r} or {CALENDAR!r}, not {baseline!r}")


def day_over_day(totals: DataFrame, baseline: str = OBSERVED, keys=("dimension",)) -> DataFrame:
    """Adds ``prev_total`` and ``pct_change`` (null without a non-zero previous)."""
    return totals.withColumn("prev_total", previous_total(list(keys), baseline)).withColumn(
        "pct_change", pct_change("total", "prev_total")
    )


def classify_changes(changes: DataFrame, spec: MonitorSpec) -> DataFrame:
    """Adds ``status`` by the status rule, on unrounded totals."""
    return changes.withColumn(
        "status", status_rule("total", "prev_total", spec.drop_ratio, spec.spike_ratio)
    )


def report_from_totals(totals: DataFrame, spec: MonitorSpec, start, baseline: str) -> DataFrame:
    """Change, status, rounding and tags over totals that include day start - 1."""
    changes = classify_changes(day_over_day(totals, baseline), spec)
    return changes.where(F.col("day") >= F.lit(start)).select(
        "day",
        F.lit(spec.dataset).alias("dataset"),
        F.lit(spec.table_name).alias("table_name"),
        "dimension",
        round2("total").alias("total"),
        round2("prev_total").alias("prev_total"),
        round2("pct_change").alias("pct_change"),
        "status",
    )


def metric_report(
    df: DataFrame, spec: MonitorSpec, start, end, baseline: str = OBSERVED, ordered: bool = False
) -> DataFrame:
    """Report rows for [start, end], one per day and allowed value with rows.

    The totals of ``start - 1`` are read as a warm-up day and dropped after
    the comparison.  With ``baseline="observed"`` the previous total is the
    previous row inside that slice; with ``"calendar"`` it is exactly the day
    before, as a run of each single day would see it.  ``ordered`` sorts the
    rows by day and value.
    """
    s, e = check_range(start, end)
    totals = daily_totals(df, spec, shift(s, -1), e)
    report = report_from_totals(totals, spec, s, baseline).select(*METRIC_COLUMNS)
    return report.orderBy("day", "dimension") if ordered else report


def keyed_changes(
    df: DataFrame,
    spec: MonitorSpec,
    keys: list[str],
    with_rows: bool = False,
) -> DataFrame:
    """Calendar day-over-day change and status per (day, keys) over allowed rows.

    ``keys`` name source columns, or ``"dimension"`` for the spec's dimension.
    Used below the dimension level (per account, per campaign).  A hot key
    is absorbed by the partial aggregation; after it each window partition
    holds one row per day of that key.
    """
    extra = [k for k in keys if k != "dimension"]
    rows = df.where(allowed_filter(spec.dimension_col, spec)).select(
        as_day(spec.date_col).alias("day"),
        F.col(spec.dimension_col).alias("dimension"),
        *extra,
        F.col(spec.measure_col).alias("measure"),
    )
    aggs = [exact_sum("measure", exact=spec.exact_sums).alias("total")]
    if with_rows:
        aggs.insert(0, F.count(F.lit(1)).alias("rows"))
    totals = rows.groupBy("day", *keys).agg(*aggs)
    changes = day_over_day(totals, CALENDAR, keys)
    return classify_changes(changes, spec)
