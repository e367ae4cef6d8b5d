"""Monthly data quality of each dimension value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import as_day
from ..functions.measures import exact_sum
from ..functions.status import status_rule
from ..spec import OK, MonitorSpec
from ._common import allowed_filter
from .lateness import run_time_of
from .metrics import CALENDAR, day_over_day
from .profiling import copy_columns

COUNTS = ("alert_days", "rows", "late_rows", "duplicate_rows", "bad_cost_rows")


def monthly_scorecard(df: DataFrame, spec: MonitorSpec, loaded_col: str = "loaded_at", ignore=("row_id", "loaded_at")) -> DataFrame:
    """Silent days, alerts, late rows, re-ingested copies and unusable costs per value and month.

    Every month from a value's first day to the last day of the table has a
    row.  The source is shuffled once, grouped into copies; all counts and
    totals follow from those groups.
    """
    day, measure = as_day(spec.date_col), F.col(spec.measure_col)
    copies = (
        df.where(allowed_filter(spec.dimension_col, spec))
        .groupBy(*copy_columns(df, ignore))
        .agg(F.count(F.lit(1)).alias("copies"), F.count_if(F.col(loaded_col) > run_time_of(spec.date_col)).alias("late"))
    )
    daily = copies.groupBy(day.alias("day"), F.col(spec.dimension_col).alias("dimension")).agg(
        exact_sum(spec.measure_col, "copies", exact=spec.exact_sums).alias("total"),
        F.sum("copies").alias("rows"),
        F.sum("late").alias("late_rows"),
        F.sum(F.col("copies") - 1).alias("duplicate_rows"),
        F.sum(F.when(measure.isNull() | (measure <= 0), F.col("copies")).otherwise(0)).alias("bad_cost_rows"),
    )
    alert = status_rule("total", "prev_total", spec.drop_ratio, spec.spike_ratio) != OK
    month = F.trunc("day", "month").cast("date").alias("month")
    monthly = (
        day_over_day(daily, CALENDAR)
        .withColumn("alert_days", alert.cast("long"))
        .groupBy("dimension", month)
        .agg(F.min("day").alias("first"), F.count("day").alias("days"), *[F.sum(c).alias(c) for c in COUNTS])
    )
    last = df.agg(F.max(day)).scalar()
    months = monthly.groupBy("dimension").agg(F.min("first").alias("begin")).withColumn("end", last)
    months = months.withColumn("month", F.explode(F.sequence(F.trunc("begin", "month"), F.trunc("end", "month"), F.expr("interval 1 month"))))
    expected = F.datediff(F.least(F.last_day("month"), "end"), F.greatest("month", "begin")) + 1
    return months.join(monthly, ["dimension", "month"], "left").select(
        "month",
        "dimension",
        (expected - F.coalesce("days", F.lit(0))).cast("long").alias("missing_days"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNTS],
    )
