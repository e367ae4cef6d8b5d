"""Late-arriving rows and what the daily run saw at the time.

The daily run for day d happens at a fixed time on d + 1.  Rows that load
after it change totals the log already holds.  These operators find such rows,
the logged days they make stale, and rebuild the report each run saw by
cutting the source at its run time.  Each row is sent to the (at most two)
report days it can affect, so no per-day loop and no range join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import as_day, check_range, day_at_utc, shift, utc_date
from ..functions.measures import exact_parts, combine
from ..functions.status import pct_change, round2, status_rule
from ..spec import METRIC_COLUMNS, MonitorSpec
from ._common import allowed_filter, broadcast_if_bounded

DEFAULT_RUN_HOUR_UTC = 12


def run_time_of(day_col: str = "day", run_hour_utc: int = DEFAULT_RUN_HOUR_UTC):
    """Instant of the daily run that audits ``day``: the next day at the run hour, UTC."""
    return day_at_utc(F.col(day_col), 1, run_hour_utc)


def first_run_to_see(day: Column, loaded_at: Column, run_hour_utc: int = DEFAULT_RUN_HOUR_UTC) -> Column:
    """The day whose daily run is the first to see a row: not before its own day, nor before it loads."""
    since_run_hour = F.unix_micros(loaded_at) - F.lit(run_hour_utc * 3_600_000_000)
    first_run = F.ceil(since_run_hour / F.lit(86_400_000_000)).cast("int") - 1
    return F.when(loaded_at.isNotNull(), F.greatest(day, F.date_from_unix_date(first_run)))


def late_rows_by_day(
    df: DataFrame, spec: MonitorSpec, loaded_col: str = "loaded_at", run_hour_utc: int = DEFAULT_RUN_HOUR_UTC
) -> DataFrame:
    """Per (day, value) with late rows: all rows, late rows, late spend, last load."""
    rows = df.where(allowed_filter(spec.dimension_col, spec)).select(
        as_day(spec.date_col).alias("day"),
        F.col(spec.dimension_col).alias("dimension"),
        F.col(spec.measure_col).alias("measure"),
        F.col(loaded_col).alias("loaded_at"),
    )
    late = F.col("loaded_at") > run_time_of("day", run_hour_utc)
    exact, rest = exact_parts(F.when(late, F.col("measure")), exact=spec.exact_sums)
    return (
        rows.groupBy("day", "dimension")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(late).alias("late_rows"),
            combine(F.sum(exact), F.sum(rest)).alias("late_cost"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("late_rows") > 0)
    )


def logged_times(log: DataFrame, dataset: str, table_name: str) -> DataFrame:
    """Per logged day of one table: when the log last wrote it."""
    return (
        log.where((F.col("dataset") == F.lit(dataset)) & (F.col("table_name") == F.lit(table_name)))
        .groupBy("day")
        .agg(F.max("created_at").alias("logged_at"))
    )


def stale_log_days(df: DataFrame, spec: MonitorSpec, log: DataFrame, loaded_col: str = "loaded_at") -> DataFrame:
    """Logged days with allowed rows of that day or the day before loaded after the log write.

    A row dated x can change the metric rows of x and x + 1, so each row is
    sent to those two days before the join with the (one row per day) log times.
    Only rows around the logged days that loaded after the earliest log write
    can count, and these bounds reach the scan.
    """
    logged = logged_times(log, spec.dataset, spec.table_name)
    micros = F.unix_micros(F.min("logged_at"))
    days, first, last, earliest = logged.agg(F.count(F.lit(1)), F.min("day"), F.max("day"), micros).first()
    logged = broadcast_if_bounded(logged, days)
    rows = df.where(allowed_filter(spec.dimension_col, spec))
    if earliest is None:
        rows = rows.where(F.lit(False))
    else:
        rows = rows.where(F.col(loaded_col) > F.timestamp_micros(F.lit(earliest))).where(
            as_day(spec.date_col).between(F.lit(shift(first, -1)), F.lit(last))
        )
    rows = rows.select(as_day(spec.date_col).alias("src_day"), F.col(loaded_col).alias("loaded_at"))
    candidates = rows.select(
        F.explode(F.array(F.col("src_day"), F.date_add("src_day", 1))).alias("day"), "loaded_at"
    )
    joined = candidates.join(logged, "day", "inner").where(F.col("loaded_at") > F.col("logged_at"))
    return joined.groupBy("day").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.max("logged_at").alias("logged_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def report_as_of_load(
    df: DataFrame,
    spec: MonitorSpec,
    start,
    end,
    loaded_col: str = "loaded_at",
    run_hour_utc: int = DEFAULT_RUN_HOUR_UTC,
) -> DataFrame:
    """Report rows of each day D of [start, end] as its own run saw them.

    Only rows loaded by D's run time count, for both D and its baseline D - 1.
    Each row is sent to the report days it serves (its own day as the current
    total, the next day as the previous one) and filtered by that day's cutoff,
    then one aggregation builds both totals.
    """
    s, e = check_range(start, end)
    rows = (
        df.where(allowed_filter(spec.dimension_col, spec))
        .select(
            as_day(spec.date_col).alias("src_day"),
            F.col(spec.dimension_col).alias("dimension"),
            F.col(spec.measure_col).alias("measure"),
            F.col(loaded_col).alias("loaded_at"),
        )
        .where(F.col("src_day").between(F.lit(shift(s, -1)), F.lit(e)))
    )
    roles = F.array(
        F.struct(F.col("src_day").alias("day"), F.lit(True).alias("current")),
        F.struct(F.date_add("src_day", 1).alias("day"), F.lit(False).alias("current")),
    )
    served = rows.select("dimension", "measure", "loaded_at", F.explode(roles).alias("r")).select(
        F.col("r.day").alias("day"), F.col("r.current").alias("current"), "dimension", "measure", "loaded_at"
    )
    seen = served.where(F.col("day").between(F.lit(s), F.lit(e))).where(
        F.col("loaded_at") <= run_time_of("day", run_hour_utc)
    )
    cur_e, cur_r = exact_parts(F.when(F.col("current"), F.col("measure")), exact=spec.exact_sums)
    prev_e, prev_r = exact_parts(F.when(~F.col("current"), F.col("measure")), exact=spec.exact_sums)
    per_day = seen.groupBy("day", "dimension").agg(
        F.count_if(F.col("current")).alias("current_rows"),
        F.count_if(~F.col("current")).alias("prev_rows"),
        combine(F.sum(cur_e), F.sum(cur_r)).alias("total"),
        combine(F.sum(prev_e), F.sum(prev_r)).alias("prev_sum"),
    )
    present = per_day.where(F.col("current_rows") > 0).withColumn(
        "prev_total", F.when(F.col("prev_rows") > 0, F.col("prev_sum"))
    )
    return present.select(
        "day",
        F.lit(spec.dataset).alias("dataset"),
        F.lit(spec.table_name).alias("table_name"),
        "dimension",
        round2("total").alias("total"),
        round2("prev_total").alias("prev_total"),
        round2(pct_change("total", "prev_total")).alias("pct_change"),
        status_rule("total", "prev_total", spec.drop_ratio, spec.spike_ratio).alias("status"),
    ).select(*METRIC_COLUMNS)


def restated_rows(logged: DataFrame, current: DataFrame) -> DataFrame:
    """Logged rows whose total or status differs from a recomputation.

    ``logged`` and ``current`` both carry day, dimension, total and status.
    Keys present on one side only are reported with nulls for the other side.
    Each logged row that differs gives a row, so drop exact repeats first.
    """
    lg = logged.select(
        "day", "dimension", F.col("total").alias("logged_total"), F.col("status").alias("logged_status")
    )
    cur = current.select(
        F.col("day").alias("c_day"),
        F.col("dimension").alias("c_dimension"),
        F.col("total").alias("current_total"),
        F.col("status").alias("current_status"),
    )
    both = lg.join(cur, (lg.day == cur.c_day) & (lg.dimension == cur.c_dimension), "full_outer")
    differs = (
        F.col("day").isNull()
        | F.col("c_day").isNull()
        | ~F.col("logged_total").eqNullSafe(F.col("current_total"))
        | ~F.col("logged_status").eqNullSafe(F.col("current_status"))
    )
    return both.where(differs).select(
        F.coalesce("day", "c_day").alias("day"),
        F.coalesce("dimension", "c_dimension").alias("dimension"),
        "logged_total",
        "current_total",
        "logged_status",
        "current_status",
    )



def load_delay_profile(
    df: DataFrame, spec: MonitorSpec, loaded_col: str = "loaded_at", run_hour_utc: int = DEFAULT_RUN_HOUR_UTC
) -> DataFrame:
    """Per allowed value: how long after their day rows load.

    ``delay_days`` is the number of calendar days from the row's day to the
    UTC date it loaded on.  Rows are counted that load within 1, 7 and 30 days
    (each count includes the ones before) and after more than 30, and those
    that missed the daily run for their day;
    this sizes the look-back and the rerun window.  One aggregation, partial
    inside each task.
    """
    delay = F.datediff(utc_date(loaded_col), as_day(spec.date_col))
    late = F.col(loaded_col) > day_at_utc(as_day(spec.date_col), 1, run_hour_utc)
    return (
        df.where(allowed_filter(spec.dimension_col, spec))
        .groupBy(F.col(spec.dimension_col).alias("dimension"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(late).alias("late_rows"),
            F.count_if(delay <= 1).alias("within_1_day"),
            F.count_if(delay <= 7).alias("within_7_days"),
            F.count_if(delay <= 30).alias("within_30_days"),
            F.count_if(delay > 30).alias("over_30_days"),
            F.max(delay).alias("max_delay_days"),
        )
    )
