"""Every version of the daily report: what each run saw, and each later correction.

A day's totals change when rows arrive late, or when rows of the day before
do.  The history keeps one row per (day, value) and change, so a status that
was right when it was logged can still be explained after the data moved on.

Source rows are first reduced to one partial sum per (day, value, run that
saw them first).  The sums of all runs up to R add up to what run R saw, so
the versions follow from running sums and no run has to be repeated.  The
stored history keeps these sums beside the versions: a later call reads the
rows loaded since, and rewrites only the months that they touch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import as_day, shift, utc_instant
from ..functions.measures import EXACT_TYPE, combine, exact_parts
from ..functions.status import round2, status_rule
from ..sources.workspace import path_exists, scratch_copies
from ..spec import MonitorSpec
from ._common import allowed_filter
from .lateness import DEFAULT_RUN_HOUR_UTC, first_run_to_see

VERSION_COLUMNS = ("day", "dimension", "version", "run_day", "replaced_on", "total", "prev_total", "status")
VERSIONS_SCHEMA = (
    "day date, dimension string, version int, run_day date, replaced_on date,"
    " total double, prev_total double, status string, month date"
)
SUM_COLUMNS = ("day", "dimension", "run_day", "exact", "rest")
SUMS_SCHEMA = f"day date, dimension string, run_day date, exact {EXACT_TYPE}, rest double, through date"


def sums_by_run(
    df: DataFrame, spec: MonitorSpec, loaded_col: str = "loaded_at", run_hour_utc: int = DEFAULT_RUN_HOUR_UTC
) -> DataFrame:
    """Partial sums of the allowed rows per day, value and the run that saw them first.

    Rows without a load time are seen by no run.
    """
    day = as_day(spec.date_col)
    exact, rest = exact_parts(F.col(spec.measure_col), exact=spec.exact_sums)
    rows = df.where(allowed_filter(spec.dimension_col, spec)).select(
        day.alias("day"),
        F.col(spec.dimension_col).alias("dimension"),
        first_run_to_see(day, F.col(loaded_col), run_hour_utc).alias("run_day"),
        exact.alias("exact"),
        rest.alias("rest"),
    )
    return (
        rows.where(F.col("run_day").isNotNull())
        .groupBy("day", "dimension", "run_day")
        .agg(F.sum("exact").alias("exact"), F.sum("rest").alias("rest"))
    )


def versions(sums: DataFrame, spec: MonitorSpec) -> DataFrame:
    """One row per day, value and run at which total, previous total or status changed.

    ``sums`` may hold several partial sums of one (day, value, run).  Each one
    counts towards its own day's total and the next day's previous total.
    """
    roles = F.explode(F.array(F.lit(True), F.lit(False))).alias("own")
    steps = (
        sums.select(*SUM_COLUMNS, roles)
        .withColumn("day", F.when(F.col("own"), F.col("day")).otherwise(F.date_add("day", 1)))
        .groupBy("day", "dimension", "run_day")
        .agg(
            F.max("own").alias("own"),
            *[
                F.sum(F.when(F.col("own") == F.lit(own), F.col(part))).alias(f"{part}_{role}")
                for own, role in ((True, "total"), (False, "prev"))
                for part in ("exact", "rest")
            ],
        )
    )
    key = Window.partitionBy("day", "dimension").orderBy("run_day")
    seen = steps.select(
        "day",
        "dimension",
        "run_day",
        F.max("own").over(key).alias("has_rows"),
        *[
            combine(F.sum(f"exact_{role}").over(key), F.sum(f"rest_{role}").over(key)).alias(name)
            for role, name in (("total", "total"), ("prev", "prev_total"))
        ],
    ).where("has_rows")
    shown = seen.select(
        "day",
        "dimension",
        "run_day",
        F.struct(
            round2("total").alias("total"),
            round2("prev_total").alias("prev_total"),
            status_rule("total", "prev_total", spec.drop_ratio, spec.spike_ratio).alias("status"),
        ).alias("values"),
    )
    changed = shown.withColumn("before", F.lag("values").over(key)).where(~F.col("values").eqNullSafe(F.col("before")))
    return changed.select(
        "day",
        "dimension",
        F.row_number().over(key).alias("version"),
        "run_day",
        F.lead("run_day").over(key).alias("replaced_on"),
        "values.*",
    )


def read_versions(spark: SparkSession, where: str) -> DataFrame:
    """The stored versions."""
    return spark.read.schema(VERSIONS_SCHEMA).parquet(f"{where}/versions").select(*VERSION_COLUMNS)


def last_finished_run(now: dt.datetime | None = None, run_hour_utc: int = DEFAULT_RUN_HOUR_UTC) -> dt.date:
    """The day of the latest daily run whose time has passed."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return shift((now - dt.timedelta(hours=run_hour_utc)).date(), -1)


def extend_history(
    spark: SparkSession,
    source: DataFrame,
    spec: MonitorSpec,
    where: str,
    through: dt.date | None = None,
    loaded_col: str = "loaded_at",
    run_hour_utc: int = DEFAULT_RUN_HOUR_UTC,
) -> DataFrame:
    """Continue the history stored in folder ``where`` up to the run of ``through``.

    Starts the history if the folder holds none.  ``through`` defaults to the
    last run whose time has passed.  Only rows that no earlier call has seen
    are read from the source.  The versions are written before the sums, and
    the sums mark the runs as done; a call that stops in between is simply
    repeated.  One writer at a time.
    """
    through = through or last_finished_run(run_hour_utc=run_hour_utc)
    sums_path = f"{where}/sums"
    stored, last = None, None
    if path_exists(spark, sums_path):
        stored = spark.read.schema(SUMS_SCHEMA).parquet(sums_path)
        last = stored.agg(F.max("through")).first()[0]

    def run_time(day: dt.date):
        return utc_instant(dt.datetime.combine(shift(day, 1), dt.time(run_hour_utc)))

    unseen = source.where((F.col(loaded_col) <= run_time(through)) & (as_day(spec.date_col) <= F.lit(through)))
    if last is not None:
        unseen = unseen.where((F.col(loaded_col) > run_time(last)) | (as_day(spec.date_col) > F.lit(last)))

    with scratch_copies(spark) as copied:
        new = copied(sums_by_run(unseen, spec, loaded_col, run_hour_utc))
        # A sum changes its own day and the next, whose month may be another one.
        month, next_month = F.trunc("day", "month"), F.trunc(F.date_add("day", 1), "month")
        months = [r[0] for r in new.select(F.explode(F.array(month, next_month)).alias("month")).distinct().collect()]
        if months or stored is None:
            known = new if stored is None else stored.select(*SUM_COLUMNS).unionByName(new)
            touched = known.where(month.isin(months) | next_month.isin(months))
            history = versions(touched, spec).withColumn("month", month).where(F.col("month").isin(months))
            _replace(history, f"{where}/versions", "month")
            _replace(new.withColumn("through", F.lit(through)), sums_path, "through")
    return read_versions(spark, where)


def _replace(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace the partitions of ``path`` that ``df`` has rows of."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path)
