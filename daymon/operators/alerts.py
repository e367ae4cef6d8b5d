"""Gate and alert views over the audit log.

A violation is a row whose status is not null and not OK; a null status (a
day logged without source rows) never is.  Missing days fail the gate only
when ``include_gaps`` is set.  Summaries are single aggregates, so only one
small row per gated day ever reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import as_day
from ..functions.status import is_violation
from ..spec import INCOMPLETE, LOG_COLUMNS
from .log import violation_rows


class DataQualityError(RuntimeError):
    """Raised when a gated day holds violations."""

    def __init__(self, summary: dict):
        self.summary = summary
        super().__init__(
            "data quality gate failed on {day}: {violation_count} violating rows, "
            "{gap_rows} rows with missing days, {rows_checked} rows checked".format(**summary)
        )


def _counts():
    return [
        F.count(F.lit(1)).alias("rows_checked"),
        F.count_if(is_violation("status")).alias("violation_count"),
        F.count_if(F.col("completeness_status") == F.lit(INCOMPLETE)).alias("gap_rows"),
    ]


def _passed(include_gaps: bool):
    cond = F.col("violation_count") == 0
    if include_gaps:
        cond = cond & (F.col("gap_rows") == 0)
    return cond


def violations(log: DataFrame, day, include_gaps: bool = False) -> DataFrame:
    """Violating rows of one day, repeats kept, columns unchanged."""
    rows = log.where(F.col("day") == F.lit(day))
    return violation_rows(rows, include_gaps).select(*LOG_COLUMNS)


def alert_summary(log: DataFrame, day, include_gaps: bool = False, dataset=None, table_name=None) -> DataFrame:
    """One row for ``day``: rows checked, violations, gap rows and whether it passes.

    A day without rows gives zero counts and passes.
    """
    rows = log.where(F.col("day") == F.lit(day))
    if dataset is not None:
        rows = rows.where(F.col("dataset") == F.lit(dataset))
    if table_name is not None:
        rows = rows.where(F.col("table_name") == F.lit(table_name))
    return (
        rows.agg(*_counts())
        .select(F.lit(day).cast("date").alias("day"), "rows_checked", "violation_count", "gap_rows")
        .withColumn("passed", _passed(include_gaps))
    )


def gate_check(log: DataFrame, dataset: str, table_name: str, include_gaps: bool = False, day=None) -> DataFrame:
    """The gate summary of one table on ``day`` (default: its latest logged day)."""
    rows = log.where((F.col("dataset") == F.lit(dataset)) & (F.col("table_name") == F.lit(table_name)))
    if day is None:
        latest = rows.agg(F.max("day").alias("day"))
        rows = rows.join(F.broadcast(latest), "day", "left_semi")
        # Every remaining row is dated on the latest day, so max(day) names it.
        counts = rows.agg(F.max("day").alias("day"), *_counts())
    else:
        counts = rows.where(F.col("day") == F.lit(day)).agg(*_counts())
        counts = counts.select(F.lit(day).cast("date").alias("day"), "*")
    return counts.select("day", "rows_checked", "violation_count", "gap_rows").withColumn(
        "passed", _passed(include_gaps)
    )


def summary_dict(summary: DataFrame) -> dict:
    """Bring the one-row summary to the driver."""
    row = summary.first()
    return row.asDict() if row is not None else {}


def assert_healthy(summary: DataFrame) -> dict:
    """Raise ``DataQualityError`` when the summary did not pass; return it otherwise."""
    d = summary_dict(summary)
    if d and not d["passed"]:
        raise DataQualityError(d)
    return d


def alert_summary_by_target(log: DataFrame, include_gaps: bool = False) -> DataFrame:
    """Per monitored table: its latest day and the counts of that day."""
    latest = log.groupBy("dataset", "table_name").agg(F.max("day").alias("day"))
    rows = log.join(latest, ["dataset", "table_name", "day"], "inner")
    return (
        rows.groupBy("dataset", "table_name", F.col("day").alias("latest_day"))
        .agg(*_counts())
        .withColumn("passed", _passed(include_gaps))
    )


def violation_streaks(log: DataFrame) -> DataFrame:
    """Maximal runs of consecutive failing days per (dataset, table, dimension).

    Failing days are first reduced to one row per key and day; each window
    partition then holds at most one row per day of that key.
    """
    keys = ["dataset", "table_name", "dimension"]
    failing = (
        log.where(F.col("dimension").isNotNull() & is_violation("status"))
        .groupBy(*keys, "day")
        .agg(F.collect_set("status").alias("day_statuses"))
    )
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("day"))
    islands = failing.withColumn("island", F.unix_date("day") - rank)
    return islands.groupBy(*keys, "island").agg(
        F.min("day").alias("streak_start"),
        F.max("day").alias("streak_end"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("day_statuses")))).alias("statuses"),
    ).drop("island")


def monitor_freshness(targets: list, log: DataFrame) -> DataFrame:
    """Per monitored table: the latest day of its source, of its log, and the lag.

    ``targets`` is a list of (source DataFrame, MonitorSpec), one per monitor
    (configuration, so a handful).  Each source is reduced to its latest day
    by a single partial aggregate; the log to its latest day per table.  A
    positive ``lag_days`` means the monitor has not yet audited the newest
    source day.
    """
    parts = [
        src.agg(F.max(as_day(spec.date_col)).alias("source_last_day")).select(
            F.lit(spec.dataset).alias("dataset"), F.lit(spec.table_name).alias("table_name"), "source_last_day"
        )
        for src, spec in targets
    ]
    sources = parts[0]
    for p in parts[1:]:
        sources = sources.unionByName(p)
    logged = log.groupBy("dataset", "table_name").agg(F.max("day").alias("log_last_day"))
    return sources.join(logged, ["dataset", "table_name"], "left").select(
        "dataset",
        "table_name",
        "source_last_day",
        "log_last_day",
        F.datediff("source_last_day", "log_last_day").alias("lag_days"),
    )
