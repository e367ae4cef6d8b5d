"""Keep the audit log current while source rows stream in.

A row for day d can change the metric rows of d and d + 1 and the gap
windows of d .. d + lookback.  The stream keeps one running summary row per
(day, raw dimension value) in Spark state; each micro-batch upserts the
changed summary rows into a stored summary table, recomputes the audit rows
of exactly the days the batch can have changed from that table (one row per
day and value, never the raw rows), and upserts them into the stored log.
No watermark drops late rows.  Progress is in the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import run_timestamp, shift, to_date
from ..functions.measures import combine, exact_parts
from ..operators.audit import audit_rows_for_days
from ..operators.log import upsert_log
from ..operators.metrics import source_rows
from ..spec import MonitorSpec
from .totals import bounded_state, stored_schema, upsert_by_month

SUMMARY_COLUMNS = ("day", "dimension", "rows", "total")


def running_summary(stream: DataFrame, spec: MonitorSpec) -> DataFrame:
    """Row count and total per (day, raw value), every row counted."""
    rows = source_rows(stream, spec, allowed_only=False)
    exact, rest = exact_parts(F.col("measure"), exact=spec.exact_sums)
    return rows.groupBy("day", "dimension").agg(
        F.count(F.lit(1)).alias("rows"), combine(F.sum(exact), F.sum(rest)).alias("total")
    )


def summary_spec(spec: MonitorSpec) -> MonitorSpec:
    """The same checks, read from the summary table's columns."""
    from dataclasses import replace

    return replace(spec, date_col="day", dimension_col="dimension", measure_col="total")


def refresh_days(
    spark: SparkSession,
    summary_path: str,
    log_path: str,
    spec: MonitorSpec,
    changed_days: list,
    run_ts,
    start=None,
    end=None,
) -> None:
    """Recompute and upsert the audit rows of every day ``changed_days`` can affect."""
    if not changed_days:
        return
    lookback = max(spec.lookback_days, 1)
    lo = min(changed_days)
    hi = shift(max(changed_days), lookback)
    if start is not None:
        lo = max(lo, to_date(start))
    if end is not None:
        hi = min(hi, to_date(end))
    if lo > hi:
        return
    summary = spark.read.schema(stored_schema(SUMMARY_COLUMNS)).parquet(summary_path).select(*SUMMARY_COLUMNS)
    changed = spark.createDataFrame([(d,) for d in changed_days], "day date")
    affected = changed.select(
        F.explode(F.sequence(F.col("day"), F.date_add("day", lookback))).alias("day")
    ).distinct()
    rows = audit_rows_for_days(summary, summary_spec(spec), affected, lo, hi, run_ts)
    upsert_log(spark, rows, log_path)


def start_monitor_log(
    spark: SparkSession,
    stream: DataFrame,
    spec: MonitorSpec,
    summary_path: str,
    log_path: str,
    checkpoint: str,
    start=None,
    end=None,
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Start the stream that keeps ``log_path`` equal to a backfill of all rows seen.

    ``created_at`` of a row is the time of the batch that last wrote it.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            # Days changed by this batch: at most one per calendar day.
            days = [r["day"] for r in batch.select("day").distinct().collect() if r["day"] is not None]
            upsert_by_month(spark, batch, summary_path, ["day", "dimension"], SUMMARY_COLUMNS)
        finally:
            batch.unpersist()
        refresh_days(spark, summary_path, log_path, spec, days, run_timestamp(), start, end)

    writer = (
        running_summary(stream, spec)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with bounded_state(stream.sparkSession):
        return writer.start()
