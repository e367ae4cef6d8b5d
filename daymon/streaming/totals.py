"""Streaming daily totals, for the spend table and for the raw export feed.

Rows arrive in load order, possibly weeks late.  No watermark is set on the
business day, because no row may be dropped for being late; the aggregation
state is one small row per (day, dimension), bounded by the calendar.  Each
micro-batch emits only the groups it changed (update mode) and a
``foreachBatch`` sink upserts them into a table partitioned by day, so
replaying a batch after a failure rewrites the same values.  Progress lives in
the checkpoint folder; a restarted query resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import types as T
from pyspark.sql.types import StructType

from ..functions.measures import combine, exact_parts
from ..operators.log import upsert_table
from ..sources.workspace import scratch_copies
from ..operators.metrics import source_rows
from ..sources.export_feed import LINE_KEY, VALID, classify_lines
from ..spec import MonitorSpec

TOTAL_COLUMNS = ("day", "dimension", "total")
EXPORT_TOTAL_COLUMNS = ("day", "dimension", "total", "rows")
# Stored totals are partitioned by month: a batch rewrites only the months it
# touched, and a table of a few rows per day stays a few files per month.
MONTH_COL = "month"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# A batch has one task per partition of the state, and each task reports to
# Spark's driver on every partition: what is sent grows with the square of this.
STATE_PARTITIONS = 64


@contextmanager
def bounded_state(spark: SparkSession) -> Iterator[None]:
    """Streams started in the ``with`` block keep their state in at most ``STATE_PARTITIONS`` partitions.

    A stream copies the session's settings when it starts, and the checkpoint
    then fixes the number, so a resumed stream keeps the one it began with.
    """
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, min(int(before), STATE_PARTITIONS))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)


def upsert_by_month(spark: SparkSession, batch: DataFrame, path: str, keys, columns) -> None:
    """Upsert ``batch`` into a month-partitioned table at ``path``.

    ``spark`` is the session that started the stream.  The batch's own session
    has adaptive execution off and as many shuffle partitions as the state, which
    is far too many for the few rows of a totals table.
    """
    with_month = batch.select(*columns).withColumn(MONTH_COL, F.date_format("day", "yyyy-MM"))
    with scratch_copies(spark) as copied:
        upsert_table(spark, copied(with_month), path, keys, (*columns, MONTH_COL), MONTH_COL, with_month.schema)


def stored_schema(columns) -> T.StructType:
    """Schema of a month-partitioned totals table with the given columns."""
    types = {"day": T.DateType(), "dimension": T.StringType(), "total": T.DoubleType(), "rows": T.LongType()}
    fields = [T.StructField(c, types[c]) for c in columns]
    return T.StructType(fields + [T.StructField(MONTH_COL, T.StringType())])


def _start(
    query_df: DataFrame,
    sink,
    checkpoint: str,
    output_mode: str,
    available_now: bool,
    name: str | None,
) -> StreamingQuery:
    writer = query_df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.foreachBatch(sink)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with bounded_state(query_df.sparkSession):
        return writer.start()


def read_stream(spark: SparkSession, source_path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over parquet files landed in ``source_path``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_path)


def running_totals(stream: DataFrame, spec: MonitorSpec) -> DataFrame:
    """Streaming aggregation of allowed rows into (day, dimension, total)."""
    rows = source_rows(stream, spec)
    exact, rest = exact_parts(F.col("measure"), exact=spec.exact_sums)
    return rows.groupBy("day", "dimension").agg(combine(F.sum(exact), F.sum(rest)).alias("total"))


def start_daily_totals(
    spark: SparkSession,
    stream: DataFrame,
    spec: MonitorSpec,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Keep ``out_path`` equal to the daily totals of every row seen so far."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_by_month(spark, batch, out_path, ["day", "dimension"], TOTAL_COLUMNS)

    return _start(running_totals(stream, spec), sink, checkpoint, "update", available_now, name)


def start_export_totals(
    spark: SparkSession,
    stream: DataFrame,
    out_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
    name: str | None = None,
) -> "StreamPair":
    """Keep export daily totals and the quarantine current over the raw feed.

    Lines are deduplicated on (export_file, line_no) across batches; the
    deduplication state holds one key per distinct line, so a relanded line
    never reaches either sink twice.  Each batch writes its rejected lines to
    its own quarantine partition and upserts the totals it changed.  Returns
    a handle on both queries.
    """
    lines = classify_lines(stream)
    valid = lines.where(F.col("load_status") == VALID).where(F.col("platform").isNotNull())
    exact, rest = exact_parts(F.col("cost"))
    totals = valid.groupBy("day", F.col("platform").alias("dimension")).agg(
        combine(F.sum(exact), F.sum(rest)).alias("total"), F.count(F.lit(1)).alias("rows")
    )
    bad = lines.where(F.col("load_status") != VALID).select(
        *LINE_KEY, "event_time", "cost_text", F.col("load_status").alias("reason")
    )

    def totals_sink(batch: DataFrame, batch_id: int) -> None:
        upsert_by_month(spark, batch, out_path, ["day", "dimension"], EXPORT_TOTAL_COLUMNS)

    def bad_sink(batch: DataFrame, batch_id: int) -> None:
        # One partition per batch: a replayed batch overwrites exactly its own lines.
        (
            batch.withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(quarantine_path)
        )

    q_bad = _start(bad, bad_sink, checkpoint + "/quarantine", "append", available_now, None)
    q_tot = _start(totals, totals_sink, checkpoint + "/totals", "update", available_now, name)
    return StreamPair(q_tot, q_bad)


class StreamPair:
    """Two streaming queries waited for and stopped together."""

    def __init__(self, *queries):
        self.queries = queries

    def awaitTermination(self, timeout=None):
        for q in self.queries:
            q.awaitTermination(timeout)

    def processAllAvailable(self):
        for q in self.queries:
            q.processAllAvailable()

    def stop(self):
        for q in self.queries:
            q.stop()

    def exception(self):
        for q in self.queries:
            if q.exception() is not None:
                return q.exception()
        return None


def read_totals(spark: SparkSession, out_path: str, columns=TOTAL_COLUMNS) -> DataFrame:
    return spark.read.schema(stored_schema(columns)).parquet(out_path).select(*columns)


QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("export_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("cost_text", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("batch", T.LongType()),
    ]
)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path).select(
        *LINE_KEY, "event_time", "cost_text", "reason"
    )
