"""Typed load of the raw platform export feed.

Platform exports land as text lines: a time in one of several forms, an
amount as text, and files that are sometimes landed twice.  The load keeps
each (export_file, line_no) once, parses day and cost with native
expressions, and splits the lines into typed rows and a quarantine with the
reason for each rejected line.  Both outcomes are written by one job, as
partitions of a single dataset, so the feed is scanned and parsed once.

Lines rejected only for a missing time or a local number format can be
recovered later from the quarantine.  They form a partition of their own: the
commit that writes it makes them typed rows and takes them out of the
quarantine at once, whatever happens to the run around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import parse_amount, parse_brazilian_amount, parse_event_day
from ..operators._common import anti_join_keys

LINE_KEY = ("export_file", "line_no")
VALID = "valid"
BAD_TIME = "bad_time"
BAD_COST = "bad_cost"
RECOVERED = "recovered"

TYPED_COLUMNS = (
    "export_file",
    "line_no",
    "day",
    "platform",
    "account_id",
    "cost",
    "currency",
    "received_at",
)
QUARANTINE_COLUMNS = ("export_file", "line_no", "event_time", "cost_text", "reason")


def classify_lines(raw: DataFrame, distinct: bool = True) -> DataFrame:
    """One row per distinct line with parsed ``day``/``cost`` and ``load_status``.

    Relanded files repeat (export_file, line_no) with identical content, so
    any one copy stands for the line.  With ``distinct=False`` the copies stay
    in, which saves a shuffle of the feed where they change nothing, such as
    when asking for its days.
    """
    return (
        (raw.dropDuplicates(list(LINE_KEY)) if distinct else raw)
        .withColumn("day", parse_event_day("event_time"))
        .withColumn("cost", parse_amount("cost_text"))
        .withColumn(
            "load_status",
            F.when(F.col("day").isNull(), F.lit(BAD_TIME))
            .when(F.col("cost").isNull(), F.lit(BAD_COST))
            .otherwise(F.lit(VALID)),
        )
    )


def typed_rows(classified: DataFrame) -> DataFrame:
    """The valid and the recovered lines as typed rows."""
    return classified.where(F.col("load_status").isin(VALID, RECOVERED)).select(*TYPED_COLUMNS)


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """The rejected lines with their raw texts and the reason."""
    return classified.where(F.col("load_status").isin(BAD_TIME, BAD_COST)).select(
        "export_file", "line_no", "event_time", "cost_text", F.col("load_status").alias("reason")
    )


def ingest_export(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows and quarantine of a raw export frame, without writing."""
    classified = classify_lines(raw)
    return typed_rows(classified), quarantine_rows(classified)


def write_ingest(raw: DataFrame, out_path: str) -> None:
    """Write typed rows and quarantine in one pass, partitioned by outcome.

    The output is replaced as a whole, so rerunning the load over the same
    input gives the same dataset and never counts a line twice.
    """
    classified = classify_lines(raw).select(
        *LINE_KEY,
        "event_time",
        "cost_text",
        "day",
        "platform",
        "account_id",
        "cost",
        "currency",
        "received_at",
        "load_status",
    )
    classified.write.mode("overwrite").partitionBy("load_status").parquet(out_path)


def _read_ingested(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.option("basePath", out_path).parquet(out_path)


def read_typed(spark: SparkSession, out_path: str) -> DataFrame:
    return typed_rows(_read_ingested(spark, out_path))


def read_quarantine(spark: SparkSession, out_path: str) -> DataFrame:
    """The rejected lines that have not been recovered."""
    stored = _read_ingested(spark, out_path)
    return anti_join_keys(quarantine_rows(stored), stored.where(F.col("load_status") == RECOVERED), LINE_KEY)


def file_day(export_file: Column) -> Column:
    """The day a file belongs to: its last folder that is named by a real date."""
    folders = F.split(export_file, "/")
    folders = F.slice(folders, F.lit(1), F.size(folders) - 1)
    days = F.transform(folders, lambda f: F.when(f.rlike(r"^\d{4}-\d{2}-\d{2}$"), f.try_cast("date")))
    return F.try_element_at(F.filter(days, lambda d: d.isNotNull()), F.lit(-1))


def _repaired(day: Column, cost: Column) -> Column:
    """What the typed load could not read of a line."""
    return F.when(day.isNull() & cost.isNull(), "both").when(day.isNull(), "day").otherwise("cost")


def recover_lines(rejected: DataFrame) -> DataFrame:
    """Rejected lines that have both a day and a cost after repair.

    A missing or unreadable time is replaced by the day of the file, and an
    amount such as ``R$ 1.234,56`` is read as Brazilian text.  ``repaired``
    tells what was replaced: ``day``, ``cost`` or ``both``.
    """
    return rejected.select(
        *LINE_KEY,
        "event_time",
        "cost_text",
        F.coalesce("day", file_day(F.col("export_file"))).alias("day"),
        "platform",
        "account_id",
        F.coalesce("cost", parse_brazilian_amount("cost_text")).alias("cost"),
        "currency",
        "received_at",
        _repaired(F.col("day"), F.col("cost")).alias("repaired"),
    ).where("day IS NOT NULL AND cost IS NOT NULL")


def recover_ingest(spark: SparkSession, out_path: str) -> DataFrame:
    """Recover what can be repaired of a stored load's quarantine, and return those lines.

    Always works on every line that the load rejected, and replaces the
    recovered partition as a whole, so a rerun adds no line twice.
    """
    stored = _read_ingested(spark, out_path)
    found = recover_lines(stored.where(F.col("load_status").isin(BAD_TIME, BAD_COST)))
    found.drop("repaired").withColumn("load_status", F.lit(RECOVERED)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("load_status").parquet(out_path)
    # The stored texts still tell what had to be repaired.
    written = _read_ingested(spark, out_path).where(F.col("load_status") == RECOVERED)
    repaired = _repaired(parse_event_day("event_time"), parse_amount("cost_text"))
    return written.select(*TYPED_COLUMNS, repaired.alias("repaired"))
