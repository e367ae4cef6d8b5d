"""The audit log: merge, stored upsert and read-side views.

The log key is (day, dataset, table_name, dimension); a null dimension (a day
logged without source rows) matches a null dimension.

The stored log is a parquet table in a folder or in the session's catalog:
wherever a log is asked for, text with a slash is a path and other text the
name of a catalog table.  Parquet has no MERGE, so the stored upsert reads only
the partitions that the update touches, replaces the matched rows, keeps every
other row, and rewrites just those partitions with dynamic partition overwrite.
A partition holds one month of one monitored table, so monitors of different
tables can write to one log at the same time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

import datetime as dt

from ..functions.dates import to_date
from ..functions.status import is_violation
from ..sources.workspace import path_exists, scratch_copies
from ..spec import INCOMPLETE, LOG_COLUMNS, LOG_KEY, LOG_SCHEMA
from ._common import anti_join_keys


class DuplicateKeyError(ValueError):
    """An update holds the same log key more than once."""


def merge_log(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """All update rows plus every existing row whose key no update matches.

    Matched rows take every column of the update, ``created_at`` included;
    unmatched existing rows, repeats included, pass through unchanged.
    """
    upd = updates.select(*LOG_COLUMNS)
    kept = anti_join_keys(existing.select(*LOG_COLUMNS), upd, LOG_KEY)
    return kept.unionByName(upd)


def duplicate_keys(df: DataFrame) -> DataFrame:
    """Keys held by more than one row, with the count."""
    return df.groupBy(*LOG_KEY).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


# One partition per month and monitored table, such as "2025-05 media_gold.ad_spend".
# A log of a few rows per day thus does not scatter into one tiny file per day.
PARTITION_COL = "log_part"
STORED_SCHEMA = T.StructType(LOG_SCHEMA.fields + [T.StructField(PARTITION_COL, T.StringType())])
STORED_COLUMNS = (*LOG_COLUMNS, PARTITION_COL)


def _with_partition(df: DataFrame) -> DataFrame:
    part = F.concat(F.date_format("day", "yyyy-MM"), F.lit(" "), F.concat_ws(".", "dataset", "table_name"))
    return df.select(*LOG_COLUMNS).withColumn(PARTITION_COL, part)


def is_table_name(where: str) -> bool:
    """Whether a place names a catalog table rather than a path."""
    return "/" not in where


def table_exists(spark: SparkSession, where: str) -> bool:
    """Whether a stored table exists, by path or by name."""
    return spark.catalog.tableExists(where) if is_table_name(where) else path_exists(spark, where)


def _read_stored(spark: SparkSession, where: str, schema: T.StructType) -> DataFrame:
    # An explicit schema also reads a folder that so far holds no files.
    return spark.table(where) if is_table_name(where) else spark.read.schema(schema).parquet(where)


def _by_partition(df: DataFrame, partition_col: str) -> DataFrame:
    """Rows of a partition side by side, so that it gets one file, or several if it is large.

    Otherwise every task writes a file into every partition.
    """
    return df.hint("rebalance", partition_col)


def _create_stored(df: DataFrame, where: str, partition_col: str, mode: str = "errorifexists") -> None:
    writer = _by_partition(df, partition_col).write.mode(mode).partitionBy(partition_col)
    if is_table_name(where):
        writer.format("parquet").saveAsTable(where)
    else:
        writer.parquet(where)


def _replace_partitions(df: DataFrame, where: str, partition_col: str) -> None:
    """Replace the partitions that ``df`` has rows of, and no others."""
    spark = df.sparkSession
    if is_table_name(where):
        # The folder is written and new partitions are then made known to the catalog.
        location = spark.sql(f"DESCRIBE FORMATTED {where}").where("col_name = 'Location'").first()["data_type"]
    else:
        location = where
    writer = _by_partition(df, partition_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_col).parquet(location)
    if is_table_name(where):
        spark.catalog.recoverPartitions(where)
        spark.catalog.refreshTable(where)


def read_log(spark: SparkSession, where: str, start=None, end=None) -> DataFrame:
    """The stored log with its declared schema and column order.

    With ``start``/``end`` only the partitions of that day range's months are
    read, and rows are limited to the range.
    """
    df = _read_stored(spark, where, STORED_SCHEMA)
    if start is not None or end is not None:
        lo = to_date(start if start is not None else end)
        hi = to_date(end if end is not None else start)
        days = (lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1))
        months = sorted({f"{d.year:04d}-{d.month:02d}" for d in days})
        month = F.substring(PARTITION_COL, 1, 7)
        df = df.where(month.isin(months)).where(F.col("day").between(F.lit(lo), F.lit(hi)))
    return df.select(*LOG_COLUMNS)


def write_log(df: DataFrame, where: str, mode: str = "errorifexists") -> None:
    """Write log rows as a stored log."""
    _create_stored(_with_partition(df), where, PARTITION_COL, mode)


def create_log(spark: SparkSession, where: str) -> None:
    """Create an empty stored log."""
    write_log(spark.createDataFrame([], LOG_SCHEMA), where)


def upsert_table(spark: SparkSession, updates: DataFrame, where: str, keys, columns, partition_col: str = "day", schema=None) -> None:
    """Replace rows of a stored table whose key the updates match; insert the rest.

    Only the partitions the updates touch are read and rewritten (dynamic
    partition overwrite); nulls in keys match nulls.  The merged rows are first
    written to the shared folder, since they come from the files that they
    replace.  ``updates`` is read several times.  Creates the table when it
    does not exist.
    """
    upd = updates.select(*columns)
    if not table_exists(spark, where):
        _create_stored(upd, where, partition_col)
        return
    # Partitions touched by the update: bounded by the days it covers.
    values = [r[0] for r in upd.select(partition_col).distinct().collect()]
    if not values:
        return
    current = _read_stored(spark, where, schema if schema is not None else upd.schema)
    current = current.select(*columns).where(F.col(partition_col).isin(values))
    with scratch_copies(spark) as copied:
        merged = copied(anti_join_keys(current, upd, keys).unionByName(upd))
        _replace_partitions(merged.select(*columns), where, partition_col)


def upsert_log(
    spark: SparkSession, updates: DataFrame, where: str, checkpointed: bool = False, keys_unique: bool = False
) -> DataFrame:
    """Merge ``updates`` into the stored log and return the log.

    Creates the log when it does not exist and rejects updates that repeat a
    key.  Matched rows are replaced, every other row (other days, tables and
    platforms) is left as it is, and applying the same updates again leaves
    the stored rows unchanged.  Pass ``checkpointed=True`` when ``updates`` is
    already a checkpointed frame, and ``keys_unique=True`` when the caller
    built it with unique keys (audit rows are), to skip the check.  One writer
    at a time for each monitored table.
    """
    with scratch_copies(spark) as copied:
        upd = _with_partition(updates)
        if not checkpointed:
            upd = copied(upd)
        if not keys_unique and duplicate_keys(upd).limit(1).count() > 0:
            raise DuplicateKeyError("updates repeat a log key")
        upsert_table(spark, upd, where, LOG_KEY, STORED_COLUMNS, PARTITION_COL, STORED_SCHEMA)
    return read_log(spark, where)


def expose_as_view(df: DataFrame, name: str, global_view: bool = True) -> DataFrame:
    """Register audit rows as a (global) temporary view for SQL users."""
    if global_view:
        df.createOrReplaceGlobalTempView(name)
    else:
        df.createOrReplaceTempView(name)
    return df


def log_snapshot(log: DataFrame, day=None) -> DataFrame:
    """The whole log (``None``), one day, or the latest day (``"latest"``)."""
    if day is None:
        return log.select(*LOG_COLUMNS)
    if day == "latest":
        latest = log.agg(F.max("day").alias("day"))
        return log.join(F.broadcast(latest), "day", "left_semi").select(*LOG_COLUMNS)
    return log.where(F.col("day") == F.lit(day)).select(*LOG_COLUMNS)


def log_duplicate_keys(log: DataFrame) -> DataFrame:
    """Keys on two or more rows, with how many rows and how many distinct rows."""
    others = [c for c in LOG_COLUMNS if c not in LOG_KEY]
    return (
        log.groupBy(*LOG_KEY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*others)).alias("distinct_rows"),
        )
        .where(F.col("rows") > 1)
    )


def log_dedup_latest(log: DataFrame) -> DataFrame:
    """One row per key, the most recently written.

    ``max_by`` aggregates partially, so a key with many reruns never has to
    be sorted or held whole in one task.
    """
    others = [c for c in LOG_COLUMNS if c not in LOG_KEY]
    latest = log.groupBy(*LOG_KEY).agg(F.max_by(F.struct(*others), "created_at").alias("r"))
    return latest.select(*LOG_KEY, *[F.col(f"r.{c}").alias(c) for c in others]).select(*LOG_COLUMNS)


def status_history(log: DataFrame) -> DataFrame:
    """Per (dataset, table, dimension, status): distinct rows and first/last day."""
    return (
        log.select(*LOG_COLUMNS)
        .distinct()
        .groupBy("dataset", "table_name", "dimension", "status")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )


def violation_rows(log: DataFrame, include_gaps: bool = False) -> DataFrame:
    """Rows whose status is not OK (and, with ``include_gaps``, rows with gaps)."""
    cond = is_violation("status")
    if include_gaps:
        cond = cond | (F.col("completeness_status") == F.lit(INCOMPLETE))
    return log.where(cond)


def log_coverage_gaps(log: DataFrame) -> DataFrame:
    """Days inside each monitored table's logged span that have no log row.

    A missing day means the monitor did not run (or wrote nothing) that day.
    Each table's span is expanded into its days, bounded by the calendar, and
    anti-joined with the distinct logged days.
    """
    keys = ["dataset", "table_name"]
    logged = log.select(*keys, "day").distinct()
    spans = logged.groupBy(*keys).agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = spans.select(*keys, F.explode(F.sequence("first", "last")).alias("day"))
    return days.join(logged, [*keys, "day"], "left_anti")
