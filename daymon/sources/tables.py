"""Readers for the monitored tables and the monitor's own tables.

Tables are parquet under a folder given by the caller, one dataset per table
name.  Each reader declares its schema, so no inference job runs and a
missing column fails at plan time instead of in the middle of a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..spec import LOG_SCHEMA, MonitorSpec
from .workspace import path_exists

AD_SPEND_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("spend_date", T.DateType()),
        T.StructField("platform", T.StringType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("campaign_id", T.LongType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("impressions", T.LongType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("currency", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

SPEND_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("export_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("cost_text", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

MONITOR_TARGETS_SCHEMA = T.StructType(
    [
        T.StructField("target_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("date_col", T.StringType()),
        T.StructField("dimension_col", T.StringType()),
        T.StructField("measure_col", T.StringType()),
        T.StructField("allowed_values", T.ArrayType(T.StringType())),
        T.StructField("lookback_days", T.IntegerType()),
        T.StructField("drop_ratio", T.DoubleType()),
        T.StructField("spike_ratio", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("active", T.BooleanType()),
    ]
)

SCHEMAS = {
    "ad_spend": AD_SPEND_SCHEMA,
    "spend_export": SPEND_EXPORT_SCHEMA,
    "audit_log": LOG_SCHEMA,
    "monitor_targets": MONITOR_TARGETS_SCHEMA,
}


def table_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """``<tables_dir>/<name>.parquet`` when it exists, else ``<tables_dir>/<name>``.

    Existence is checked through the Hadoop file system, so object stores and
    distributed file systems work like local folders.
    """
    with_suffix = f"{tables_dir.rstrip('/')}/{name}.parquet"
    if path_exists(spark, with_suffix):
        return with_suffix
    return f"{tables_dir.rstrip('/')}/{name}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the folder with its declared schema."""
    path = table_path(spark, tables_dir, name)
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_ad_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consolidated daily spend table (one row per loaded spend record)."""
    return read_table(spark, tables_dir, "ad_spend")


def read_spend_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw platform export feed, as text lines."""
    return read_table(spark, tables_dir, "spend_export")


def read_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An audit log kept as a plain table (read-only input)."""
    return read_table(spark, tables_dir, "audit_log")


def read_monitor_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monitor's settings: one row per monitored table."""
    return read_table(spark, tables_dir, "monitor_targets")


def spec_from_target(row) -> MonitorSpec:
    """Build a ``MonitorSpec`` from one ``monitor_targets`` row."""
    d = row.asDict() if hasattr(row, "asDict") else dict(row)
    allowed = d.get("allowed_values")
    return MonitorSpec(
        dataset=d["dataset"],
        table_name=d["table_name"],
        date_col=d["date_col"],
        dimension_col=d["dimension_col"],
        measure_col=d["measure_col"],
        allowed=tuple(allowed) if allowed is not None else None,
        lookback_days=int(d["lookback_days"]),
        drop_ratio=float(d["drop_ratio"]),
        spike_ratio=float(d["spike_ratio"]),
        timezone=d["timezone"],
    )


def load_targets(targets: DataFrame, active_only: bool = True, target_id: int | None = None) -> list:
    """Settings rows of the monitor, read on the driver.

    The targets table is configuration (one row per monitored table), so
    bringing it to the driver is bounded by the number of monitors, not by data.
    """
    df = targets
    if active_only:
        df = df.where("active")
    if target_id is not None:
        df = df.where(df.target_id == target_id)
    return df.orderBy("target_id").collect()
