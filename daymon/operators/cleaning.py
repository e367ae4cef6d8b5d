"""Cleaning the spend table: copies, spellings and currencies.

Every source row is written once, either cleaned or as it came with the reason
for leaving it out, so nothing is lost and a rerun replaces the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import as_day
from ..functions.text import fold_text
from ..spec import OK, MonitorSpec
from .currency import rates_as_of
from .metrics import CALENDAR, classify_changes, daily_totals, day_over_day
from .profiling import copy_columns

CLEAN, COPY, VALUE, CURRENCY = "clean", "copy", "unknown value", "no rate"


def judged_rows(df: DataFrame, rates: DataFrame, spec: MonitorSpec, base: str = "brl", id_col: str = "row_id", currency_col: str = "currency") -> DataFrame:
    """The source rows with an ``outcome``: clean, or why a row is left out.

    Of rows equal in all but load id and time the least id stays.  A clean row
    has the allowed value that its text stands for, and its measure in the base
    currency at the rate of the day; a null measure stays null.  Other rows are
    unchanged.
    """
    cols = [F.col(c) for c in copy_columns(df, (id_col, "loaded_at"))]
    # A hash skips nulls, so where they stand is hashed too.
    content = [*cols, *(c.isNull() for c in cols)]
    keyed = df.withColumn("_key", F.xxhash64(*content)).withColumn("_key2", F.xxhash64(F.lit(1), *content))
    copied = keyed.groupBy("_key", "_key2").agg(F.min(id_col).alias("_first"), F.count("*").alias("_copies")).where("_copies > 1")

    raw = F.col(spec.dimension_col)
    spellings = df.select(raw.alias("_raw")).where(raw.isNotNull()).distinct().select("_raw", fold_text(F.col("_raw")).alias("_value"))
    named = spellings.where(F.col("_value").isin(list(spec.allowed))) if spec.allowed else spellings
    wanted = df.select(F.lower(currency_col).alias("currency"), as_day(spec.date_col).alias("day"))
    rate = rates_as_of(wanted, rates).select(F.col("currency").alias("_currency"), F.col("day").alias("_day"), F.col("rate").alias("_rate"))

    joined = (
        keyed.join(copied, ["_key", "_key2"], "left")
        .join(named, raw == F.col("_raw"), "left")
        .join(rate, (F.lower(currency_col) == F.col("_currency")) & (as_day(spec.date_col) == F.col("_day")), "left")
    )
    measure = F.col(spec.measure_col)
    factor = F.when(F.lower(currency_col) == base, F.lit(1.0)).otherwise(F.col("_rate"))
    outcome = (
        F.when(F.col("_first") != F.col(id_col), COPY)
        .when(F.col("_value").isNull(), VALUE)
        .when(measure.isNotNull() & factor.isNull(), CURRENCY)
        .otherwise(CLEAN)
    )
    changed = {spec.dimension_col: F.col("_value"), spec.measure_col: measure * factor}
    judged = joined.withColumn("outcome", outcome)
    return judged.select(
        *(F.when(F.col("outcome") == CLEAN, changed[c]).otherwise(F.col(c)).alias(c) if c in changed else F.col(c) for c in df.columns), "outcome"
    )


def write_clean(judged: DataFrame, path: str) -> None:
    """Write clean rows and quarantine in one job, a partition for each outcome."""
    judged.write.mode("overwrite").partitionBy("outcome").parquet(path)


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """The clean rows of a table that ``write_clean`` wrote."""
    return spark.read.parquet(path).where(F.col("outcome") == CLEAN).drop("outcome")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The rows left out, as they came, with the ``reason``."""
    return spark.read.parquet(path).where(F.col("outcome") != CLEAN).withColumnRenamed("outcome", "reason")


def false_alarms(raw: DataFrame, clean: DataFrame, spec: MonitorSpec) -> DataFrame:
    """Totals and statuses of raw and clean rows side by side, each day against the day before.

    ``false_alarm`` marks alerts of the raw rows that the clean rows don't raise.
    """
    def audited(df: DataFrame, total: str, status: str) -> DataFrame:
        changes = classify_changes(day_over_day(daily_totals(df, spec), CALENDAR), spec)
        return changes.select("day", "dimension", F.col("total").alias(total), F.col("status").alias(status))

    both = audited(raw, "total", "status").join(audited(clean, "clean_total", "clean_status"), ["day", "dimension"], "full_outer")
    false_alarm = (F.col("status") != OK) & (F.col("clean_status") == OK)
    return both.withColumn("false_alarm", F.coalesce(false_alarm, F.lit(False)))
