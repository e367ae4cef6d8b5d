"""Totals in one currency, from costs in several."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import as_day
from ..functions.measures import exact_sum
from ..spec import MonitorSpec
from ._common import allowed_filter


def rates_as_of(wanted: DataFrame, rates: DataFrame) -> DataFrame:
    """The latest rate up to each wanted day: one row per (``currency``, ``day``) with its ``rate``.

    Wanted days and published rates are sorted together and the last rate is
    carried forward.  Of several rates for a day the one published last counts;
    rates without a value never do.  Currencies are in small letters.  Wanted
    days are first reduced to one row each, so a currency that most rows are in
    has no more rows here than the calendar has days.
    """
    daily = (
        rates.where(F.col("brl_per_unit").isNotNull())
        .groupBy(F.lower("currency").alias("currency"), F.col("rate_date").alias("day"))
        .agg(F.max_by("brl_per_unit", F.struct("published_at", "rate_id")).alias("rate"))
    )
    asked = wanted.select("currency", "day").distinct().select("currency", "day", F.lit(None).cast("double").alias("rate"), F.lit(True).alias("asked"))
    timeline = asked.unionByName(daily.withColumn("asked", F.lit(False)))
    # The frame takes in all rows of the same day, so a rate counts from its own day on.
    carried = F.last("rate", ignorenulls=True).over(Window.partitionBy("currency").orderBy("day"))
    return timeline.withColumn("rate", carried).where("asked").drop("asked")


def normalized_totals(df: DataFrame, rates: DataFrame, spec: MonitorSpec, base: str = "brl", currency_col: str = "currency") -> DataFrame:
    """Total per day and allowed value in the base currency, and how many costs could not be converted.

    Source rows are summed per currency before they meet the rates, so the
    join sees one row per day, value and currency.
    """
    by_currency = (
        df.where(allowed_filter(spec.dimension_col, spec))
        .groupBy(as_day(spec.date_col).alias("day"), F.col(spec.dimension_col).alias("dimension"), F.lower(currency_col).alias("currency"))
        .agg(exact_sum(spec.measure_col, exact=spec.exact_sums).alias("total"), F.count(spec.measure_col).alias("costs"))
    )
    days = df.select(F.lower(currency_col).alias("currency"), as_day(spec.date_col).alias("day"))
    rate = F.when(F.col("currency") == base, F.lit(1.0)).otherwise(F.col("rate"))
    converted = by_currency.join(rates_as_of(days, rates), ["currency", "day"], "left").select(
        "day", "dimension", (F.col("total") * rate).alias("amount"), F.when(rate.isNull(), F.col("costs")).otherwise(0).alias("unconverted")
    )
    return converted.groupBy("day", "dimension").agg(
        exact_sum("amount", exact=spec.exact_sums).alias("total_brl"), F.sum("unconverted").alias("unconverted_rows")
    )
