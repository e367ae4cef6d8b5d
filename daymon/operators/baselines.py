"""Learned baselines: weekly-seasonal anomaly scores and next-day forecasts.

The status rule compares a day with the single day before, so a normal
Monday after a quiet Sunday looks like a spike.  These operators compare each
daily total with the same weekday of previous weeks, scaled by the recent
trend.  Everything runs as range windows over the daily totals: each window
partition is one dimension value (or value and weekday) and holds at most
one row per day, however large the source is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import day_number
from ..spec import MonitorSpec
from .metrics import daily_totals

SEASON_WEEKS = 8
MIN_HISTORY = 4
SCORE_THRESHOLD = 3.5
INTERVAL_Z = 1.96
RESIDUAL_DAYS = 56
# Standard deviation of a normal distribution per unit of interquartile range.
IQR_TO_SD = 1.349
_QUANTILE_ACCURACY = 1000


#: Least spread of a weekday's totals, as a share of the expected total.
LEAST_SPREAD = 0.01


def _by_day(keys, lo: int, hi: int):
    return Window.partitionBy(*keys).orderBy(day_number("day")).rangeBetween(lo, hi)


def seasonal_anomaly_scores(
    df: DataFrame, spec: MonitorSpec, weeks: int = SEASON_WEEKS, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Score each daily total against the same weekday of the previous weeks.

    The baseline is robust to the very outliers it should flag: expected =
    median of the same weekday over the last ``weeks`` weeks, times the ratio
    of the last 7 days' median to the median of the whole season; the spread
    is the interquartile range of those same-weekday totals, scaled to a
    standard deviation, and at least ``LEAST_SPREAD`` of the expected total, so
    that a series that never moved can be scored too.  score = (total -
    expected) / spread; days with fewer than ``MIN_HISTORY`` earlier
    same-weekday totals, or an expected total of zero without spread, get none.
    """
    totals = daily_totals(df, spec).where(F.col("total").isNotNull())
    t = totals.withColumn("weekday", F.dayofweek("day"))
    same = _by_day(["dimension", "weekday"], -7 * weeks, -7)
    recent = _by_day(["dimension"], -7, -1)
    season = _by_day(["dimension"], -7 * weeks, -1)
    q = F.percentile_approx("total", [0.25, 0.5, 0.75], _QUANTILE_ACCURACY)
    scored = (
        t.withColumn("same_q", q.over(same))
        .withColumn("same_n", F.count("total").over(same))
        .withColumn("recent_median", F.percentile_approx("total", 0.5, _QUANTILE_ACCURACY).over(recent))
        .withColumn("season_median", F.percentile_approx("total", 0.5, _QUANTILE_ACCURACY).over(season))
    )
    trend = F.coalesce(F.try_divide(F.col("recent_median"), F.col("season_median")), F.lit(1.0))
    expected = F.col("same_q")[1] * trend
    spread = F.greatest((F.col("same_q")[2] - F.col("same_q")[0]) / F.lit(IQR_TO_SD), F.abs(expected) * LEAST_SPREAD)
    score = F.when(F.col("same_n") >= MIN_HISTORY, F.try_divide(F.col("total") - expected, spread))
    return scored.select(
        "day",
        "dimension",
        "total",
        expected.alias("expected"),
        score.alias("score"),
        F.coalesce(F.abs(score) > F.lit(threshold), F.lit(False)).alias("is_anomaly"),
    )


def forecast_next_day(
    df: DataFrame,
    spec: MonitorSpec,
    z: float = INTERVAL_Z,
    residual_days: int = RESIDUAL_DAYS,
    weeks: int = SEASON_WEEKS,
) -> DataFrame:
    """Forecast every day's total from the days before it, with an interval.

    forecast(t) = median of the same weekday over the previous ``weeks``
    weeks, times the ratio of the last 7 days' median to the median of the
    whole season (the same robust baseline the anomaly scores use).  The
    interval is forecast +/- z times the standard deviation of this
    forecast's errors over the previous ``residual_days`` days.  Each value
    also gets a row for the day after its last day: the next-day forecast.
    """
    totals = daily_totals(df, spec).where(F.col("total").isNotNull())
    ahead = totals.groupBy("dimension").agg(F.date_add(F.max("day"), 1).alias("day")).select(
        "day", "dimension", F.lit(None).cast("double").alias("total")
    )
    t = totals.select("day", "dimension", "total").unionByName(ahead).withColumn("weekday", F.dayofweek("day"))
    median = F.percentile_approx("total", 0.5, _QUANTILE_ACCURACY)
    f = (
        t.withColumn("same_median", median.over(_by_day(["dimension", "weekday"], -7 * weeks, -7)))
        .withColumn("recent_median", median.over(_by_day(["dimension"], -7, -1)))
        .withColumn("season_median", median.over(_by_day(["dimension"], -7 * weeks, -1)))
    )
    trend = F.coalesce(F.try_divide(F.col("recent_median"), F.col("season_median")), F.lit(1.0))
    f = f.withColumn("forecast", F.col("same_median") * trend).withColumn(
        "error", F.col("total") - F.col("forecast")
    )
    f = f.withColumn("sd", F.stddev_samp("error").over(_by_day(["dimension"], -residual_days, -1)))
    lower = F.col("forecast") - F.lit(z) * F.col("sd")
    upper = F.col("forecast") + F.lit(z) * F.col("sd")
    return f.where(F.col("forecast").isNotNull()).select(
        "day",
        "dimension",
        "forecast",
        lower.alias("lower"),
        upper.alias("upper"),
        F.col("total").alias("actual"),
        F.coalesce((F.col("total") < lower) | (F.col("total") > upper), F.lit(False)).alias("outside"),
    )
