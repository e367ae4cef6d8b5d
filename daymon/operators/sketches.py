"""Approximate views: distinct accounts, quantiles of daily totals, hot keys.

They use Spark's mergeable sketches (HyperLogLog++ and the Greenwald-Khanna
quantile summary), which aggregate partially inside each task and merge
small fixed-size states in the shuffle, so a hot key costs no more than any
other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import as_day
from ..spec import MonitorSpec
from ._common import allowed_filter
from .metrics import daily_totals

# Relative standard deviation of the distinct-count sketch: 1% gives
# 2^14 registers (about 12 KB of state per group).
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_by_day(
    df: DataFrame, spec: MonitorSpec, count_col: str = "account_id", rsd: float = DISTINCT_RSD
) -> DataFrame:
    """Estimated distinct non-null ``count_col`` values per day and allowed value."""
    return (
        df.where(allowed_filter(spec.dimension_col, spec))
        .groupBy(as_day(spec.date_col).alias("day"), F.col(spec.dimension_col).alias("dimension"))
        .agg(F.approx_count_distinct(count_col, rsd).cast("double").alias("accounts_estimate"))
    )


def daily_total_quantiles(
    df: DataFrame,
    spec: MonitorSpec,
    probabilities=(0.05, 0.5, 0.95),
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Approximate quantiles of each value's non-null daily totals."""
    totals = daily_totals(df, spec).where(F.col("total").isNotNull())
    q = F.percentile_approx("total", list(probabilities), accuracy)
    out = totals.groupBy("dimension").agg(F.count(F.lit(1)).alias("days"), q.alias("q"))
    names = [f"p{int(round(p * 100)):02d}" for p in probabilities]
    return out.select("dimension", "days", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def hot_keys(df: DataFrame, key: str = "campaign_id", min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their row count and share.

    Counts come from one partially-aggregated group-by (exact, so within any
    error bound); the total row count is a scalar subquery over the same scan.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).cast("double").alias("rows_estimate"))
    total = df.select(F.count(F.lit(1)).cast("double")).scalar()
    return (
        counts.withColumn("share", F.col("rows_estimate") / total)
        .where(F.col("share") >= F.lit(min_share))
        .select(key, "rows_estimate", "share")
    )
