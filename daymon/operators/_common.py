"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..spec import MonitorSpec

# Largest row count we broadcast when the count is known from the parameters
# alone (days of a range, times a small factor).  Larger inputs fall back to a
# shuffle join, which adaptive execution may still turn into a broadcast once
# it has measured the real size.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_bounded(df: DataFrame, row_bound: int) -> DataFrame:
    """Broadcast ``df`` only when ``row_bound`` proves it small."""
    return F.broadcast(df) if row_bound <= BROADCAST_ROW_LIMIT else df


def broadcast_if_counted_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast a small derived side after counting it.

    For a side computed from a small table (one row per logged day, say)
    whose size the parameters do not fix: one cheap count proves the bound,
    so the large side is never shuffled for a join that adaptive execution
    would only turn into a broadcast after both shuffles had started.
    """
    return F.broadcast(df) if df.count() <= limit else df


def allowed_filter(dimension: str | Column, spec: MonitorSpec) -> Column:
    """Exact-match allow-list; null never matches.  ``None`` keeps all non-null."""
    c = F.col(dimension) if isinstance(dimension, str) else dimension
    if spec.allowed is None:
        return c.isNotNull()
    return c.isin(list(spec.allowed))


def excluded_filter(dimension: str | Column, spec: MonitorSpec) -> Column:
    """Rows the allow-list leaves out, written so the scan can push it down."""
    c = F.col(dimension) if isinstance(dimension, str) else dimension
    if spec.allowed is None:
        return c.isNull()
    return c.isNull() | ~c.isin(list(spec.allowed))


def anti_join_keys(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Rows of ``left`` whose key matches no row of ``right``; null matches null.

    The right side's keys are renamed first, so this also works when both
    sides come from the same source.
    """
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, "left_anti")


def iso_day_text(day: str | Column) -> Column:
    c = F.col(day) if isinstance(day, str) else day
    return F.date_format(c, "yyyy-MM-dd")
