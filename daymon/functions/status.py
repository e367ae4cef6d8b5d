"""The change measure and the status rule, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..spec import DROP, NEGATIVE, OK, SPIKE, ZERO


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct_change(total: str | Column, prev_total: str | Column) -> Column:
    """(total - prev) / prev * 100; null without a usable (non-zero) previous total."""
    t, p = _col(total), _col(prev_total)
    return F.try_divide(t - p, p) * F.lit(100.0)


def _ratio(r) -> Column:
    return r if isinstance(r, Column) else F.lit(float(r))


def status_rule(
    total: str | Column,
    prev_total: str | Column,
    drop_ratio: float | Column = 0.05,
    spike_ratio: float | Column = 1.5,
) -> Column:
    """First matching label, tested on unrounded totals.

    ZERO for a null or zero total, NEGATIVE below zero, DROP below
    ``drop_ratio`` times the previous total, SPIKE above ``spike_ratio`` times
    it, otherwise OK.  Comparisons are strict, so the exact ratios are OK.
    Ratios may be numbers or columns (to evaluate several at once).
    """
    t, p = _col(total), _col(prev_total)
    return (
        F.when(t.isNull() | (t == 0), F.lit(ZERO))
        .when(t < 0, F.lit(NEGATIVE))
        .when(p.isNotNull() & (t < p * _ratio(drop_ratio)), F.lit(DROP))
        .when(p.isNotNull() & (t > p * _ratio(spike_ratio)), F.lit(SPIKE))
        .otherwise(F.lit(OK))
    )


def round2(c: str | Column) -> Column:
    """Round to two decimals, half away from zero."""
    return F.round(_col(c), 2)


def is_violation(status: str | Column) -> Column:
    """A logged status other than OK; a null status is not a violation."""
    s = _col(status)
    return s.isNotNull() & (s != F.lit(OK))
