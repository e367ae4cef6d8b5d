"""Exact, order-independent sums of a floating-point measure.

Summing doubles gives results that depend on how rows fall into partitions,
so a rerun of the same day could log a different last digit.  Each finite
value is instead converted to ``decimal(38,10)`` and summed exactly; the exact
sum is then converted back to double.  What a value has beyond ten decimals is
summed as doubles and added on top, and so are values that do not fit (NaN,
infinities, magnitudes of 1e15 and above), so nothing is lost and they still
propagate as IEEE arithmetic would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_TYPE = "decimal(38,10)"
# decimal(38,10) holds sums below 1e28, so 1e13 terms below this cannot overflow it.
_LIMIT = 1e15


def _fits(d: Column) -> Column:
    return d.isNotNull() & ~F.isnan(d) & (F.abs(d) < F.lit(_LIMIT))


def exact_parts(value: Column, weight: Column | None = None, exact: bool = True) -> tuple[Column, Column]:
    """Per-row (exact, rest) terms; ``weight`` multiplies each value exactly.

    With ``exact=False`` every value goes to the double term: a plain,
    cheaper floating-point sum whose last digits may depend on row order.
    """
    d = value.cast("double")
    if not exact:
        rest = d if weight is None else d * weight.cast("double")
        return F.lit(None).cast(EXACT_TYPE), rest
    if weight is None:
        fits = _fits(d)
        exact = F.when(fits, d.cast(EXACT_TYPE))
        rest = F.when(fits, d - exact.cast("double")).otherwise(d)
    else:
        # A term is decimal(27,10) times decimal(10,0), which is exactly decimal(38,10).
        fits = _fits(d) & _fits(d * weight.cast("double"))
        value = d.cast("decimal(27,10)")
        exact = F.when(fits, value * weight.cast("decimal(10,0)"))
        rest = F.when(fits, d - value.cast("double")).otherwise(d) * weight.cast("double")
    return exact, rest


def combine(exact_sum: Column, rest_sum: Column) -> Column:
    """Double total from the two partial sums; null when both are null."""
    e = exact_sum.cast("double")
    return (
        F.when(rest_sum.isNull(), e)
        .when(e.isNull(), rest_sum)
        .otherwise(e + rest_sum)
    )


def exact_sum(value: str | Column, weight: str | Column | None = None, exact: bool = True) -> Column:
    """Aggregate: sum of ``value`` (nulls skipped, null if all null) as double."""
    v = F.col(value) if isinstance(value, str) else value
    w = F.col(weight) if isinstance(weight, str) else weight
    e, rest = exact_parts(v, w, exact)
    if not exact:
        return F.sum(rest)
    return combine(F.sum(e), F.sum(rest))
