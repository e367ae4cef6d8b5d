"""Lasting levels of a daily series, and the days on which they change.

Comparing single days misses a total that moves by a third and stays there.
Here each series is divided into segments, each described by its median, so
that the distances of all totals from their segment's median are smallest;
every further segment costs a fixed amount, scaled by how much neighbouring
days usually differ, so noise alone opens none.

The daily totals are computed and grouped by Spark; only one value's series, one
number per day, is divided in one task.
"""

from __future__ import annotations

from heapq import heappush, heappushpop
from statistics import median

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVEL_SCHEMA = (
    "dimension string, segment int, first_day date, last_day date, days bigint, level double, change_pct double"
)


def _distances(series: list[int], start: int):
    """For every end after ``start``: the summed distance of series[start:end] from its median.

    Two heaps hold the lower and the upper half; the lower one holds the middle of an odd count.
    """
    low, high, low_sum, high_sum = [], [], 0, 0
    for i in range(start, len(series)):
        x = series[i]
        if len(low) == len(high):
            up = heappushpop(high, x)
            high_sum += x - up
            heappush(low, -up)
            low_sum += up
        else:
            down = -heappushpop(low, -x)
            low_sum += x - down
            heappush(high, down)
            high_sum += down
        yield i + 1, high_sum - low_sum + (-low[0] if len(low) > len(high) else 0)


def segment_starts(series: list[int], min_days: int = 14, weight: int = 14) -> list[int]:
    """Starts of the cheapest division into segments of at least ``min_days`` values.

    A segment costs its values' distances from their median, plus ``weight``
    times the median difference between neighbours of the whole series.  Of
    equally cheap divisions the one with fewest segments wins, then the one
    whose first differing segment starts earlier.
    """
    n = len(series)
    steps = sorted(abs(a - b) for a, b in zip(series, series[1:]))
    # Doubled, so that the median of an even count stays a whole number.
    penalty = weight * (steps[(len(steps) - 1) // 2] + steps[len(steps) // 2]) if steps else 0
    # best[i]: cost, number of segments and next start of the cheapest division of series[i:].
    best = {n: (0, 0, n)}
    for start in range(n - min_days, -1, -1):
        best[start] = min(
            (2 * distance + penalty + best[end][0], best[end][1] + 1, end)
            for end, distance in _distances(series, start)
            if end - start >= min_days and end in best
        )
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = best[at][2]
    return starts


def level_shifts(totals: DataFrame, min_days: int = 14, weight: int = 14) -> DataFrame:
    """One row per value and segment of its ``total`` series: days, level, change from the one before.

    Days without a finite total are skipped, and series of fewer than two
    segments' length give no rows.  Costs are compared in hundredths.
    """

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        days, values = rows["day"].tolist(), rows["total"].tolist()
        out, before = [], None
        if len(values) >= 2 * min_days:
            starts = segment_starts([round(v * 100) for v in values], min_days, weight)
            for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(values)]), 1):
                level = median(values[a:b])
                change = (level - before) / before * 100 if before else None
                out.append((rows["dimension"].iloc[0], k, days[a], days[b - 1], b - a, level, change))
                before = level
        return pd.DataFrame(out, columns=["dimension", "segment", "first_day", "last_day", "days", "level", "change_pct"])

    finite = ~F.isnan("total") & (F.abs("total") < F.lit(float("inf")))
    return totals.where(finite).select("day", "dimension", "total").groupBy("dimension").applyInPandas(divide, LEVEL_SCHEMA)
