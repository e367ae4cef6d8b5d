"""What recent days will total once their late rows have arrived.

Rows keep loading for weeks, so the newest days always look low.  How much a
day still grows is learned from older days: for each age in days, the number
of rows loaded one day later divided by the number loaded so far.  Multiplying
a day's total by the growth of all ages still ahead of it gives its projection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import as_day, shift, to_date, utc_instant
from ..functions.measures import combine, exact_parts
from ..functions.status import status_rule
from ..spec import MonitorSpec
from ._common import allowed_filter
from .lateness import DEFAULT_RUN_HOUR_UTC, first_run_to_see
from .metrics import CALENDAR, previous_total


def _by_age(counts: DataFrame, horizon: int) -> DataFrame:
    """Per value and day of up to ``horizon`` days: its total, and the factor by which it still grows.

    ``counts`` holds the rows ``n`` and partial sums per value, row ``age`` (days
    from a row's day to its load) and ``day_age`` (days from its day to now).  A
    row counts as loaded at every age from its own up to its day's, so it is
    added where that span begins and taken off where it ends, and running sums
    over the ages give the numbers loaded.  Between two listed ages they, and
    with them the growth, stay the same.
    """
    zero = F.lit(0).cast("long")

    def step(age, later, so_far, own=False):
        parts = [(F.col(c) if own else F.lit(None).cast(counts.schema[c].dataType)).alias(c) for c in ("exact", "rest")]
        return F.struct(
            age.cast("int").alias("age"), later.alias("later"), so_far.alias("so_far"), *parts, F.lit(own).alias("is_day")
        )

    n = F.col("n")
    steps = F.array(
        # "later" counts rows loaded by the next age, so its spans begin one age earlier.
        step(F.greatest(F.col("age") - 1, F.lit(0)), n, zero),
        step(F.col("age"), zero, n),
        step(F.col("day_age"), -n, -n, own=True),
    )
    per_age = (
        counts.select("dimension", F.inline(steps))
        .where(F.col("age") <= horizon)
        .groupBy("dimension", "age")
        .agg(
            F.sum("later").alias("later"),
            F.sum("so_far").alias("so_far"),
            combine(F.sum("exact"), F.sum("rest")).alias("loaded_total"),
            F.max("is_day").alias("is_day"),
        )
    )
    upwards = Window.partitionBy("dimension").orderBy("age")
    later, so_far = F.sum("later").over(upwards), F.sum("so_far").over(upwards)
    ages_alike = F.lead("age", 1, horizon).over(upwards) - F.col("age")
    growth = F.when(so_far > 0, F.pow(later / so_far, ages_alike)).otherwise(1.0)
    downwards = Window.partitionBy("dimension").orderBy(F.desc("age"))
    return (
        per_age.withColumn("growth", growth)
        .withColumn("factor", F.product("growth").over(downwards))
        .where("is_day")
        .select("dimension", F.col("age").alias("day_age"), "loaded_total", "factor")
    )


def late_spend_projection(
    df: DataFrame,
    spec: MonitorSpec,
    day,
    horizon: int = 120,
    loaded_col: str = "loaded_at",
    run_hour_utc: int = DEFAULT_RUN_HOUR_UTC,
) -> DataFrame:
    """Loaded and projected totals, with both statuses, as the run of ``day`` sees them.

    Covers days younger than ``horizon`` days; from that age on a day counts as
    complete.  A total of only nulls stays null.
    """
    last = to_date(day)
    run_time = utc_instant(dt.datetime.combine(shift(last, 1), dt.time(run_hour_utc)))
    source_day = as_day(spec.date_col)
    exact, rest = exact_parts(F.col(spec.measure_col), exact=spec.exact_sums)
    counts = (
        df.where(allowed_filter(spec.dimension_col, spec))
        .where((source_day <= F.lit(last)) & (F.col(loaded_col) <= run_time))
        .select(
            source_day.alias("day"),
            F.col(spec.dimension_col).alias("dimension"),
            F.datediff(first_run_to_see(source_day, F.col(loaded_col), run_hour_utc), source_day).alias("age"),
            exact.alias("exact"),
            rest.alias("rest"),
        )
        .groupBy("day", "dimension", "age")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("exact").alias("exact"), F.sum("rest").alias("rest"))
        .withColumn("day_age", F.datediff(F.lit(last), "day"))
    )
    both = _by_age(counts, horizon).select(
        F.date_sub(F.lit(last), F.col("day_age")).alias("day"),
        "*",
        (F.col("loaded_total") * F.col("factor")).alias("projected_total"),
    )
    for name in ("loaded", "projected"):
        both = both.withColumn(f"{name}_prev", previous_total(["dimension"], CALENDAR, f"{name}_total"))
    return both.where(F.col("day_age") < horizon).select(
        "day",
        "dimension",
        "loaded_total",
        "projected_total",
        *[
            status_rule(f"{name}_total", f"{name}_prev", spec.drop_ratio, spec.spike_ratio).alias(f"{name}_status")
            for name in ("loaded", "projected")
        ],
    )
