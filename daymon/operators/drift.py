"""How the values of each column changed from one month to the next.

A broken export often leaves totals plausible while a column goes null, a
category is renamed or a number changes its unit.  Each column's distribution
is compared with that of the calendar month before: categories by total
variation distance, numbers by the greatest gap between the two cumulative
distributions.  Both lie between 0 and 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import as_day

KEY = ["month", "column_name"]
NOTHING, TEXT, NUMBER = 0, 1, 2


def _bucket(number: Column) -> Column:
    """An integer that never falls as the number grows, about 100 to each factor of e.

    A month's numbers are accumulated bucket by bucket, so no task has to sort them all.
    """
    size = F.least(F.greatest(F.floor(F.log(F.abs(number)) * 100), F.lit(-90_000)), F.lit(90_000)) + 100_000
    return (
        F.when(F.isnan(number), F.lit(1_000_000))
        .when(number == 0, F.lit(0))
        .when(number < 0, -size)
        .otherwise(size)
        .cast("int")
    )


def column_drift(df: DataFrame, date_col: str, categories: list[str], numbers: list[str]) -> DataFrame:
    """Per month and column: rows, share of nulls, and distance to the month before.

    The distance is null when either month has no value.  Texts are the same
    only if exactly equal.  Rows without a date are left out.
    """
    cells = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("text"), F.lit(None).cast("double").alias("number"))
        for c in categories
    ] + [
        F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("text"), F.col(c).cast("double").alias("number"))
        for c in numbers
    ]
    day = as_day(date_col)
    # As an aggregate the kind can be filtered without changing what is below it,
    # so all parts of the report share one scan and one shuffle of the rows.
    kind = F.when(F.col("text").isNotNull(), TEXT).when(F.col("number").isNotNull(), NUMBER).otherwise(NOTHING)
    counts = (
        df.where(day.isNotNull())
        .select(F.trunc(day, "month").alias("month"), F.inline(F.array(*cells)))
        .where("month IS NOT NULL AND column_name IS NOT NULL")
        .groupBy(*KEY, "text", "number")
        .agg(F.count(F.lit(1)).alias("n"), F.max(kind).alias("kind"))
    )
    filled = F.col("kind") != NOTHING
    sizes = counts.groupBy(*KEY).agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(filled, F.col("n"))), F.lit(0)).alias("filled")
    )
    month_number = F.year("month") * 12 + F.month("month")
    month_before = Window.partitionBy("column_name").orderBy(month_number).rangeBetween(-1, -1)
    comparable = (
        sizes.withColumn("filled_before", F.max("filled").over(month_before))
        .where("filled > 0 AND filled_before > 0")
        .select(*KEY, "filled", "filled_before")
    )

    # Each count stands in its own month and, as the past, in the next one.
    zero = F.lit(0).cast("long")
    places = F.array(
        F.struct(F.col("month"), F.col("n").alias("now"), zero.alias("past")),
        F.struct(F.add_months("month", 1).alias("month"), zero.alias("now"), F.col("n").alias("past")),
    )
    pairs = (
        counts.where(filled)
        .select("column_name", "text", "number", "kind", F.inline(places))
        .groupBy(*KEY, "text", "number")
        .agg(F.sum("now").alias("now"), F.sum("past").alias("past"), F.max("kind").alias("kind"))
    )

    def gap(now: Column, past: Column) -> Column:
        return F.abs(now / F.col("filled") - past / F.col("filled_before"))

    texts = (
        pairs.where(F.col("kind") == TEXT)
        .join(comparable, KEY)
        .groupBy(*KEY)
        .agg((F.sum(gap(F.col("now"), F.col("past"))) / 2).alias("distance"))
    )
    bucketed = pairs.where(F.col("kind") == NUMBER).withColumn("bucket", _bucket(F.col("number")))
    below = Window.partitionBy(*KEY).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        bucketed.groupBy(*KEY, "bucket")
        .agg(F.sum("now").alias("now"), F.sum("past").alias("past"))
        .select(
            *KEY,
            "bucket",
            F.coalesce(F.sum("now").over(below), zero).alias("now_below"),
            F.coalesce(F.sum("past").over(below), zero).alias("past_below"),
        )
        .join(comparable, KEY)
    )
    inside = Window.partitionBy(*KEY, "bucket").orderBy("number")
    values = (
        bucketed.withColumn("now", F.sum("now").over(inside))
        .withColumn("past", F.sum("past").over(inside))
        .join(starts, [*KEY, "bucket"])
        .groupBy(*KEY)
        .agg(F.max(gap(F.col("now_below") + F.col("now"), F.col("past_below") + F.col("past"))).alias("distance"))
    )
    return sizes.join(texts.unionByName(values), KEY, "left").select(
        *KEY, "rows", ((F.col("rows") - F.col("filled")) / F.col("rows")).alias("null_share"), "distance"
    )
