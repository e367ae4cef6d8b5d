"""Profiles of the monitored table: what the exact-match monitor sees and misses.

The checks match dimension values exactly, so case, blanks and Unicode
variants of an allowed value silently drop out.  These views show where the
rows go.  Each reduces the source with one partial aggregation first; the
Unicode folding then runs on distinct values only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import as_day
from ..functions.measures import exact_parts, combine, exact_sum
from ..functions.text import fold_text
from ..spec import MonitorSpec
from ._common import allowed_filter, broadcast_if_counted_small, excluded_filter
from .metrics import daily_totals

ALLOWED = "allowed"
VARIANT = "variant"
OTHER = "other"
NULL = "null"


def _class(value, folded, spec: MonitorSpec):
    allowed = list(spec.allowed or ())
    return (
        F.when(value.isNull(), F.lit(NULL))
        .when(value.isin(allowed), F.lit(ALLOWED))
        .when(folded.isin(allowed), F.lit(VARIANT))
        .otherwise(F.lit(OTHER))
    )


def value_profile(df: DataFrame, spec: MonitorSpec) -> DataFrame:
    """One row per distinct raw dimension value with its fold, class, rows and total."""
    per_value = df.groupBy(F.col(spec.dimension_col).alias("platform")).agg(
        F.count(F.lit(1)).alias("rows"), exact_sum(spec.measure_col, exact=spec.exact_sums).alias("cost_total")
    )
    folded = fold_text(F.col("platform"))
    return per_value.withColumn("normalized", folded).select(
        "platform",
        "normalized",
        _class(F.col("platform"), F.col("normalized"), spec).alias("class"),
        "rows",
        "cost_total",
    )


def presence_span(df: DataFrame, spec: MonitorSpec) -> DataFrame:
    """Per raw value: first and last day, days present and rows."""
    day = as_day(spec.date_col)
    per_day = df.groupBy(F.col(spec.dimension_col).alias("platform"), day.alias("day")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_day.groupBy("platform").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("days_present"),
        F.sum("n").alias("rows"),
    )


def excluded_by_day(df: DataFrame, spec: MonitorSpec) -> DataFrame:
    """Per day: rows and spend the exact allow-list leaves out, and how many are variants."""
    excluded = df.where(excluded_filter(spec.dimension_col, spec))
    exact, rest = exact_parts(F.col(spec.measure_col), exact=spec.exact_sums)
    per_value = excluded.groupBy(as_day(spec.date_col).alias("day"), F.col(spec.dimension_col).alias("platform")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(exact).alias("e"), F.sum(rest).alias("r")
    )
    # Fold each distinct excluded value once, then attach its class.
    values = per_value.select("platform").where(F.col("platform").isNotNull()).distinct()
    classes = values.select(
        "platform", _class(F.col("platform"), fold_text(F.col("platform")), spec).alias("class")
    )
    joined = per_value.join(classes, "platform", "left")
    return joined.groupBy("day").agg(
        F.sum("n").alias("excluded_rows"),
        combine(F.sum("e"), F.sum("r")).alias("excluded_cost"),
        F.sum(F.when(F.col("class") == VARIANT, F.col("n")).otherwise(F.lit(0))).alias("variant_rows"),
    )


def copy_columns(df: DataFrame, ignore=("row_id", "loaded_at")) -> list[str]:
    return [c for c in df.columns if c not in ignore]


def duplicate_rows(df: DataFrame, id_col: str = "row_id", ignore=("row_id", "loaded_at")) -> DataFrame:
    """Groups of two or more rows equal in every column except the load id and time.

    The row count is aggregated map-side first; ids are listed only for groups
    that are copies, and a group's list holds one id per copy.
    """
    cols = copy_columns(df, ignore)
    groups = df.groupBy(*cols).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(id_col).alias("first_row_id"),
        F.sort_array(F.collect_list(id_col)).alias("row_ids"),
    )
    dup = groups.where(F.col("copies") >= 2)
    return dup.select(
        "first_row_id",
        "copies",
        "row_ids",
        "spend_date",
        "platform",
        "cost",
        (F.col("cost") * (F.col("copies") - 1)).alias("extra_cost"),
    )


def duplicate_members(df: DataFrame, id_col: str = "row_id", ignore=("row_id", "loaded_at")) -> DataFrame:
    """Long form of ``duplicate_rows``: one row per id that belongs to a copy group.

    Each row carries its group's least id and size.  Nothing is gathered into
    an array, so a copy group holding a large share of the table stays spread
    over many tasks: the group sizes come from a partial aggregation and are
    joined back to the rows by the content columns.  When a count shows the
    copy groups are few they are broadcast, so the rows are never shuffled
    for the join; otherwise adaptive execution's skew-join handling splits
    the partition of a hot group.
    """
    cols = copy_columns(df, ignore)
    sizes = (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"), F.min(id_col).alias("first_row_id"))
        .where(F.col("copies") >= 2)
    )
    renamed = broadcast_if_counted_small(
        sizes.select(*[F.col(c).alias(f"__g_{c}") for c in cols], "copies", "first_row_id")
    )
    cond = None
    for c in cols:
        e = df[c].eqNullSafe(renamed[f"__g_{c}"])
        cond = e if cond is None else cond & e
    return df.join(renamed, cond, "inner").select("first_row_id", id_col, "copies", *cols)


def dedup_daily_totals(df: DataFrame, spec: MonitorSpec, ignore=("row_id", "loaded_at")) -> DataFrame:
    """Daily totals counting every row beside totals counting each copy group once."""
    cols = copy_columns(df, ignore)
    kept = df.where(allowed_filter(spec.dimension_col, spec))
    groups = kept.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return groups.groupBy(
        as_day(spec.date_col).alias("day"), F.col(spec.dimension_col).alias("dimension")
    ).agg(
        exact_sum(spec.measure_col, "copies", exact=spec.exact_sums).alias("total"),
        exact_sum(spec.measure_col, exact=spec.exact_sums).alias("dedup_total"),
        F.sum(F.col("copies") - 1).alias("duplicate_rows"),
    )


def cost_anomaly_rows(df: DataFrame, spec: MonitorSpec, id_col: str = "row_id") -> DataFrame:
    """Allowed source rows with a null, zero or negative measure, labelled."""
    m = F.col(spec.measure_col)
    kind = F.when(m.isNull(), F.lit("NULL")).when(m == 0, F.lit("ZERO")).when(m < 0, F.lit("NEGATIVE"))
    return (
        df.where(allowed_filter(spec.dimension_col, spec))
        .where(m.isNull() | (m <= 0))
        .select(
            id_col,
            as_day(spec.date_col).alias("day"),
            F.col(spec.dimension_col).alias("dimension"),
            "account_id",
            "campaign_id",
            m.alias("cost"),
            kind.alias("kind"),
        )
    )


def currency_mix(df: DataFrame, spec: MonitorSpec, currency_col: str = "currency") -> DataFrame:
    """Daily allowed totals split by the currency text as stored."""
    return (
        df.where(allowed_filter(spec.dimension_col, spec))
        .groupBy(
            as_day(spec.date_col).alias("day"),
            F.col(spec.dimension_col).alias("dimension"),
            F.col(currency_col).alias("currency"),
        )
        .agg(F.count(F.lit(1)).alias("rows"), exact_sum(spec.measure_col, exact=spec.exact_sums).alias("total"))
    )


def dropped_dimensions(df: DataFrame, spec: MonitorSpec) -> DataFrame:
    """(day, value) pairs with a total on day - 1 and no row on day.

    Only days up to the table's last day count, so the day after the end of
    the data is not reported.  Each total looks at the next one of its value.
    """
    last_day = df.agg(F.max(as_day(spec.date_col))).scalar()
    after = F.date_add("day", 1)
    return (
        daily_totals(df, spec)
        .withColumn("next_day", _next_day())
        .where((after <= last_day) & (F.col("next_day").isNull() | (F.col("next_day") > after)))
        .select(after.alias("day"), "dimension", F.col("total").alias("prev_total"))
    )


def _next_day():
    """The next day on which the same value has a row."""
    return F.lead("day").over(Window.partitionBy("dimension").orderBy("day"))


def dimension_gaps(df: DataFrame, spec: MonitorSpec) -> DataFrame:
    """Days strictly between a value's first and last day on which it has no row."""
    present = (
        df.where(allowed_filter(spec.dimension_col, spec))
        .select(F.col(spec.dimension_col).alias("dimension"), as_day(spec.date_col).alias("day"))
        .distinct()
    )
    gaps = present.withColumn("next_day", _next_day()).where(F.datediff("next_day", "day") >= 2)
    return gaps.select("dimension", F.explode(F.sequence(F.date_add("day", 1), F.date_sub("next_day", 1))).alias("day"))
