"""Reports over the daily changes: ratio what-ifs, learned ratios, the day's biggest movers and what drove an alert."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import as_day
from ..functions.measures import exact_sum
from ..functions.status import round2, status_rule
from ..spec import DROP, NEGATIVE, OK, SPIKE, ZERO, MonitorSpec
from ._common import allowed_filter
from .metrics import CALENDAR, daily_totals, day_over_day, previous_total

DEFAULT_DROP_RATIOS = (0.02, 0.05, 0.1)
DEFAULT_SPIKE_RATIOS = (1.25, 1.5, 2.0)


def status_counts_by_ratio(
    changes: DataFrame,
    drop_ratios=DEFAULT_DROP_RATIOS,
    spike_ratios=DEFAULT_SPIKE_RATIOS,
) -> DataFrame:
    """How many rows each status gets under every pair of ratios.

    ``changes`` holds one row per day and value (total, prev_total), so it is
    small; each row is paired with every ratio pair through an inline array
    (no join), labelled, and counted in one aggregation keyed by the pair.
    """
    grid = F.array(
        *[
            F.struct(F.lit(float(d)).alias("drop_ratio"), F.lit(float(sp)).alias("spike_ratio"))
            for d in drop_ratios
            for sp in spike_ratios
        ]
    )
    paired = changes.select("total", "prev_total", F.inline(grid))
    status = status_rule(F.col("total"), F.col("prev_total"), F.col("drop_ratio"), F.col("spike_ratio"))
    labelled = paired.withColumn("status", status)
    counts = {label: F.count_if(F.col("status") == label) for label in (ZERO, NEGATIVE, DROP, SPIKE, OK)}
    return labelled.groupBy("drop_ratio", "spike_ratio").agg(
        F.count(F.lit(1)).alias("rows_checked"),
        counts[ZERO].alias("zero_count"),
        counts[NEGATIVE].alias("negative_count"),
        counts[DROP].alias("drop_count"),
        counts[SPIKE].alias("spike_count"),
        counts[OK].alias("ok_count"),
    )


def top_movers(changes: DataFrame, spec: MonitorSpec, per_day: int = 3) -> DataFrame:
    """Per day, the values with the largest absolute change, ties by value.

    Each window partition is one day and holds one row per dimension value.
    """
    ranked = (
        changes.where(F.col("pct_change").isNotNull())
        .withColumn("status", status_rule("total", "prev_total", spec.drop_ratio, spec.spike_ratio))
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("day").orderBy(F.abs("pct_change").desc(), F.col("dimension").asc())
            ),
        )
    )
    return ranked.where(F.col("rank") <= per_day).select(
        "day", F.col("rank").cast("int").alias("rank"), "dimension", "pct_change", "status"
    )


def share_shift(totals: DataFrame, exact: bool = True) -> DataFrame:
    """Each value's share of its day's total and the change since the day before.

    ``share`` is in percent of the day's sum over all values (null when that
    sum is null or zero); ``share_change`` is the difference in percentage
    points from the same value's share on the calendar day before.  The day
    sums are one row per day, so the join and the window stay small.
    """
    day_sum = totals.groupBy("day").agg(exact_sum("total", exact=exact).alias("day_total"))
    shares = totals.join(day_sum, "day").withColumn(
        "share", F.try_divide(F.col("total"), F.col("day_total")) * F.lit(100.0)
    )
    prev = previous_total(["dimension"], CALENDAR, total="share")
    return shares.withColumn("prev_share", prev).select(
        "day",
        "dimension",
        "total",
        "share",
        "prev_share",
        (F.col("share") - F.col("prev_share")).alias("share_change"),
    )


def learned_thresholds(changes: DataFrame, spec: MonitorSpec, test_start, min_days: int = 100, outside: float = 0.01) -> DataFrame:
    """Each value's own drop and spike ratio, and its alerts on later days beside those of the fixed ratios.

    Ratios of total to previous total before ``test_start`` are learned from:
    at most the share ``outside`` of them lies beyond either learned ratio.
    Values with fewer than ``min_days`` such days are left out.  A value's
    ratios are one number per day, so they fit in an array.
    """
    learning = F.col("day") < F.lit(test_start)
    ratio = F.col("total") / F.col("prev_total")
    fixed = status_rule("total", "prev_total", spec.drop_ratio, spec.spike_ratio).isin(DROP, SPIKE)
    by_value = (
        changes.where((F.col("total") > 0) & (F.col("prev_total") > 0))
        .groupBy("dimension")
        .agg(
            F.sort_array(F.collect_list(F.when(learning, ratio))).alias("learned"),
            F.collect_list(F.when(~learning, ratio)).alias("tested"),
            F.count_if(~learning & fixed).alias("fixed_alerts"),
        )
        .withColumn("learning_days", F.size("learned").cast("long"))
        .where(F.col("learning_days") >= min_days)
    )
    at = F.floor(F.col("learning_days") * F.lit(outside)).cast("int") + 1
    limits = by_value.withColumn("drop_ratio", F.element_at("learned", at)).withColumn("spike_ratio", F.element_at("learned", -at))
    beyond = F.filter("tested", lambda r: (r < F.col("drop_ratio")) | (r > F.col("spike_ratio")))
    return limits.select(
        "dimension",
        "learning_days",
        "drop_ratio",
        "spike_ratio",
        F.size("tested").cast("long").alias("test_days"),
        "fixed_alerts",
        F.size(beyond).cast("long").alias("learned_alerts"),
    )


def violation_drivers(df: DataFrame, spec: MonitorSpec, part_col: str = "campaign_id", top: int = 5) -> DataFrame:
    """The parts (campaigns) behind each alert, by how much they moved the total since the day before.

    Parts that stopped or started count with 0 on the other day.  ``share`` is
    a part's change over that of the whole total.  Only the few alerts are
    doubled to meet both days, and the ranking keeps the top rows within each
    task before it shuffles.
    """
    changes = day_over_day(daily_totals(df, spec), CALENDAR)
    status = status_rule("total", "prev_total", spec.drop_ratio, spec.spike_ratio)
    alerts = changes.withColumn("status", status).where(F.col("prev_total").isNotNull() & (F.col("status") != OK))
    sides = F.array(
        F.struct(F.col("day").alias("part_day"), F.lit(1).alias("now")),
        F.struct(F.date_sub("day", 1).alias("part_day"), F.lit(0).alias("now")),
    )
    moved = (F.coalesce("total", F.lit(0.0)) - F.col("prev_total")).alias("moved")
    alerts = alerts.select("day", "dimension", "status", moved, F.inline(sides))
    parts = (
        df.where(allowed_filter(spec.dimension_col, spec))
        .groupBy(as_day(spec.date_col).alias("part_day"), F.col(spec.dimension_col).alias("dimension"), part_col)
        .agg(F.coalesce(exact_sum(spec.measure_col, exact=spec.exact_sums), F.lit(0.0)).alias("amount"))
    )
    on_day = lambda now: F.coalesce(F.max(F.when(F.col("now") == now, F.col("amount"))), F.lit(0.0))
    change = F.col("total") - F.col("prev_total")
    compared = (
        parts.join(alerts, ["part_day", "dimension"])
        .groupBy("day", "dimension", "status", "moved", part_col)
        .agg(on_day(1).alias("total"), on_day(0).alias("prev_total"))
        .withColumn("change", change)
        .withColumn("size", F.abs(round2("change")))
        .where(F.col("size") > 0)
    )
    largest = Window.partitionBy("day", "dimension").orderBy(F.col("size").desc(), F.col(part_col))
    return (
        compared.withColumn("rank", F.row_number().over(largest))
        .where(F.col("rank") <= top)
        .select("day", "dimension", "status", "rank", part_col, "total", "prev_total", "change", F.try_divide("change", "moved").alias("share"))
    )
