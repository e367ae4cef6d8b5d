"""Ready-made monitoring jobs over a folder of tables.

Each job takes a ``SparkSession`` and the folder holding the tables
(``ad_spend``, ``spend_export``, ``audit_log``, ``monitor_targets``) and
returns a lazy DataFrame.  Keyword arguments carry the report's settings;
their defaults describe the standard paid-media monitor (dataset
``media_gold``, table ``ad_spend``, the ten ad platforms, a 30-day gap
window, drop below 5% and spike above 150% of the previous total) and an
example report window.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import to_date
from ..functions.measures import exact_sum
from ..operators import alerts, audit, baselines, cleaning, completeness, currency, drift, lateness, levels, log, metrics, profiling, projection, reports, scorecard, sketches, versions
from ..operators.metrics import CALENDAR, OBSERVED
from ..sources import export_feed
from ..sources.tables import (
    load_targets,
    read_ad_spend,
    read_audit_log,
    read_monitor_targets,
    read_spend_export,
    read_table,
    spec_from_target,
)
from ..sources.workspace import new_run_dir
from ..spec import MonitorSpec, ad_spend_spec, export_feed_spec
from . import runs

SPAN_START = dt.date(2023, 7, 1)
SPAN_END = dt.date(2025, 6, 30)
REPORT_START = dt.date(2025, 5, 1)
REPORT_END = dt.date(2025, 5, 31)
REPORT_DAY = dt.date(2025, 5, 20)
GATED_DAY = dt.date(2024, 12, 10)
RUN_TS = dt.datetime(2025, 6, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


# ---------------------------------------------------------------- metrics


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total cost per day and allowed platform over the whole spend table."""
    return metrics.daily_totals(read_ad_spend(spark, tables_dir), ad_spend_spec())


def day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each daily total beside the platform's previous observed total."""
    totals = metrics.daily_totals(read_ad_spend(spark, tables_dir), ad_spend_spec())
    return metrics.day_over_day(totals, OBSERVED)


def day_over_day_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each daily total beside the platform's total on the calendar day before."""
    totals = metrics.daily_totals(read_ad_spend(spark, tables_dir), ad_spend_spec())
    return metrics.day_over_day(totals, CALENDAR)


def classify_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every daily total against its previous observed total."""
    spec = ad_spend_spec()
    totals = metrics.daily_totals(read_ad_spend(spark, tables_dir), spec)
    return metrics.classify_changes(metrics.day_over_day(totals, OBSERVED), spec)


def metric_report(spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Rounded report rows of a range, previous observed day as baseline."""
    return metrics.metric_report(read_ad_spend(spark, tables_dir), ad_spend_spec(), start, end, OBSERVED)


def metric_report_calendar(spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Rounded report rows of a range, each day against the calendar day before."""
    return metrics.metric_report(read_ad_spend(spark, tables_dir), ad_spend_spec(), start, end, CALENDAR)


def metric_report_as_of_load(
    spark: SparkSession, tables_dir: str, start=dt.date(2025, 3, 1), end=dt.date(2025, 3, 31)
) -> DataFrame:
    """Each day's report as its daily run saw it, ignoring rows loaded later."""
    return lateness.report_as_of_load(read_ad_spend(spark, tables_dir), ad_spend_spec(), start, end)


def account_platform_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar day-over-day change and status per account and platform."""
    out = metrics.keyed_changes(read_ad_spend(spark, tables_dir), ad_spend_spec(), ["account_id", "dimension"])
    return out.select("day", "account_id", "dimension", "total", "prev_total", "pct_change", "status")


def campaign_day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar day-over-day change and status per campaign."""
    out = metrics.keyed_changes(read_ad_spend(spark, tables_dir), ad_spend_spec(), ["campaign_id"], with_rows=True)
    return out.select("day", "campaign_id", "rows", "total", "prev_total", "pct_change", "status")


def status_counts_by_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status counts over the whole table for a grid of drop and spike ratios."""
    totals = metrics.daily_totals(read_ad_spend(spark, tables_dir), ad_spend_spec())
    return reports.status_counts_by_ratio(metrics.day_over_day(totals, CALENDAR))


def top_movers_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the three platforms whose total moved most against the day before."""
    spec = ad_spend_spec()
    totals = metrics.daily_totals(read_ad_spend(spark, tables_dir), spec)
    return reports.top_movers(metrics.day_over_day(totals, CALENDAR), spec)


# ---------------------------------------------------------- completeness


def missing_dates(spark: SparkSession, tables_dir: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Days of the range on which the spend table has no row at all."""
    return completeness.missing_dates(read_ad_spend(spark, tables_dir), ad_spend_spec(), start, end)


def completeness_report(spark: SparkSession, tables_dir: str, day=REPORT_DAY) -> DataFrame:
    """Completeness record of a report day over its 30-day lookback window."""
    return completeness.completeness_report(read_ad_spend(spark, tables_dir), ad_spend_spec(), day)


def completeness_no_lookback(
    spark: SparkSession, tables_dir: str, start=dt.date(2025, 5, 10), end=dt.date(2025, 5, 20)
) -> DataFrame:
    """Completeness record of an explicit range, without lookback."""
    return completeness.completeness_report(
        read_ad_spend(spark, tables_dir), ad_spend_spec(), end, start=start, lookback_days=0
    )


def trailing_missing_days(spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Completeness record of every day of a range over its trailing window."""
    return completeness.trailing_completeness(read_ad_spend(spark, tables_dir), ad_spend_spec(), start, end)


def missing_day_runs(spark: SparkSession, tables_dir: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Maximal runs of consecutive missing days."""
    return completeness.missing_day_runs(read_ad_spend(spark, tables_dir), ad_spend_spec(), start, end)


def missing_dates_by_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days inside a platform's span on which that platform alone has no rows."""
    return profiling.dimension_gaps(read_ad_spend(spark, tables_dir), ad_spend_spec())


def dropped_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Platforms with a total the day before and no rows on the day."""
    return profiling.dropped_dimensions(read_ad_spend(spark, tables_dir), ad_spend_spec())


# ----------------------------------------------------------------- audit


def daily_audit(spark: SparkSession, tables_dir: str, day=REPORT_DAY, run_ts=RUN_TS) -> DataFrame:
    """Audit rows of one report day."""
    return audit.daily_audit(read_ad_spend(spark, tables_dir), ad_spend_spec(), day, run_ts)


def daily_audit_keep_empty(
    spark: SparkSession, tables_dir: str, day=dt.date(2025, 5, 14), run_ts=RUN_TS
) -> DataFrame:
    """Audit rows of one report day, logging a day without rows as one null row."""
    return audit.daily_audit(read_ad_spend(spark, tables_dir), ad_spend_spec(), day, run_ts, keep_empty_days=True)


def backfill_audit(spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END, run_ts=RUN_TS) -> DataFrame:
    """Audit rows of every day of a range."""
    return audit.backfill_audit(read_ad_spend(spark, tables_dir), ad_spend_spec(), start, end, run_ts)


def backfill_audit_keep_empty(
    spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END, run_ts=RUN_TS
) -> DataFrame:
    """Backfill audit rows with one null row per day without source rows."""
    return audit.backfill_audit(
        read_ad_spend(spark, tables_dir), ad_spend_spec(), start, end, run_ts, keep_empty_days=True
    )


def merge_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit log merged with a backfill's rows (matched keys replaced)."""
    updates = backfill_audit_keep_empty(spark, tables_dir)
    return log.merge_log(read_audit_log(spark, tables_dir), updates)


def scheduled_daily_run(
    spark: SparkSession,
    tables_dir: str,
    target_id: int = 1,
    run_instant: dt.datetime = dt.datetime(2025, 5, 21, 2, 30, 0, 700000, tzinfo=dt.timezone.utc),
    log_path: str | None = None,
) -> DataFrame:
    """The rows a scheduled run writes, with settings from the targets table.

    The rows are upserted into the stored log at ``log_path`` (a new log in
    the shared folder by default) and the report day is gated after the write.
    """
    found = load_targets(read_monitor_targets(spark, tables_dir), active_only=False, target_id=target_id)
    if not found:
        raise ValueError(f"no monitor target {target_id}")
    spec = spec_from_target(found[0])
    source = monitored_source(spark, tables_dir, spec)
    path = log_path or os.path.join(new_run_dir(spark, "scheduled"), "audit_log")
    result = runs.scheduled_run(spark, source, spec, path, run_instant, fail=False)
    return result.updates


def multi_target_monitor_run(
    spark: SparkSession,
    tables_dir: str,
    start=REPORT_START,
    end=REPORT_END,
    run_ts=RUN_TS,
    log_path: str | None = None,
) -> DataFrame:
    """Backfill every active target with its own settings; returns the update rows."""
    targets = load_targets(read_monitor_targets(spark, tables_dir), active_only=True)
    specs = [spec_from_target(t) for t in targets]
    sources = {(sp.dataset, sp.table_name): monitored_source(spark, tables_dir, sp) for sp in specs}
    path = log_path or os.path.join(new_run_dir(spark, "targets"), "audit_log")
    result = runs.run_targets(spark, sources, specs, path, start, end, run_ts, fail=False)
    return result.updates


def named_tables_monitor_run(
    spark: SparkSession, tables_dir: str, settings: str | None = None, run_ts=RUN_TS, log_path: str | None = None
) -> DataFrame:
    """Backfill every table that a settings file names over its whole history; returns the update rows.

    ``settings`` is a JSON file in any store that Spark reads: a list of objects
    with the keys of the targets table, of which only the table and its columns
    are required.  The default names three tables of a shop.
    """
    if settings is None:
        text = files(__package__).joinpath("settings", "shop_targets.json").read_text()
    else:
        text = spark.read.text(settings, wholetext=True).first()[0]
    specs = [MonitorSpec(**target) for target in json.loads(text)]
    monitors = [(monitored_source(spark, tables_dir, spec), spec) for spec in specs]
    path = log_path or os.path.join(new_run_dir(spark, "named-tables"), "audit_log")
    return runs.run_history(spark, monitors, path, run_ts, fail=False).updates


def monitored_sources(spark: SparkSession, tables_dir: str, distinct: bool = True) -> dict:
    """The monitored tables by (dataset, table_name), in the columns their targets name.

    The export feed is monitored through its typed load: its parsed day and
    amount stand under the raw column names the target refers to.  With
    ``distinct=False`` lines that were landed twice stay in it twice.
    """
    typed = _export_typed(spark, tables_dir, distinct)
    export_view = typed.select(
        F.col("day").alias("event_time"),
        "platform",
        F.col("cost").alias("cost_text"),
        "export_file",
        "line_no",
        "account_id",
        "currency",
        "received_at",
    )
    return {
        ("media_gold", "ad_spend"): read_ad_spend(spark, tables_dir),
        ("media_raw", "spend_export"): export_view,
    }


def monitored_source(spark: SparkSession, tables_dir: str, spec: MonitorSpec, distinct: bool = True) -> DataFrame:
    """The table a spec monitors: a known one, or else the folder's table of that name."""
    known = monitored_sources(spark, tables_dir, distinct).get((spec.dataset, spec.table_name))
    return read_table(spark, tables_dir, spec.table_name) if known is None else known


# ------------------------------------------------------------------- log


def log_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole audit log with its declared schema."""
    return log.log_snapshot(read_audit_log(spark, tables_dir))


def log_for_day(spark: SparkSession, tables_dir: str, day=GATED_DAY) -> DataFrame:
    """Audit log rows of one day, every table."""
    return log.log_snapshot(read_audit_log(spark, tables_dir), to_date(day))


def log_latest_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit log rows of the latest logged day."""
    return log.log_snapshot(read_audit_log(spark, tables_dir), "latest")


def log_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log keys held by more than one row."""
    return log.log_duplicate_keys(read_audit_log(spark, tables_dir))


def log_dedup_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per log key, the most recently written."""
    return log.log_dedup_latest(read_audit_log(spark, tables_dir))


def status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each logged platform got each status."""
    return log.status_history(read_audit_log(spark, tables_dir))


# ---------------------------------------------------------------- alerts


def violations(spark: SparkSession, tables_dir: str, day=GATED_DAY) -> DataFrame:
    """Violating rows of a gated day."""
    return alerts.violations(read_audit_log(spark, tables_dir), to_date(day))


def violations_with_gaps(spark: SparkSession, tables_dir: str, day=GATED_DAY) -> DataFrame:
    """Rows of a gated day failing the status or the completeness check."""
    return alerts.violations(read_audit_log(spark, tables_dir), to_date(day), include_gaps=True)


def alert_summary(spark: SparkSession, tables_dir: str, day=GATED_DAY) -> DataFrame:
    """Counts and pass flag of a gated day."""
    return alerts.alert_summary(read_audit_log(spark, tables_dir), to_date(day))


def gate_check(
    spark: SparkSession, tables_dir: str, dataset="media_gold", table_name="ad_spend", include_gaps=False
) -> DataFrame:
    """Gate summary of one table's latest logged day (use ``alerts.assert_healthy`` to fail)."""
    return alerts.gate_check(read_audit_log(spark, tables_dir), dataset, table_name, include_gaps)


def alert_summary_by_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monitored table: latest day and its counts."""
    return alerts.alert_summary_by_target(read_audit_log(spark, tables_dir))


def violation_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive failing days per logged platform."""
    return alerts.violation_streaks(read_audit_log(spark, tables_dir))


def monitor_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per active target: latest source day, latest logged day, and the lag."""
    specs = [spec_from_target(t) for t in load_targets(read_monitor_targets(spark, tables_dir))]
    return alerts.monitor_freshness(
        [(monitored_source(spark, tables_dir, sp, distinct=False), sp) for sp in specs], read_audit_log(spark, tables_dir)
    )


# -------------------------------------------------------------- lateness


def late_rows_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that loaded after their day's run, per day and platform."""
    return lateness.late_rows_by_day(read_ad_spend(spark, tables_dir), ad_spend_spec())


def late_data_rerun_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged days made stale by rows loaded after the log write."""
    return lateness.stale_log_days(read_ad_spend(spark, tables_dir), ad_spend_spec(), read_audit_log(spark, tables_dir))


def restated_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged rows whose total or status no longer matches a recomputation."""
    spec = ad_spend_spec()
    logged = (
        read_audit_log(spark, tables_dir)
        .where((F.col("dataset") == spec.dataset) & (F.col("table_name") == spec.table_name))
        .where(F.col("dimension").isNotNull())
        .distinct()
    )
    source = read_ad_spend(spark, tables_dir)
    span = logged.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    if span["lo"] is None:
        # Nothing is logged for the table; any one day gives the columns.
        span = {"lo": REPORT_START, "hi": REPORT_START}
    current = metrics.metric_report(source, spec, span["lo"], span["hi"], CALENDAR)
    current = current.join(logged.select("day").distinct(), "day", "left_semi")
    return lateness.restated_rows(logged, current)


def load_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long after their day spend rows load, per platform."""
    return lateness.load_delay_profile(read_ad_spend(spark, tables_dir), ad_spend_spec())


def log_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days a monitored table's log skipped inside its logged span."""
    return log.log_coverage_gaps(read_audit_log(spark, tables_dir))


def late_spend_projection(spark: SparkSession, tables_dir: str, day=REPORT_END) -> DataFrame:
    """What each recent day will total once its late rows have arrived, with the status it will then have."""
    return projection.late_spend_projection(read_ad_spend(spark, tables_dir), ad_spend_spec(), day)


def audit_version_history(spark: SparkSession, tables_dir: str, where: str | None = None, through=None) -> DataFrame:
    """Every version of each day's totals and statuses; continues the history stored in folder ``where``."""
    where = where or new_run_dir(spark, "audit-versions")
    return versions.extend_history(spark, read_ad_spend(spark, tables_dir), ad_spend_spec(), where, through)


def platform_share_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each platform's share of the day's spend and its change since the day before."""
    totals = metrics.daily_totals(read_ad_spend(spark, tables_dir), ad_spend_spec())
    return reports.share_shift(totals)


# ------------------------------------------------------------- profiling


def platform_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw platform values: allowed, near-miss variants and other platforms."""
    return profiling.value_profile(read_ad_spend(spark, tables_dir), ad_spend_spec())


def platform_presence_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last day, days present and rows per raw platform value."""
    return profiling.presence_span(read_ad_spend(spark, tables_dir), ad_spend_spec())


def excluded_spend_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend the exact platform filter leaves out, per day."""
    return profiling.excluded_by_day(read_ad_spend(spark, tables_dir), ad_spend_spec())


def duplicate_spend_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of re-ingested spend rows."""
    return profiling.duplicate_rows(read_ad_spend(spark, tables_dir))


def dedup_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals with and without re-ingested copies."""
    return profiling.dedup_daily_totals(read_ad_spend(spark, tables_dir), ad_spend_spec())


def cost_anomaly_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allowed rows with null, zero or negative cost."""
    return profiling.cost_anomaly_rows(read_ad_spend(spark, tables_dir), ad_spend_spec())


def currency_mix_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily platform totals split by currency text."""
    return profiling.currency_mix(read_ad_spend(spark, tables_dir), ad_spend_spec())


def currency_normalized_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily platform totals in BRL, costs in other currencies converted at the day's rate."""
    rates = read_table(spark, tables_dir, "fx_rates")
    return currency.normalized_totals(read_ad_spend(spark, tables_dir), rates, ad_spend_spec())


def clean_spend_audit(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Statuses of clean spend beside those of the raw rows, to tell data errors from real changes.

    Clean rows and quarantine are written to ``out_path``, by default a new
    folder in the shared one.
    """
    spend, spec = read_ad_spend(spark, tables_dir), ad_spend_spec()
    path = out_path or os.path.join(new_run_dir(spark, "clean-spend"), "ad_spend_clean")
    cleaning.write_clean(cleaning.judged_rows(spend, read_table(spark, tables_dir, "fx_rates"), spec), path)
    return cleaning.false_alarms(spend, cleaning.read_clean(spark, path), spec)


def learned_alert_thresholds(spark: SparkSession, tables_dir: str, test_start=dt.date(2025, 1, 1)) -> DataFrame:
    """Each platform's drop and spike ratio learned from history, tried on later days."""
    return reports.learned_thresholds(day_over_day_calendar(spark, tables_dir), ad_spend_spec(), test_start)


def violation_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five campaigns that moved each alerted platform total most."""
    return reports.violation_drivers(read_ad_spend(spark, tables_dir), ad_spend_spec())


def monthly_quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data quality of each platform by month, to see which feeds get worse."""
    return scorecard.monthly_scorecard(read_ad_spend(spark, tables_dir), ad_spend_spec())


def column_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and spend column: nulls, and how far its values moved since the month before."""
    categories = ["platform", "account_id", "campaign_id", "campaign_name", "currency"]
    return drift.column_drift(read_ad_spend(spark, tables_dir), "spend_date", categories, ["cost", "impressions", "clicks"])


def spend_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The days on which a platform's spend moved to a new lasting level."""
    return levels.level_shifts(daily_totals(spark, tables_dir))


# -------------------------------------------------------------- sketches


def approx_distinct_accounts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct accounts per day and platform."""
    return sketches.approx_distinct_by_day(read_ad_spend(spark, tables_dir), ad_spend_spec())


def daily_total_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each platform's daily totals."""
    return sketches.daily_total_quantiles(read_ad_spend(spark, tables_dir), ad_spend_spec())


def approx_hot_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaigns holding at least 1% of spend rows."""
    return sketches.hot_keys(read_ad_spend(spark, tables_dir), "campaign_id", 0.01)


# ------------------------------------------------------------- baselines


def seasonal_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals scored against a weekly-seasonal, trended baseline."""
    return baselines.seasonal_anomaly_scores(read_ad_spend(spark, tables_dir), ad_spend_spec())


def spend_forecast_next_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day forecast with an interval for every platform and day."""
    return baselines.forecast_next_day(read_ad_spend(spark, tables_dir), ad_spend_spec())


# ----------------------------------------------------------- export feed


def export_ingest(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Load the raw export feed: write typed rows and quarantine, return the typed rows."""
    path = out_path or os.path.join(new_run_dir(spark, "export"), "spend_export_typed")
    export_feed.write_ingest(read_spend_export(spark, tables_dir), path)
    return export_feed.read_typed(spark, path)


def export_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines the typed load rejects, with the reason."""
    _, bad = export_feed.ingest_export(read_spend_export(spark, tables_dir))
    return bad


def export_recovery_run(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Load the feed, then recover lines rejected only for a missing time or their number format."""
    path = out_path or os.path.join(new_run_dir(spark, "export-recovery"), "spend_export_typed")
    export_feed.write_ingest(read_spend_export(spark, tables_dir), path)
    return export_feed.recover_ingest(spark, path)


def _export_typed(spark: SparkSession, tables_dir: str, distinct: bool = True) -> DataFrame:
    return export_feed.typed_rows(export_feed.classify_lines(read_spend_export(spark, tables_dir), distinct))


def export_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily cost and line count per platform text of the typed export feed."""
    typed = _export_typed(spark, tables_dir)
    return (
        typed.where(F.col("platform").isNotNull())
        .groupBy("day", F.col("platform").alias("dimension"))
        .agg(exact_sum("cost").alias("total"), F.count(F.lit(1)).alias("rows"))
    )


def export_missing_dates(spark: SparkSession, tables_dir: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Days on which the export feed delivered no valid line."""
    return completeness.missing_dates(_export_typed(spark, tables_dir, distinct=False), export_feed_spec(), start, end)


def export_metric_report(spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Report rows of the export feed target over a range."""
    return metrics.metric_report(_export_typed(spark, tables_dir), export_feed_spec(), start, end, OBSERVED)


def export_vs_spend_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily platform totals of the export feed beside those of the spend table."""
    spec = ad_spend_spec()
    spend = metrics.daily_totals(read_ad_spend(spark, tables_dir), spec).select(
        "day", "dimension", F.col("total").alias("spend_total")
    )
    export = (
        export_daily_totals(spark, tables_dir)
        .where(F.col("dimension").isin(list(spec.allowed)))
        .select("day", "dimension", F.col("total").alias("export_total"))
    )
    both = spend.join(export, ["day", "dimension"], "full_outer")
    return both.select(
        "day", "dimension", "spend_total", "export_total", (F.col("spend_total") - F.col("export_total")).alias("diff")
    )
