"""Monitor runs: audit, upsert into the stored log, then gate.

Every run computes its update rows as one lazy plan, upserts them into the
stored log in one write, and only then evaluates the gate, so the log is
written even when the gate fails.  Runs are idempotent: repeating one with
the same run time leaves the stored log unchanged.  ``log_path`` is a path or
the name of a catalog table.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import as_day, check_range, days_in, report_day, run_timestamp, to_date, utc_instant
from ..operators._common import broadcast_if_bounded
from ..operators.alerts import DataQualityError, gate_check, summary_dict
from ..operators.audit import audit_rows, audit_rows_for_days, daily_audit, range_audit
from ..operators.lateness import stale_log_days
from ..operators.log import create_log, read_log, table_exists, upsert_log
from ..spec import LOG_COLUMNS, LOG_SCHEMA, MonitorSpec

log = logging.getLogger(__name__)


@dataclass
class RunResult:
    """What a run wrote and how its gate came out."""

    updates: DataFrame
    log: DataFrame
    gates: list = field(default_factory=list)

    @property
    def passed(self) -> bool:
        return all(g.get("passed", True) for g in self.gates)

    def raise_for_status(self) -> "RunResult":
        for g in self.gates:
            if g and not g.get("passed", True):
                raise DataQualityError(g)
        return self


def _gate(stored: DataFrame, spec: MonitorSpec, day: dt.date, include_gaps: bool) -> dict:
    summary = summary_dict(gate_check(stored, spec.dataset, spec.table_name, include_gaps, day=day))
    summary["dataset"], summary["table_name"] = spec.dataset, spec.table_name
    return summary


def _finish(spark, updates, log_path, gates_on, include_gaps, fail, keys_unique: bool = True) -> RunResult:
    # Computed once into the shared checkpoint folder: the write, the gate and
    # the caller all see the same rows, even after the log files are replaced.
    updates = updates.select(*LOG_COLUMNS).checkpoint()
    # One monitor's audit rows hold one row per (day, value); several monitors
    # naming the same table could collide, so their union is checked.
    stored = upsert_log(spark, updates, log_path, checkpointed=True, keys_unique=keys_unique)
    gates = [_gate(read_log(spark, log_path, day, day), spec, day, include_gaps) for spec, day in gates_on]
    result = RunResult(updates=updates, log=stored, gates=gates)
    if fail:
        result.raise_for_status()
    elif not result.passed:
        log.warning("gate failed: %s", [g for g in gates if not g.get("passed", True)])
    return result


def run_monitor(
    spark: SparkSession,
    source: DataFrame,
    spec: MonitorSpec,
    log_path: str,
    start=None,
    end=None,
    run_ts=None,
    backfill: bool = False,
    keep_empty_days: bool = False,
    include_gaps: bool = False,
    fail: bool = True,
) -> RunResult:
    """Audit, upsert, gate.

    Without dates the report day is yesterday in the spec's time zone at the
    run time.  Without ``start`` the run audits ``end`` alone.  With it, the
    range is audited as one run logged under ``end`` (see ``range_audit``), or
    with ``backfill`` every day by itself, against its calendar previous day
    and its own trailing gap window.  The gate checks this table's stored rows
    on ``end``.
    """
    ts = run_timestamp(run_ts)
    if end is None:
        end = report_day(ts, spec.timezone)
    e = to_date(end)
    s, _ = check_range(e if start is None else start, e)
    rows = audit_rows if backfill or start is None else range_audit
    updates = rows(source, spec, s, e, ts, keep_empty_days)
    return _finish(spark, updates, log_path, [(spec, e)], include_gaps, fail)


def scheduled_run(
    spark: SparkSession,
    source: DataFrame,
    spec: MonitorSpec,
    log_path: str,
    run_instant: dt.datetime,
    keep_empty_days: bool = False,
    include_gaps: bool = False,
    fail: bool = True,
) -> RunResult:
    """A scheduled daily run: report day and run time both come from the clock.

    The report day is the run instant's local date in the spec's time zone
    minus one day; the run time is the instant truncated to the second.
    Both are resolved once, so the write and the gate agree across midnight.
    """
    ts = run_timestamp(run_instant)
    day = report_day(run_instant, spec.timezone)
    updates = daily_audit(source, spec, day, ts, keep_empty_days)
    return _finish(spark, updates, log_path, [(spec, day)], include_gaps, fail)


def days_written_by_run(stored: DataFrame, spec: MonitorSpec, start, end, run_ts) -> DataFrame:
    """Days of [start, end] for which the stored log already holds this run's rows."""
    s, e = check_range(start, end)
    ts = run_timestamp(run_ts)
    return (
        stored.where(
            (F.col("dataset") == F.lit(spec.dataset))
            & (F.col("table_name") == F.lit(spec.table_name))
            & F.col("day").between(F.lit(s), F.lit(e))
            & (F.col("created_at") == utc_instant(ts))
        )
        .select("day")
        .distinct()
    )


def resume_backfill(
    spark: SparkSession,
    source: DataFrame,
    spec: MonitorSpec,
    log_path: str,
    start,
    end,
    run_ts,
    keep_empty_days: bool = False,
    include_gaps: bool = False,
    fail: bool = True,
) -> RunResult:
    """Finish a backfill that stopped part way.

    Days whose rows the stored log already holds with this run's time are
    skipped; the remaining days are audited and upserted in one write.  Every
    day's rows are independent of the others (calendar baseline, own gap
    window), so the result equals an uninterrupted run.
    """
    s, e = check_range(start, end)
    ts = run_timestamp(run_ts)
    if table_exists(spark, log_path):
        done = days_written_by_run(read_log(spark, log_path, s, e), spec, s, e, ts)
        cal = spark.range(days_in(s, e)).select(F.date_add(F.lit(s), F.col("id").cast("int")).alias("day"))
        remaining = cal.join(broadcast_if_bounded(done, days_in(s, e)), "day", "left_anti")
        updates = audit_rows_for_days(source, spec, remaining, s, e, ts, keep_empty_days)
    else:
        updates = audit_rows(source, spec, s, e, ts, keep_empty_days)
    return _finish(spark, updates, log_path, [(spec, e)], include_gaps, fail)


def reconcile_late_data(
    spark: SparkSession,
    source: DataFrame,
    spec: MonitorSpec,
    log_path: str,
    run_ts,
    loaded_col: str = "loaded_at",
    keep_empty_days: bool = False,
) -> RunResult:
    """Rerun the audit for logged days that late rows have made stale and upsert.

    The stale days are computed against the stored log; their span bounds the
    audit plan, and only the stale days' rows are written.
    """
    ts = run_timestamp(run_ts)
    stored = read_log(spark, log_path)
    stale = stale_log_days(source, spec, stored, loaded_col).select("day")
    span = stale.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    if span is None or span["lo"] is None:
        empty = audit_rows(source, spec, dt.date(1970, 1, 1), dt.date(1970, 1, 1), ts).limit(0)
        return RunResult(updates=empty, log=stored)
    updates = audit_rows_for_days(source, spec, stale, span["lo"], span["hi"], ts, keep_empty_days)
    updates = updates.select(*LOG_COLUMNS).checkpoint()
    stored = upsert_log(spark, updates, log_path, checkpointed=True, keys_unique=True)
    return RunResult(updates=updates, log=stored)


def run_targets(
    spark: SparkSession,
    sources: dict,
    specs: list[MonitorSpec],
    log_path: str,
    start,
    end,
    run_ts,
    keep_empty_days: bool = False,
    include_gaps: bool = False,
    fail: bool = True,
) -> RunResult:
    """Backfill several monitored tables in one job and one log write.

    ``sources`` maps (dataset, table_name) to the source DataFrame.  The
    update rows of all targets are unioned, upserted once, then each target
    is gated on ``end``.
    """
    if not specs:
        raise ValueError("no monitor targets to run")
    s, e = check_range(start, end)
    ts = run_timestamp(run_ts)
    parts = [audit_rows(sources[(sp.dataset, sp.table_name)], sp, s, e, ts, keep_empty_days) for sp in specs]
    updates = parts[0]
    for p in parts[1:]:
        updates = updates.unionByName(p)
    return _finish(spark, updates, log_path, [(sp, e) for sp in specs], include_gaps, fail, keys_unique=False)


def run_history(
    spark: SparkSession,
    monitors: list[tuple[DataFrame, MonitorSpec]],
    log_path: str,
    run_ts=None,
    keep_empty_days: bool = False,
    include_gaps: bool = False,
    fail: bool = True,
) -> RunResult:
    """Backfill several tables, each over its whole history, in one log write.

    The first and last day of every table come from one job.  Days before a
    table's first count as missing.  A table without a dated row has no history
    and is left out.  Each table is gated on its last day.
    """
    ts = run_timestamp(run_ts)
    spans = [
        source.agg(F.min(as_day(spec.date_col)).alias("first"), F.max(as_day(spec.date_col)).alias("last")).select(F.lit(i).alias("i"), "*")
        for i, (source, spec) in enumerate(monitors)
    ]
    if not spans:
        raise ValueError("no tables to monitor")
    found = {r["i"]: r for r in reduce(DataFrame.unionByName, spans).collect() if r["first"] is not None}
    parts = [audit_rows(*monitors[i], r["first"], r["last"], ts, keep_empty_days) for i, r in sorted(found.items())]
    updates = reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], LOG_SCHEMA)
    return _finish(spark, updates, log_path, [(monitors[i][1], r["last"]) for i, r in sorted(found.items())], include_gaps, fail, keys_unique=False)


def run_together(
    spark: SparkSession, monitors: list[tuple[DataFrame, MonitorSpec]], log_path: str, start, end, run_ts=None, at_once: int = 8
) -> RunResult:
    """Backfill several tables as monitors of their own that write to one log at the same time.

    Each monitor rewrites only its own table's partitions.  All of them write
    before a failed gate is reported; check ``passed`` or call
    ``raise_for_status``.  Two monitors of the same table are an error.
    """
    names = [(spec.dataset, spec.table_name) for _, spec in monitors]
    if not names or len(set(names)) < len(names):
        raise ValueError("name each monitored table once")
    if not table_exists(spark, log_path):
        create_log(spark, log_path)
    ts = run_timestamp(run_ts)
    with ThreadPoolExecutor(at_once) as pool:
        runs = [pool.submit(run_monitor, spark, df, spec, log_path, start, end, ts, backfill=True, fail=False) for df, spec in monitors]
        done = [run.result() for run in runs]
    updates = reduce(DataFrame.unionByName, (result.updates for result in done))
    return RunResult(updates=updates, log=read_log(spark, log_path), gates=[gate for result in done for gate in result.gates])
