"""Audit rows, backfill equivalence, stored upsert and the gate."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from daymon.operators import alerts, audit
from daymon.operators.log import DuplicateKeyError, merge_log, read_log, upsert_log, write_log
from daymon.plans import runs
from daymon.spec import DEFAULT_PLATFORMS, LOG_SCHEMA, MonitorSpec

SPEC = MonitorSpec("ds", "tbl", "spend_date", "platform", "cost", allowed=DEFAULT_PLATFORMS, lookback_days=1)
TS = dt.datetime(2025, 1, 10, 12, 0, 0, tzinfo=dt.timezone.utc)


def d(s):
    return dt.date.fromisoformat(s)


def source(spark):
    days = ("2025-01-01", "2025-01-02", "2025-01-04", "2025-01-07")
    return spark.createDataFrame([(d(x), "facebook", 100.0) for x in days], "spend_date date, platform string, cost double")


def test_backfill_rows(spark):
    rows = audit.backfill_audit(source(spark), SPEC, d("2025-01-02"), d("2025-01-04"), TS).collect()
    got = {(r["day"], r["dimension"]): r for r in rows}
    assert set(got) == {(d("2025-01-02"), "facebook"), (d("2025-01-04"), "facebook")}
    r2, r4 = got[(d("2025-01-02"), "facebook")], got[(d("2025-01-04"), "facebook")]
    assert (r2["total"], r2["prev_total"], r2["status"], r2["missing_dates"]) == (100.0, 100.0, "OK", [])
    assert (r4["total"], r4["prev_total"], r4["status"], r4["missing_dates"]) == (100.0, None, "OK", ["2025-01-03"])
    assert r2["created_at"].replace(tzinfo=dt.timezone.utc) == TS or r2["created_at"] == TS.replace(tzinfo=None)


def test_keep_empty_days_adds_null_row(spark):
    rows = audit.backfill_audit(source(spark), SPEC, d("2025-01-02"), d("2025-01-04"), TS, keep_empty_days=True).collect()
    empty = [r for r in rows if r["day"] == d("2025-01-03")]
    assert len(empty) == 1
    e = empty[0]
    assert (e["dimension"], e["total"], e["status"], e["missing_dates"]) == (None, None, None, ["2025-01-03"])


@pytest.mark.parametrize("keep_empty", [False, True])
def test_backfill_equals_union_of_daily_runs(spark, keep_empty):
    # Hand-built series with gaps, a late-starting platform and a null cost.
    rows = [
        (d("2025-01-01"), "bing", 10.0), (d("2025-01-02"), "bing", 40.0), (d("2025-01-02"), "dv", None),
        (d("2025-01-04"), "bing", 1.0), (d("2025-01-05"), "dv", 7.0), (d("2025-01-05"), "xx", 1.0),
        (d("2025-01-07"), "bing", 3.0), (d("2025-01-07"), None, 3.0),
    ]
    df = spark.createDataFrame(rows, "spend_date date, platform string, cost double")
    spec = MonitorSpec("ds", "tbl", "spend_date", "platform", "cost", allowed=DEFAULT_PLATFORMS, lookback_days=3)
    start, end = d("2025-01-01"), d("2025-01-08")
    full = audit.backfill_audit(df, spec, start, end, TS, keep_empty)
    union = None
    day = start
    while day <= end:
        one = audit.daily_audit(df, spec, day, TS, keep_empty)
        union = one if union is None else union.unionByName(one)
        day += dt.timedelta(days=1)
    assert sorted(map(tuple, full.collect()), key=str) == sorted(map(tuple, union.collect()), key=str)


def log_rows(spark, rows):
    full = []
    for day, dim, total, created in rows:
        full.append((day, "ds", "tbl", dim, total, None, None, "OK", 0, "OK", [], created))
    return spark.createDataFrame(full, LOG_SCHEMA)


def test_upsert_fixture(spark, tmp_dir):
    old, new = dt.datetime(2025, 1, 5), dt.datetime(2025, 1, 9)
    path = os.path.join(tmp_dir, "log")
    write_log(
        log_rows(spark, [(d("2025-01-01"), "facebook", 1.0, old), (d("2025-01-01"), "bing", 1.0, old),
                         (d("2025-01-02"), "facebook", 1.0, old)]),
        path,
    )
    updates = log_rows(spark, [(d("2025-01-01"), "facebook", 9.0, new), (d("2025-01-03"), "facebook", 7.0, new)])
    first = sorted(map(tuple, upsert_log(spark, updates, path).collect()), key=str)
    second = sorted(map(tuple, upsert_log(spark, updates, path).collect()), key=str)
    assert first == second
    got = {(r[0], r[3]): (r[4], r[11]) for r in first}
    assert got == {
        (d("2025-01-01"), "facebook"): (9.0, new),
        (d("2025-01-01"), "bing"): (1.0, old),
        (d("2025-01-02"), "facebook"): (1.0, old),
        (d("2025-01-03"), "facebook"): (7.0, new),
    }


def test_upsert_creates_log_and_handles_null_dimension(spark, tmp_dir):
    path = os.path.join(tmp_dir, "fresh")
    ts = dt.datetime(2025, 1, 9)
    updates = log_rows(spark, [(d("2025-01-03"), None, None, ts)])
    assert upsert_log(spark, updates, path).count() == 1
    assert upsert_log(spark, updates, path).count() == 1
    empty = spark.createDataFrame([], LOG_SCHEMA)
    assert upsert_log(spark, empty, path).count() == 1


def test_upsert_rejects_duplicate_keys(spark, tmp_dir):
    ts = dt.datetime(2025, 1, 9)
    updates = log_rows(spark, [(d("2025-01-03"), "bing", 1.0, ts), (d("2025-01-03"), "bing", 2.0, ts)])
    with pytest.raises(DuplicateKeyError):
        upsert_log(spark, updates, os.path.join(tmp_dir, "dup"))


def test_merge_keeps_repeats_and_is_idempotent(spark):
    ts = dt.datetime(2025, 1, 9)
    existing = log_rows(spark, [(d("2025-01-01"), "bing", 1.0, ts), (d("2025-01-01"), "bing", 1.0, ts),
                                (d("2025-01-02"), None, None, ts)])
    updates = log_rows(spark, [(d("2025-01-02"), None, None, dt.datetime(2025, 1, 10))])
    once = merge_log(existing, updates)
    twice = merge_log(once, updates)
    assert once.count() == 3 and twice.count() == 3
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def gate_log(spark, statuses, completeness="OK"):
    rows = [(d("2025-01-05"), "ds", "tbl", f"p{i}", 1.0, None, None, s, 0, completeness, [], dt.datetime(2025, 1, 6))
            for i, s in enumerate(statuses)]
    return spark.createDataFrame(rows, LOG_SCHEMA)


@pytest.mark.parametrize(
    "statuses,completeness,default_pass,gaps_pass",
    [
        (["OK", "OK"], "OK", True, True),
        (["OK", "SPIKE"], "OK", False, False),
        (["OK"], "ERROR", True, False),
        ([None], "ERROR", True, False),
        ([], "OK", True, True),
    ],
)
def test_gate(spark, statuses, completeness, default_pass, gaps_pass):
    log = gate_log(spark, statuses, completeness)
    for include_gaps, expected in ((False, default_pass), (True, gaps_pass)):
        summary = alerts.alert_summary(log, d("2025-01-05"), include_gaps)
        if expected:
            alerts.assert_healthy(summary)
        else:
            with pytest.raises(alerts.DataQualityError):
                alerts.assert_healthy(summary)


def test_run_writes_log_before_gate_raises(spark, tmp_dir):
    rows = [(d("2025-01-01"), "bing", 100.0), (d("2025-01-02"), "bing", 900.0)]
    df = spark.createDataFrame(rows, "spend_date date, platform string, cost double")
    path = os.path.join(tmp_dir, "runlog")
    with pytest.raises(alerts.DataQualityError):
        runs.run_monitor(spark, df, SPEC, path, end=d("2025-01-02"), run_ts=TS)
    stored = read_log(spark, path).collect()
    assert [(r["day"], r["status"]) for r in stored] == [(d("2025-01-02"), "SPIKE")]
    # A rerun with the same run time leaves the log unchanged.
    again = runs.run_monitor(spark, df, SPEC, path, end=d("2025-01-02"), run_ts=TS, fail=False)
    assert sorted(map(tuple, again.log.collect()), key=str) == sorted(map(tuple, stored), key=str)


def test_resume_finishes_remaining_days(spark, tmp_dir):
    rows = [(d("2025-01-0%d" % i), "bing", float(i)) for i in range(1, 8)]
    df = spark.createDataFrame(rows, "spend_date date, platform string, cost double")
    full_path, part_path = os.path.join(tmp_dir, "full"), os.path.join(tmp_dir, "part")
    start, end = d("2025-01-02"), d("2025-01-07")
    runs.run_monitor(spark, df, SPEC, full_path, start=start, end=end, run_ts=TS, backfill=True, fail=False)
    upsert_log(spark, audit.backfill_audit(df, SPEC, start, d("2025-01-04"), TS), part_path)
    res = runs.resume_backfill(spark, df, SPEC, part_path, start, end, TS, fail=False)
    assert res.updates.select("day").distinct().count() == 3
    full = sorted(map(tuple, read_log(spark, full_path).collect()), key=str)
    assert sorted(map(tuple, res.log.collect()), key=str) == full


def test_scheduled_run_uses_local_yesterday(spark, tmp_dir):
    rows = [(d("2025-05-18"), "bing", 1.0), (d("2025-05-19"), "bing", 1.0), (d("2025-05-20"), "bing", 5.0)]
    df = spark.createDataFrame(rows, "spend_date date, platform string, cost double")
    res = runs.scheduled_run(spark, df, SPEC, os.path.join(tmp_dir, "s"),
                             dt.datetime(2025, 5, 21, 2, 30, 0, 700000, tzinfo=dt.timezone.utc), fail=False)
    got = res.updates.select("day", F.date_format("created_at", "yyyy-MM-dd HH:mm:ss.SSS").alias("ts")).collect()
    assert [(r["day"], r["ts"]) for r in got] == [(d("2025-05-19"), "2025-05-21 02:30:00.000")]


def test_create_empty_log_then_upsert(spark, tmp_dir):
    from daymon.operators.log import create_log

    path = os.path.join(tmp_dir, "empty")
    create_log(spark, path)
    assert read_log(spark, path).count() == 0
    ts = dt.datetime(2025, 1, 9)
    assert upsert_log(spark, log_rows(spark, [(d("2025-01-03"), "bing", 1.0, ts)]), path).count() == 1


def test_run_targets_needs_targets(spark, tmp_dir):
    with pytest.raises(ValueError):
        runs.run_targets(spark, {}, [], os.path.join(tmp_dir, "none"), d("2025-01-01"), d("2025-01-02"), TS)


def test_audit_rows_exposed_as_global_view(spark):
    from daymon.operators.log import expose_as_view

    rows = audit.backfill_audit(source(spark), SPEC, d("2025-01-02"), d("2025-01-04"), TS)
    expose_as_view(rows, "daymon_audit_rows_test")
    n = spark.sql("SELECT COUNT(*) AS n FROM global_temp.daymon_audit_rows_test").first()["n"]
    assert n == rows.count() == 2
    spark.catalog.dropGlobalTempView("daymon_audit_rows_test")
