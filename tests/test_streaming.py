"""Streams over files landed in batches: exactly-once totals across restarts."""

import datetime as dt
import os

import pytest

from daymon.sources.tables import AD_SPEND_SCHEMA, SPEND_EXPORT_SCHEMA
from daymon.spec import DEFAULT_PLATFORMS, MonitorSpec
from daymon.streaming import monitor, totals

T0 = dt.datetime(2024, 1, 2, 6, 0)
# Made-up export lines: line 1 of f1 is landed again a day later in a second file.
FIRST = [("f1", 1, "2024-01-01", "bing", 1, "10.00", "BRL", T0), ("f1", 2, "2024-01-01", "bing", 1, "5.00", "BRL", T0),
         ("f1", 3, "yesterday", "bing", 1, "1.00", "BRL", T0)]
SECOND = [("f1", 1, "2024-01-01", "bing", 1, "10.00", "BRL", T0 + dt.timedelta(days=1)),
          ("f2", 1, "2024-01-02", "bing", 1, "7.00", "BRL", T0 + dt.timedelta(days=1)),
          # Far later than any line before it, and followed by one received long before.
          ("f3", 1, "2024-01-02", "bing", 1, "1.00", "BRL", T0 + dt.timedelta(days=400)),
          ("f4", 1, "2024-01-02", "bing", 1, "2.00", "BRL", T0 - dt.timedelta(days=400))]


def land(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).write.mode("append").parquet(path)


def test_export_stream_counts_relanded_lines_once(spark, tmp_dir):
    landing = os.path.join(tmp_dir, "landing")

    def run():
        stream = totals.read_stream(spark, landing, SPEND_EXPORT_SCHEMA, max_files_per_trigger=1)
        q = totals.start_export_totals(spark, stream, os.path.join(tmp_dir, "totals"),
                                       os.path.join(tmp_dir, "quarantine"), os.path.join(tmp_dir, "cp"))
        q.awaitTermination()

    land(spark, FIRST, SPEND_EXPORT_SCHEMA, landing)
    run()
    land(spark, SECOND, SPEND_EXPORT_SCHEMA, landing)
    run()
    got = sorted(tuple(r) for r in totals.read_totals(spark, os.path.join(tmp_dir, "totals"),
                                                      totals.EXPORT_TOTAL_COLUMNS).collect())
    assert got == [(dt.date(2024, 1, 1), "bing", 15.0, 2), (dt.date(2024, 1, 2), "bing", 10.0, 3)]
    bad = [tuple(r) for r in totals.read_quarantine(spark, os.path.join(tmp_dir, "quarantine")).collect()]
    assert bad == [("f1", 3, "yesterday", "1.00", "bad_time")]


def test_spend_stream_resumes_without_double_counting(spark, tmp_dir):
    spec = MonitorSpec("ds", "tbl", "spend_date", "platform", "cost", allowed=DEFAULT_PLATFORMS)
    landing = os.path.join(tmp_dir, "landing")
    d = dt.date(2024, 1, 1)

    def row(i, platform, cost, late_days=0):
        return (i, d, platform, 1, 2, "c", cost, 1, 1, "BRL", T0 + dt.timedelta(days=late_days))

    def run():
        stream = totals.read_stream(spark, landing, AD_SPEND_SCHEMA, max_files_per_trigger=1)
        totals.start_daily_totals(spark, stream, spec, os.path.join(tmp_dir, "t"), os.path.join(tmp_dir, "cp")).awaitTermination()

    land(spark, [row(1, "bing", 1.5), row(2, "dv", None)], AD_SPEND_SCHEMA, landing)
    run()
    run()
    # A row for the same old day arrives weeks later.
    land(spark, [row(3, "bing", 2.5, late_days=40), row(4, "other", 9.0)], AD_SPEND_SCHEMA, landing)
    run()
    got = sorted(tuple(r) for r in totals.read_totals(spark, os.path.join(tmp_dir, "t")).collect())
    assert got == [(d, "bing", 4.0), (d, "dv", None)]


def test_totals_have_one_file_per_month(spark, tmp_dir):
    spec = MonitorSpec("ds", "tbl", "spend_date", "platform", "cost", allowed=DEFAULT_PLATFORMS)
    landing, out = os.path.join(tmp_dir, "landing"), os.path.join(tmp_dir, "t")
    for part in range(2):
        rows = [(i, dt.date(2024, 1 + i % 3, 1 + i % 28), "bing", 1, 2, "c", 1.0, 1, 1, "BRL", T0) for i in range(part, 200, 2)]
        land(spark, rows, AD_SPEND_SCHEMA, landing)
        stream = totals.read_stream(spark, landing, AD_SPEND_SCHEMA)
        totals.start_daily_totals(spark, stream, spec, out, os.path.join(tmp_dir, "cp")).awaitTermination()
        months = [d for d in os.listdir(out) if d.startswith("month=")]
        assert len(months) == 3
        assert [len([f for f in os.listdir(os.path.join(out, m)) if f.endswith(".parquet")]) for m in months] == [1, 1, 1]
    assert sum(r["total"] for r in totals.read_totals(spark, out).collect()) == 200.0


def test_audit_rows_of_a_batch_are_planned_adaptively(spark, tmp_dir, monkeypatch):
    spec = MonitorSpec("ds", "tbl", "spend_date", "platform", "cost", allowed=DEFAULT_PLATFORMS)
    landing, adaptive = os.path.join(tmp_dir, "landing"), []
    upsert = monitor.upsert_log

    def noted(session, rows, where):
        adaptive.append(rows.sparkSession.conf.get("spark.sql.adaptive.enabled"))
        return upsert(session, rows, where)

    monkeypatch.setattr(monitor, "upsert_log", noted)
    land(spark, [(1, dt.date(2024, 1, 1), "bing", 1, 2, "c", 1.5, 1, 1, "BRL", T0)], AD_SPEND_SCHEMA, landing)
    stream = totals.read_stream(spark, landing, AD_SPEND_SCHEMA)
    monitor.start_monitor_log(spark, stream, spec, os.path.join(tmp_dir, "s"), os.path.join(tmp_dir, "log"),
                              os.path.join(tmp_dir, "cp")).awaitTermination()
    assert adaptive == ["true"]


@pytest.mark.parametrize("kind", ["export", "spend", "monitor"])
def test_state_partitions_do_not_grow_with_the_shuffle_partitions(spark, tmp_dir, kind):
    spec = MonitorSpec("ds", "tbl", "spend_date", "platform", "cost", allowed=DEFAULT_PLATFORMS)
    landing, cp, out = (os.path.join(tmp_dir, x) for x in ("landing", "cp", "out"))
    schema = SPEND_EXPORT_SCHEMA if kind == "export" else AD_SPEND_SCHEMA
    land(spark, FIRST if kind == "export" else [(1, dt.date(2024, 1, 1), "bing", 1, 2, "c", 1.5, 1, 1, "BRL", T0)], schema, landing)
    stream = totals.read_stream(spark, landing, schema)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "80")
    try:
        if kind == "export":
            q = totals.start_export_totals(spark, stream, out, os.path.join(tmp_dir, "quarantine"), cp)
        elif kind == "spend":
            q = totals.start_daily_totals(spark, stream, spec, out, cp)
        else:
            q = monitor.start_monitor_log(spark, stream, spec, out, os.path.join(tmp_dir, "log"), cp)
        q.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "80"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for progress in (os.path.join(cp, "totals"), os.path.join(cp, "quarantine")) if kind == "export" else (cp,):
        state = os.path.join(progress, "state", "0")
        assert len([d for d in os.listdir(state) if d.isdigit()]) == totals.STATE_PARTITIONS
