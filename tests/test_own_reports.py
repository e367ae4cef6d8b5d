"""Coverage gaps of the log, load delays and share shifts on hand-built rows."""

import datetime as dt

from daymon.operators import lateness, log, reports
from daymon.spec import DEFAULT_PLATFORMS, LOG_SCHEMA, MonitorSpec

SPEC = MonitorSpec("ds", "tbl", "spend_date", "platform", "cost", allowed=DEFAULT_PLATFORMS)


def d(s):
    return dt.date.fromisoformat(s)


def test_log_coverage_gaps(spark):
    ts = dt.datetime(2025, 1, 9)
    rows = [(d(x), "ds", t, "bing", 1.0, None, None, "OK", 0, "OK", [], ts)
            for t, days in (("a", ("2025-01-01", "2025-01-04")), ("b", ("2025-01-02", "2025-01-03")))
            for x in days]
    got = sorted(tuple(r) for r in log.log_coverage_gaps(spark.createDataFrame(rows, LOG_SCHEMA)).collect())
    assert got == [("ds", "a", d("2025-01-02")), ("ds", "a", d("2025-01-03"))]


def test_load_delay_profile(spark):
    rows = [
        (d("2025-01-01"), "bing", 1.0, dt.datetime(2025, 1, 2, 11, 0)),
        (d("2025-01-01"), "bing", 1.0, dt.datetime(2025, 1, 2, 13, 0)),
        (d("2025-01-01"), "bing", 1.0, dt.datetime(2025, 1, 5, 1, 0)),
        (d("2025-01-01"), "bing", 1.0, dt.datetime(2025, 3, 1, 1, 0)),
        (d("2025-01-01"), "other", 1.0, dt.datetime(2025, 3, 1, 1, 0)),
    ]
    df = spark.createDataFrame(rows, "spend_date date, platform string, cost double, loaded_at timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        # The delay is measured in UTC days whatever the session zone.
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        r = lateness.load_delay_profile(df, SPEC).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert len(r) == 1
    assert (r[0]["rows"], r[0]["late_rows"], r[0]["within_1_day"], r[0]["within_7_days"], r[0]["over_30_days"],
            r[0]["max_delay_days"]) == (4, 3, 2, 3, 1, 59)


def test_share_shift(spark):
    rows = [(d("2025-01-01"), "a", 25.0), (d("2025-01-01"), "b", 75.0), (d("2025-01-02"), "a", 50.0),
            (d("2025-01-02"), "b", 50.0)]
    totals = spark.createDataFrame(rows, "day date, dimension string, total double")
    got = {(r["day"], r["dimension"]): (r["share"], r["prev_share"], r["share_change"])
           for r in reports.share_shift(totals).collect()}
    assert got[(d("2025-01-02"), "a")] == (50.0, 25.0, 25.0)
    assert got[(d("2025-01-01"), "b")] == (75.0, None, None)


def test_monitor_freshness(spark):
    from daymon.operators import alerts

    src = spark.createDataFrame([(d("2025-01-05"), "bing", 1.0)], "spend_date date, platform string, cost double")
    ts = dt.datetime(2025, 1, 9)
    logged = spark.createDataFrame([(d("2025-01-03"), "ds", "tbl", "bing", 1.0, None, None, "OK", 0, "OK", [], ts)],
                                   LOG_SCHEMA)
    other = MonitorSpec("ds", "never_logged", "spend_date", "platform", "cost")
    rows = {r["table_name"]: tuple(r) for r in alerts.monitor_freshness([(src, SPEC), (src, other)], logged).collect()}
    assert rows["tbl"] == ("ds", "tbl", d("2025-01-05"), d("2025-01-03"), 2)
    assert rows["never_logged"] == ("ds", "never_logged", d("2025-01-05"), None, None)
