"""Status rule, change and baseline choices on small hand-built series."""

import datetime as dt

import pytest

from daymon.operators import metrics
from daymon.spec import DEFAULT_PLATFORMS, MonitorSpec

SPEC = MonitorSpec("ds", "tbl", "spend_date", "platform", "cost", allowed=DEFAULT_PLATFORMS)
D1, D2, D3 = dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 1, 3)


def frame(spark, rows):
    return spark.createDataFrame(rows, "spend_date date, platform string, cost double")


def report(spark, rows, start, end, baseline="observed"):
    out = metrics.metric_report(frame(spark, rows), SPEC, start, end, baseline)
    return {r["dimension"]: r.asDict() for r in out.collect()}


def test_status_table(spark):
    rows = [
        (D1, "facebook", 60.0), (D1, "facebook", 40.0), (D2, "facebook", 70.0), (D2, "facebook", 50.0),
        (D1, "twitter", 100.0), (D2, "twitter", 150.0),
        (D1, "youtube", 100.0), (D2, "youtube", 150.01),
        (D1, "google_ads", 100.0), (D2, "google_ads", 5.0),
        (D1, "tiktok", 100.0), (D2, "tiktok", 4.99),
        (D1, "pinterest", 100.0), (D2, "pinterest", 10.0), (D2, "pinterest", -10.0),
        (D1, "bing", 100.0), (D2, "bing", None),
        (D1, "amazon", 100.0), (D2, "amazon", -20.0),
        (D2, "twitch", 80.0),
        (D1, "dv", 100.0),
        (D1, "other", 100.0), (D2, "other", 900.0),
    ]
    got = report(spark, rows, D2, D2)
    assert set(got) == {"facebook", "twitter", "youtube", "google_ads", "tiktok", "pinterest", "bing", "amazon", "twitch"}
    expect = {
        "facebook": (120.0, 20.0, "OK"),
        "twitter": (150.0, 50.0, "OK"),
        "youtube": (150.01, 50.01, "SPIKE"),
        "google_ads": (5.0, -95.0, "OK"),
        "tiktok": (4.99, -95.01, "DROP"),
        "pinterest": (0.0, -100.0, "ZERO"),
        "bing": (None, None, "ZERO"),
        "amazon": (-20.0, -120.0, "NEGATIVE"),
        "twitch": (80.0, None, "OK"),
    }
    for dim, (total, pct, status) in expect.items():
        r = got[dim]
        assert (r["total"], r["pct_change"], r["status"]) == (total, pct, status), dim


@pytest.mark.parametrize(
    "prev,cur,total,pct,status",
    [
        (0.0, 50.0, 50.0, None, "SPIKE"),
        (0.0, 0.0, 0.0, None, "ZERO"),
        (-10.0, 10.0, 10.0, -200.0, "SPIKE"),
        (100.0, 0.004, 0.0, -100.0, "DROP"),
    ],
)
def test_baseline_edges(spark, prev, cur, total, pct, status):
    got = report(spark, [(D1, "bing", prev), (D2, "bing", cur)], D2, D2)["bing"]
    assert (got["total"], got["pct_change"], got["status"]) == (total, pct, status)


def test_skipped_day_observed_and_calendar(spark):
    rows = [(D1, "bing", 100.0), (D3, "bing", 300.0)]
    obs = report(spark, rows, D2, D3, "observed")["bing"]
    cal = report(spark, rows, D2, D3, "calendar")["bing"]
    assert (obs["total"], obs["pct_change"], obs["status"]) == (300.0, 200.0, "SPIKE")
    assert (cal["total"], cal["pct_change"], cal["status"]) == (300.0, None, "OK")


def test_reversed_range_is_rejected(spark):
    with pytest.raises(ValueError):
        metrics.metric_report(frame(spark, [(D1, "bing", 1.0)]), SPEC, D3, D1)


def test_exact_sum_is_order_independent(spark):
    # 0.1 + 0.2 + 0.3 in different orders: exact decimal summation gives 0.6 every time.
    rows = [(D1, "bing", v) for v in (0.1, 0.2, 0.3)] + [(D1, "dv", v) for v in (0.3, 0.2, 0.1)]
    out = {r["dimension"]: r["total"] for r in metrics.daily_totals(frame(spark, rows).repartition(3), SPEC).collect()}
    assert out == {"bing": 0.6, "dv": 0.6}


def test_allow_list_none_keeps_every_non_null_value(spark):
    spec = MonitorSpec("ds", "tbl", "spend_date", "platform", "cost", allowed=None)
    rows = [(D1, "anything", 1.0), (D1, None, 2.0), (D1, " bing", 3.0)]
    got = {r["dimension"] for r in metrics.daily_totals(frame(spark, rows), spec).collect()}
    assert got == {"anything", " bing"}


def test_timestamp_date_column_is_truncated(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 1, 2, 23, 59), "bing", 5.0), (dt.datetime(2025, 1, 1, 0, 1), "bing", 10.0)],
        "spend_date timestamp_ntz, platform string, cost double",
    )
    got = metrics.metric_report(df, SPEC, D2, D2).collect()
    assert [(r["day"], r["total"], r["prev_total"]) for r in got] == [(D2, 5.0, 10.0)]


def test_double_sums_when_exactness_is_off(spark):
    from dataclasses import replace

    rows = [(D1, "bing", v) for v in (0.1, 0.2, 0.3)]
    spec = replace(SPEC, exact_sums=False)
    out = metrics.daily_totals(frame(spark, rows).coalesce(1), spec).first()["total"]
    assert abs(out - 0.6) < 1e-12
    plan = metrics.daily_totals(frame(spark, rows), spec)._jdf.queryExecution().executedPlan().toString()
    assert "decimal" not in plan
