"""Gap checks on a hand-built calendar with holes."""

import datetime as dt

from daymon.functions.dates import report_day
from daymon.operators import completeness
from daymon.spec import DEFAULT_PLATFORMS, MonitorSpec

SPEC = MonitorSpec("ds", "tbl", "spend_date", "platform", "cost", allowed=DEFAULT_PLATFORMS)


def d(s):
    return dt.date.fromisoformat(s)


def source(spark, days=("2025-01-01", "2025-01-02", "2025-01-04", "2025-01-07"), platform="facebook"):
    return spark.createDataFrame([(d(x), platform, 100.0) for x in days], "spend_date date, platform string, cost double")


def record(spark, df, start, end, lookback):
    r = completeness.completeness_report(df, SPEC, end, start=start, lookback_days=lookback).collect()
    assert len(r) == 1
    return r[0]


def test_fixture_windows(spark):
    df = source(spark)
    cases = [
        ("2025-01-01", "2025-01-02", 0, []),
        ("2025-01-01", "2025-01-07", 0, ["2025-01-03", "2025-01-05", "2025-01-06"]),
        ("2025-01-07", "2025-01-07", 3, ["2025-01-05", "2025-01-06"]),
        (
            "2025-01-07",
            "2025-01-07",
            30,
            [f"2024-12-{i:02d}" for i in range(8, 32)] + ["2025-01-03", "2025-01-05", "2025-01-06"],
        ),
        ("2025-01-01", "2025-01-01", 15, [f"2024-12-{i:02d}" for i in range(17, 32)]),
    ]
    for start, end, lookback, missing in cases:
        r = record(spark, df, d(start), d(end), lookback)
        assert r["missing_dates"] == missing
        assert r["missing_count"] == len(missing)
        assert r["completeness_status"] == ("OK" if not missing else "ERROR")
        assert r["day"] == d(end)


def test_empty_source_misses_every_day(spark):
    empty = spark.createDataFrame([], "spend_date date, platform string, cost double")
    r = record(spark, empty, d("2025-01-01"), d("2025-01-05"), 0)
    assert r["missing_count"] == 5


def test_off_list_platform_makes_day_present(spark):
    df = source(spark, days=("2025-01-01",), platform="not_a_platform")
    assert record(spark, df, d("2025-01-01"), d("2025-01-01"), 0)["missing_count"] == 0


def test_yesterday_in_sao_paulo():
    assert report_day(dt.datetime(2025, 1, 2, 1, 30, tzinfo=dt.timezone.utc), "America/Sao_Paulo") == d("2024-12-31")


def test_trailing_equals_one_day_records(spark):
    df = source(spark)
    trailing = {
        r["day"]: r.asDict()
        for r in completeness.trailing_completeness(df, SPEC, d("2025-01-01"), d("2025-01-09"), 3).collect()
    }
    assert len(trailing) == 9
    for day, row in trailing.items():
        one = record(spark, df, day, day, 3).asDict()
        assert row == one


def test_missing_day_runs(spark):
    df = source(spark)
    runs = [tuple(r) for r in completeness.missing_day_runs(df, SPEC, d("2025-01-01"), d("2025-01-09")).collect()]
    assert sorted(runs) == [
        (d("2025-01-03"), d("2025-01-03"), 1),
        (d("2025-01-05"), d("2025-01-06"), 2),
        (d("2025-01-08"), d("2025-01-09"), 2),
    ]
