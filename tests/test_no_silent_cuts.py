"""Values, days and rows at the edges of what the monitor accepts are used in full."""

import datetime as dt
import os

import pytest

from daymon.functions.dates import to_date
from daymon.operators import audit, baselines, metrics
from daymon.plans import jobs, runs
from daymon.spec import MonitorSpec

SPEC = MonitorSpec("ds", "tbl", "day", "dim", "cost", lookback_days=5)
SCHEMA = "day date, dim string, cost double"


def d(text):
    return dt.date.fromisoformat(text)


@pytest.mark.parametrize("costs,total", [
    ([4e-11] * 3, 1.2e-10),
    ([32200.000000000004], 32200.000000000004),
    ([9.9e26] * 20, 1.98e28),
    ([1e14, 0.25], 1e14 + 0.25),
])
def test_totals_keep_tiny_long_and_huge_values(spark, costs, total):
    df = spark.createDataFrame([(d("2025-01-01"), "a", c) for c in costs], SCHEMA)
    assert metrics.daily_totals(df, SPEC).collect()[0]["total"] == pytest.approx(total, rel=1e-14)


def test_malformed_day_text_raises():
    assert to_date("2025-05-20") == to_date(" 2025-05-20T10:00:00 ") == d("2025-05-20")
    with pytest.raises(ValueError):
        to_date("2025-05-2099")


def test_range_run_has_one_gap_record_from_the_lookback_on(spark, tmp_dir):
    days = ["2025-01-03", "2025-01-08", "2025-01-10"]
    df = spark.createDataFrame([(d(x), "a", 10.0) for x in days], SCHEMA)
    result = runs.run_monitor(spark, df, SPEC, os.path.join(tmp_dir, "log"), start="2025-01-08", end="2025-01-10", fail=False)
    rows = result.log.collect()
    assert [(r["day"], r["total"], r["prev_total"]) for r in rows] == [(d("2025-01-10"), 10.0, 10.0)]
    assert rows[0]["missing_dates"] == ["2025-01-04", "2025-01-05", "2025-01-06", "2025-01-07", "2025-01-09"]


def test_audit_of_listed_days_reads_only_their_windows(spark, tmp_dir):
    path = os.path.join(tmp_dir, "source")
    start = d("2025-01-01")
    rows = [(start + dt.timedelta(days=n), "a", float(n)) for n in range(60) if n % 7]
    spark.createDataFrame(rows, SCHEMA).write.parquet(path)
    df = spark.read.parquet(path)
    wanted = spark.createDataFrame([(d("2025-01-10"),), (d("2025-02-20"),)], "day date")
    ts = dt.datetime(2025, 6, 1)
    some = audit.audit_rows_for_days(df, SPEC, wanted, "2025-01-01", "2025-02-25", ts)
    whole = audit.audit_rows(df, SPEC, "2025-01-01", "2025-02-25", ts)
    assert sorted(map(str, some.collect())) == sorted(str(r) for r in whole.collect() if r["day"] in (d("2025-01-10"), d("2025-02-20")))
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "2025-01-05" in plan and "2025-02-15" in plan


def test_flat_series_is_scored(spark):
    rows = [(d("2025-01-01") + dt.timedelta(days=n), "a", 100.0) for n in range(80)] + [(d("2025-01-01") + dt.timedelta(days=80), "a", 1e6)]
    scored = {r["day"]: r["is_anomaly"] for r in baselines.seasonal_anomaly_scores(spark.createDataFrame(rows, SCHEMA), SPEC).collect()}
    assert scored[d("2025-03-22")] and sum(scored.values()) == 1


def test_report_is_sorted_on_request(spark):
    df = spark.createDataFrame([(d("2025-01-02"), "b", 1.0), (d("2025-01-01"), "b", 1.0), (d("2025-01-02"), "a", 1.0)], SCHEMA).repartition(3)
    got = [(r["day"].day, r["dimension"]) for r in metrics.metric_report(df, SPEC, "2025-01-01", "2025-01-02", ordered=True).collect()]
    assert got == [(1, "b"), (2, "a"), (2, "b")]


def test_any_table_of_the_folder_can_be_monitored(spark, tmp_dir):
    spark.createDataFrame([(1, "x", 2.0)], "when_sold int, shop string, amount double").write.parquet(os.path.join(tmp_dir, "sales.parquet"))
    spec = MonitorSpec("shop", "sales", "when_sold", "shop", "amount")
    for name in ("ad_spend", "spend_export"):
        source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet")
        spark.read.parquet(source).limit(1).write.parquet(os.path.join(tmp_dir, f"{name}.parquet"))
    assert jobs.monitored_source(spark, tmp_dir, spec).columns == ["when_sold", "shop", "amount"]
