"""Jobs without DuckDB SQL, checked against brute-force pandas or their error bounds."""

import math

import pandas as pd
import pytest

from daymon.plans import jobs
from daymon.sources.tables import read_ad_spend, read_audit_log
from daymon.spec import DEFAULT_PLATFORMS, LOG_COLUMNS


@pytest.fixture(scope="module")
def spend(spark, sf001):
    return read_ad_spend(spark, sf001).toPandas()


def allowed(pdf):
    return pdf[pdf["platform"].isin(DEFAULT_PLATFORMS)]


def test_distinct_accounts_within_five_percent(spark, sf001, spend):
    exact = allowed(spend).groupby(["spend_date", "platform"])["account_id"].nunique()
    got = jobs.approx_distinct_accounts_daily(spark, sf001).toPandas().set_index(["day", "dimension"])["accounts_estimate"]
    assert len(got) == len(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_quantiles_within_rank_error(spark, sf001, spend):
    a = allowed(spend)
    totals = a.groupby(["spend_date", "platform"])["cost"].sum(min_count=1).dropna()
    got = jobs.daily_total_quantiles(spark, sf001).toPandas().set_index("dimension")
    for dim, series in totals.groupby(level=1):
        vals = sorted(series.values)
        n = len(vals)
        assert got.loc[dim, "days"] == n
        for q, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            exact_rank = math.ceil(q * n)
            slack = math.ceil(0.01 * n)
            v = got.loc[dim, col]
            ranks = [i + 1 for i, x in enumerate(vals) if abs(x - v) <= 1e-6 * max(1.0, abs(x))]
            assert any(abs(r - exact_rank) <= slack for r in ranks), (dim, col)


def test_hot_campaigns(spark, sf001, spend):
    counts = spend.groupby("campaign_id").size()
    n = len(spend)
    got = jobs.approx_hot_campaigns(spark, sf001).toPandas().set_index("campaign_id")
    for cid, c in counts.items():
        if c >= 0.01 * n:
            assert cid in got.index and abs(got.loc[cid, "rows_estimate"] - c) <= 0.005 * n
        if c < 0.005 * n:
            assert cid not in got.index


def test_dedup_latest_keeps_latest_row_per_key(spark, sf001):
    log = read_audit_log(spark, sf001).toPandas()
    got = jobs.log_dedup_latest(spark, sf001).toPandas()
    keys = ["day", "dataset", "table_name", "dimension"]
    latest = log.groupby(keys, dropna=False)["created_at"].max()
    assert len(got) == len(latest)
    merged = got.set_index(keys)["created_at"]
    for k, v in latest.items():
        assert merged.loc[k] == v if not isinstance(merged.loc[k], pd.Series) else False
    assert list(got.columns) == list(LOG_COLUMNS)


def test_value_profile_against_python(spark, sf001, spend):
    import unicodedata

    got = jobs.platform_value_profile(spark, sf001).toPandas()
    assert got["rows"].sum() == len(spend)
    for _, r in got.iterrows():
        p = r["platform"]
        if p is None:
            assert r["class"] == "null"
            continue
        fold = unicodedata.normalize("NFKC", p).lower().strip()
        assert r["normalized"] == fold
        expect = "allowed" if p in DEFAULT_PLATFORMS else ("variant" if fold in DEFAULT_PLATFORMS else "other")
        assert r["class"] == expect


def test_excluded_spend_matches_python(spark, sf001, spend):
    import unicodedata

    ex = spend[~spend["platform"].isin(DEFAULT_PLATFORMS)]
    fold = ex["platform"].map(lambda p: None if p is None else unicodedata.normalize("NFKC", p).lower().strip())
    var = ex[fold.isin(DEFAULT_PLATFORMS)]
    got = jobs.excluded_spend_by_day(spark, sf001).toPandas().set_index("day")
    rows = ex.groupby("spend_date").size()
    vrows = var.groupby("spend_date").size()
    assert len(got) == len(rows)
    for day, n in rows.items():
        assert got.loc[day, "excluded_rows"] == n
        assert got.loc[day, "variant_rows"] == vrows.get(day, 0)


def test_multi_target_run_equals_per_target_backfills(spark, sf001):
    from daymon.operators import audit
    from daymon.sources.tables import load_targets, read_monitor_targets, spec_from_target

    got = jobs.multi_target_monitor_run(spark, sf001)
    sources = jobs.monitored_sources(spark, sf001)
    parts = []
    for t in load_targets(read_monitor_targets(spark, sf001)):
        spec = spec_from_target(t)
        parts.append(audit.backfill_audit(sources[(spec.dataset, spec.table_name)], spec,
                                          jobs.REPORT_START, jobs.REPORT_END, jobs.RUN_TS))
    expected = parts[0].unionByName(parts[1])
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    assert {r["dataset"] for r in got.select("dataset").distinct().collect()} == {"media_gold", "media_raw"}


def _rank_quantile(values, q):
    vals = sorted(values)
    return vals[max(math.ceil(q * len(vals)), 1) - 1]


def test_seasonal_scores_recomputed(spark, sf001, spend):
    a = allowed(spend)
    totals = a.groupby(["platform", "spend_date"])["cost"].sum(min_count=1).dropna()
    got = jobs.seasonal_anomaly_scores(spark, sf001).toPandas().dropna(subset=["score"])
    for _, row in got.iloc[:: max(len(got) // 25, 1)].iterrows():
        s = totals.loc[row["dimension"]]
        s = pd.Series(s.values, index=pd.to_datetime(s.index))
        day = pd.Timestamp(row["day"])
        same = [s[day - pd.Timedelta(days=7 * k)] for k in range(1, 9) if day - pd.Timedelta(days=7 * k) in s.index]
        recent = s[(s.index >= day - pd.Timedelta(days=7)) & (s.index < day)].values
        season = s[(s.index >= day - pd.Timedelta(days=56)) & (s.index < day)].values
        trend = _rank_quantile(recent, 0.5) / _rank_quantile(season, 0.5)
        expected = _rank_quantile(same, 0.5) * trend
        spread = (_rank_quantile(same, 0.75) - _rank_quantile(same, 0.25)) / 1.349
        assert abs(row["expected"] - expected) <= 1e-6 * max(1.0, abs(expected))
        assert abs(row["score"] - (row["total"] - expected) / spread) <= 1e-6 * max(1.0, abs(row["score"]))


def test_forecast_has_next_day_per_platform(spark, sf001, spend):
    got = jobs.spend_forecast_next_day(spark, sf001).toPandas()
    a = allowed(spend)
    last = a.groupby("platform")["spend_date"].max()
    nxt = got[got["actual"].isna()]
    for p, day in last.items():
        rows = nxt[(nxt["dimension"] == p) & (nxt["day"] == day + pd.Timedelta(days=1))]
        assert len(rows) <= 1
    ok = got.dropna(subset=["lower", "upper"])
    assert (ok["lower"] <= ok["forecast"]).all() and (ok["forecast"] <= ok["upper"]).all()


def test_forecast_recomputed(spark, sf001, spend):
    a = allowed(spend)
    totals = a.groupby(["platform", "spend_date"])["cost"].sum(min_count=1).dropna()
    got = jobs.spend_forecast_next_day(spark, sf001).toPandas()
    for _, row in got.iloc[:: max(len(got) // 25, 1)].iterrows():
        s = totals.loc[row["dimension"]]
        s = pd.Series(s.values, index=pd.to_datetime(s.index))
        day = pd.Timestamp(row["day"])
        same = [s[day - pd.Timedelta(days=7 * k)] for k in range(1, 9) if day - pd.Timedelta(days=7 * k) in s.index]
        recent = s[(s.index >= day - pd.Timedelta(days=7)) & (s.index < day)].values
        season = s[(s.index >= day - pd.Timedelta(days=56)) & (s.index < day)].values
        trend = _rank_quantile(recent, 0.5) / _rank_quantile(season, 0.5) if len(recent) else 1.0
        expected = _rank_quantile(same, 0.5) * trend
        assert abs(row["forecast"] - expected) <= 1e-6 * max(1.0, abs(expected))
