"""Logs by name and by path, monitors that share one, and clean spend beside raw spend."""

import datetime as dt
import os
import unicodedata
import uuid
from collections import defaultdict

from daymon.operators import cleaning
from daymon.operators.log import create_log, merge_log, read_log, upsert_log, write_log
from daymon.plans import jobs, runs
from daymon.sources.tables import read_ad_spend, read_audit_log, read_monitor_targets
from daymon.sources.workspace import shared_dir
from daymon.spec import DEFAULT_PLATFORMS, ad_spend_spec

from .conftest import norm, rows_of

RUN_TS = jobs.RUN_TS


def _files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_range_run_on_a_named_log(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    name = f"audit_log_{uuid.uuid4().hex[:8]}"
    spend, spec, start, end = read_ad_spend(spark, tables), ad_spend_spec(), dt.date(2025, 5, 1), dt.date(2025, 5, 15)
    try:
        first = runs.run_monitor(spark, spend, spec, name, start, end, RUN_TS, fail=False)
        alone = rows_of(first.log)
        assert alone == rows_of(first.updates) != []
        assert {r["day"] for r in first.updates.collect()} == {end}
        logged = read_audit_log(spark, tables)
        upsert_log(spark, logged.where("table_name = 'spend_export'").dropDuplicates(["day", "dimension"]), name)
        before = rows_of(read_log(spark, name))
        again = runs.run_monitor(spark, spend, spec, name, start, end, RUN_TS, fail=False)
        assert rows_of(again.log) == before and len(before) > len(alone)
        assert rows_of(read_log(spark, name, end, end)) == sorted([r for r in before if r[0] == end], key=lambda r: tuple((x is None, str(x)) for x in r))
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_an_upsert_rewrites_no_file_of_another_table_and_leaves_no_copies(spark, data_root, tmp_dir):
    tables, path = os.path.join(data_root, "sf0.001"), f"{tmp_dir}/log"
    logged = read_audit_log(spark, tables)
    write_log(logged, path)
    before, left = _files(path), set(os.listdir(shared_dir(spark)))
    updates = logged.where("table_name = 'ad_spend' and day = '2025-05-02'").dropDuplicates(["dimension"])
    upsert_log(spark, updates, path)
    after = _files(path)
    changed = {f for f in before.keys() | after.keys() if before.get(f) != after.get(f)}
    assert changed and all("2025-05 media_gold.ad_spend" in f.replace("%20", " ") for f in changed)
    assert not [f for f in set(os.listdir(shared_dir(spark))) - left if f.startswith("scratch") or os.path.isdir(f)]


def test_monitors_that_write_one_log_at_the_same_time(spark, data_root, tmp_dir):
    tables, path = os.path.join(data_root, "sf0.001"), f"{tmp_dir}/log"
    logged = read_audit_log(spark, tables)
    write_log(logged, path)
    specs = [jobs.spec_from_target(t) for t in jobs.load_targets(read_monitor_targets(spark, tables))]
    monitors = [(jobs.monitored_source(spark, tables, spec), spec) for spec in specs]
    result = runs.run_together(spark, monitors, path, jobs.REPORT_START, jobs.REPORT_END, RUN_TS)
    assert len(result.gates) == len(specs) == 2
    assert rows_of(result.log) == rows_of(merge_log(logged, jobs.multi_target_monitor_run(spark, tables)))


def test_any_table_of_the_folder_can_be_a_target(spark, data_root, tmp_dir):
    tables = os.path.join(data_root, "sf0.001")
    for name in ("ad_spend", "spend_export", "orders"):
        os.symlink(f"{tables}/{name}.parquet", f"{tmp_dir}/{name}.parquet")
    more = spark.createDataFrame(
        [(9, "shop", "orders", "o_orderdate", "o_orderstatus", "o_totalprice", None, 30, 0.05, 1.5, "UTC", True)], read_monitor_targets(spark, tables).schema
    )
    read_monitor_targets(spark, tables).union(more).write.parquet(f"{tmp_dir}/monitor_targets")
    last = dt.date(1998, 7, 1)
    assert {r["table_name"] for r in jobs.multi_target_monitor_run(spark, tmp_dir, "1998-01-01", last).collect()} == {"orders"}
    latest = spark.read.parquet(f"{tables}/orders.parquet").selectExpr("max(to_date(o_orderdate))").first()[0]
    day = dt.datetime.combine(latest, dt.time(12), dt.timezone.utc) + dt.timedelta(days=1)
    assert jobs.scheduled_daily_run(spark, tmp_dir, 9, day).where("table_name = 'orders'").count() > 0


def test_history_of_an_empty_table(spark, tmp_dir):
    empty = spark.createDataFrame([], "spend_date date, platform string, cost double")
    result = runs.run_history(spark, [(empty, ad_spend_spec())], f"{tmp_dir}/log", RUN_TS)
    assert result.updates.count() == 0 and result.gates == []
    create_log(spark, f"{tmp_dir}/other")


def _clean_by_hand(spend, rates):
    """Outcome, value and converted cost of each row, one row at a time."""
    first, found = {}, {}
    for r in sorted(spend, key=lambda r: r["row_id"]):
        content = tuple(norm(r[c]) if r[c] == r[c] else "nan" for c in r.asDict() if c not in ("row_id", "loaded_at"))
        value = unicodedata.normalize("NFKC", r["platform"]).lower().strip() if r["platform"] is not None else None
        currency = (r["currency"] or "").lower()
        known = [x for x in rates if x["currency"].lower() == currency and x["rate_date"] <= r["spend_date"] and x["brl_per_unit"] is not None]
        rate = 1.0 if currency == "brl" else max(known, key=lambda x: (x["rate_date"], x["published_at"], x["rate_id"]))["brl_per_unit"] if known else None
        if content in first:
            found[r["row_id"]] = (cleaning.COPY, r["platform"], r["cost"])
        elif value not in DEFAULT_PLATFORMS:
            found[r["row_id"]] = (cleaning.VALUE, r["platform"], r["cost"])
        elif r["cost"] is not None and rate is None:
            found[r["row_id"]] = (cleaning.CURRENCY, r["platform"], r["cost"])
        else:
            found[r["row_id"]] = (cleaning.CLEAN, value, None if r["cost"] is None else r["cost"] * rate if rate else None)
        first.setdefault(content, r["row_id"])
    return found


def test_clean_rows_and_false_alarms(spark, data_root, tmp_dir):
    tables = os.path.join(data_root, "odd")
    spend, path = read_ad_spend(spark, tables).where("spend_date < '2024-01-01'"), f"{tmp_dir}/clean"
    rates = spark.read.parquet(f"{tables}/fx_rates.parquet")
    cleaning.write_clean(cleaning.judged_rows(spend, rates, ad_spend_spec()), path)
    written = spark.read.parquet(path)
    want = _clean_by_hand(spend.collect(), rates.collect())
    assert {r["row_id"]: (r["outcome"], r["platform"], norm(r["cost"])) for r in written.collect()} == {i: (o, p, norm(c)) for i, (o, p, c) in want.items()}
    assert cleaning.read_clean(spark, path).columns == spend.columns
    assert cleaning.read_quarantine(spark, path).count() == sum(o != cleaning.CLEAN for o, _, _ in want.values())

    totals = defaultdict(float)
    for r in cleaning.read_clean(spark, path).where("cost is not null").collect():
        totals[r["spend_date"], r["platform"]] += r["cost"]
    got = cleaning.false_alarms(spend, cleaning.read_clean(spark, path), ad_spend_spec()).collect()
    assert {(r["day"], r["dimension"]): norm(r["clean_total"]) for r in got if r["clean_total"] is not None} == {k: norm(v) for k, v in totals.items()}
    for r in got:
        assert r["false_alarm"] == (r["status"] not in (None, "OK") and r["clean_status"] == "OK")
