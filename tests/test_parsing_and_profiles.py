"""Export-feed parsing and the profiling views, against brute-force Python."""

import datetime as dt
import unicodedata

from daymon.functions.text import fold_value, parse_amount, parse_event_day
from daymon.operators import profiling
from daymon.sources.export_feed import ingest_export
from daymon.sources.tables import SPEND_EXPORT_SCHEMA
from daymon.spec import ad_spend_spec


def d(s):
    return dt.date.fromisoformat(s)


def test_event_time_forms(spark):
    # Made-up event-time texts, one per accepted form plus invalid ones.
    cases = {
        "2024-01-21T01:30:48-03:00": d("2024-01-21"),
        "2024-01-21T02:30:48+00:00": d("2024-01-20"),
        "2025-02-16T19:00:06.733Z": d("2025-02-16"),
        "2025-02-16T02:59:59Z": d("2025-02-15"),
        "2024-06-07 02:51:18": d("2024-06-06"),
        "  2024-06-07\t": d("2024-06-07"),
        "22/10/2024 20:50": d("2024-10-22"),
        "": None,
        "0000-00-00 00:00:00": None,
        "2024-02-30": None,
        "31/02/2024 10:00": None,
        "2024-01-01T24:00:00Z": None,
        "2024-01-01T10:00:00.12Z": None,
        "2024/01/01": None,
        "2024-01-01T01:00:00+05:30": d("2023-12-31"),
        "2024-01-01T23:30:00-05:00": d("2024-01-02"),
        "2024-01-01T02:59:59-00:00": d("2023-12-31"),
        "2024-01-01T03:00:00Z": d("2024-01-01"),
        "2024-02-29 12:00:00": d("2024-02-29"),
        "29/02/2023 12:00": None,
        "01/01/2024 24:00": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r["t"]: r["day"] for r in df.select("t", parse_event_day("t").alias("day")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_event_day_ignores_session_zone(spark):
    df = spark.createDataFrame([("2024-01-21T02:30:48+00:00",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(parse_event_day("t")).first()[0] == d("2024-01-20")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_amount_texts(spark):
    cases = {" 123.45 ": 123.45, "123.4": 123.4, "1.2e+02": 120.0, "-5": -5.0, "123,45": None,
             "R$ 1.234,56": None, "NaN": None, "n/d": None, "": None, ".5": None, "5.": None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", parse_amount("t").alias("v")).collect()}
    assert got == cases


def test_ingest_counts_each_line_once_and_splits(spark):
    ts = dt.datetime(2024, 1, 2, 6, 0)
    # Made-up export lines: a relanded copy, a bad time and a bad amount.
    rows = [
        ("f1", 1, "2024-01-01", "bing", 1, "10.00", "BRL", ts),
        ("f1", 1, "2024-01-01", "bing", 1, "10.00", "BRL", ts),
        ("f1", 2, "yesterday", "bing", 1, "10.00", "BRL", ts),
        ("f1", 3, "2024-01-01", "bing", 1, "1,00", "BRL", ts),
    ]
    raw = spark.createDataFrame(rows, SPEND_EXPORT_SCHEMA)
    typed, bad = ingest_export(raw)
    assert [(r["line_no"], r["cost"]) for r in typed.collect()] == [(1, 10.0)]
    assert sorted((r["line_no"], r["reason"]) for r in bad.collect()) == [(2, "bad_time"), (3, "bad_cost")]


def test_fold_matches_unicodedata():
    for raw in ("ｔｉｋｔｏｋ", "youtube\xa0", "google_ads\t", " FACEBOOK ", "dv360"):
        assert fold_value(raw) == unicodedata.normalize("NFKC", raw).lower().strip()


def test_value_profile_classes(spark):
    # Made-up platform spellings covering each class.
    rows = [(d("2025-01-01"), p, 1.0) for p in ("bing", "BING", "ｔｉｋｔｏｋ", "snapchat", None, "bing")]
    df = spark.createDataFrame(rows, "spend_date date, platform string, cost double")
    got = {r["platform"]: (r["class"], r["rows"]) for r in profiling.value_profile(df, ad_spend_spec()).collect()}
    assert got == {"bing": ("allowed", 2), "BING": ("variant", 1), "ｔｉｋｔｏｋ": ("variant", 1),
                   "snapchat": ("other", 1), None: ("null", 1)}
    per_day = profiling.excluded_by_day(df, ad_spend_spec()).collect()
    assert [(r["excluded_rows"], r["variant_rows"], r["excluded_cost"]) for r in per_day] == [(4, 2, 4.0)]


def test_duplicate_members_match_grouped_form(spark, sf001):
    from daymon.sources.tables import read_ad_spend

    df = read_ad_spend(spark, sf001)
    grouped = {r["first_row_id"]: (r["copies"], list(r["row_ids"])) for r in profiling.duplicate_rows(df).collect()}
    members = {}
    for r in profiling.duplicate_members(df).collect():
        members.setdefault(r["first_row_id"], []).append((r["row_id"], r["copies"]))
    assert set(members) == set(grouped)
    for first, rows in members.items():
        copies, ids = grouped[first]
        assert sorted(i for i, _ in rows) == ids and all(c == copies for _, c in rows)
