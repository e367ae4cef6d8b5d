"""Properties over random small sources: gaps, backfills and upserts."""

import datetime as dt
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from daymon.operators import audit, completeness
from daymon.operators.log import read_log, upsert_log
from daymon.spec import LOG_KEY, MonitorSpec

SPEC = MonitorSpec("ds", "tbl", "d", "p", "v", allowed=("a", "b"), lookback_days=2)
BASE = dt.date(2025, 1, 1)
TS = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)

rows_strategy = st.lists(
    st.tuples(
        st.integers(min_value=0, max_value=9),
        st.sampled_from(["a", "b", "c", None]),
        st.one_of(st.none(), st.integers(min_value=-5, max_value=50).map(float)),
    ),
    max_size=25,
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, rows):
    data = [(BASE + dt.timedelta(days=k), p, v) for k, p, v in rows]
    return spark.createDataFrame(data, "d date, p string, v double")


@SETTINGS
@given(rows=rows_strategy)
def test_missing_and_observed_partition_the_calendar(spark, rows):
    df = frame(spark, rows)
    start, end = BASE, BASE + dt.timedelta(days=9)
    missing = {r["day"] for r in completeness.missing_dates(df, SPEC, start, end).collect()}
    observed = {BASE + dt.timedelta(days=k) for k, _, _ in rows}
    calendar = {BASE + dt.timedelta(days=i) for i in range(10)}
    assert missing | observed == calendar and not (missing & observed)


@SETTINGS
@given(rows=rows_strategy, keep_empty=st.booleans())
def test_backfill_is_union_of_days_and_keys_unique(spark, rows, keep_empty):
    df = frame(spark, rows)
    start, end = BASE + dt.timedelta(days=1), BASE + dt.timedelta(days=8)
    full = audit.backfill_audit(df, SPEC, start, end, TS, keep_empty).collect()
    union = []
    day = start
    while day <= end:
        union += audit.daily_audit(df, SPEC, day, TS, keep_empty).collect()
        day += dt.timedelta(days=1)
    assert sorted(map(tuple, full), key=str) == sorted(map(tuple, union), key=str)
    keys = [tuple(r[k] for k in LOG_KEY) for r in full]
    assert len(keys) == len(set(keys))


@SETTINGS
@given(rows=rows_strategy)
def test_upsert_twice_equals_once(spark, rows):
    df = frame(spark, rows)
    path = os.path.join(tempfile.mkdtemp(prefix="daymon-prop-"), "log")
    updates = audit.backfill_audit(df, SPEC, BASE, BASE + dt.timedelta(days=9), TS, keep_empty_days=True)
    once = sorted(map(tuple, upsert_log(spark, updates, path).collect()), key=str)
    twice = sorted(map(tuple, upsert_log(spark, updates, path).collect()), key=str)
    assert once == twice
    assert sorted(map(tuple, read_log(spark, path).collect()), key=str) == once


@SETTINGS
@given(
    values=st.lists(
        st.one_of(st.none(), st.integers(min_value=-10**9, max_value=10**9).map(lambda c: c / 100)), max_size=40
    ),
    parts=st.integers(min_value=1, max_value=5),
)
def test_exact_sum_equals_decimal_sum(spark, values, parts):
    from decimal import Decimal

    from pyspark.sql import functions as F

    from daymon.functions.measures import exact_sum

    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(parts)
    got = df.agg(exact_sum("v").alias("t")).first()["t"]
    present = [v for v in values if v is not None]
    expected = float(sum(Decimal(repr(v)) for v in present)) if present else None
    assert got == expected
    assert df.agg(F.count("v")).first()[0] == len(present)


amount_text = st.one_of(
    st.from_regex(r"\A-?[0-9]{1,6}(\.[0-9]{1,4})?([eE][+-]?[0-9]{1,2})?\Z", fullmatch=True),
    st.text(alphabet=" 0123456789.,-eER$nNaA/d", max_size=10),
)


@SETTINGS
@given(texts=st.lists(amount_text, min_size=1, max_size=30))
def test_amount_parser_matches_python(spark, texts):
    import re

    from daymon.functions.text import parse_amount

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["v"] for r in df.select(parse_amount("t").alias("v")).collect()]
    grammar = re.compile(r"-?\d+(\.\d+)?([eE][+-]?\d+)?")
    expected = []
    for t in texts:
        s = t.strip()
        expected.append(float(s) if grammar.fullmatch(s) else None)
    assert got == expected
