"""The checks work on any table with a date, a dimension and a measure.

Two tables with other column names and a timestamp date column stand in for
the monitored table; the expected counts were measured independently with
DuckDB over each table's full range, without an allow-list.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from daymon.operators import completeness, metrics
from daymon.spec import MonitorSpec

ORDERS = MonitorSpec("tpch", "orders", "o_orderdate", "o_orderpriority", "o_totalprice", allowed=None)
EVENTS = MonitorSpec("app", "events", "ts", "event_type", "value", allowed=None)


def read(spark, data_root, sf, table):
    path = os.path.join(data_root, sf, f"{table}.parquet")
    if not os.path.exists(path):
        pytest.skip(f"no {table} table")
    return spark.read.parquet(path)


def status_counts(df, spec, baseline):
    totals = metrics.daily_totals(df, spec)
    out = metrics.classify_changes(metrics.day_over_day(totals, baseline), spec)
    c = out.groupBy("status").count().collect()
    return out.count(), {r["status"]: r["count"] for r in c}


@pytest.mark.parametrize(
    "sf,n_totals,obs,cal",
    [("sf0.001", 1402, (32, 473), (2, 67)), ("sf0.01", 8623, (170, 2989), (117, 2068))],
)
def test_orders(spark, data_root, sf, n_totals, obs, cal):
    df = read(spark, data_root, sf, "orders")
    n, counts = status_counts(df, ORDERS, "observed")
    assert n == n_totals
    assert (counts.get("DROP", 0), counts.get("SPIKE", 0)) == obs
    _, counts = status_counts(df, ORDERS, "calendar")
    assert (counts.get("DROP", 0), counts.get("SPIKE", 0)) == cal


def test_orders_gaps(spark, data_root):
    df = read(spark, data_root, "sf0.01", "orders")
    missing = sorted(r["day"] for r in completeness.missing_dates(df, ORDERS, "1995-01-01", "2001-08-01").collect())
    assert missing == [dt.date(1997, 10, 25), dt.date(1998, 5, 23), dt.date(1998, 6, 10), dt.date(1998, 7, 25),
                       dt.date(1999, 11, 30), dt.date(2000, 5, 12)]


@pytest.mark.parametrize("sf,spikes", [("sf0.001", 53), ("sf0.01", 10)])
def test_events_timestamp_column(spark, data_root, sf, spikes):
    df = read(spark, data_root, sf, "events")
    n, counts = status_counts(df, EVENTS, "observed")
    assert n == 150
    assert counts.get("SPIKE", 0) == spikes and counts.get("DROP", 0) == 0
    gaps = completeness.missing_dates(df, EVENTS, "2024-01-01", "2024-01-30").count()
    assert gaps == 0


def test_orders_zero_and_negative_after_perturbation(spark, data_root):
    df = read(spark, data_root, "sf0.01", "orders")
    dom = F.dayofmonth("o_orderdate")
    # Zero on day 5 of each month, null on day 10, negated on day 15.
    perturbed = df.withColumn(
        "o_totalprice",
        F.when(dom == 5, F.lit(0.0)).when(dom == 10, F.lit(None)).when(dom == 15, -F.col("o_totalprice"))
        .otherwise(F.col("o_totalprice")),
    )
    _, counts = status_counts(perturbed, ORDERS, "observed")
    assert counts.get("ZERO", 0) > 0 and counts.get("NEGATIVE", 0) > 0
