"""Version history, projection, drift, level shifts and recovered export lines, on rows made up for each test."""

import datetime as dt
import itertools
import random
from statistics import median

from daymon.operators import drift, levels, versions
from daymon.plans import jobs
from daymon.sources import export_feed
from daymon.spec import ad_spend_spec

from .conftest import rows_of

UTC = dt.timezone.utc
SPEND = "spend_date date, platform string, cost double, loaded_at timestamp"


def spend(day, cost, loaded, platform="bing"):
    return dt.date(2025, 1, day), platform, cost, dt.datetime(2025, 1, loaded, 5, tzinfo=UTC)


def test_history_continued_run_by_run_equals_one_call(spark, sf001, tmp_dir):
    for through in (dt.date(2024, 2, 29), dt.date(2025, 5, 31), dt.date(2025, 5, 31), None):
        continued = jobs.audit_version_history(spark, sf001, f"{tmp_dir}/steps", through)
    assert rows_of(continued) == rows_of(jobs.audit_version_history(spark, sf001, f"{tmp_dir}/once"))


def test_late_row_adds_versions_to_its_day_and_the_next_only(spark, tmp_dir):
    spec = ad_spend_spec()
    first = [spend(d, 10.0, d + 1) for d in (1, 2, 3)]
    source = spark.createDataFrame(first, SPEND)
    assert versions.extend_history(spark, source, spec, tmp_dir, dt.date(2025, 1, 3)).count() == 3
    source = spark.createDataFrame([*first, spend(1, 90.0, 6)], SPEND)
    got = versions.extend_history(spark, source, spec, tmp_dir, dt.date(2025, 1, 9))
    found = {(r.day.day, r.version): (r.run_day.day, r.replaced_on and r.replaced_on.day, r.total, r.prev_total, r.status) for r in got.collect()}
    assert found == {
        (1, 1): (1, 5, 10.0, None, "OK"),
        (1, 2): (5, None, 100.0, None, "OK"),
        (2, 1): (2, 5, 10.0, 10.0, "OK"),
        (2, 2): (5, None, 10.0, 100.0, "OK"),
        (3, 1): (3, None, 10.0, 10.0, "OK"),
    }


def test_history_of_an_empty_table(spark, tmp_dir):
    empty = spark.createDataFrame([], SPEND)
    for _ in range(2):
        assert versions.extend_history(spark, empty, ad_spend_spec(), tmp_dir).count() == 0


def test_drift_sees_new_units_and_renamed_categories(spark):
    rows = [(dt.date(2025, m, 1 + i), "a" if m < 3 else "b", float(i) * (100 if m == 2 else 1), None) for m in (1, 2, 3) for i in range(1, 9)]
    df = spark.createDataFrame(rows, "day date, kind string, size double, gone string")
    got = {(r.month.month, r.column_name): (r.null_share, r.distance) for r in drift.column_drift(df, "day", ["kind", "gone"], ["size"]).collect()}
    assert got[2, "kind"] == (0.0, 0.0) and got[3, "kind"] == (0.0, 1.0)
    assert got[2, "size"] == (0.0, 1.0) and got[1, "size"] == (0.0, None)
    assert got[3, "gone"] == (1.0, None)


def cheapest_division(series, min_days, weight):
    """Tries every division."""
    steps = [abs(a - b) for a, b in zip(series, series[1:])]
    found = []
    for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, len(series)), k) for k in range(4)):
        starts = [0, *cuts]
        parts = [series[a:b] for a, b in zip(starts, [*cuts, len(series)])]
        if min(map(len, parts)) >= min_days:
            cost = sum(abs(x - median(p)) for p in parts for x in p) + weight * median(steps) * len(parts)
            found.append((cost, len(parts), starts))
    return min(found)[2]


def test_segments_equal_the_best_of_all_divisions():
    draw = random.Random(7)
    for _ in range(150):
        n = draw.randint(6, 15)
        series = [draw.choice((0, 5, 20)) + draw.randint(0, 3) for _ in range(n)]
        assert levels.segment_starts(series, 4, 2) == cheapest_division(series, 4, 2)


def test_level_shift_is_found_once(spark):
    start = dt.date(2025, 1, 1)
    rows = [(start + dt.timedelta(days=i), "bing", (100.0 if i < 20 else 150.0) + i % 2) for i in range(40)]
    rows += [(start, "dv", 1.0), (start, "amazon", None)]
    got = levels.level_shifts(spark.createDataFrame(rows, "day date, dimension string, total double")).orderBy("segment").collect()
    assert [(r.first_day, r.days, r.level) for r in got] == [(start, 20, 100.5), (start + dt.timedelta(days=20), 20, 150.5)]
    assert got[0].change_pct is None and round(got[1].change_pct, 2) == 49.75


def test_recovered_lines_leave_the_quarantine_and_are_never_added_twice(spark, sf001, tmp_dir):
    path = f"{tmp_dir}/feed"
    valid = jobs.export_ingest(spark, sf001, path).count()
    rejected = export_feed.read_quarantine(spark, path).count()
    for _ in range(2):
        recovered = export_feed.recover_ingest(spark, path).count()
        assert 0 < recovered < rejected
        assert export_feed.read_typed(spark, path).count() == valid + recovered
        assert export_feed.read_quarantine(spark, path).count() == rejected - recovered
