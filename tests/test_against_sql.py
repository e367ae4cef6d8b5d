"""Every job with DuckDB SQL stating its result equals DuckDB running that SQL over the same tables."""

import os
from pathlib import Path

import pytest

from daymon.plans import jobs

from .conftest import duck, rows_of, sql_rows

SQL_DIR = Path(jobs.__file__).resolve().parent / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.fixture(scope="module")
def con_sf001(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, sf001, con_sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    cols, expected = sql_rows(con_sf001, (SQL_DIR / f"{name}.sql").read_text())
    assert df.columns == cols
    assert rows_of(df) == expected


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    df = getattr(jobs, name)(spark, odd)
    cols, expected = sql_rows(duck(odd), (SQL_DIR / f"{name}.sql").read_text())
    assert df.columns == cols
    assert rows_of(df) == expected


ZONE_SENSITIVE = [
    "daily_audit",
    "late_rows_by_day",
    "late_data_rerun_days",
    "metric_report_as_of_load",
    "export_ingest",
    "export_daily_totals",
    "load_delay_profile",
    "scheduled_daily_run",
    "audit_version_history",
    "late_spend_projection",
    "export_recovery_run",
]
