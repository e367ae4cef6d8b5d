"""Physical-plan properties: pushdown, pruning, no per-row Python, bounded scans."""

from daymon.operators import audit, metrics
from daymon.plans import jobs
from daymon.sources.tables import read_ad_spend
from daymon.spec import ad_spend_spec


def plan(df):
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def test_filters_and_columns_reach_the_scan(spark, sf001):
    df = metrics.metric_report(read_ad_spend(spark, sf001), ad_spend_spec(), "2025-05-01", "2025-05-31")
    p = plan(df)
    assert "PushedFilters: [IsNotNull(spend_date), GreaterThanOrEqual(spend_date,2025-04-30)" in p
    assert "In(platform" in p
    assert "ReadSchema: struct<spend_date:date,platform:string,cost:double>" in p


def test_backfill_plan_has_no_python_and_two_scans(spark, sf001):
    for start, end in (("2025-05-01", "2025-05-02"), ("2024-01-01", "2025-05-31")):
        df = audit.backfill_audit(read_ad_spend(spark, sf001), ad_spend_spec(), start, end, "2025-06-01T12:00:00Z")
        p = plan(df)
        assert "Python" not in p and "ArrowEval" not in p
        assert p.count("FileScan parquet") == 2


def test_reports_read_their_source_once(spark, sf001):
    for job in (jobs.late_spend_projection, jobs.column_drift_report, jobs.missing_dates_by_dimension):
        df = job(spark, sf001)
        df.collect()
        final = plan(df).split("== Initial Plan ==")[0]
        assert final.count("FileScan parquet") == 1


def test_stale_days_look_only_at_rows_loaded_after_the_first_log_write(spark, sf001):
    p = plan(jobs.late_data_rerun_days(spark, sf001))
    assert "GreaterThan(loaded_at," in p and "LessThanOrEqual(spend_date," in p


def test_days_of_the_export_feed_need_no_deduplication(spark, sf001):
    assert "line_no" not in plan(jobs.export_missing_dates(spark, sf001))
