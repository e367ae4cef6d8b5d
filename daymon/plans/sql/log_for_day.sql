SELECT day, dataset, table_name, dimension, total, prev_total, pct_change, status, missing_count, completeness_status, missing_dates, created_at FROM audit_log WHERE day = DATE '2024-12-10'
