SELECT day, dataset, table_name, dimension, COUNT(*) AS rows,
       COUNT(DISTINCT (total, prev_total, pct_change, status, missing_count, completeness_status, missing_dates, created_at)) AS distinct_rows
FROM audit_log GROUP BY day, dataset, table_name, dimension HAVING COUNT(*) > 1
