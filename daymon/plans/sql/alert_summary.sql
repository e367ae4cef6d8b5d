SELECT DATE '2024-12-10' AS day, COUNT(*) AS rows_checked,
       COUNT(*) FILTER (WHERE (status IS NOT NULL AND status <> 'OK')) AS violation_count,
       COUNT(*) FILTER (WHERE completeness_status = 'ERROR') AS gap_rows,
       COUNT(*) FILTER (WHERE (status IS NOT NULL AND status <> 'OK')) = 0 AS passed
FROM audit_log WHERE day = DATE '2024-12-10'
