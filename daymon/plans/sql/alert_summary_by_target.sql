WITH m AS (SELECT dataset, table_name, MAX(day) AS latest_day FROM audit_log GROUP BY dataset, table_name)
SELECT m.dataset, m.table_name, m.latest_day, COUNT(*) AS rows_checked,
       COUNT(*) FILTER (WHERE (status IS NOT NULL AND status <> 'OK')) AS violation_count,
       COUNT(*) FILTER (WHERE a.completeness_status = 'ERROR') AS gap_rows,
       COUNT(*) FILTER (WHERE (status IS NOT NULL AND status <> 'OK')) = 0 AS passed
FROM m JOIN audit_log a ON a.dataset = m.dataset AND a.table_name = m.table_name AND a.day = m.latest_day
GROUP BY m.dataset, m.table_name, m.latest_day
